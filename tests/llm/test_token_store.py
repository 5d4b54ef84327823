import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelgrid.llm import encoding
from reelgrid.llm.encoding import Encoder
from reelgrid.llm.perfect_hash import MinimalHash, build
from reelgrid.llm.token_store import look_up, read_tokens, write_tokens

from .helpers import documents, texts


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_perfect_hash_is_minimal():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
        slots = MinimalHash(build(keys))(keys)
        assert sorted(slots.tolist()) == list(range(len(keys)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        text = file.read()
    plain, encode = Tokenizer.from_str(text), Encoder(text, 2)
    # Made-up texts with white space in every place where words could be split wrongly.
    odd = ["", " ", "  a", "a  b", "a ", "a\n b", "a \n b\t", "it's 's  x", "x<|endoftext|> y <|endoftext|>z", "a　 b  c", "a\x1f b \x85 c", "\n\n", None]
    rows = odd + [t for t in texts() if len(t or "") < 10_000]
    ids, n = encode(rows)
    ends = np.cumsum(n)
    for row, part in zip(rows, np.split(ids, ends[:-1])):
        assert part.tolist() == [*plain.encode(row or "", add_special_tokens=False).ids, 2]


def test_round_trip_and_keyed_access(spark, scratch, tokenizer):
    docs = documents(spark).union(documents(spark).where("doc_id in (1, 2, 12)")).union(documents(spark, ["no key"]).selectExpr("null", "text", *documents(spark).columns[2:]))
    shards = write_tokens(docs, f"file://{scratch}/shards", tokenizer, 2)
    plain, rows = Tokenizer.from_str(tokenizer), texts()
    got = read_tokens(shards).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted([*range(len(rows)), 1, 2, 12])]
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (start, len(ids))
        text = "no key" if r.doc_id is None else rows[r.doc_id]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        start += len(ids)
    found = look_up(shards, [0, 1, 12, 999, -5])
    assert {k: len(v) for k, v in found.items()} == {0: 1, 1: 2, 12: 2, 999: 0, -5: 0}
    assert found[0][0].tolist() == [*plain.encode(rows[0], add_special_tokens=False).ids, 2]


def test_documents_can_stay_in_their_order(spark, scratch, tokenizer):
    docs = documents(spark).union(documents(spark).selectExpr("if(doc_id % 5 = 0, null, doc_id)", *documents(spark).columns[1:]))
    docs = docs.repartition(3).sortWithinPartitions(F.xxhash64("text", "doc_id"))
    docs.write.parquet(f"{scratch}/mixed")
    docs = spark.read.parquet(f"{scratch}/mixed")
    shards = write_tokens(docs, f"file://{scratch}/shards", tokenizer, 2, keep_order=True)
    assert [r.doc_id for r in read_tokens(shards).orderBy("start").collect()] == [r.doc_id for r in docs.collect()]
    plain, rows = Tokenizer.from_str(tokenizer), texts()
    for key, found in look_up(shards, [0, 1, 7, 13, 999]).items():
        assert len(found) == (0 if key == 999 else 2 - (key % 5 == 0))
        assert all(ids.tolist() == [*plain.encode(rows[key] or "", add_special_tokens=False).ids, 2] for ids in found)


def test_empty_table(spark, scratch, tokenizer):
    assert read_tokens(write_tokens(documents(spark).where("false"), f"file://{scratch}/none", tokenizer, 2)).count() == 0


def test_encoder_forgets_long_words(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_CHARACTERS", 20_000)
    encode = Encoder(tokenizer, 2)
    for i in range(60):  # texts without spaces are single words
        text = chr(0x4E00 + i) * 50 + "日本語" * 1000
        ids, n = encode([text])
        assert n.tolist() == [len(ids)] and encode.numbers.characters <= 20_000 + len(text) + 1
