import random

import numpy as np

from reelgrid.llm import suffix_dedup
from reelgrid.llm.suffix_dedup import frequent_hashes, merged_repeats, pieces, remove_repeats

from .helpers import by_id, documents, passage, texts


def expected(rows, length=100):
    seen, out = set(), {}
    for i, text in enumerate(rows):
        data, hit = (text or "").encode(), np.zeros(len((text or "").encode()), bool)
        for at in range(len(data) - length + 1):
            run = data[at : at + length]
            hit[at : at + length] |= run in seen
            seen.add(run)
        spans = int((hit & ~np.concatenate([[False], hit[:-1]])).sum()) if len(hit) else 0
        out[i] = (len(data), int(hit.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~hit]))
    return out


def results(df):
    return {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in by_id(df).items()}


def test_merged_groups_are_equal_strings():
    rng = np.random.default_rng(5)
    shards = [rng.choice(np.frombuffer(b"ab", np.uint8), 4000) for _ in range(3)]
    shards[2][100:900] = shards[0][2000:2800]
    shards[1][-60:] = shards[0][:60]
    text, bases = np.concatenate(shards), np.cumsum([0, *map(len, shards)])
    places, group = merged_repeats(shards, 12)
    assert sorted(places.tolist()) == list(range(len(text)))
    strings = {}
    for place, g in zip(places.tolist(), group.tolist()):
        if place + 12 <= bases[np.searchsorted(bases, place, side="right")]:
            strings.setdefault(g, set()).add(text[place : place + 12].tobytes())
    assert all(len(s) == 1 for s in strings.values())
    assert len(set().union(*strings.values())) == len(strings)


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 30_000)
    rng, shared = random.Random(1), [passage(100 + i, 30 + 10 * i) for i in range(6)]
    rows = texts() + ["ab" * 80, "x" + "abcdefg" * 17, "y" * 101, "y" * 100, "é" * 60]
    for i in range(40):  # overlapping parts of shared passages, cut at any byte
        part = rng.choice(shared)
        a = rng.randrange(60)
        rows.append(passage(i, 20) + part[a : a + rng.randrange(90, 300)] + passage(900 + i, rng.randrange(30)) + rng.choice(shared)[:120])
    assert results(remove_repeats(documents(spark, rows))) == expected(rows)


def test_repeated_ids_and_empty_table(spark):
    text = passage(3, 60)
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (9, "new " + text), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    n = len(text)
    assert got == [(-1, n, 0), (7, n, n), (7, n, n), (9, 0, 0), (9, n + 4, n)]
    assert remove_repeats(docs.where("false")).count() == 0


def test_more_shards_than_a_byte_counts():
    shards = [np.frombuffer(b"%04d" % (i % 290), np.uint8) for i in range(300)]
    places, group = merged_repeats(shards, 4)
    _, counts = np.unique(group[places % 4 == 0], return_counts=True)
    assert sorted(counts.tolist()) == [1] * 280 + [2] * 10


def test_common_phrase_is_filed_by_its_surroundings(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SAMPLE", 1.0)
    monkeypatch.setattr(suffix_dedup, "OFTEN", 20)
    phrase = " this phrase of some sixty bytes stands in very many texts "
    rows = [passage(i, 25) + phrase + passage(1000 + i, 25) for i in range(300)]
    rows += [passage(i, 25)[-50:] + phrase + passage(1000 + i, 25)[:30] for i in range(0, 300, 9)] + [phrase * 4, phrase * 5]
    docs = documents(spark, rows)
    frequent = frequent_hashes(docs)
    keys = [pieces(np.frombuffer(r.encode(), np.uint8), np.array([0, len(r)]), 100, frequent)[2] for r in rows[:300]]
    assert np.unique(np.concatenate(keys), return_counts=True)[1].max() < 10
    assert results(remove_repeats(docs)) == expected(rows)


def test_repeats_within_table_rows(spark):
    rows = []
    for seed in (129, 551, 673, 2274, 2544):  # made-up tables: a row template with one of two values in each row
        rng = random.Random(seed)
        template = "".join(rng.choice("abcdefghij<>/= ") for _ in range(rng.randrange(32, 41)))
        size = rng.randrange(1, 30)
        values = ["".join(rng.choice("0123456789") for _ in range(size)) for _ in range(2)]
        rows.append("".join(template + rng.choice(values) for _ in range(rng.randrange(4, 12))))
    assert results(remove_repeats(documents(spark, rows))) == expected(rows)
