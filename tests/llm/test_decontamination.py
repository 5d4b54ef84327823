import hashlib
import re

from pyspark.sql import functions as F

from reelgrid.llm.decontamination import find_benchmark_text, hit_words

from .helpers import documents, passage, texts

WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def expected(rows, items):
    out = {}
    for i, text in enumerate(rows):
        own, hit, held = split(text), set(), set()
        for item, item_text in items:
            words = split(item_text)
            for run in [words[k : k + 10] for k in range(max(1, len(words) - 9))] if words else []:
                for at in range(len(own) - len(run) + 1):
                    if own[at : at + len(run)] == run:
                        hit |= set(range(at, at + len(run)))
                        held.add(str(item))
        out[i] = (len(own), len(hit), sorted(held))
    return out


def test_hits_equal_brute_force_in_one_or_several_blocks(spark):
    long = passage(50, 30)
    items = [(1, long), (12, "Short, ITEM here!"), (3, None), (4, "..."), (5, passage(51, 12)), (6, long), (7, "one"), (8, "w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1 w2")]
    rows = [
        *(t for t in texts() if len(t or "") < 50_000), f"{passage(1, 9)} {long.upper()} {passage(2, 9)}", " ".join(long.split()[5:16]), " ".join(long.split()[:9]),
        "a short-item here", "w1 w2 " * 12, passage(51, 12)[:-1], long + " " + long,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(rows, items)
    assert sum(n for _, n, _ in want.values()) > 100
    for size in (1 << 20, 100):
        found = find_benchmark_text(documents(spark, rows), benchmark, block_bytes=size).withColumn("n", hit_words())
        assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in found.collect()} == want


def test_empty_tables_and_repeated_rows(spark):
    docs = documents(spark, ["one", None])
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["items"] for r in find_benchmark_text(docs, none).collect()] == [[], []]
    items = spark.createDataFrame([(i, "one") for i in range(9)], "item_id long, text string")
    assert find_benchmark_text(docs.where("false"), items).count() == 0
    twice = find_benchmark_text(docs.union(docs), items, block_bytes=10)
    assert sorted(len(r["items"]) for r in twice.collect()) == [0, 0, 9, 9]
    assert twice.select(F.sha2(F.concat_ws(",", "items").cast("binary"), 256)).distinct().count() == 2
    assert hashlib.sha256(b"").hexdigest() in {r[0] for r in twice.select(F.sha2(F.concat_ws(",", "items").cast("binary"), 256)).collect()}
