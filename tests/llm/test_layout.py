import re
import zlib

import numpy as np

from reelgrid.llm.mixing import block_copies, document_mix, mix_sources, mixed_documents, split_quotas, targets
from reelgrid.llm.sharding import document_shards, shard_by_bytes

from .helpers import by_id, documents, passage, texts


def sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, size long, text string")


def test_shards_are_balanced_gapless_and_repeatable(spark):
    rows = [(i, 1 + zlib.crc32(str(i).encode()) % 400, f"t{i // 3}") for i in range(6000)]
    got = shard_by_bytes(sized(spark, rows).repartition(5), "size", "text").collect()
    total = sum(r[1] for r in rows)
    for shard in range(8):
        own = [r for r in got if r.shard == shard]
        assert abs(sum(r["size"] for r in own) - total / 8) < 0.03 * total / 8
        assert sorted(r.slot for r in own) == list(range(len(own)))
    home = {}
    assert all(home.setdefault(r.text, r.shard) == r.shard for r in got)  # copies stay together
    again = shard_by_bytes(sized(spark, rows).repartition(2), "size", "text").collect()
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_groups_smaller_than_a_shard_are_never_divided(spark):
    rows = [(i, 10, f"g{min(i % 97, 7)}" if i % 2 else f"t{i}") for i in range(4000)]
    home = {}
    for r in shard_by_bytes(sized(spark, rows), "size", "text", shards=2).collect():
        assert home.setdefault(r.text, r.shard) == r.shard
    assert set(home.values()) == {0, 1}


def test_shards_divide_one_huge_group(spark):
    rows = [(i % 50 if i < 4000 else i, 10, "same" if i % 3 else None) for i in range(6000)]
    got = shard_by_bytes(sized(spark, rows), "size", "text").groupBy("shard").count().collect()
    assert len(got) == 8 and max(r["count"] for r in got) - min(r["count"] for r in got) < 30


def test_shards_of_odd_tables(spark):
    docs = documents(spark)
    got = shard_by_bytes(docs, "n_chars", "text", shards=3).collect()
    assert len(got) == len(texts()) and {r.shard for r in got} <= {0, 1, 2}
    assert shard_by_bytes(docs.where("false"), "n_chars", "text").count() == 0
    assert shard_by_bytes(sized(spark, [(1, None, None), (1, None, None)]), "size", "text").count() == 2


def test_targets_share_all_and_respect_the_cap():
    assert targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75, 37.5]
    got = targets([10, 500, 490], [5, 2, 1], 3)
    assert got[0] == 30 and abs(sum(got) - 1000) < 1e-6 and abs(got[1] - 2 * got[2]) < 1e-6
    assert targets([0, 5], [5, 2], 3) == [0, 5]
    assert targets([], [], 3) == []


def test_quota_tree_keeps_sums():
    quotas = np.array([700, 0, 31, 269])
    dealt = split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 2


def test_block_copies_come_near_the_target():
    sizes = np.array([5, 0, 9, 14, 3, 21])
    for target in (0, 4, 25, 52, 75, 156):
        copies = block_copies(sizes, target, 3)
        assert abs((copies * sizes).sum() - target) <= 4 and copies.max() <= 3


def test_mix_meets_targets_and_repeats(spark):
    rows = [passage(i, 20 + i % 50) for i in range(900)]
    docs = documents(spark, rows)
    plan, blocks = mix_sources(docs, shards=5)
    size = {r.doc_id: (r.source, r["size"], r.target) for r in plan.collect()}
    assert {i: s[1] for i, s in size.items()} == {i: len(t.split()) for i, t in enumerate(rows)}
    taken, copies = {}, {}
    for r in mixed_documents(docs, shards=5).collect():
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    assert max(copies.values()) <= 3
    for source, _, target in set((s, 0, t) for s, _, t in size.values()):
        assert abs(taken[source] - target) < 0.02 * target + 20
    assert {r.shard for r in blocks.collect()} == set(range(5))
    first = [r.doc_id for r in mixed_documents(docs, shards=5).collect()]
    assert sorted(first) == sorted(i for i, n in copies.items() for _ in range(n))


def test_mix_of_odd_tables(spark):
    docs = documents(spark)
    sized_docs, _ = mix_sources(docs)
    assert sized_docs.count() == len(texts())
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.where("false")).count() == 0
    assert mixed_documents(documents(spark, [None, ""])).count() == 0


def test_taken_words_are_those_of_the_mix(spark, scratch):
    rows = texts() + [passage(i, 20 + i % 50) for i in range(300)]
    docs = documents(spark, rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got, copies = by_id(document_mix(spark, scratch)), {}
    for r in mixed_documents(spark.read.parquet(f"{scratch}/documents.parquet")).collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    for i, text in enumerate(rows):
        size = len(re.findall("[^\x20\x09-\x0d]+", text or ""))
        assert (got[i]["size"], got[i]["taken"]) == (size, size * copies.get(i, 0))
    assert 0 < sum(r["taken"] for r in got.values()) <= 1.05 * sum(r["size"] for r in got.values())


def test_documents_in_shards_keep_their_texts(spark, scratch):
    rows = texts()
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    got = by_id(document_shards(spark, scratch, shards=3))
    for i, text in enumerate(rows):
        data = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"], got[i]["law"]) == (len(data) + 1, zlib.crc32(data), "bytes")
    for shard in {r["shard"] for r in got.values()}:
        own = sorted(r["slot"] for r in got.values() if r["shard"] == shard)
        assert own == list(range(len(own)))
