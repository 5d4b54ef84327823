import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import xxhash

from reelgrid.llm.chunking import least_cuts
from reelgrid.llm.exact_dedup import exact_duplicates
from reelgrid.llm.simhash import _fingerprints, near_duplicates
from reelgrid.llm.substring_dedup import repeated_passages

from .helpers import by_id, documents, passage, texts


def test_exact_duplicates_equal_grouping_by_normalised_text(spark):
    got = by_id(exact_duplicates(documents(spark)))
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in enumerate(texts())}
    assert len(got) == len(plain)
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), i == min(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a  b"), (4, "a b"), (None, "alone")], "doc_id long, text string")
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert rows == {(None, 4, 3, False), (4, 4, 3, True), (None, None, 1, True)}
    assert exact_duplicates(docs.where("false")).count() == 0


def simhash(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(marks: dict[int, int], most: int) -> dict[int, int]:
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_equal_all_pairs(spark):
    base = passage(5, 400)
    near = []
    for i in range(40):  # a chain of small edits: its ends are far apart, and still one group
        words = (near[-1] if near else base).split()
        words[(i * 9) % 400] = f"edit{i}"
        near.append(" ".join(words))
    rows = texts() + near + [passage(1000 + i, 5) for i in range(60)]
    got = by_id(near_duplicates(documents(spark, rows)))
    marks = {i: simhash(t) for i, t in enumerate(rows)}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == marks
    assert {i: r["component_id"] for i, r in got.items()} == components_of(marks, 4)
    assert near_duplicates(documents(spark).where("false")).count() == 0


def test_repeated_passages_survive_insertions(spark):
    shared = passage(1, 60)
    rows = [passage(2, 30) + " " + shared, passage(3, 301), passage(4, 47) + " x " + shared + " " + passage(5, 10), passage(6, 200), shared[7:], None, ""]
    got = repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id for r in got} == {2, 4}
    for r in got:
        assert r.first_docs == [0]
        assert rows[r.doc_id].encode()[r.start : r.start + r.n_bytes].decode() in shared
        assert r.n_bytes > 150


def test_repeated_passages_of_odd_rows(spark):
    got = repeated_passages(documents(spark)).collect()
    texts_ = texts()
    covered = {r.doc_id: r.n_bytes for r in got}
    assert covered[12] == len(texts_[1])  # a whole copy
    assert {14, 15} <= set(covered)
    assert not set(covered) & {*range(12), 16, 17, 18, 19, 20}
    assert repeated_passages(documents(spark).where("false")).count() == 0


def test_repeated_passages_reach_to_their_last_equal_byte(spark):
    shared = [passage(300 + i, 60)[:199] + "." for i in range(30)]
    rows = [f"{passage(i, 40)} <{s}> {passage(50 + i, 40)}" for i, s in enumerate(shared)]
    rows += [f"{passage(100 + i, 30)} [{s}] {passage(150 + i, 30)}" for i, s in enumerate(shared)]
    got = repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.start, r.n_bytes, r.first_docs) for r in got} == {
        30 + i: (rows[30 + i].index("[") + 1, 200, [i]) for i in range(30)
    }


def test_repeated_passages_of_the_least_length_are_found(spark):
    shared = [passage(700 + i, 60)[:100] for i in range(300)]
    shared = [s[:-1] + "." for s in shared]
    rows = [f"{passage(2000 + i, 30)} <{s}> {passage(3000 + i, 30)}" for i, s in enumerate(shared)]
    rows += [f"{passage(4000 + i, 30)} [{s}] {passage(5000 + i, 30)}" for i, s in enumerate(shared)]
    got = {r.doc_id: r for r in repeated_passages(documents(spark, rows)).collect()}
    assert set(got) <= set(range(300, 600)) and len(got) >= 270
    assert all(rows[i].encode()[r.start : r.start + r.n_bytes].decode() == shared[i - 300] for i, r in got.items())


def test_a_long_run_of_one_byte_is_one_chunk():
    data = np.frombuffer(b"x" * 50 + b" " * 3000 + b"y" * 50, np.uint8)
    starts, ends = least_cuts(data, np.array([0, len(data)]), 16)
    assert len(starts) < 12 and (starts[1:] == ends[:-1]).all()


def test_fingerprints_take_little_memory():
    text = "some words that come again and again " * 50_000  # made up, about 2 MB
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])
    tracemalloc.start()
    (found,) = _fingerprints(4)(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 1 and peak < 25 * len(text)
