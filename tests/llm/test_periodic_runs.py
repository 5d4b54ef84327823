import hashlib
import random
import re

import numpy as np

from reelgrid.llm.periodic_runs import periodic_runs, run_digests, runs_in

from .helpers import by_id, documents, texts


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by its definition, period after period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def stutter(rng: random.Random, letters: int) -> list[int]:
    """A made-up sequence with many repeats inside repeats."""
    out: list[int] = []
    while len(out) < rng.randrange(5, 200):
        unit = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
        if out and rng.random() < 0.3:
            unit = out[-rng.randrange(1, len(out) + 1) :][:40]
        out += unit * rng.randrange(1, 8)
        if rng.random() < 0.4:
            out += unit[: rng.randrange(len(unit))]
    return out


def test_runs_equal_the_definition():
    rng = random.Random(5)
    for case in range(600):
        words = stutter(rng, 1 + case % 5)
        got = runs_in(np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7))
        assert list(zip(*got.tolist())) == plain_runs(words), words


def test_runs_and_collapsed_texts_of_whole_documents(spark):
    rng = random.Random(6)
    rows = texts() + [" \t".join(f"W{x}" for x in stutter(rng, 4)) for _ in range(200)] + ["\n" + "no no\t" * 50_000, "a a a a a", "a a a a a a"]
    got = by_id(periodic_runs(documents(spark, rows)))
    lines = by_id(run_digests(periodic_runs(documents(spark, rows))))
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words) if len(words) < 5000 else [(r["start"], r["length"], r["period"]) for r in got[i]["runs"]]
        assert [(r["start"], r["length"], r["period"]) for r in got[i]["runs"]] == runs
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = lines[i]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *longest)
        assert row["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(got[i]["collapsed"].encode()).hexdigest()
    assert [(r["start"], r["length"], r["period"]) for r in got[len(rows) - 3]["runs"]] == [(0, 100_000, 1)]


def test_runs_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "b b b b b b b"), (None, None), (3, "x"), (3, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.collapsed, len(r.runs)) for r in periodic_runs(docs).collect()) == [(0, "", 0), (0, "b", 1), (3, "x", 0), (3, "x", 0)]
    assert periodic_runs(docs.where("false")).count() == 0
