import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelgrid.llm import lm_scoring, tally
from reelgrid.llm.lm_scoring import score_texts

from .helpers import by_id, documents, passage, texts


def split(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(lm_scoring, "WALK", 1000)
    rows = texts() + [passage(i, 50, 30) for i in range(40)]
    got = by_id(score_texts(documents(spark, rows), F.col("doc_id") % 3 != 1, priors=(7, 3)))
    learned = [split(t) for i, t in enumerate(rows) if i % 3 != 1]
    one = Counter(w for ws in learned for w in ws)
    two = Counter(p for ws in learned for p in zip([None, *ws], ws))
    three = Counter(t for ws in learned for t in zip([None, *ws], ws, ws[1:]))
    total, distinct = sum(one.values()), len(one)
    for i, text in enumerate(rows):
        words, base, score = split(text), 0.0, 0.0
        for further, before, word in zip(["none", None, *words], [None, *words], words):
            p = (one[word] + 0.5) / (total + 0.5 * (distinct + 1))
            base += log10(p)
            after_one = (two[before, word] + 7 * p) / (one[before] + 7)
            score += log10((three[further, before, word] + 3 * after_one) / (two[further, before] + 3))
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in one for w in words), total)
        assert isclose(row["base_score"], base, rel_tol=1e-9) and isclose(row["score"], score, rel_tol=1e-9)


def test_sums_do_not_depend_on_how_keys_are_cut(monkeypatch):
    monkeypatch.setattr(tally, "RANGE_KEYS", 50)
    rng, want, rows = np.random.default_rng(3), Counter(), []
    for block in range(5):
        keys = np.unique(rng.integers(0, 300, 90).astype(np.uint64) << np.uint64(50))
        counts = rng.integers(0, 9, len(keys))
        want.update(dict(zip(keys.tolist(), counts.tolist())))
        rows.append((keys, tally.dealt(block, keys, counts, 1)))
    totals, first, ends = tally.summed(pa.concat_tables([t for _, t in rows]))
    every = np.concatenate([k for k, _ in rows])
    assert totals.tolist() == [want[k] for k in every.tolist()] and ends[-1] == len(every)
    assert every[first].tolist() == sorted(want)


def test_nothing_to_learn_from_and_empty_table(spark):
    got = by_id(score_texts(documents(spark, ["a b", None]), F.lit(None).cast("boolean")))
    assert [got[i]["n_known"] for i in (0, 1)] == [0, 0] and got[1]["n_tokens"] == 1
    assert score_texts(documents(spark).where("false"), F.lit(True)).count() == 0
