import random

import numpy as np
from pyspark.sql import functions as F

from reelgrid.llm import language_id
from reelgrid.llm.language_id import identify_languages, train_language_model

from .helpers import documents, texts

SYLLABLES = {"aa": "ka lo mi ter ven", "bb": "sch ung ber lich en", "cc": "été oi eau que ré"}


def tongue(lang, seed, n):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_rejection(spark):
    rows = [(i, tongue(lang, i, 1 + i % 40 * 3), lang) for i in range(240) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 != 2"), sample=100)
    got = identify_languages(docs.where("doc_id % 4 = 2").withColumn("score", F.lit("x")), model)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score", "accepted"]
    found = got.collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.accepted for r in found) >= 0.97 * len(found)  # clean texts stay
    model.least = 1.1
    assert not any(r.accepted for r in identify_languages(docs, model).collect())


def test_odd_texts(spark):
    docs = documents(spark)
    model = train_language_model(docs)
    assert model.labels == ["en"]
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    for i, text in enumerate(texts()):
        written = any(map(str.isalpha, text or ""))
        assert (got[i].lang_pred, got[i].accepted) == (("en", True) if written else ("und", False))
        assert written or got[i].score == 0
    assert train_language_model(docs.where("false")) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.where("false"), model).count() == 0


def test_scores_do_not_depend_on_the_size_of_pieces(monkeypatch):
    rng = np.random.default_rng(5)
    table = rng.random((language_id.BUCKETS + 1, 3)).astype(np.float32)
    model = language_id.LanguageModel(["a", "b", "c"], table, np.zeros(3), 1.0, 0.0)
    buckets, at = rng.integers(0, language_id.BUCKETS, 1000), np.array([0, 2, 100, 103, 700, 1000])
    whole = [table[buckets[a:b]].sum(axis=0) for a, b in zip(at, at[1:])]
    for piece in (1, 7, 100, 5000):
        monkeypatch.setattr(language_id, "PIECE", piece)
        assert np.allclose(model._text_sums(buckets, at), whole, rtol=1e-4)
