"""Near-duplicate films against exact Jaccard, the rating model's held-out error, and
theme-group suggestions."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from reelgrid.operators.similarity import word_shingles
from reelgrid.plans import learning
from reelgrid.plans.films import kept_films
from reelgrid.sources.tables import load


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_exact_jaccard(spark, sf01, odd):
    for root in (sf01, odd):
        docs = [(r.id, _shingles(r.description)) for r in load(spark, root, "movies").collect()
                if r.id is not None and r.description is not None]
        docs = [(i, s) for i, s in docs if s]
        index = defaultdict(set)
        for pos, (_, s) in enumerate(docs):
            for sh in s:
                index[sh].add(pos)
        best = {}
        for posting in index.values():
            if len(posting) > 200:
                continue
            for x, y in combinations(sorted(posting), 2):
                (ia, sa), (ib, sb) = docs[x], docs[y]
                if ia == ib:
                    continue
                key = (min(ia, ib), max(ia, ib))
                if key not in best:
                    best[key] = 0.0
                best[key] = max(best[key], len(sa & sb) / len(sa | sb))
        got = {(r.id_a, r.id_b): r.similarity for r in learning.near_duplicate_films_job(spark, root).collect()}
        must = {k for k, v in best.items() if v >= 0.9}
        assert must <= set(got)
        for k, v in got.items():
            assert v >= 0.7 and abs(v - best.get(k, v)) <= 0.05


def test_rating_model_beats_the_mean(spark, sf01, scratch):
    pred = learning.rating_model(spark, sf01, f"{scratch}/model")
    films = kept_films(spark, sf01).where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    test = films.where(learning.is_test_film())
    mean = films.where(~learning.is_test_film()).agg(F.avg("rating")).first()[0]
    scored = test.join(pred, "id", "left")
    r = scored.agg(
        F.count("predicted_rating").alias("n_pred"), F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("base"),
    ).first()
    assert r.n_pred == r.n
    assert r.rmse <= 0.9 * r.base


def test_theme_group_suggestions(spark, sf01):
    out = learning.theme_group_suggestions_job(spark, sf01).collect()
    groups = {r.theme_group for r in load(spark, sf01, "theme_groups").collect()}
    lookup = {r.theme for r in load(spark, sf01, "theme_groups").collect()}
    assert out and all(r.theme not in lookup for r in out)
    for r in out:
        if r.method in ("blank", "no_evidence"):
            assert r.suggested_group is None
        else:
            assert r.suggested_group in groups and 0 < r.confidence <= 1


def test_theme_group_suggestions_held_out_accuracy(spark):
    from reelgrid.plans.staging import stg_themes
    from reelgrid.sources.tables import load_raw
    from tests.conftest import data_dir

    sf1 = f"{data_dir()}/sf0.1"
    groups = load(spark, sf1, "theme_groups")
    held = groups.where(F.pmod(F.xxhash64("theme"), F.lit(4)) == 0)
    train = groups.join(held.select("theme"), "theme", "left_anti")
    out = learning.theme_group_suggestions(stg_themes(load_raw(spark, sf1, "themes")), train)
    scored = out.join(held.withColumnRenamed("theme_group", "truth"), "theme")
    hit = F.coalesce(F.col("suggested_group") == F.col("truth"), F.lit(False)).cast("double")
    acc = scored.agg(F.avg(hit)).first()[0]
    n_groups = groups.select("theme_group").distinct().count()
    assert acc is not None and acc >= 3.0 / n_groups


def test_shingles_are_kept_as_numbers(spark):
    docs = spark.createDataFrame([(1, "One two  three FOUR"), (2, "one two")], "id long, text string")
    found = word_shingles(docs, "id", "text")
    assert dict(found.dtypes)["sh"] == "array<bigint>" and [(r.k, len(r.sh)) for r in found.collect()] == [(1, 2)]
