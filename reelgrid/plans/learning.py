"""Learned reports: near-duplicate film listings, a member-rating model and theme-group
suggestions for theme texts the lookup misses. All training and scoring run on Spark ML."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgrid.operators.similarity import near_duplicate_pairs
from reelgrid.plans.feed import accepted, latest_feed_rows, validate_feed
from reelgrid.plans.films import kept_films
from reelgrid.plans.staging import stg_theme_singles, stg_themes
from reelgrid.session import run_folder, shared_root
from reelgrid.sources.tables import load, load_raw


# --- near duplicates ------------------------------------------------------------------------

def near_duplicate_films(movies: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Film listings under different ids whose descriptions share nearly all word
    3-shingles (Jaccard >= ``min_similarity``), to spot one film entered twice."""
    docs = movies.where(F.col("id").isNotNull() & F.col("description").isNotNull()).select("id", "description")
    return near_duplicate_pairs(docs, "id", "description", min_similarity=min_similarity)


def near_duplicate_films_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_films(load(spark, root, "movies"))


# --- rating model -----------------------------------------------------------------------------

def film_features(spark: SparkSession, root: str, films: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per kept film its ``labels`` (every genre and country, and the theme group) and numeric
    columns, named in the second result. No ratings are used."""
    themes = load_raw(spark, root, "themes")
    kinds = {
        "genre": load(spark, root, "genres"),
        "country": load(spark, root, "countries"),
        "theme": stg_theme_singles(themes, load(spark, root, "theme_groups")),
    }
    labels = reduce(DataFrame.unionAll, [
        df.select("id", F.concat(F.lit(f"{kind} "), F.col(kind)).alias("label")) for kind, df in kinds.items()])
    labels = labels.groupBy("id").agg(F.collect_set("label").alias("labels"))
    counts = [
        load(spark, root, t).groupBy("id").agg(F.count(F.lit(1)).alias(f"n_{t}"))
        for t in ("genres", "countries", "themes", "languages", "studios", "releases")
    ]
    first_release = load(spark, root, "releases").where(F.col("date").isNotNull()).groupBy("id").agg(
        F.min(F.year("date")).alias("first_release_year"))
    out = films.select("id", "date", "minute")
    for frame in (first_release, *counts):
        out = out.join(frame, "id", "left")
    numbers = [x for x in out.columns if x != "id"]
    out = out.join(labels, "id", "left").select(
        "id",
        # One label that every film has keeps the vocabulary from being empty.
        F.concat(F.array(F.lit("film")), F.coalesce("labels", F.array().cast("array<string>"))).alias("labels"),
        *[F.coalesce(F.col(x).cast("double"), F.lit(-1.0)).alias(x) for x in numbers],
    )
    return out, numbers


def is_test_film(id_col: str = "id"):
    """Held-out films: ids divisible by 5."""
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def rating_model(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Train a random-forest model of member rating on the training films, save it
    to ``model_path`` and return ``(id, predicted_rating)`` for every held-out film. A rating
    that is not a number teaches nothing, but such a held-out film is still scored."""
    films = kept_films(spark, root).where(F.col("rating").isNotNull())
    feats, names = film_features(spark, root, films)
    labelled = feats.join(films.select("id", F.col("rating").cast("double").alias("label")), "id")
    shared_root(spark)
    labelled = labelled.checkpoint(eager=True)
    train = labelled.where(~is_test_film() & ~F.isnan("label"))
    test = labelled.where(is_test_film())
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="labels", outputCol="label_flags", binary=True),
        VectorAssembler(inputCols=[*names, "label_flags"], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8,
                              minInstancesPerNode=5, subsamplingRate=0.8, seed=7),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    return model.transform(test).select("id", F.col("prediction").cast("double").alias("predicted_rating"))


def rating_model_job(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    return rating_model(spark, root, f"{run_folder(spark, 'rating_model')}/model")


def score_merged_films(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """``id, rating, predicted_rating`` of every film that the later exports list, with the values it has
    once they are merged. The model at ``model_path`` is loaded, not trained; no rating enters a prediction."""
    films = latest_feed_rows(accepted(validate_feed(load(spark, root, "movie_feed"))))
    feats, _ = film_features(spark, root, films)
    scored = PipelineModel.load(model_path).transform(feats).select("id", F.col("prediction").alias("predicted_rating"))
    return films.select("id", F.col("rating").cast("double").alias("rating")).join(scored, "id")


def rating_model_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    model_path = f"{run_folder(spark, 'rating_model')}/model"
    rating_model(spark, root, model_path)
    return score_merged_films(spark, root, model_path)


# --- theme group suggestions ----------------------------------------------------------------

def theme_group_suggestions(themes: DataFrame, groups: DataFrame) -> DataFrame:
    """For each theme value of ``themes`` that misses the lookup: its rows, and a suggested
    group with a confidence and the method that produced it.

    ``normalized_match``: the value equals the themes of exactly one lookup group after
    trimming and lower-casing (confidence 1). ``co_occurrence``: learned from the mapped
    themes of the same films - each film's mapped themes are first folded into group counts
    (at most one row per film and group), joined to the film's missing themes, and summed per
    missing value; the group with the most co-occurring mapped themes wins (ties by name),
    with its share of those themes as confidence. ``no_evidence`` when the value's films have
    no mapped themes, ``blank`` for NULL or empty values; both get no group.
    """
    rows = themes.where(F.col("id").isNotNull()).select("id", "theme").distinct()
    lookup = groups.select(F.col("theme").alias("__lk"), "theme_group")
    per_value = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("n_rows"))
    missing = per_value.join(lookup, per_value["theme"] == F.col("__lk"), "left_anti")

    film_groups = (
        rows.join(lookup, rows["theme"] == F.col("__lk"))
        .groupBy("id", "theme_group").agg(F.count(F.lit(1)).alias("__c"))
    )
    missing_rows = rows.join(lookup, rows["theme"] == F.col("__lk"), "left_anti")
    votes = (
        missing_rows.join(film_groups, "id")
        .groupBy("theme", "theme_group").agg(F.sum("__c").alias("__votes"))
    )
    w = Window.partitionBy("theme").orderBy(F.col("__votes").desc(), F.col("theme_group"))
    best = (
        votes.withColumn("__total", F.sum("__votes").over(Window.partitionBy("theme")))
        .withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
        .select(F.col("theme").alias("__vt"), F.col("theme_group").alias("__vote"),
                (F.col("__votes") / F.col("__total")).alias("__share"))
    )
    fixes = (
        groups.groupBy(F.lower(F.trim("theme")).alias("__norm"))
        .agg(F.count_distinct("theme_group").alias("__k"), F.min("theme_group").alias("__fix"))
        .where(F.col("__k") == 1).select("__norm", "__fix")
    )
    out = (
        missing.join(fixes, F.lower(F.trim(missing["theme"])) == F.col("__norm"), "left")
        .join(best, missing["theme"] == F.col("__vt"), "left")
    )
    blank = F.col("theme").isNull() | (F.trim(F.col("theme")) == "")
    fixed = F.col("__fix").isNotNull()
    voted = F.col("__vote").isNotNull()
    return out.select(
        "theme", "n_rows",
        F.when(blank, F.lit(None)).when(fixed, F.col("__fix")).otherwise(F.col("__vote")).alias("suggested_group"),
        F.when(blank, F.lit(None)).when(fixed, F.lit(1.0)).otherwise(F.col("__share")).cast("double")
        .alias("confidence"),
        F.when(blank, F.lit("blank")).when(fixed, F.lit("normalized_match"))
        .when(voted, F.lit("co_occurrence")).otherwise(F.lit("no_evidence")).alias("method"),
    )


def theme_group_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    return theme_group_suggestions(stg_themes(load_raw(spark, root, "themes")), load(spark, root, "theme_groups"))
