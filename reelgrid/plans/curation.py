"""Repairs of the catalogue: people's theme decisions, films that cleaning drops although they are
sound, and listings of one film under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.operators.similarity import near_duplicate_groups
from reelgrid.plans.films import kept_films
from reelgrid.schemas import FACT_TABLES
from reelgrid.session import run_folder, shared_root
from reelgrid.sources.tables import load, load_raw
from reelgrid.sources.warehouse import STAGED, Warehouse

# Films whose descriptions are at least this similar are listings of one film.
SAME_FILM_SIMILARITY = 0.8


# --- theme decisions --------------------------------------------------------------------------

def reviewed_theme_groups(groups: DataFrame, reviews: DataFrame) -> DataFrame:
    """The lookup ``theme, theme_group`` with every theme whose suggested group was accepted.

    The latest decision on a (theme, group) suggestion counts, and of a theme's accepted groups the
    one accepted last. Themes that the lookup holds already keep their group; undecided and blank
    rows are ignored. Text is compared exactly.
    """
    decided = reviews.where(
        F.col("decision").isin("accept", "reject") & (F.trim("theme") != "") & (F.trim("theme_group") != ""))
    latest = decided.groupBy("theme", "theme_group").agg(F.max(F.struct("review_id", "decision")).alias("last"))
    accepted = latest.where(F.col("last.decision") == "accept").groupBy("theme").agg(
        F.max_by("theme_group", "last.review_id").alias("theme_group"))
    known = groups.select("theme", "theme_group")
    return known.unionByName(accepted.join(known, "theme", "left_anti"))


def theme_group_review_job(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Publish the reviewed lookup as a new version of ``staged.theme_groups``; the version before it,
    the lookup as loaded, stays in its own folder."""
    wh = wh or Warehouse(spark, run_folder(spark, "theme_group_review"))
    if not wh.attach(STAGED, "theme_groups"):
        wh.replace_table(load(spark, root, "theme_groups"), STAGED, "theme_groups")
    updated = reviewed_theme_groups(wh.table(STAGED, "theme_groups"), load(spark, root, "theme_reviews"))
    wh.replace_table(updated, STAGED, "theme_groups")
    return wh.table(STAGED, "theme_groups")


# --- rescued films ----------------------------------------------------------------------------

def rescued_films(raw_movies: DataFrame, releases: DataFrame) -> DataFrame:
    """Films that ``stg_movies`` lacks although nothing contradicts them, with its columns.

    All rows of such an id are equal, NULLs too. A missing year is that of the film's earliest
    dated release; without one the film stays out. An id's rows are compared by their smallest and
    largest, so no task holds them all.
    """
    row = F.struct(*raw_movies.columns)
    films = raw_movies.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("film"), F.max(row).alias("last"))
    dropped = films.where(F.col("film").eqNullSafe(F.col("last")) & ((F.col("n") > 1) | F.col("film.date").isNull()))
    released = releases.where(F.col("date").isNotNull()).groupBy("id").agg(F.year(F.min("date")).alias("year"))
    dated = dropped.select("film.*").join(released, "id", "left").withColumn(
        "date", F.coalesce("date", F.col("year").cast("bigint")))
    return dated.where(F.col("date").isNotNull()).select(*raw_movies.columns)


def rescued_films_job(spark: SparkSession, root: str) -> DataFrame:
    return rescued_films(load_raw(spark, root, "movies"), load_raw(spark, root, "releases"))


# --- one film under several ids -----------------------------------------------------------------

def film_identities(films: DataFrame, min_similarity: float = SAME_FILM_SIMILARITY) -> DataFrame:
    """``id, canonical_id``: the smallest id of the listings that describe the same film.

    Listings are linked if their descriptions' word shingles are at least ``min_similarity`` alike,
    and links are followed. A film without a description of three words stands alone.
    """
    groups = near_duplicate_groups(films, "id", "description", min_similarity)
    return films.select("id").join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("canonical_id"))


def merged_facts(facts: DataFrame, merged: DataFrame) -> DataFrame:
    """``facts`` with the ids in ``merged`` (id, canonical_id) replaced by their canonical ids.

    ``merged`` lists every film of the sets of two or more. A row that several films of a set have
    is kept as often as the one with the smallest id has it: repeats that stood before remain, those
    that the merge would make do not.
    """
    rest = [c for c in facts.columns if c != "id"]
    untouched = facts.join(merged, "id", "left_anti")
    copies = facts.join(merged, "id").groupBy("canonical_id", "id", *rest).agg(F.count(F.lit(1)).alias("__n"))
    kept = copies.groupBy("canonical_id", *rest).agg(F.min_by("__n", "id").alias("__n"))
    moved = kept.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__n")))
    return untouched.select(*facts.columns).unionByName(
        moved.select(F.col("canonical_id").alias("id"), *rest))


def film_identity_merge_job(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Write ``staged.film_identities`` and the eight fact tables under canonical ids; return the former."""
    shared_root(spark)
    wh = wh or Warehouse(spark, run_folder(spark, "film_identity_merge"))
    wh.replace_table(film_identities(kept_films(spark, root)), STAGED, "film_identities")
    identities = wh.table(STAGED, "film_identities")
    shared = identities.where("id <> canonical_id").select("canonical_id").distinct()
    merged = identities.join(shared, "canonical_id", "left_semi").select("id", "canonical_id")
    for table in FACT_TABLES:
        wh.replace_table(merged_facts(load_raw(spark, root, table), merged), STAGED, table)
    return identities
