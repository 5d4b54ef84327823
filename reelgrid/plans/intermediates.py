"""Intermediate relations of the staged models, as jobs over the stored tables.

They expose the steps inside ``stg_movies`` and ``stg_theme_singles`` for inspection and
debugging: the per-id row count that decides which films are kept, the themes with their
mapped group, each film's distinct groups, and those groups numbered in pick order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgrid.functions.columns import pick_key
from reelgrid.operators.relational import map_category, repeated_keys
from reelgrid.plans.staging import PICK_SEED, UNMAPPED_GROUP, stg_themes
from reelgrid.sources.tables import load, load_raw


def movies_with_id_count(raw_movies: DataFrame) -> DataFrame:
    """RAW movies with ``id_count``, the number of rows sharing the row's id (NULLs one group).

    Counted by a grouped aggregate and joined back on the (null-safe) id instead of a window,
    so a heavily repeated id is pre-counted map-side; adaptive execution splits the skewed
    side of the join back.
    """
    counts = repeated_keys(raw_movies.select("id"), ["id"], min_count=1).select(
        F.col("id").alias("__cid"), F.col("n").alias("id_count"))
    return raw_movies.join(counts, raw_movies["id"].eqNullSafe(counts["__cid"])).drop("__cid")


def movies_with_id_count_job(spark: SparkSession, root: str) -> DataFrame:
    return movies_with_id_count(load_raw(spark, root, "movies"))


def themes_with_group(themes: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct film themes with their lookup group (``Other`` when unmapped)."""
    return map_category(themes, groups, on="theme", value="theme_group", default=UNMAPPED_GROUP)


def themes_with_group_job(spark: SparkSession, root: str) -> DataFrame:
    return themes_with_group(stg_themes(load_raw(spark, root, "themes")), load(spark, root, "theme_groups"))


def film_theme_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Each film's distinct theme groups."""
    mapped = themes_with_group(load_raw(spark, root, "themes"), load(spark, root, "theme_groups"))
    return mapped.select("id", "theme_group").distinct()


def ranked_theme_groups_job(spark: SparkSession, root: str, seed: int = PICK_SEED) -> DataFrame:
    """Each film's distinct groups numbered ``rn`` 1.. in seeded pick order (rn 1 is picked)."""
    groups = film_theme_groups_job(spark, root)
    w = Window.partitionBy("id").orderBy(pick_key(seed, "id", "theme_group"), F.col("theme_group"))
    return groups.withColumn("rn", F.row_number().over(w))
