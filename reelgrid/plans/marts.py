"""Main marts: films per release year, and films per release year and theme group.

``movies_by_year``        film count and mean known running time per year, no cutoff
``movies_by_year_theme``  the flagship: per (year <= 2024, picked theme group) film count,
                          total known running time and known-length count

The flagship keeps a sum and a count rather than a mean, so coarser rollups (decades,
all years) recombine exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.plans.staging import (
    STG_MOVIES_SQL,
    STG_THEME_SINGLES_SQL,
    STG_THEMES_SQL,
    stg_movies,
    stg_theme_singles,
)
from reelgrid.session import run_folder
from reelgrid.sources.tables import load, load_raw
from reelgrid.sources.warehouse import Warehouse

# Last release year the flagship mart reports; later years are announced films.
MAX_YEAR = 2024


def with_models(sql: str) -> str:
    """Wrap ``sql`` so that it can read the staged models by name.

    The result is self-contained SQL over the stored catalogue tables (Spark or DuckDB).
    """
    return (
        f"WITH stg_movies AS ({STG_MOVIES_SQL}), stg_themes AS ({STG_THEMES_SQL}), "
        f"stg_theme_singles AS ({STG_THEME_SINGLES_SQL}) "
        f"SELECT * FROM ({sql}) q"
    )


def movies_by_year(stg: DataFrame) -> DataFrame:
    """Per release year: films (unknown lengths included) and mean known length, sorted."""
    return (
        stg.groupBy("date")
        .agg(F.count(F.lit(1)).alias("cnt_movies"), F.avg("minute").alias("avg_length_min"))
        .orderBy(F.col("date").asc_nulls_last())
    )


def movies_by_year_theme(stg: DataFrame, singles: DataFrame, max_year: int = MAX_YEAR) -> DataFrame:
    """Per (year <= max_year, theme group): films, total known length, films with a length.

    A film with no theme rows has a NULL theme, its own group. Both join sides are unique by
    id, so the join cannot fan out, and the grouped aggregate combines map-side.
    """
    films = stg.where(F.col("date") <= max_year).select("id", "date", "minute")
    joined = films.join(singles.select("id", "theme"), "id", "left")
    return joined.groupBy("date", "theme").agg(
        F.count(F.lit(1)).alias("cnt_movies"),
        F.sum("minute").alias("total_length_min"),
        F.count("minute").alias("cnt_movies_w_length"),
    )


def movies_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return movies_by_year(stg_movies(load_raw(spark, root, "movies")))


def flagship_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(stg_movies, stg_theme_singles)`` computed from the stored tables under ``root``."""
    stg = stg_movies(load_raw(spark, root, "movies"))
    singles = stg_theme_singles(load_raw(spark, root, "themes"), load(spark, root, "theme_groups"))
    return stg, singles


def movies_by_year_theme_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the flagship as table ``main.movies_by_year_theme`` and return the table."""
    wh = Warehouse(spark, run_folder(spark, "movies_by_year_theme"))
    wh.replace_table(movies_by_year_theme(*flagship_inputs(spark, root)), "main", "movies_by_year_theme")
    return wh.table("main", "movies_by_year_theme")
