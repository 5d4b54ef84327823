"""The flagship mart as it stood after each past movie export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgrid.plans.feed import accepted, validate_feed
from reelgrid.plans.marts import MAX_YEAR, movies_by_year_theme
from reelgrid.plans.staging import stg_movies, stg_theme_singles
from reelgrid.session import shared_root
from reelgrid.sources.tables import load, load_raw


def mart_history(raw_movies: DataFrame, feed: DataFrame, singles: DataFrame, max_year: int = MAX_YEAR) -> DataFrame:
    """``export`` and the flagship mart's columns: its figures after each export was merged.

    An export is the folder of its files; exports follow each other in text order. Each film's change
    is worked out once per export that lists it: its old figures leave the mart and its new ones
    enter. Running totals of these changes give every export's mart, so none is built anew.
    """
    export = F.regexp_replace("source_file", r"/[^/]*\z", "")
    # One row per export folder, so the single task that numbers them has little to sort.
    exports = feed.select(export.alias("export")).distinct().withColumn(
        "step", F.row_number().over(Window.orderBy("export"))).checkpoint(eager=True)
    steps = exports.count()
    latest = F.max(F.struct("source_file", "line_no", "date", "minute"))
    listed = accepted(validate_feed(feed)).where(F.col("id").isNotNull()).withColumn("export", export)
    listed = listed.groupBy("id", "export").agg(latest.alias("row")).join(exports, "export")
    # At most one row per film and export is left in these windows.
    film = Window.partitionBy("id").orderBy("step")
    current = listed.select("id", "step", F.max("row").over(film).alias("row"))
    versions = current.select("id", "step", "row", F.lead("step").over(film).alias("until")).checkpoint(eager=True)
    entering = versions.select("id", "step", "row.date", "row.minute", F.lit(1).alias("sign"))
    leaving = versions.where(F.col("until").isNotNull()).select(
        "id", F.col("until").alias("step"), "row.date", "row.minute", F.lit(-1).alias("sign"))
    first = versions.groupBy("id").agg(F.min("step").alias("step"))
    kept = stg_movies(raw_movies)
    replaced = kept.join(first, "id").select("id", "step", "date", "minute", F.lit(-1).alias("sign"))
    moves = entering.unionByName(leaving).unionByName(replaced).where(F.col("date") <= max_year)
    changes = moves.join(singles.select("id", "theme"), "id", "left").groupBy("step", "date", "theme").agg(
        F.sum("sign").alias("films"),
        F.sum(F.col("minute") * F.col("sign")).alias("minutes"),
        F.sum(F.when(F.col("minute").isNotNull(), F.col("sign"))).alias("timed"),
    )
    start = movies_by_year_theme(kept, singles, max_year).select(
        F.lit(1).alias("step"), "date", "theme", F.col("cnt_movies").alias("films"),
        F.col("total_length_min").alias("minutes"), F.col("cnt_movies_w_length").alias("timed"))
    group = Window.partitionBy("date", "theme").orderBy("step")
    totals = start.unionByName(changes).groupBy("date", "theme", "step").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("films", "minutes", "timed")])
    totals = totals.select(
        "date", "theme", "step", F.lead("step", 1, steps + 1).over(group).alias("until"),
        *[F.sum(c).over(group).alias(c) for c in ("films", "minutes", "timed")])
    standing = totals.where("films > 0").withColumn("step", F.explode(F.sequence("step", F.col("until") - 1)))
    return standing.join(exports, "step").select(
        "export", F.col("date").cast("bigint"), "theme", F.col("films").cast("bigint").alias("cnt_movies"),
        F.when(F.col("timed") > 0, F.col("minutes")).cast("bigint").alias("total_length_min"),
        F.col("timed").cast("bigint").alias("cnt_movies_w_length"))


def mart_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    singles = stg_theme_singles(load_raw(spark, root, "themes"), load(spark, root, "theme_groups"))
    return mart_history(
        load_raw(spark, root, "movies"), load(spark, root, "movie_feed"), singles.checkpoint(eager=True))
