"""Theme reports built on the flagship mart, and the audit of themes the lookup misses.

The mart is tiny (years x groups), so the decade rollups and windows over it are cheap;
they all recombine the mart's sums and counts rather than re-reading films.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgrid.functions.columns import decade
from reelgrid.plans.marts import flagship_inputs, movies_by_year_theme
from reelgrid.plans.staging import stg_themes
from reelgrid.sources.tables import load, load_raw


def flagship(spark: SparkSession, root: str) -> DataFrame:
    return movies_by_year_theme(*flagship_inputs(spark, root))


def theme_share_by_decade(mart: DataFrame) -> DataFrame:
    """Per (decade, theme group): films and their share of the decade's films."""
    per = mart.groupBy(decade("date").alias("decade"), "theme").agg(
        F.sum("cnt_movies").cast("bigint").alias("cnt_movies")
    )
    total = F.sum("cnt_movies").over(Window.partitionBy("decade"))
    return per.withColumn("share", (F.col("cnt_movies") / total).cast("double"))


def theme_share_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return theme_share_by_decade(flagship(spark, root))


THEME_SHARE_BY_DECADE_SQL = """
SELECT decade, theme, cnt_movies, CAST(cnt_movies AS DOUBLE) / sum(cnt_movies) OVER (PARTITION BY decade) AS share
FROM (SELECT date - date % 10 AS decade, theme, CAST(sum(cnt_movies) AS BIGINT) AS cnt_movies
      FROM movies_by_year_theme GROUP BY 1, 2)
"""


def theme_rank_by_decade(shares: DataFrame) -> DataFrame:
    """Dense rank of theme groups by film count within each decade (NULL theme left out)."""
    w = Window.partitionBy("decade").orderBy(F.col("cnt_movies").desc())
    return shares.where(F.col("theme").isNotNull()).select(
        "decade", "theme", "cnt_movies", F.dense_rank().over(w).cast("int").alias("rank")
    )


def theme_rank_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return theme_rank_by_decade(theme_share_by_decade(flagship(spark, root)))


THEME_RANK_BY_DECADE_SQL = """
SELECT decade, theme, cnt_movies,
       CAST(dense_rank() OVER (PARTITION BY decade ORDER BY cnt_movies DESC) AS INTEGER) AS rank
FROM (SELECT date - date % 10 AS decade, theme, CAST(sum(cnt_movies) AS BIGINT) AS cnt_movies
      FROM movies_by_year_theme GROUP BY 1, 2)
WHERE theme IS NOT NULL
"""


def cumulative_films_by_theme(mart: DataFrame) -> DataFrame:
    """Each mart row with the running total of its theme's films over release years."""
    w = Window.partitionBy("theme").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return mart.select("date", "theme", "cnt_movies", F.sum("cnt_movies").over(w).cast("bigint").alias("cum_movies"))


def cumulative_films_by_theme_job(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_films_by_theme(flagship(spark, root))


CUMULATIVE_FILMS_BY_THEME_SQL = """
SELECT date, theme, cnt_movies,
       CAST(sum(cnt_movies) OVER (PARTITION BY theme ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_movies
FROM movies_by_year_theme
"""


def year_theme_rollup(mart: DataFrame) -> DataFrame:
    """Film counts by (decade, theme) with per-decade subtotals and a grand total.

    A rollup over (decade, theme); ``level`` tells a subtotal from a NULL theme group.
    """
    rolled = mart.rollup(decade("date").alias("decade"), "theme").agg(
        F.sum("cnt_movies").cast("bigint").alias("cnt_movies"),
        F.sum("total_length_min").cast("bigint").alias("total_length_min"),
        F.sum("cnt_movies_w_length").cast("bigint").alias("cnt_movies_w_length"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, "decade_theme").when(F.col("__gid") == 1, "decade").otherwise("all")
    return rolled.select(level.alias("level"), "decade", "theme", "cnt_movies", "total_length_min",
                         "cnt_movies_w_length")


def year_theme_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return year_theme_rollup(flagship(spark, root))


YEAR_THEME_ROLLUP_SQL = """
SELECT CASE grouping(decade, theme) WHEN 0 THEN 'decade_theme' WHEN 1 THEN 'decade' ELSE 'all' END AS level,
       decade, theme, CAST(sum(cnt_movies) AS BIGINT) AS cnt_movies,
       CAST(sum(total_length_min) AS BIGINT) AS total_length_min,
       CAST(sum(cnt_movies_w_length) AS BIGINT) AS cnt_movies_w_length
FROM (SELECT date - date % 10 AS decade, * FROM movies_by_year_theme)
GROUP BY ROLLUP (decade, theme)
"""


def unmapped_theme_report(themes: DataFrame, groups: DataFrame) -> DataFrame:
    """Theme values that miss the lookup: rows, distinct films, and the group a trim and
    lower-case fix would reach (NULL when none, or when the fix is ambiguous)."""
    per_value = themes.groupBy("theme").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_films")
    )
    exact = groups.select(F.col("theme").alias("__lk"))
    missing = per_value.join(exact, per_value["theme"] == F.col("__lk"), "left_anti")
    fixes = (
        groups.groupBy(F.lower(F.trim("theme")).alias("__norm"))
        .agg(F.count_distinct("theme_group").alias("__groups"), F.min("theme_group").alias("__group"))
        .where(F.col("__groups") == 1)
        .select("__norm", F.col("__group").alias("fixable_group"))
    )
    return missing.join(
        fixes, F.lower(F.trim(missing["theme"])) == F.col("__norm"), "left"
    ).select("theme", "n_rows", "n_films", "fixable_group")


def unmapped_theme_report_job(spark: SparkSession, root: str) -> DataFrame:
    return unmapped_theme_report(stg_themes(load_raw(spark, root, "themes")), load(spark, root, "theme_groups"))


UNMAPPED_THEME_REPORT_SQL = """
WITH v AS (SELECT theme, count(*) AS n_rows, count(DISTINCT id) AS n_films FROM stg_themes GROUP BY theme),
f AS (SELECT lower(trim(theme)) AS norm, min(theme_group) AS g FROM theme_groups
      GROUP BY 1 HAVING count(DISTINCT theme_group) = 1)
SELECT v.theme, v.n_rows, v.n_films, f.g AS fixable_group
FROM v LEFT JOIN f ON lower(trim(v.theme)) = f.norm
WHERE v.theme IS NULL OR v.theme NOT IN (SELECT theme FROM theme_groups)
"""
