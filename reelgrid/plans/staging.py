"""Staged models: the cleaned films, the distinct film themes and one theme group per film.

``stg_movies``        films with a known year whose id occurs exactly once in RAW movies
``stg_themes``        distinct (id, theme) rows of RAW themes
``stg_theme_singles`` each film's themes mapped to groups, one reproducible group picked

The SQL constants state the same models in plain SQL over tables named ``movies``,
``themes`` and ``theme_groups``; they run unchanged in Spark SQL and DuckDB and serve as
the reference that the DataFrame versions are tested against, and as the bodies of the
catalog views that the mart build publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.operators.relational import drop_repeated_keys, map_category, pick_one_per_key
from reelgrid.sources.tables import load, load_raw

# Seed of the reproducible theme-group pick.
PICK_SEED = 42
# Label of a theme that the lookup does not map.
UNMAPPED_GROUP = "Other"

# Bodies of the published views, over named relations. No step gathers all rows of an id: repeated
# ids are counted and then excluded, and the pick is an aggregate.
STG_MOVIES_TEMPLATE = """
SELECT film.id, film.name, CAST(film.date AS BIGINT) AS date, film.tagline, film.description,
       CAST(film.minute AS BIGINT) AS minute, CAST(film.rating AS DOUBLE) AS rating
FROM {movies} film
WHERE film.date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT id FROM {movies} GROUP BY id HAVING count(*) > 1) repeated
    WHERE repeated.id IS NOT DISTINCT FROM film.id
)
"""

STG_THEMES_TEMPLATE = """
SELECT id, theme FROM {themes} GROUP BY id, theme
"""

STG_THEME_SINGLES_TEMPLATE = """
SELECT id, min_by(label, md5(concat_ws('|', '42', CAST(id AS STRING), label))) AS theme
FROM (
    SELECT entry.id, coalesce(known.theme_group, 'Other') AS label
    FROM {themes} entry LEFT JOIN {theme_groups} known ON known.theme = entry.theme AND entry.theme <> ''
) labelled
GROUP BY id
"""

STG_MOVIES_SQL = STG_MOVIES_TEMPLATE.format(movies="movies")
STG_THEMES_SQL = STG_THEMES_TEMPLATE.format(themes="themes")
STG_THEME_SINGLES_SQL = STG_THEME_SINGLES_TEMPLATE.format(themes="themes", theme_groups="theme_groups")


def stg_movies(raw_movies: DataFrame) -> DataFrame:
    """Films with a known release year whose id occurs exactly once in RAW movies.

    Ids are counted over the whole table before the year filter, so a copy with no year
    still removes its twin, and exact duplicate rows remove each other. NULL ids form one
    group: a lone NULL id survives (the not-null check reports it).
    """
    return drop_repeated_keys(raw_movies, ["id"], where=F.col("date").isNotNull())


def stg_themes(raw_themes: DataFrame) -> DataFrame:
    """Distinct (id, theme) rows; NULLs are equal and values are compared exactly."""
    return raw_themes.select("id", "theme").distinct()


def stg_theme_singles(
    themes: DataFrame, theme_groups: DataFrame, seed: int = PICK_SEED
) -> DataFrame:
    """One theme group per film id: themes map to groups exactly (misses become ``Other``),
    each film's distinct groups compete equally and the seeded MD5 pick chooses one.

    ``themes`` may be RAW themes or ``stg_themes``; distinct rows give the same result.
    """
    mapped = map_category(
        themes.select("id", "theme"), theme_groups, on="theme", value="theme_group",
        default=UNMAPPED_GROUP,
    )
    picked = pick_one_per_key(mapped, "id", "theme_group", seed=seed)
    return picked.select("id", F.col("theme_group").alias("theme"))


def stg_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_movies(load_raw(spark, root, "movies"))


def stg_themes_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_themes(load_raw(spark, root, "themes"))


def stg_theme_singles_job(spark: SparkSession, root: str) -> DataFrame:
    # RAW themes go straight in: the pick's own distinct on (id, group) subsumes the
    # (id, theme) distinct of stg_themes, which saves one shuffle of the themes table.
    return stg_theme_singles(load_raw(spark, root, "themes"), load(spark, root, "theme_groups"))
