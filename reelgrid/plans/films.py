"""Per-film and per-decade reports over the kept films (``stg_movies``) and their facts.

Fact tables are reduced (distinct rows, per-film minima or maxima) before they meet the
films, so each join sees at most one row per film and key, and every grouped aggregate
combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.functions.columns import decade
from reelgrid.operators.pairs import pair_counts
from reelgrid.plans.staging import stg_movies, stg_theme_singles
from reelgrid.schemas import FACT_TABLES
from reelgrid.session import run_folder
from reelgrid.sources.tables import load, load_raw
from reelgrid.sources.warehouse import MAIN, Warehouse


def kept_films(spark: SparkSession, root: str) -> DataFrame:
    """``stg_movies`` restricted to films with a non-NULL id."""
    return stg_movies(load_raw(spark, root, "movies")).where(F.col("id").isNotNull())


# --- fact counts -------------------------------------------------------------------------

#: Rows of the fact tables that one task makes distinct.
ROWS_PER_TASK = 500_000


def film_fact_counts(films: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per kept film: distinct rows of each fact table carrying its id (0 when none).

    The tables' rows become one stream of (id, table, other columns as text), made distinct once and counted
    per id with one conditional count per table. They are dealt out by their values to tasks of about
    ``ROWS_PER_TASK`` rows before any are collected, so that a task's memory does not grow with the tables.
    """
    tags = list(facts)
    tagged = None
    for i, name in enumerate(tags):
        df = facts[name]
        values = F.array(*[F.col(c).cast("string") for c in df.columns if c != "id"])
        part = df.where(F.col("id").isNotNull()).select("id", F.lit(i).alias("tag"), values.alias("values"))
        tagged = part if tagged is None else tagged.unionByName(part)
    tasks = sum(df.count() for df in facts.values()) // ROWS_PER_TASK + 1
    counts = tagged.repartition(tasks, "id", "tag", "values").distinct().groupBy("id").agg(
        *[F.count_if(F.col("tag") == i).alias(f"n_{name}") for i, name in enumerate(tags)]
    )
    out = films.select("id").join(counts, "id", "left")
    return out.select("id", *[F.coalesce(F.col(f"n_{n}"), F.lit(0)).cast("bigint").alias(f"n_{n}") for n in tags])


def film_fact_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return film_fact_counts(kept_films(spark, root), {t: load(spark, root, t) for t in FACT_TABLES})


FILM_FACT_COUNTS_SQL = (
    "SELECT m.id, "
    + ", ".join(
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.id = m.id)) AS n_{t}"
        for t in FACT_TABLES
    )
    + " FROM stg_movies m WHERE m.id IS NOT NULL"
)


# --- releases ----------------------------------------------------------------------------

def dated_releases(releases: DataFrame) -> DataFrame:
    return releases.where(F.col("id").isNotNull() & F.col("date").isNotNull())


def first_release_per_film(releases: DataFrame) -> DataFrame:
    """Each film's earliest release date with the country and type of a release that day
    (smallest country, then smallest type, NULLs last): a per-id minimum of one struct."""
    best = F.min(
        F.struct(
            F.col("date"), F.col("country").isNull(), F.col("country"), F.col("type").isNull(), F.col("type")
        )
    ).alias("best")
    return (
        dated_releases(releases)
        .groupBy("id")
        .agg(best)
        .select("id", F.col("best.date").alias("first_date"), F.col("best.country").alias("country"),
                F.col("best.type").alias("type"))
    )


def first_release_per_film_job(spark: SparkSession, root: str) -> DataFrame:
    return first_release_per_film(load(spark, root, "releases"))


FIRST_RELEASE_PER_FILM_SQL = """
SELECT id, first_date, country, type FROM (
  SELECT id, date AS first_date, country, type,
         row_number() OVER (PARTITION BY id ORDER BY date, country ASC NULLS LAST, type ASC NULLS LAST) AS rn
  FROM releases WHERE id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
"""


def year_release_mismatch(films: DataFrame, releases: DataFrame) -> DataFrame:
    """Kept films whose earliest release falls in another year than their listed year."""
    first = dated_releases(releases).groupBy("id").agg(F.min("date").alias("first_release"))
    return (
        films.select("id", "date")
        .join(first, "id")
        .withColumn("gap_years", (F.year("first_release") - F.col("date")).cast("bigint"))
        .where(F.col("gap_years") != 0)
    )


def year_release_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return year_release_mismatch(kept_films(spark, root), load(spark, root, "releases"))


YEAR_RELEASE_MISMATCH_SQL = """
SELECT m.id, m.date, r.first_release, CAST(year(r.first_release) - m.date AS BIGINT) AS gap_years
FROM stg_movies m
JOIN (SELECT id, min(date) AS first_release FROM releases WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id) r
  ON m.id = r.id
WHERE m.id IS NOT NULL AND year(r.first_release) - m.date <> 0
"""


def premiere_to_theatrical_gap(releases: DataFrame) -> DataFrame:
    """Days from each film's first premiere to its first theatrical release."""
    firsts = dated_releases(releases).groupBy("id").agg(
        F.min(F.when(F.col("type") == "Premiere", F.col("date"))).alias("premiere_date"),
        F.min(F.when(F.col("type") == "Theatrical", F.col("date"))).alias("theatrical_date"),
    )
    return firsts.where(
        F.col("premiere_date").isNotNull() & F.col("theatrical_date").isNotNull()
    ).withColumn("gap_days", F.datediff("theatrical_date", "premiere_date").cast("int"))


def premiere_to_theatrical_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return premiere_to_theatrical_gap(load(spark, root, "releases"))


PREMIERE_TO_THEATRICAL_GAP_SQL = """
SELECT id, premiere_date, theatrical_date, CAST(theatrical_date - premiere_date AS INTEGER) AS gap_days FROM (
  SELECT id, min(CASE WHEN type = 'Premiere' THEN date END) AS premiere_date,
         min(CASE WHEN type = 'Theatrical' THEN date END) AS theatrical_date
  FROM releases WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id)
WHERE premiere_date IS NOT NULL AND theatrical_date IS NOT NULL
"""


def releases_by_country_year(releases: DataFrame) -> DataFrame:
    """Per (country, calendar year, type): distinct release rows and distinct films."""
    rows = releases.where(F.col("date").isNotNull()).distinct()
    return (
        rows.withColumn("year", F.year("date").cast("int"))
        .groupBy("country", "year", "type")
        .agg(F.count(F.lit(1)).alias("n_releases"), F.countDistinct("id").alias("n_films"))
    )


def releases_by_country_year_job(spark: SparkSession, root: str) -> DataFrame:
    return releases_by_country_year(load(spark, root, "releases"))


RELEASES_BY_COUNTRY_YEAR_SQL = """
SELECT country, CAST(year(date) AS INTEGER) AS year, type, count(*) AS n_releases, count(DISTINCT id) AS n_films
FROM (SELECT DISTINCT * FROM releases WHERE date IS NOT NULL)
GROUP BY country, year(date), type
"""


def _certified(releases: DataFrame) -> DataFrame:
    r = F.col("rating")
    return releases.where(
        F.col("id").isNotNull() & r.isNotNull() & (F.trim(r) != "") & (r != "NA")
    )


def certificate_distribution(releases: DataFrame) -> DataFrame:
    """Per (release country, certificate): distinct films and their share of the country's
    certified films."""
    rated = _certified(releases).select("country", "rating", "id")
    per_cert = rated.distinct().groupBy("country", "rating").agg(F.count(F.lit(1)).alias("n_films"))
    per_country = (
        rated.select("country", "id").distinct().groupBy("country")
        .agg(F.count(F.lit(1)).alias("__country_films"))
        .withColumnRenamed("country", "__country")
    )
    joined = per_cert.join(per_country, F.col("country").eqNullSafe(F.col("__country")))
    return joined.select(
        "country", "rating", "n_films",
        (F.col("n_films") / F.col("__country_films")).cast("double").alias("share"),
    )


def certificate_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return certificate_distribution(load(spark, root, "releases"))


CERTIFICATE_DISTRIBUTION_SQL = """
WITH r AS (SELECT country, rating, id FROM releases
           WHERE id IS NOT NULL AND rating IS NOT NULL AND trim(rating) <> '' AND rating <> 'NA'),
c AS (SELECT country, count(DISTINCT id) AS k FROM r GROUP BY country)
SELECT r.country, r.rating, count(DISTINCT r.id) AS n_films,
       CAST(count(DISTINCT r.id) AS DOUBLE) / any_value(c.k) AS share
FROM r JOIN c ON r.country IS NOT DISTINCT FROM c.country
GROUP BY r.country, r.rating
"""


def rerelease_share_by_decade(films: DataFrame, releases: DataFrame) -> DataFrame:
    """Per decade: kept films, those released again two or more years after their year."""
    latest = (
        releases.where(F.col("id").isNotNull() & F.col("date").isNotNull())
        .groupBy("id").agg(F.max(F.year("date")).alias("__last_year"))
    )
    flagged = films.select("id", "date").join(latest, "id", "left").withColumn(
        "__again", F.coalesce(F.col("__last_year") >= F.col("date") + 2, F.lit(False))
    )
    return (
        flagged.groupBy(decade("date").alias("decade"))
        .agg(F.count(F.lit(1)).alias("n_films"), F.count_if("__again").alias("n_rereleased"))
        .withColumn("share", (F.col("n_rereleased") / F.col("n_films")).cast("double"))
    )


def rerelease_share_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return rerelease_share_by_decade(kept_films(spark, root), load(spark, root, "releases"))


RERELEASE_SHARE_BY_DECADE_SQL = """
SELECT decade, count(*) AS n_films, count_if(again) AS n_rereleased,
       CAST(count_if(again) AS DOUBLE) / count(*) AS share
FROM (SELECT m.date - m.date % 10 AS decade,
             coalesce(r.last_year >= m.date + 2, false) AS again
      FROM stg_movies m
      LEFT JOIN (SELECT id, max(year(date)) AS last_year FROM releases
                 WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id) r ON m.id = r.id
      WHERE m.id IS NOT NULL)
GROUP BY decade
"""


# --- languages, studios, genres ----------------------------------------------------------

def primary_language_by_decade(films: DataFrame, languages: DataFrame) -> DataFrame:
    """Per (decade, primary language): distinct kept films and their share of the decade's
    films that have any primary-language row."""
    primary = languages.where(F.col("type") == "Primary language").select("id", "language").distinct()
    fl = films.select("id", decade("date").alias("decade")).join(primary, "id")
    per_lang = fl.groupBy("decade", "language").agg(F.count(F.lit(1)).alias("n_films"))
    per_decade = (
        fl.select("decade", "id").distinct().groupBy("decade")
        .agg(F.count(F.lit(1)).alias("__decade_films"))
    )
    return per_lang.join(per_decade, "decade").select(
        "decade", "language", "n_films",
        (F.col("n_films") / F.col("__decade_films")).cast("double").alias("share"),
    )


def primary_language_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_language_by_decade(kept_films(spark, root), load(spark, root, "languages"))


PRIMARY_LANGUAGE_BY_DECADE_SQL = """
WITH fl AS (SELECT DISTINCT m.date - m.date % 10 AS decade, m.id, l.language
            FROM stg_movies m JOIN languages l ON m.id = l.id
            WHERE m.id IS NOT NULL AND l.type = 'Primary language'),
d AS (SELECT decade, count(DISTINCT id) AS k FROM fl GROUP BY decade)
SELECT fl.decade, fl.language, count(*) AS n_films, CAST(count(*) AS DOUBLE) / any_value(d.k) AS share
FROM fl JOIN d ON fl.decade = d.decade GROUP BY fl.decade, fl.language
"""


def studio_output_by_decade(films: DataFrame, studios: DataFrame) -> DataFrame:
    """Per (studio, decade): distinct kept films, their mean rating and mean running time."""
    credits = studios.where(F.col("id").isNotNull() & F.col("studio").isNotNull()).select("studio", "id").distinct()
    joined = credits.join(films.select("id", "date", "rating", "minute"), "id")
    return joined.groupBy("studio", decade("date").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("rating").alias("avg_rating"),
        F.avg("minute").cast("double").alias("avg_minute"),
    )


def studio_output_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return studio_output_by_decade(kept_films(spark, root), load(spark, root, "studios"))


STUDIO_OUTPUT_BY_DECADE_SQL = """
SELECT s.studio, m.date - m.date % 10 AS decade, count(*) AS n_films, avg(m.rating) AS avg_rating,
       avg(m.minute) AS avg_minute
FROM (SELECT DISTINCT studio, id FROM studios WHERE id IS NOT NULL AND studio IS NOT NULL) s
JOIN stg_movies m ON s.id = m.id
GROUP BY s.studio, m.date - m.date % 10
"""


def rating_by_genre(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre value (NULL its own): distinct kept films, rated ones, mean rating."""
    tagged = genres.where(F.col("id").isNotNull()).select("genre", "id").distinct()
    joined = tagged.join(films.select("id", "rating"), "id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
    )


def rating_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_by_genre(kept_films(spark, root), load(spark, root, "genres"))


RATING_BY_GENRE_SQL = """
SELECT g.genre, count(*) AS n_films, count(m.rating) AS n_rated, avg(m.rating) AS avg_rating
FROM (SELECT DISTINCT genre, id FROM genres WHERE id IS NOT NULL) g JOIN stg_movies m ON g.id = m.id
GROUP BY g.genre
"""


def movies_by_year_genre(films: DataFrame, genres: DataFrame, max_year: int = 2024) -> DataFrame:
    """Per (year <= max_year, genre): kept films and those with a known length. A film counts
    once in each of its distinct genres; films without genre rows form genre NULL."""
    film_genres = genres.where(F.col("id").isNotNull()).select("id", "genre").distinct()
    joined = films.where(F.col("date") <= max_year).select("id", "date", "minute").join(film_genres, "id", "left")
    return joined.groupBy("date", "genre").agg(
        F.count(F.lit(1)).alias("cnt_movies"), F.count("minute").alias("cnt_movies_w_length")
    )


def movies_by_year_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return movies_by_year_genre(stg_movies(load_raw(spark, root, "movies")), load(spark, root, "genres"))


MOVIES_BY_YEAR_GENRE_SQL = """
SELECT m.date, g.genre, count(*) AS cnt_movies, count(m.minute) AS cnt_movies_w_length
FROM stg_movies m LEFT JOIN (SELECT DISTINCT id, genre FROM genres WHERE id IS NOT NULL) g ON m.id = g.id
WHERE m.date <= 2024
GROUP BY m.date, g.genre
"""


# --- runtimes and ratings ----------------------------------------------------------------

def runtime_band(minute: str = "minute"):
    m = F.col(minute)
    return (
        F.when(m.isNull(), "unknown").when(m < 40, "short").when(m <= 150, "feature")
        .when(m <= 240, "long").otherwise("very_long")
    )


def runtime_distribution(films: DataFrame) -> DataFrame:
    """Kept films per decade and running-time band."""
    return films.groupBy(decade("date").alias("decade"), runtime_band().alias("band")).agg(
        F.count(F.lit(1)).alias("cnt_movies")
    )


def runtime_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return runtime_distribution(stg_movies(load_raw(spark, root, "movies")))


RUNTIME_DISTRIBUTION_SQL = """
SELECT date - date % 10 AS decade,
       CASE WHEN minute IS NULL THEN 'unknown' WHEN minute < 40 THEN 'short' WHEN minute <= 150 THEN 'feature'
            WHEN minute <= 240 THEN 'long' ELSE 'very_long' END AS band,
       count(*) AS cnt_movies
FROM stg_movies GROUP BY 1, 2
"""


def rating_histogram_by_decade(films: DataFrame) -> DataFrame:
    """Kept films per decade and half-star rating bucket ``floor(rating * 2) / 2``."""
    rated = films.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    bucket = (F.floor(F.col("rating").cast("double") * 2) / 2).cast("double")
    return rated.groupBy(decade("date").alias("decade"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt_movies")
    )


def rating_histogram_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_histogram_by_decade(stg_movies(load_raw(spark, root, "movies")))


RATING_HISTOGRAM_BY_DECADE_SQL = """
SELECT date - date % 10 AS decade, floor(rating * 2) / 2 AS bucket, count(*) AS cnt_movies
FROM stg_movies WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2
"""


def approx_runtime_quantiles(films: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per decade: films with a known length (exact) and approximate median and 90th
    percentile running time (Greenwald-Khanna sketches merged across partitions)."""
    timed = films.where(F.col("minute").isNotNull())
    q = F.percentile_approx("minute", [0.5, 0.9], accuracy)
    return (
        timed.groupBy(decade("date").alias("decade"))
        .agg(F.count(F.lit(1)).alias("n_films"), q.alias("__q"))
        .select("decade", "n_films", F.col("__q")[0].cast("bigint").alias("p50"),
                F.col("__q")[1].cast("bigint").alias("p90"))
    )


def approx_runtime_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_runtime_quantiles(stg_movies(load_raw(spark, root, "movies")))


def approx_films_by_country(countries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per production country (NULL its own): approximate distinct films from mergeable
    HLL sketches (about 0.8% error at lg_k 14, exact for small sets)."""
    return (
        countries.where(F.col("id").isNotNull())
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("n_films"))
    )


def approx_films_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_films_by_country(load(spark, root, "countries"))


# --- wide profile ------------------------------------------------------------------------

def film_profile_wide(
    films: DataFrame, singles: DataFrame, genres: DataFrame, countries: DataFrame,
    languages: DataFrame, studios: DataFrame, crew: DataFrame, actors: DataFrame,
) -> DataFrame:
    """One row per kept film with its picked theme group and sorted distinct lists of its
    genres, countries, languages, studios, directors and cast (empty list when none).

    The six sources are tagged and unioned into one (id, tag, value) stream, made distinct
    and folded per id with one conditional list per tag: one aggregation and one join
    instead of six of each.
    """
    sources = [
        ("genres", genres, "genre", None),
        ("countries", countries, "country", None),
        ("languages", languages, "language", None),
        ("studios", studios, "studio", None),
        ("directors", crew, "name", F.col("role") == "Director"),
        ("cast", actors, "name", None),
    ]
    tagged = None
    for i, (_, df, value, where) in enumerate(sources):
        src = df.where(F.col("id").isNotNull() & F.col(value).isNotNull())
        if where is not None:
            src = src.where(where)
        part = src.select("id", F.lit(i).alias("tag"), F.col(value).alias("value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    lists = tagged.distinct().groupBy("id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("tag") == i, F.col("value")))).alias(name)
        for i, (name, *_rest) in enumerate(sources)
    ])
    out = (
        films.select("id", "name", "date", "minute", "rating")
        .join(singles.select("id", "theme"), "id", "left")
        .join(lists, "id", "left")
    )
    empty = F.array().cast("array<string>")
    return out.select(
        "id", "name", "date", "minute", "rating", "theme",
        *[F.coalesce(F.col(name), empty).alias(name) for name, *_rest in sources],
    )


def film_profile_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide profile and write it as ``main.film_profile_wide`` for lookups."""
    frame = film_profile_wide(
        kept_films(spark, root),
        stg_theme_singles(load_raw(spark, root, "themes"), load(spark, root, "theme_groups")),
        *[load(spark, root, t) for t in ("genres", "countries", "languages", "studios", "crew", "actors")],
    )
    wh = Warehouse(spark, run_folder(spark, "film_profile_wide"))
    wh.replace_table(frame, MAIN, "film_profile_wide")
    return wh.table(MAIN, "film_profile_wide")


def _list_sql(table: str, value: str, extra: str = "") -> str:
    return (
        f"coalesce((SELECT list_sort(list(DISTINCT x.{value})) FROM {table} x "
        f"WHERE x.id = m.id AND x.{value} IS NOT NULL {extra}), [])"
    )


FILM_PROFILE_WIDE_SQL = (
    "SELECT m.id, m.name, m.date, m.minute, m.rating, t.theme, "
    f"{_list_sql('genres', 'genre')} AS genres, {_list_sql('countries', 'country')} AS countries, "
    f"{_list_sql('languages', 'language')} AS languages, {_list_sql('studios', 'studio')} AS studios, "
    f"{_list_sql('crew', 'name', chr(32) + 'AND x.role = ' + chr(39) + 'Director' + chr(39))} AS directors, "
    f"{_list_sql('actors', 'name')} AS \"cast\" "
    "FROM stg_movies m LEFT JOIN stg_theme_singles t ON m.id = t.id WHERE m.id IS NOT NULL"
)


# --- distribution and co-production ------------------------------------------------------

def studio_coproduction_pairs(studios: DataFrame, min_films: int = 2) -> DataFrame:
    """Unordered pairs of production companies credited together on at least ``min_films``
    distinct films (exact names; empty and NULL studios ignored)."""
    rows = studios.where(F.col("id").isNotNull() & F.col("studio").isNotNull() & (F.col("studio") != ""))
    pairs = pair_counts(rows.select(F.col("id").alias("grp"), F.col("studio").alias("item")), min_support=min_films)
    return pairs.select(F.col("item_a").alias("studio_a"), F.col("item_b").alias("studio_b"),
                        F.col("shared").alias("n_films"))


def studio_coproduction_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return studio_coproduction_pairs(load(spark, root, "studios"))


STUDIO_COPRODUCTION_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT studio, id FROM studios WHERE id IS NOT NULL AND studio IS NOT NULL AND studio <> '')
SELECT x.studio AS studio_a, y.studio AS studio_b, count(*) AS n_films
FROM s x JOIN s y ON x.id = y.id AND x.studio < y.studio GROUP BY 1, 2 HAVING count(*) >= 2
"""


def release_lag_by_country(releases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per release country: films released there, and the approximate median and 90th
    percentile of days from a film's first release anywhere to its first release in that
    country (0 where the country had the first release).

    Per-film first dates are aggregated before the join, so the join sees one row per
    (film, country) and one per film; the quantiles are mergeable sketches per country.
    """
    dated = dated_releases(releases)
    first_anywhere = dated.groupBy("id").agg(F.min("date").alias("__first"))
    first_here = dated.groupBy("id", "country").agg(F.min("date").alias("__here"))
    lag = first_here.join(first_anywhere, "id").select("country", F.datediff("__here", "__first").alias("lag_days"))
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return lag.groupBy("country").agg(F.count(F.lit(1)).alias("n_films"), q.alias("__q")).select(
        "country", "n_films", F.col("__q")[0].cast("int").alias("p50_lag_days"),
        F.col("__q")[1].cast("int").alias("p90_lag_days"),
    )


def release_lag_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return release_lag_by_country(load(spark, root, "releases"))
