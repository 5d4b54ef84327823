"""People reports: performers (``actors``) and crew, joined to films by id.

A person is an exact name string; NULL and empty names are not people. Per-person counts
first reduce credits to distinct (name, film) rows, which spreads even the most credited
performer over many tasks before the per-name aggregation combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgrid.functions.columns import decade, is_person
from reelgrid.operators.pairs import pair_counts
from reelgrid.operators.relational import top_k_per_group
from reelgrid.plans.films import kept_films
from reelgrid.plans.staging import stg_movies_job
from reelgrid.sources.tables import load

DIRECTOR = "Director"


def credits(people: DataFrame) -> DataFrame:
    """Distinct (name, id) credits of real people on non-NULL film ids."""
    return people.where(F.col("id").isNotNull() & is_person("name")).select("name", "id").distinct()


def directors(crew: DataFrame) -> DataFrame:
    return credits(crew.where(F.col("role") == DIRECTOR))


def top_actors_by_film_count(actors: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` performers on the most distinct films, ranked 1..k (ties by name)."""
    counts = credits(actors).groupBy("name").agg(F.count(F.lit(1)).alias("n_films"))
    top = counts.orderBy(F.col("n_films").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("n_films").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "n_films")


def top_actors_by_film_count_job(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_by_film_count(load(spark, root, "actors"))


TOP_ACTORS_BY_FILM_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_films DESC, name) AS INTEGER) AS rank, name, n_films
FROM (SELECT name, count(DISTINCT id) AS n_films FROM actors
      WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '' GROUP BY name)
ORDER BY n_films DESC, name LIMIT 100
"""


def top_actors_per_decade(films: DataFrame, actors: DataFrame, k: int = 10) -> DataFrame:
    """Per decade, the ``k`` performers on the most kept films of that decade."""
    fd = films.select("id", decade("date").alias("decade"))
    per = credits(actors).join(fd, "id").groupBy("decade", "name").agg(F.count(F.lit(1)).alias("n_films"))
    ranked = top_k_per_group(per, ["decade"], [F.col("n_films").desc(), F.col("name").asc()], k)
    return ranked.select("decade", F.col("rank").cast("int"), "name", "n_films")


def top_actors_per_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_per_decade(kept_films(spark, root), load(spark, root, "actors"))


TOP_ACTORS_PER_DECADE_SQL = """
SELECT decade, CAST(rank AS INTEGER) AS rank, name, n_films FROM (
  SELECT decade, name, n_films, row_number() OVER (PARTITION BY decade ORDER BY n_films DESC, name) AS rank
  FROM (SELECT m.date - m.date % 10 AS decade, a.name, count(DISTINCT a.id) AS n_films
        FROM actors a JOIN stg_movies m ON a.id = m.id
        WHERE m.id IS NOT NULL AND a.name IS NOT NULL AND a.name <> '' GROUP BY 1, 2))
WHERE rank <= 10
"""


def director_summary(films: DataFrame, crew: DataFrame) -> DataFrame:
    """Per director: kept films, their mean rating and first and last release year."""
    joined = directors(crew).join(films.select("id", "date", "rating"), "id")
    return joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("rating").alias("avg_rating"),
        F.min("date").alias("first_year"),
        F.max("date").alias("last_year"),
    )


def director_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return director_summary(kept_films(spark, root), load(spark, root, "crew"))


DIRECTOR_SUMMARY_SQL = """
SELECT c.name, count(*) AS n_films, avg(m.rating) AS avg_rating, min(m.date) AS first_year, max(m.date) AS last_year
FROM (SELECT DISTINCT name, id FROM crew WHERE role = 'Director' AND id IS NOT NULL AND name IS NOT NULL AND name <> '') c
JOIN stg_movies m ON c.id = m.id GROUP BY c.name
"""


def actor_director_overlap(actors: DataFrame, crew: DataFrame) -> DataFrame:
    """People who act and direct: films acted in, directed, and both.

    Acting and directing credits are unioned and folded per (name, film), then per name,
    so no join between the two tables is needed.
    """
    acts = credits(actors).select("name", "id", F.lit(1).alias("act"), F.lit(0).alias("dir"))
    dirs = directors(crew).select("name", "id", F.lit(0).alias("act"), F.lit(1).alias("dir"))
    per_film = acts.unionByName(dirs).groupBy("name", "id").agg(
        F.max("act").alias("act"), F.max("dir").alias("dir")
    )
    per_name = per_film.groupBy("name").agg(
        F.sum("act").cast("bigint").alias("n_acting"),
        F.sum("dir").cast("bigint").alias("n_directing"),
        F.sum(F.col("act") * F.col("dir")).cast("bigint").alias("n_both"),
    )
    return per_name.where((F.col("n_acting") > 0) & (F.col("n_directing") > 0))


def actor_director_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_director_overlap(load(spark, root, "actors"), load(spark, root, "crew"))


ACTOR_DIRECTOR_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT name, id FROM actors WHERE id IS NOT NULL AND name IS NOT NULL AND name <> ''),
d AS (SELECT DISTINCT name, id FROM crew WHERE role = 'Director' AND id IS NOT NULL AND name IS NOT NULL AND name <> '')
SELECT n.name,
       (SELECT count(*) FROM a WHERE a.name = n.name) AS n_acting,
       (SELECT count(*) FROM d WHERE d.name = n.name) AS n_directing,
       (SELECT count(*) FROM a JOIN d ON a.name = d.name AND a.id = d.id WHERE a.name = n.name) AS n_both
FROM (SELECT name FROM a INTERSECT SELECT name FROM d) n
"""


def costar_pairs(actors: DataFrame, min_films: int = 3) -> DataFrame:
    """Unordered pairs of performers sharing at least ``min_films`` distinct films."""
    pairs = pair_counts(credits(actors).select(F.col("id").alias("grp"), F.col("name").alias("item")),
                        min_support=min_films)
    return pairs.select(F.col("item_a").alias("name_a"), F.col("item_b").alias("name_b"),
                        F.col("shared").alias("shared_films"))


def costar_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return costar_pairs(load(spark, root, "actors"))


COSTAR_PAIRS_SQL = """
WITH a AS (SELECT DISTINCT name, id FROM actors WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '')
SELECT x.name AS name_a, y.name AS name_b, count(*) AS shared_films
FROM a x JOIN a y ON x.id = y.id AND x.name < y.name
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def director_actor_pairs(crew: DataFrame, actors: DataFrame, min_films: int = 3) -> DataFrame:
    """(director, performer) pairs sharing at least ``min_films`` films; a name may pair
    with itself when the person directs and acts in the same films."""
    d = directors(crew).select(F.col("id").alias("grp"), F.col("name").alias("item"))
    a = credits(actors).select(F.col("id").alias("grp"), F.col("name").alias("item"))
    pairs = pair_counts(d, a, min_support=min_films)
    return pairs.select(F.col("item_a").alias("director"), F.col("item_b").alias("actor"),
                        F.col("shared").alias("shared_films"))


def director_actor_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return director_actor_pairs(load(spark, root, "crew"), load(spark, root, "actors"))


DIRECTOR_ACTOR_PAIRS_SQL = """
WITH a AS (SELECT DISTINCT name, id FROM actors WHERE id IS NOT NULL AND name IS NOT NULL AND name <> ''),
d AS (SELECT DISTINCT name, id FROM crew WHERE role = 'Director' AND id IS NOT NULL AND name IS NOT NULL AND name <> '')
SELECT d.name AS director, a.name AS actor, count(*) AS shared_films
FROM d JOIN a ON d.id = a.id GROUP BY 1, 2 HAVING count(*) >= 3
"""


def country_coproduction_pairs(countries: DataFrame) -> DataFrame:
    """Unordered pairs of production countries sharing films, with the shared film count."""
    rows = countries.where(F.col("id").isNotNull() & is_person("country"))
    pairs = pair_counts(rows.select(F.col("id").alias("grp"), F.col("country").alias("item")))
    return pairs.select(F.col("item_a").alias("country_a"), F.col("item_b").alias("country_b"),
                        F.col("shared").alias("n_films"))


def country_coproduction_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return country_coproduction_pairs(load(spark, root, "countries"))


COUNTRY_COPRODUCTION_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT country, id FROM countries WHERE id IS NOT NULL AND country IS NOT NULL AND country <> '')
SELECT x.country AS country_a, y.country AS country_b, count(*) AS n_films
FROM c x JOIN c y ON x.id = y.id AND x.country < y.country GROUP BY 1, 2
"""


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Unordered pairs of genres attached to the same films, with the shared film count."""
    rows = genres.where(F.col("id").isNotNull() & is_person("genre"))
    pairs = pair_counts(rows.select(F.col("id").alias("grp"), F.col("genre").alias("item")))
    return pairs.select(F.col("item_a").alias("genre_a"), F.col("item_b").alias("genre_b"),
                        F.col("shared").alias("n_films"))


def genre_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_cooccurrence(load(spark, root, "genres"))


GENRE_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT genre, id FROM genres WHERE id IS NOT NULL AND genre IS NOT NULL AND genre <> '')
SELECT x.genre AS genre_a, y.genre AS genre_b, count(*) AS n_films
FROM g x JOIN g y ON x.id = y.id AND x.genre < y.genre GROUP BY 1, 2
"""


def crew_role_counts(crew: DataFrame) -> DataFrame:
    """Per crew role (NULL its own): credit rows, distinct people and distinct films."""
    return crew.groupBy("role").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(is_person("name"), F.col("name"))).alias("n_people"),
        F.countDistinct("id").alias("n_films"),
    )


def crew_role_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return crew_role_counts(load(spark, root, "crew"))


CREW_ROLE_COUNTS_SQL = """
SELECT role, count(*) AS n_rows, count(DISTINCT CASE WHEN name <> '' THEN name END) AS n_people,
       count(DISTINCT id) AS n_films
FROM crew GROUP BY role
"""


def team_size_by_year(films: DataFrame, actors: DataFrame, crew: DataFrame) -> DataFrame:
    """Per release year: kept films and their mean cast size and crew size (0 when none)."""
    cast = credits(actors).groupBy("id").agg(F.count(F.lit(1)).alias("__cast"))
    team = (
        crew.where(F.col("id").isNotNull() & is_person("name")).select("id", "role", "name").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("__crew"))
    )
    joined = films.select("id", "date").join(cast, "id", "left").join(team, "id", "left")
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg(F.coalesce(F.col("__cast"), F.lit(0))).alias("avg_cast"),
        F.avg(F.coalesce(F.col("__crew"), F.lit(0))).alias("avg_crew"),
    )


def team_size_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return team_size_by_year(kept_films(spark, root), load(spark, root, "actors"), load(spark, root, "crew"))


TEAM_SIZE_BY_YEAR_SQL = """
SELECT m.date, count(*) AS n_films, avg(coalesce(a.k, 0)) AS avg_cast, avg(coalesce(c.k, 0)) AS avg_crew
FROM stg_movies m
LEFT JOIN (SELECT id, count(DISTINCT name) AS k FROM actors WHERE name <> '' GROUP BY id) a ON m.id = a.id
LEFT JOIN (SELECT id, count(*) AS k FROM (SELECT DISTINCT id, role, name FROM crew WHERE name <> '') GROUP BY id) c
  ON m.id = c.id
WHERE m.id IS NOT NULL GROUP BY m.date
"""


def actor_career_span(films: DataFrame, actors: DataFrame) -> DataFrame:
    """Per performer: kept films, first and last release year and active decades."""
    joined = credits(actors).join(films.select("id", "date"), "id")
    return joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.min("date").alias("first_year"),
        F.max("date").alias("last_year"),
        F.countDistinct(decade("date")).alias("n_decades"),
    )


def actor_career_span_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_career_span(kept_films(spark, root), load(spark, root, "actors"))


ACTOR_CAREER_SPAN_SQL = """
SELECT a.name, count(*) AS n_films, min(m.date) AS first_year, max(m.date) AS last_year,
       count(DISTINCT m.date - m.date % 10) AS n_decades
FROM (SELECT DISTINCT name, id FROM actors WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '') a
JOIN stg_movies m ON a.id = m.id GROUP BY a.name
"""


def name_key(name: str = "name"):
    """Normal form of a person's name: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""))


def person_name_variants(actors: DataFrame, crew: DataFrame) -> DataFrame:
    """Names spelled several ways that differ only by case or surrounding white space.

    Rows are first counted per exact spelling, so each normal form collects only its few
    distinct spellings, never the rows behind them.
    """
    names = actors.select("name").unionAll(crew.select("name")).where(is_person("name"))
    spellings = names.groupBy("name").agg(F.count(F.lit(1)).alias("__rows"))
    per_key = spellings.groupBy(name_key().alias("name_key")).agg(
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.sum("__rows").alias("n_rows"),
    )
    return per_key.where(F.size("variants") >= 2)


def person_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return person_name_variants(load(spark, root, "actors"), load(spark, root, "crew"))


def approx_distinct_people_by_year(films: DataFrame, actors: DataFrame, crew: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per release year of kept films: approximate distinct performers and crew names; 0
    when a year has none.

    HLL sketches (``hll_sketch_agg``, 2^lg_k buckets, about 0.8% error at lg_k 14) are
    built per partition and merged, so no (year, name) shuffle is needed; small sets are
    held as exact coupon lists, so small years are counted exactly.
    """
    fd = films.select("id", "date")

    def per_year(people: DataFrame, out: str) -> DataFrame:
        named = people.where(F.col("id").isNotNull() & is_person("name")).select("id", "name")
        return named.join(fd, "id").groupBy("date").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).alias(out))

    years = fd.select("date").distinct()
    out = years.join(per_year(actors, "n_actors"), "date", "left").join(per_year(crew, "n_crew"), "date", "left")
    return out.select(
        "date",
        F.coalesce("n_actors", F.lit(0)).cast("bigint").alias("n_actors"),
        F.coalesce("n_crew", F.lit(0)).cast("bigint").alias("n_crew"),
    )


def approx_distinct_people_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_people_by_year(
        stg_movies_job(spark, root), load(spark, root, "actors"), load(spark, root, "crew")
    )
