"""Staged models and marts against their reference SQL, on stored and hand-made tables."""

from pyspark.sql import Row

from reelgrid.plans import intermediates
from reelgrid.plans.marts import (
    movies_by_year,
    movies_by_year_theme,
    movies_by_year_theme_job,
)
from reelgrid.plans.staging import (
    STG_MOVIES_SQL,
    STG_THEME_SINGLES_SQL,
    STG_THEMES_SQL,
    stg_movies,
    stg_movies_job,
    stg_theme_singles,
    stg_theme_singles_job,
    stg_themes,
    stg_themes_job,
)
from reelgrid.sources.tables import widen
from tests.helpers import assert_same_rows, duck


def test_stg_models_match_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same_rows(stg_movies_job(spark, root), duck(root, STG_MOVIES_SQL), "stg_movies")
        assert_same_rows(stg_themes_job(spark, root), duck(root, STG_THEMES_SQL), "stg_themes")
        assert_same_rows(
            stg_theme_singles_job(spark, root), duck(root, STG_THEME_SINGLES_SQL), "singles"
        )


def test_flagship_table_is_written(spark, sf01, odd):
    for root in (sf01, odd):
        got = movies_by_year_theme_job(spark, root)
        group = dict(duck(root, STG_THEME_SINGLES_SQL))
        want = {}
        for film, year, minute in duck(root, f"SELECT id, date, minute FROM ({STG_MOVIES_SQL}) WHERE date <= 2024"):
            row = want.setdefault((year, group.get(film) if film is not None else None), [0, None, 0])
            row[0] += 1
            if minute is not None:
                row[1:] = (row[1] or 0) + minute, row[2] + 1
        assert_same_rows(got, [(*key, *row) for key, row in want.items()], "by_year_theme")
        assert_same_rows(spark.table("main.movies_by_year_theme"), got.collect(), "written")


def test_intermediate_relations(spark, scratch):
    movies, themes, groups = _golden(spark)
    for name, df in (("movies", movies), ("themes", themes), ("theme_groups", groups)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    counts = {(r.id, r.id_count) for r in intermediates.movies_with_id_count_job(spark, scratch).collect()}
    assert counts == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 1), (6, 1), (7, 1), (8, 1), (9, 2), (10, 1)}
    pairs = {tuple(r) for r in intermediates.film_theme_groups_job(spark, scratch).select("id", "theme_group").collect()}
    assert pairs == {(1, "Action"), (1, "Comedy"), (2, "Other"), (3, "Other"), (4, "Comedy"), (6, "Comedy"),
                     (7, "Action"), (10, "Other"), (99, "Comedy")}


def _golden(spark):
    # Hand-made films covering each cleaning rule: repeated ids, missing years and lengths,
    # the 2024 cutoff, a film with no themes and a theme that differs only by case.
    movies = spark.createDataFrame(
        [
            (1, 2000, 100), (2, 2000, None), (3, 2000, 91), (4, 2001, 80), (4, None, 85),
            (5, None, 70), (6, 2024, None), (7, 2025, 120), (8, 2000, 60), (9, 2001, 50),
            (9, 2001, 50), (10, 1874, 1),
        ],
        "id bigint, date int, minute bigint",
    )
    movies = movies.selectExpr(
        "id", "'x' AS name", "date", "'' AS tagline", "'' AS description", "minute",
        "CAST(NULL AS FLOAT) AS rating",
    )
    themes = spark.createDataFrame(
        [
            (1, "chase"), (1, "chase"), (1, "heist"), (1, "puns"), (2, "unlisted"), (3, None),
            (4, "puns"), (6, "puns"), (7, "chase"), (10, "PUNS"), (99, "puns"),
        ],
        "id bigint, theme string",
    )
    groups = spark.createDataFrame(
        [("chase", "Action"), ("heist", "Action"), ("puns", "Comedy")], "theme string, theme_group string"
    )
    return widen(movies), themes, groups


def test_golden_rules(spark):
    movies, themes, groups = _golden(spark)
    stg = stg_movies(movies)
    assert sorted(r.id for r in stg.collect()) == [1, 2, 3, 6, 7, 8, 10]
    assert stg_themes(themes).count() == 10
    singles = {r.id: r.theme for r in stg_theme_singles(stg_themes(themes), groups).collect()}
    assert singles == {1: "Comedy", 4: "Comedy", 6: "Comedy", 99: "Comedy", 2: "Other",
                       3: "Other", 10: "Other", 7: "Action"}
    by_year = [tuple(r) for r in movies_by_year(stg).collect()]
    assert by_year == [(1874, 1, 1.0), (2000, 4, 83.66666666666667), (2024, 1, None), (2025, 1, 120.0)]
    mart = movies_by_year_theme(stg, stg_theme_singles(themes, groups))
    assert_same_rows(mart, [
        (1874, "Other", 1, 1, 1), (2000, "Comedy", 1, 100, 1), (2000, "Other", 2, 91, 1),
        (2000, None, 1, 60, 1), (2024, "Comedy", 1, None, 0),
    ])


def test_lone_null_id_survives_and_null_pair_is_dropped(spark):
    base = "id bigint, name string, date bigint, tagline string, description string, minute bigint, rating double"
    one = spark.createDataFrame([Row(None, "a", 2000, "", "", 1, None), Row(5, "b", 2000, "", "", 2, None)], base)
    assert stg_movies(one).count() == 2
    two = spark.createDataFrame([Row(None, "a", 2000, "", "", 1, None), Row(None, "c", 2001, "", "", 2, None)], base)
    assert stg_movies(two).count() == 0
