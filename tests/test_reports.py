"""Every report with reference SQL, compared with DuckDB on stored and odd tables."""

import tempfile

import pytest

from reelgrid.plans import films, intermediates, marts, people
from tests.helpers import assert_same_rows, duck

m = marts.with_models


@pytest.fixture(scope="module")
def mart_views(spark, sf01, odd):
    """For each folder of tables, a statement that makes the flagship mart readable in DuckDB."""
    views = {}
    for root in (sf01, odd):
        folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/mart"
        marts.movies_by_year_theme_job(spark, root).write.parquet(folder)
        views[root] = f"CREATE VIEW movies_by_year_theme AS SELECT * FROM read_parquet('{folder}/*.parquet')"
    return views


def test_approximate_reports_within_bounds(spark, sf01):
    exact = {r[0]: r[1] for r in duck(sf01, "SELECT country, count(DISTINCT id) FROM countries WHERE id IS NOT NULL GROUP BY 1")}
    got = {r.country: r.n_films for r in films.approx_films_by_country_job(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    sql = m("""
        SELECT m.date, count(DISTINCT CASE WHEN a.name <> '' THEN a.name END) FROM stg_movies m
        LEFT JOIN actors a ON a.id = m.id WHERE m.id IS NOT NULL GROUP BY m.date""")
    exact_people = {r[0]: r[1] for r in duck(sf01, sql)}
    got_people = {r.date: r.n_actors for r in people.approx_distinct_people_by_year_job(spark, sf01).collect()}
    assert set(got_people) == set(exact_people)
    assert all(abs(got_people[k] - v) <= 0.05 * v for k, v in exact_people.items())

    minutes = duck(sf01, m("SELECT date - date % 10, minute FROM stg_movies WHERE minute IS NOT NULL"))
    by_decade = {}
    for d, v in minutes:
        by_decade.setdefault(d, []).append(v)
    for row in films.approx_runtime_quantiles_job(spark, sf01).collect():
        values = sorted(by_decade[row.decade])
        n = len(values)
        assert row.n_films == n
        for q, got_v in ((0.5, row.p50), (0.9, row.p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert ranks and min(ranks) <= target + 0.01 * n + 1 and max(ranks) >= target - 0.01 * n - 1


def test_person_name_variants(spark, sf01):
    sql = """
        WITH n AS (SELECT name FROM actors UNION ALL SELECT name FROM crew),
        s AS (SELECT name, count(*) AS c FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name)
        SELECT lower(trim(name)) AS k, list_sort(list(name)), sum(c) FROM s GROUP BY 1 HAVING count(*) >= 2"""
    assert_same_rows(people.person_name_variants_job(spark, sf01), duck(sf01, sql), "name variants")


def test_release_lag_quantiles_within_rank_bounds(spark, sf01):
    sql = """
        WITH d AS (SELECT * FROM releases WHERE id IS NOT NULL AND date IS NOT NULL),
        f AS (SELECT id, min(date) AS first FROM d GROUP BY id),
        h AS (SELECT id, country, min(date) AS here FROM d GROUP BY id, country)
        SELECT h.country, CAST(h.here - f.first AS INTEGER) FROM h JOIN f ON h.id = f.id"""
    lags = {}
    for country, lag in duck(sf01, sql):
        lags.setdefault(country, []).append(lag)
    got = films.release_lag_by_country_job(spark, sf01).collect()
    assert {r.country for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.country])
        n = len(values)
        assert r.n_films == n
        for q, v in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(ranks) <= target + 0.01 * n + 1 and max(ranks) >= target - 0.01 * n - 1
