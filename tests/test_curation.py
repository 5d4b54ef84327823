"""Theme decisions, rescued films, listings of one film, mart history, scoring and lake takeover."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelgrid.plans import curation, history, refresh
from reelgrid.plans.marts import movies_by_year_theme
from reelgrid.plans.staging import stg_movies
from reelgrid.schemas import CATALOGUE, RAW_MOVIES_SCHEMA
from reelgrid.sources.tables import load, widen
from reelgrid.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows


def test_latest_decision_on_a_suggestion_counts(spark):
    groups = spark.createDataFrame([("war", "Conflict")], "theme string, theme_group string")
    reviews = spark.createDataFrame([
        (1, "heist", "Crime & Law", "accept"), (2, "heist", "Suspense", "accept"),
        (3, "heist", "Suspense", "reject"), (4, "ghosts", "Horror", "reject"), (5, "ghosts", "Horror", "accept"),
        (6, "ghosts", "Drama", "accept"), (7, "ghosts", "Drama", None), (8, "war", "Drama", "accept"),
        (9, "  ", "Drama", "accept"), (10, "War", "Conflict", "accept"), (11, "sea", "Drama", "Accept"),
        (12, "sea", None, "accept"), (13, None, "Drama", "accept"),
    ], "review_id long, theme string, theme_group string, decision string")
    once = curation.reviewed_theme_groups(groups, reviews)
    want = [("war", "Conflict"), ("heist", "Crime & Law"), ("ghosts", "Drama"), ("War", "Conflict")]
    assert_same_rows(once, want)
    assert_same_rows(curation.reviewed_theme_groups(once, reviews), want)


def test_review_keeps_the_version_before(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    groups = load(spark, sf001, "theme_groups")
    wh.replace_table(groups, "staged", "theme_groups")
    before = wh.current_location("staged", "theme_groups")
    updated = curation.theme_group_review_job(spark, sf001, wh)
    assert updated.count() > groups.count() and updated.count() == updated.select("theme").distinct().count()
    assert_same_rows(spark.read.parquet(before), groups.collect())


def _film(id, year, name="film", minute=None, description="", rating=None):
    return (id, name, year, "", description, minute, rating)


def test_rescued_films(spark):
    movies = spark.createDataFrame([
        _film(1, 1990), _film(2, 1991), _film(2, 1991), _film(3, 1992), _film(3, 1992, "other"),
        _film(4, None), _film(5, None), _film(5, None), _film(6, None), _film(None, None), _film(None, None),
        _film(7, 1993, minute=90), _film(7, 1993),
    ], RAW_MOVIES_SCHEMA)
    releases = spark.createDataFrame(
        [(4, date(2001, 5, 1)), (4, date(1999, 12, 31)), (4, None), (5, date(2003, 1, 1)), (2, date(1980, 1, 1)), (6, None)],
        "id long, date date")
    rescued = curation.rescued_films(movies, releases)
    assert_same_rows(rescued, [_film(2, 1991), _film(4, 1999), _film(5, 2003)])
    assert rescued.dtypes == stg_movies(movies).dtypes


def test_listings_of_one_film_get_its_smallest_id(spark):
    words = [f"w{i}" for i in range(60)]
    text = " ".join(words)
    films = spark.createDataFrame([
        (9, text), (4, text.upper().replace(" ", "\t")), (7, " ".join(words[:-1] + ["end"])),
        (2, " ".join(reversed(words))), (1, None), (3, "two words"), (5, "two words"),
    ], "id long, description string")
    got = {r.id: r.canonical_id for r in curation.film_identities(films).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 2: 2, 1: 1, 3: 3, 5: 5}


def test_merging_ids_adds_no_repeats(spark):
    facts = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, None), (2, None), (8, "a"), (8, "a"), (None, "a")],
        "id long, genre string")
    merged = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "id long, canonical_id long")
    assert_same_rows(curation.merged_facts(facts, merged), [
        (1, "a"), (1, "a"), (1, "b"), (1, None), (8, "a"), (8, "a"), (None, "a")])


def test_identity_merge_writes_the_facts(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    got = curation.film_identity_merge_job(spark, sf001, wh)
    moved = {r.id for r in got.where("id <> canonical_id").collect()}
    assert moved and not wh.table("staged", "genres").where(F.col("id").isin(moved)).count()


def test_take_over_lake_in_any_layout(spark, odd, scratch):
    for spec in CATALOGUE:
        table, path = load(spark, odd, spec.name), f"{scratch}/raw/{spec.name}.parquet"
        if spec.name in ("movies", "releases"):
            table.write.partitionBy("date").parquet(path)
        else:
            table.write.parquet(path)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    rows = {r.table_name: r for r in refresh.take_over_lake(spark, wh, scratch).collect()}
    assert {t for t, r in rows.items() if r.layout == "partitioned"} == {"movies", "releases"}
    for spec in CATALOGUE:
        want = widen(load(spark, odd, spec.name))
        assert wh.table("raw", spec.name).dtypes == want.dtypes
        assert_same_rows(wh.table("raw", spec.name), want.collect(), spec.name)
        assert rows[spec.name].row_count == want.count()


def test_take_over_needs_all_tables(spark, sf001, scratch):
    load(spark, sf001, "genres").write.parquet(f"{scratch}/raw/genres.parquet")
    with pytest.raises(ValueError, match="actors"):
        refresh.take_over_lake(spark, Warehouse(spark, f"{scratch}/warehouse"), scratch)
