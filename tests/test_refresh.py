"""Mart build with blocking checks, and the restartable full refresh."""

import os
import zipfile

import pytest

from reelgrid.plans import refresh
from reelgrid.schemas import CATALOGUE
from reelgrid.sources.warehouse import Warehouse


def _archive(spark, sf_dir, scratch, movies=None):
    path = f"{scratch}/in/catalogue.zip"
    os.makedirs(f"{scratch}/in", exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("posters/p1.png", b"made-up image bytes")
        for spec in CATALOGUE:
            folder = f"{scratch}/csv/{spec.name}"
            stored = spark.read.parquet(f"{sf_dir}/{spec.name}.parquet")
            (movies if movies is not None and spec.name == "movies" else stored).coalesce(1).write.options(
                header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
            ).csv(folder)
            part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
            zf.write(f"{folder}/{part}", spec.csv_member)
    return path


def test_refresh_restarts_to_same_result(spark, sf001, scratch):
    archive = _archive(spark, sf001, scratch)
    groups = spark.read.parquet(f"{sf001}/theme_groups.parquet")
    whole = sorted(tuple(r) for r in refresh.catalog_refresh(spark, archive, f"{scratch}/a", groups).collect())
    assert len(whole) == 24
    partial = refresh.catalog_refresh(spark, archive, f"{scratch}/b", groups, until="publish").collect()
    assert len(partial) == 18
    resumed = sorted(tuple(r) for r in refresh.catalog_refresh(spark, archive, f"{scratch}/b", groups).collect())
    assert resumed == whole
    again = sorted(tuple(r) for r in refresh.catalog_refresh(spark, archive, f"{scratch}/b", groups).collect())
    assert again == whole
    wh = Warehouse(spark, f"{scratch}/b/warehouse")
    assert wh.table("main", "movies_by_year_theme").count() == dict(
        ((r[0], r[1]), r[2]) for r in whole)[("main", "movies_by_year_theme")]


def test_refresh_takes_a_new_archive_and_restores_relations(spark, sf001, odd, scratch):
    groups = spark.read.parquet(f"{sf001}/theme_groups.parquet")
    first = _archive(spark, sf001, f"{scratch}/one")
    second = _archive(spark, odd, f"{scratch}/two")
    refresh.catalog_refresh(spark, first, f"{scratch}/root", groups)
    got = {tuple(r) for r in refresh.catalog_refresh(spark, second, f"{scratch}/root", groups).collect()}
    assert ("raw", "movies", spark.read.parquet(f"{odd}/movies.parquet").count()) in got
    before = spark.table("staged.stg_movies").count()
    for name in ("staged.stg_movies", "staged.stg_theme_singles"):
        spark.sql(f"DROP VIEW {name}")
    spark.sql("DROP TABLE lake.movies_parquet")
    refresh.catalog_refresh(spark, second, f"{scratch}/root", groups)
    assert spark.table("staged.stg_movies").count() == before
    assert spark.catalog.tableExists("staged.stg_theme_singles") and spark.catalog.tableExists("lake.movies_parquet")


def _files(root):
    return [f"{folder}/{name}" for folder, _, names in os.walk(root) for name in names]


class Stopped(Exception):
    pass
