"""CSV ingest, zip members, the lake catalog and the warehouse loads."""

import os
import threading
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from reelgrid.plans import refresh
from reelgrid.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows

HEADER = "id,name,date,tagline,description,minute,rating\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _archive(scratch, members):
    path = f"{scratch}/in/cat.zip"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("poster.png", b"\x89PNG made-up bytes")
        for name, text in members.items():
            zf.writestr(name, text)
    return path


def test_partitioned_tables_read_back_whole(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="parted_")
    rows = spark.range(10).selectExpr("id", "id % 3 AS part")
    for times in (1, 2):
        assert wh.replace_table(rows.limit(5 * times), "raw", "numbers", partition_by=["part"]) == 5 * times
        assert wh.table("raw", "numbers").count() == 5 * times
    assert wh.table("raw", "numbers").where("part = 0").count() == 4


def test_tables_are_published_side_by_side(spark, sf001, scratch, monkeypatch):
    both, real = threading.Barrier(2, timeout=60), refresh.widen

    def meeting(df):
        both.wait()  # fails unless another table is being loaded at the same time
        return real(df)

    monkeypatch.setattr(refresh, "widen", meeting)
    paths = refresh.catalogue_paths(sf001, ("studios", "themes"))
    found = refresh.publish_tables(spark, Warehouse(spark, scratch), paths).collect()
    assert [(r.table_name, r.column_name) for r in found] == [
        ("studios", "id"), ("studios", "studio"), ("themes", "id"), ("themes", "theme")]


def test_reconciliation_counts_multiset_differences(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    paths = {"studios": f"{sf001}/studios.parquet"}
    refresh.publish_tables(spark, wh, paths)
    raw = wh.table("raw", "studios")
    first = raw.limit(1)
    wh.replace_table(raw.unionByName(first), "raw", "studios")
    (row,) = refresh.lake_raw_reconciliation(spark, wh, paths).collect()
    assert (row.missing_in_raw, row.extra_in_raw) == (0, 1)


def test_copy_by_name(spark, sf001, scratch):
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    renamed = movies.select(*[F.col(c).alias(c.upper()) for c in reversed(movies.columns) if c != "minute"],
                            F.lit(1).alias("EXTRA"))
    renamed.write.parquet(f"{scratch}/in")
    loaded = refresh.copy_by_name_load(spark, Warehouse(spark, f"{scratch}/wh"), f"{scratch}/in")
    assert loaded.columns == ["id", "name", "date", "tagline", "description", "minute", "rating"]
    expected = movies.select("id", "name", F.col("date").cast("bigint"), "tagline", "description",
                             F.lit(None).cast("bigint").alias("minute"), F.col("rating").cast("double"))
    assert_same_rows(loaded, expected.collect(), "copy by name")


def test_seed_load_keeps_values(spark, sf001, scratch):
    groups = spark.read.parquet(f"{sf001}/theme_groups.parquet")
    groups.toDF("THEME", "THEME_GROUP").coalesce(1).write.options(header="true", quoteAll="true", escape='"').csv(
        f"{scratch}/seed")
    loaded = refresh.seed_load(spark, Warehouse(spark, f"{scratch}/wh"), f"{scratch}/seed")
    assert loaded.columns == ["theme", "theme_group"]
    assert_same_rows(loaded, groups.collect(), "seed")
