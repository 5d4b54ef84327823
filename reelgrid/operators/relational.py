"""Relational building blocks of the catalogue models.

Each operator is a ``DataFrame -> DataFrame`` function over named columns. They are written
so that a key holding a large share of all rows never lands whole in one task: counts and
distincts aggregate partially before their shuffle, and joins against derived key sets let
adaptive execution broadcast the key set when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.functions.columns import pick_key


def _null_safe_on(keys: Sequence[str], right_prefix: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(right_prefix + k))
        cond = c if cond is None else cond & c
    return cond


def repeated_keys(df: DataFrame, keys: Sequence[str], min_count: int = 2) -> DataFrame:
    """Key tuples occurring at least ``min_count`` times (NULL equals NULL), with their count ``n``.

    A grouped count: map-side partial counts make it safe when one key holds most rows.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def drop_repeated_keys(df: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Keep rows whose key tuple occurs exactly once in ``df``; drop *every* copy of the rest.

    Occurrences are counted over the whole input before ``where`` filters the survivors, so a
    filtered-out twin still disqualifies its key. All NULL keys form one group. The repeated
    keys are a derived set joined back with a null-safe anti join.
    """
    dup = repeated_keys(df.select(*keys), keys).select(
        [F.col(k).alias("__dup_" + k) for k in keys]
    )
    kept = df if where is None else df.where(where)
    return kept.join(dup, _null_safe_on(keys, "__dup_"), "left_anti")


def map_category(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    value: str,
    default: str,
    out: str | None = None,
) -> DataFrame:
    """Left-join an exact-match lookup ``(on, value)`` and label misses ``default``.

    An empty value is always a miss. Spark broadcasts the lookup if its measured size in bytes allows.
    """
    out = out or value
    lk = lookup.where(F.col(on) != "").select(F.col(on).alias("__lk_key"), F.col(value).alias("__lk_value"))
    joined = df.join(lk, df[on] == lk["__lk_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__lk_value"), F.lit(default))).drop(
        "__lk_key", "__lk_value"
    )


def pick_one_per_key(df: DataFrame, key: str, value: str, seed: int | str = 42) -> DataFrame:
    """Pick one distinct ``value`` per ``key`` uniformly at random, reproducibly.

    Candidates are first made distinct (partial aggregation), so each key has at most as
    many rows as it has distinct values when the window runs. The pick is the value with
    the smallest seeded MD5 key, ties broken by the value.
    """
    cand = df.select(key, value).distinct()
    w = Window.partitionBy(key).orderBy(pick_key(seed, key, value), F.col(value))
    return (
        cand.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


#: Rows are compared in so many groups first.
ROW_GROUPS = 1 << 16


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two tables of the same columns as multisets of whole rows, NULLs equal.

    One row: ``rows_before, rows_after, rows_removed, rows_added``. A row is known by two 64-bit hashes with different
    seeds, so whole rows are never exchanged. Rows fall into groups by hash. Only groups whose row counts or
    sums of hashes differ between the tables are compared row by row, so an unchanged table costs one pass.
    """
    tagged = before.withColumn("__was", F.lit(1)).unionByName(after.withColumn("__was", F.lit(0)))
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in before.columns])
    values = [F.col(f"`{c}`") for c in before.columns]
    rows = tagged.select(*[F.xxhash64(F.lit(seed), *values, nulls).alias(f"h{seed}") for seed in (0, 1)], F.col("__was").alias("was"))
    rows = rows.withColumn("group", F.pmod("h0", F.lit(ROW_GROUPS)).cast("int"))
    side = F.col("was") * 2 - 1
    groups = rows.groupBy("group").agg(
        F.sum("was").alias("before"), F.sum(1 - F.col("was")).alias("after"),
        *[F.sum(side * F.shiftright(h, 32)).alias(h) for h in ("h0", "h1")])
    changed = groups.where("before <> after OR h0 <> 0 OR h1 <> 0").select("group")
    copies = rows.join(F.broadcast(changed), "group", "left_semi").groupBy("h0", "h1").agg(
        F.sum("was").alias("was"), F.sum(1 - F.col("was")).alias("is"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return groups.agg(total("before", "rows_before"), total("after", "rows_after")).crossJoin(copies.agg(
        total(F.greatest(F.col("was") - F.col("is"), F.lit(0)), "rows_removed"),
        total(F.greatest(F.col("is") - F.col("was"), F.lit(0)), "rows_added")))
