"""Pair counting: how many groups two items share (co-stars per film, genres per film...).

The pairs are generated by joining (group, item) rows with themselves on the group key.
Three measures keep this scalable:

* rows are made distinct first, so a pair's count is its number of distinct shared groups;
* with a minimum support ``s``, items attached to fewer than ``s`` groups cannot be in a
  qualifying pair and are removed before the join (the a-priori rule);
* groups larger than ``hot_group_rows`` are salted: the left side of such a group is split
  into ``ceil(size / hot_group_rows)`` slices by a hash of the item and the right side is
  replicated once per slice, so one huge group is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more rows than this are split across several join tasks.
HOT_GROUP_ROWS = 20000


def _frequent(pairs: DataFrame, min_support: int) -> DataFrame:
    if min_support <= 1:
        return pairs
    frequent = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("__support")).where(
        F.col("__support") >= min_support
    )
    return pairs.join(frequent.select("item"), "item", "left_semi")


def _salted_join(left: DataFrame, right: DataFrame, hot_group_rows: int) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``grp``, spreading oversized groups over slices."""
    sizes = left.groupBy("grp").agg(F.count(F.lit(1)).alias("__n"))
    hot = sizes.where(F.col("__n") > hot_group_rows).select(
        F.col("grp").alias("__hot_grp"),
        F.ceil(F.col("__n") / F.lit(hot_group_rows)).cast("int").alias("__slices"),
    )
    lh = left.join(hot, left["grp"] == hot["__hot_grp"], "left").withColumn(
        "__slice",
        F.when(F.col("__slices").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64("item_a"), F.col("__slices")).cast("int")
        ),
    ).drop("__hot_grp", "__slices")
    rh = right.join(hot, right["grp"] == hot["__hot_grp"], "left").withColumn(
        "__slice",
        F.explode(
            F.when(F.col("__slices").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("__slices") - 1)
            )
        ),
    ).drop("__hot_grp", "__slices")
    return lh.join(rh, ["grp", "__slice"]).drop("__slice")


def pair_counts(
    left: DataFrame,
    right: DataFrame | None = None,
    min_support: int = 1,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Count shared groups per item pair.

    ``left`` (and ``right``) hold columns ``grp`` and ``item``. With ``right`` None the
    pairs are unordered pairs of different items of ``left`` (``item_a < item_b``);
    otherwise every (left item, right item) pair, the same value allowed on both sides.
    Returns ``item_a, item_b, shared`` for pairs sharing at least ``min_support`` groups.
    """
    a = _frequent(left.select("grp", "item").distinct(), min_support)
    b = a if right is None else _frequent(right.select("grp", "item").distinct(), min_support)
    la = a.select("grp", F.col("item").alias("item_a"))
    rb = b.select("grp", F.col("item").alias("item_b"))
    joined = _salted_join(la, rb, hot_group_rows)
    if right is None:
        joined = joined.where(F.col("item_a") < F.col("item_b"))
    counts = joined.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("shared"))
    return counts.where(F.col("shared") >= min_support) if min_support > 1 else counts
