"""Shards of near-equal bytes by a histogram sort that exchanges the rows once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelgrid.llm.text import stored

KEY_BITS = 60
STEP_BITS = 12


def _bounds(rows: DataFrame, keys: list[str], size: str, shards: int, tolerance: float) -> list[tuple[int, ...]]:
    """Key boundaries between shards: row r lies at or above boundary b if its keys >= b.

    Each round counts the exact bytes below 4,096 candidate boundaries inside every interval
    that still holds an unmet splitter. An interval that has shrunk to one value of the first key is
    refined by the next key if it holds more than a shard, so that even one huge group can be divided.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, tuple[int, ...]] = {}
    # (values of the keys before, prefix of this key) -> bytes below the interval, its splitters
    open_ = {((), 0): (0, list(range(1, shards)))}
    for depth in range(len(keys) * (KEY_BITS // STEP_BITS)):
        k, shift = depth // (KEY_BITS // STEP_BITS), KEY_BITS - STEP_BITS * (depth % (KEY_BITS // STEP_BITS) + 1)
        if not open_ or not total:
            break
        digit = F.shiftright(keys[k], shift)
        inside = F.lit(False)
        for done, prefix in open_:
            same = F.shiftright(keys[k], shift + STEP_BITS) == prefix
            for name, value in zip(keys, done):
                same = (F.col(name) == value) & same
            inside = inside | same
        counted = rows.where(inside).groupBy(*keys[:k], digit.alias("digit")).agg(F.sum(size).alias("bytes"))
        bins: dict[tuple, list[tuple[int, int]]] = {}
        for row in counted.collect():
            bins.setdefault((tuple(row[:k]), row["digit"] >> STEP_BITS), []).append((row["digit"], row["bytes"]))
        still: dict = {}
        for place, (below, splitters) in open_.items():
            for value, held in sorted(bins.get(place, [])):
                for s in [s for s in splitters if s not in found and below <= s * total / shards < below + held]:
                    want = s * total / shards
                    edge, error = min((value, want - below), (value + 1, below + held - want), key=lambda x: x[1])
                    found[s] = (*place[0], edge << shift)
                    # A single group is only divided if it is larger than a whole shard.
                    if error > slack and (k or shift or held > total / shards):
                        at = (*place[0], value) if shift == 0 else place[0]
                        still.setdefault((at, 0 if shift == 0 else value), (below, []))[1].append(s)
                below += held
        open_ = still
        for _, splitters in still.values():
            for s in splitters if depth + 1 < len(keys) * (KEY_BITS // STEP_BITS) else []:
                found.pop(s)
    return [found[s] for s in sorted(found)]


def _at_or_above(keys: list[str], bound: tuple[int, ...]) -> Column:
    above = F.col(keys[len(bound) - 1]) >= bound[-1]
    for name, value in reversed(list(zip(keys, bound[:-1]))):
        above = (F.col(name) > value) | ((F.col(name) == value) & above)
    return above


def _key(*columns: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def shard_by_bytes(
    rows: DataFrame, size: str, group: str, shards: int = 8, tolerance: float = 0.01, parts: int = 64
) -> DataFrame:
    """Deal ``rows`` into ``shards`` of near-equal sums of ``size``; adds ``shard`` and ``slot``.

    Rows are ordered by a hash of ``group``, then of all their columns, and cut where the exact
    byte counts say. Rows of equal ``group`` stay together unless the group is larger than a
    whole shard; otherwise cuts miss an equal share by up to half a group, or ``tolerance`` of a shard. ``slot`` numbers the rows of a
    shard from 0 without gaps; it is counted in ``parts`` pieces, so no task sorts a whole shard.

    Null groups form one group; rows without a size count as 0; rows equal in every column may
    change places with each other; an empty table gives an empty table. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    keyed = rows.withColumns({
        "__size": F.coalesce(F.col(size), F.lit(0)).cast("long"),
        "__group": _key(F.col(group)),
        "__row": _key(*[F.col(f"`{c}`") for c in names]),
        "__nth": F.monotonically_increasing_id(),
    })
    # Written with its row numbers, so that equal rows are told apart the same way in every pass.
    keyed = stored(keyed, "shard-keys").withColumn("__nth", _key("__nth"))
    keys = ["__group", "__row", "__nth"]
    shard = F.lit(0)
    for bound in _bounds(keyed, keys, "__size", shards, tolerance):
        shard = shard + _at_or_above(keys, bound).cast("int")
    dealt = keyed.withColumns({"shard": shard.cast("int"), "__part": F.pmod("__row", F.lit(parts)).cast("int")})
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "__part").agg(F.count("*").alias("__n")).select(
        F.col("shard").alias("__shard"), F.col("__part").alias("__piece"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
    )
    within = Window.partitionBy("shard", "__part").orderBy("__row", "__nth")
    return (
        dealt.withColumn("__slot", F.row_number().over(within) - 1)
        .join(starts, (F.col("shard") == F.col("__shard")) & (F.col("__part") == F.col("__piece")))
        .withColumn("slot", F.col("__start") + F.col("__slot"))
        .select(*names, "shard", "slot")
    )


def document_shards(spark, root: str, shards: int = 8) -> DataFrame:
    """Byte-balanced shards of ``documents``: sizes, checksums, shard and slot of each document.

    A null text has no bytes and counts as size 1. The documents themselves are put into the shards; sizes and
    checksums are taken from the texts found there.
    """
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = docs.withColumns({"size": size, "copy_of": F.xxhash64("text")})
    return shard_by_bytes(rows, "size", "copy_of", shards).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )
