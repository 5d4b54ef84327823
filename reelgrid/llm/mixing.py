"""Mix sources to target weights: exact block quotas, split over output shards by a random tree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.text import stored

BLOCKS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_order(name: str | None) -> tuple[bool, bytes]:
    """Sorts source names by code point, null last."""
    return name is None, (name or "").encode("utf-8", "surrogatepass")


def targets(sizes: list[float], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    What a capped source cannot take is shared again among the others by weight.
    """
    out, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        capped = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in capped or open_:
            out[i] = float(most * sizes[i]) if capped else weights[i] * unit
        if not capped:
            break
        left -= sum(out[i] for i in capped)
        open_ = [i for i in open_ if i not in set(capped)]
    return out


def block_copies(sizes: np.ndarray, target: float, most: int) -> np.ndarray:
    """How often each block is taken so that the sum comes as near ``target`` as whole blocks allow.

    All blocks are taken a whole number of times; for the rest, blocks are taken in their given
    order wherever they fit. Other starting points in that order are tried while the sum is over
    0.1 % off, which matters for sources of few documents.
    """
    total = int(sizes.sum())
    if not total:
        return np.zeros(len(sizes), np.int64)
    whole = min(most, int(target // total))
    copies = np.full(len(sizes), whole, np.int64)
    if whole == most:
        return copies
    want, best, error = target - whole * total, [], target - whole * total
    for start in range(min(len(sizes), 32)):
        left, chosen = want, []
        order = np.roll(np.arange(len(sizes)), -start).tolist()
        for i in order:
            if 0 < sizes[i] <= left:
                chosen.append(i)
                left -= sizes[i]
        over = [i for i in set(order) - set(chosen) if sizes[i] > left] if left > 0.001 * target else []
        if over and sizes[i := min(over, key=lambda i: sizes[i])] < 2 * left:
            chosen.append(i)
            left = sizes[i] - left
        if left < error:
            best, error = chosen, left
        if error <= 0.001 * target:
            break
    copies[best] += 1
    return copies


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (blocks of each source) to shards: one row per shard, sums kept exactly.

    The shards are halved again and again. At each node the left half draws its number of blocks
    without replacement, so its split over the sources is multivariate hypergeometric.
    """
    if shards == 1:
        return quotas[None, :]
    total, left = int(quotas.sum()), shards // 2
    draw = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals") if total else quotas
    return np.vstack([split_quotas(draw, left, rng), split_quotas(quotas - draw, shards - left, rng)])


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    shards: int = 16,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of the sources of ``docs`` whose word counts follow ``weights``.

    Sources ordered by code point (null last) take the weights in turn. The mix is as large as the
    input; a source gives at most ``most`` times its words. Documents are hashed into blocks within
    their source. Each source's blocks are permuted and taken up to its target, split_quotas() deals
    the taken blocks to the output shards, and each shard draws its own of them.

    Returns two tables. The first has every document: ``doc_id, source, size, block, source_size,
    target``. The second says where each taken block goes: ``source, block, copy, shard``; a block
    that is not taken has no row. Reruns give the same plan. One row per source passes the driver.

    A null or empty text has size 0 and follows its block; repeated rows and ids share a block, so
    they are taken together; a source without words has target 0; empty tables give empty tables.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(text_col).alias("size"),
            F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"),
        ),
        "mix-sizes",
    )
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("size")), "mix-blocks")
    found = sorted(blocks.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: source_order(r[0]))
    names, sizes = [r[0] for r in found], [r[1] for r in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)
    aim_of = dict(zip(names, aims))

    def permuted(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.random.Generator]:
        name = pdf["source"].iloc[0]
        key = [seed, *source_order(None if pd.isna(name) else name)[1], int(pd.isna(name))]
        rng = np.random.default_rng(key)
        return pdf.sort_values("block").iloc[rng.permutation(len(pdf))], rng

    def take(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, _ = permuted(pdf)
        name = pdf["source"].iloc[0]
        copies = block_copies(pdf["size"].to_numpy(), aim_of[None if pd.isna(name) else name], most)
        return pdf[["source", "block"]].assign(copies=copies)

    taken = stored(blocks.groupBy("source").applyInPandas(take, "source string, block int, copies long"), "mix-taken")
    counts = {r[0]: r[1] for r in taken.groupBy("source").agg(F.sum("copies")).collect()}
    quotas = np.array([counts[n] for n in names], np.int64)
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed))
    parts_of = {name: dealt[:, i] for i, name in enumerate(names)}

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, rng = permuted(pdf)
        out = pdf.loc[pdf.index.repeat(pdf["copies"])].copy()
        out["copy"] = out.groupby("block").cumcount()
        out = out.iloc[rng.permutation(len(out))]
        name = pdf["source"].iloc[0]
        out["shard"] = np.repeat(np.arange(shards), parts_of[None if pd.isna(name) else name])
        return out[["source", "block", "copy", "shard"]]

    plan = taken.groupBy("source").applyInPandas(draw, "source string, block int, copy int, shard int")
    aim_rows = spark.createDataFrame(list(zip(names, sizes, aims)), "name string, source_size long, target double")
    sized = sized.join(aim_rows, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    return sized, plan


def draw_documents(docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the ``plan`` of mix_sources() takes it, shuffled within shards.

    Keeps the columns of ``docs``. The rows come shard after shard, in random order within each; tasks take
    ranges of that order, so their number follows ``spark.sql.shuffle.partitions`` and no shard must fit one.
    """
    plan = plan.select(F.col("source").alias("__source"), F.col("block").alias("__block"), "copy", "shard")
    plan = stored(plan.toDF("__source", "__block", "__copy", "__shard"), "mix-plan")
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    names = docs.columns
    order = ["__shard", "__order", "__nth"]  # rows that repeat an id can part between tasks
    return (
        docs.withColumn("__nth", F.monotonically_increasing_id())
        .join(plan, F.col(source_col).cast("string").eqNullSafe(F.col("__source")) & (block == F.col("__block")))
        .withColumn("__order", F.xxhash64(id_col, "__copy", F.lit(seed)))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*[F.col(f"`{c}`") for c in names])
    )


def mixed_with_plan(docs: DataFrame, shards: int = 16, seed: int = 17, **options) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` and, from mix_sources(), every document with its source's size and target."""
    sized, plan = mix_sources(docs, shards=shards, seed=seed, **options)
    return draw_documents(docs, plan, seed, options.get("id_col", "doc_id"), options.get("source_col", "source")), sized


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, shuffled within shards."""
    return mixed_with_plan(docs, **options)[0]


def document_mix(spark, root: str) -> DataFrame:
    """Mix of ``documents``: how many words of each document the mix takes, repeats counted.

    The words are counted in the rows of the mix. Rows that repeat an id and source share what was taken of
    them by their sizes, since the mix takes them equally often.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed, sized = mixed_with_plan(docs)
    drawn = stored(mixed.select("doc_id", "source", word_count("text").alias("words")), "mix-drawn")
    same = F.struct("doc_id", "source", "words")
    copies = drawn.groupBy(same.alias("drawn")).agg(F.sum("words").alias("taken"))
    key = F.struct("doc_id", "source", F.col("size").alias("words"))
    rows = sized.groupBy(key.alias("row")).agg(F.count("*").alias("n"))
    each = rows.join(copies, F.col("row").eqNullSafe(F.col("drawn"))).select("row", F.expr("taken div n").alias("taken"))
    return sized.join(each, key.eqNullSafe(F.col("row")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )
