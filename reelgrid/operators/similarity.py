"""Near-duplicate detection of texts by word-shingle Jaccard similarity, at scale.

1. Each text becomes its set of word 3-shingles, kept as 64-bit hashes (built-in array functions, no UDF).
2. Texts with identical shingle sets are collapsed to one set key, so exact copies cost
   one signature and their pairs come straight from the key (similarity 1).
3. MinHash signatures (``bands * rows`` seeded 64-bit hashes, minimum over the set) are
   cut into bands; two sets become candidates when all hashes of some band agree. With
   4 rows and 16 bands a pair at similarity 0.9 is missed with probability about 4e-8,
   while a pair at 0.3 becomes a candidate with probability about 0.12.
4. Every candidate's similarity is computed exactly from the two sets, and only pairs at
   or above ``min_similarity`` are kept, so no reported pair or value is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.operators.graph import connected_components
from reelgrid.session import written


def words_of(text: Column) -> Column:
    """Lower-cased words of ``text``, split on (Unicode) white space."""
    return F.split(F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")), r"(?U)\s+")


def shingles_of(words: Column, width: int = 3) -> Column:
    """Distinct ``width``-word shingles of a word array with at least ``width`` words.

    The array is zipped with itself shifted by 1..width-1 words, so the shingles are built
    in one linear pass. Pass a column that holds the words, not the split expression, so
    the text is not split again for every shifted copy.
    """
    n = F.greatest(F.size(words) - (width - 1), F.lit(1))
    shifted = [F.slice(words, k + 1, n).alias(f"w{k}") for k in range(width)]
    return F.array_distinct(
        F.transform(F.arrays_zip(*shifted), lambda z: F.concat_ws(" ", *[z[f"w{k}"] for k in range(width)]))
    )


def word_shingles(df: DataFrame, key: str, text: str, width: int = 3) -> DataFrame:
    """``(k, sh)``: sorted 64-bit hashes of the distinct word shingles of each text with at least ``width`` words."""
    words = df.select(F.col(key).alias("k"), words_of(F.col(text)).alias("__words"))
    return words.where(F.size("__words") >= width).select(
        "k", F.array_sort(F.array_distinct(F.transform(shingles_of(F.col("__words"), width), lambda s: F.xxhash64(s)))).alias("sh"))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def minhash_bands(sets: DataFrame, key: str, shingles: str, bands: int, rows: int) -> DataFrame:
    """``(key, bkey)``: per set, ``bands`` band keys, each a hash of the band's number and ``rows``
    MinHash values. A set is one row, so its minima are taken where it is read, and only band keys are exchanged."""
    factors = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(1)
            hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            starts = np.cumsum([0, *lists.value_lengths().to_numpy()[:-1]])
            keys = np.empty((batch.num_rows, bands), np.uint64)
            for band in range(bands):
                found = np.full(batch.num_rows, band, np.uint64)
                for factor in factors[band * rows:(band + 1) * rows]:
                    found = _mixed(found ^ np.minimum.reduceat(_mixed(hashes * factor), starts))
                keys[:, band] = found
            owners = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), bands)))
            yield pa.RecordBatch.from_arrays([owners, pa.array(keys.ravel().view(np.int64))], [key, "bkey"])

    schema = T.StructType([sets.schema[key], T.StructField("bkey", T.LongType())])
    return sets.where(F.size(shingles) > 0).select(key, shingles).mapInArrow(run, schema)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return (inter / (F.size(a) + F.size(b) - inter)).cast("double")


def similar_sets(
    docs: DataFrame, key: str, text: str, min_similarity: float, width: int = 3, bands: int = 16, rows: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """``(k, set_key)``: each key's shingle set, equal sets being one; and ``(sa, sb, similarity)``: the
    pairs of different sets with Jaccard similarity at least ``min_similarity``."""
    sh = word_shingles(docs, key, text, width)
    # Written once to the shared folder: both the members and the sets read it. Keys are 16 bytes, since each is sent once a band.
    sh = written(sh.withColumn("set_key", F.unhex(F.md5(F.concat_ws(",", F.col("sh").cast("array<string>"))))), "shingles")
    members = sh.select("k", "set_key").distinct()
    sets = written(sh.groupBy("set_key").agg(F.first("sh").alias("sh")), "shingle_sets")
    banded = minhash_bands(sets, "set_key", "sh", bands, rows)
    cand = (
        banded.alias("x").join(banded.alias("y"), "bkey")
        .where(F.col("x.set_key") < F.col("y.set_key"))
        .select(F.col("x.set_key").alias("sa"), F.col("y.set_key").alias("sb")).distinct()
    )
    scored = (
        cand.join(sets.select(F.col("set_key").alias("sa"), F.col("sh").alias("sh_a")), "sa")
        .join(sets.select(F.col("set_key").alias("sb"), F.col("sh").alias("sh_b")), "sb")
        .select("sa", "sb", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    return members, scored


def near_duplicate_groups(docs: DataFrame, key: str, text: str, min_similarity: float = 0.8) -> DataFrame:
    """``key, component``: the smallest key that each text reaches over pairs of at least
    ``min_similarity``. Equal texts are linked through their set, not in pairs. Texts of fewer than
    three words are left out."""
    members, scored = similar_sets(docs, key, text, min_similarity)
    # A set's first text also joins the sets similar to its own, which links the two sets.
    first = members.groupBy("set_key").agg(F.min("k").alias("k"))
    bridges = scored.join(first, F.col("sa") == F.col("set_key")).select("k", F.col("sb").alias("set_key"))
    links = members.unionByName(bridges).select(F.col("k").alias("item"), F.col("set_key").alias("grp"))
    return connected_components(links).withColumnRenamed("item", key)


def near_duplicate_pairs(
    docs: DataFrame, key: str, text: str, min_similarity: float = 0.7, width: int = 3,
    bands: int = 16, rows: int = 4,
) -> DataFrame:
    """Pairs ``key_a < key_b`` of different keys whose texts' shingle sets have Jaccard
    similarity at least ``min_similarity``; one row per pair with its highest similarity.

    Texts with fewer than ``width`` words are ignored.
    """
    members, scored = similar_sets(docs, key, text, min_similarity, width, bands, rows)
    across = (
        scored.join(members.select(F.col("set_key").alias("sa"), F.col("k").alias("ka")), "sa")
        .join(members.select(F.col("set_key").alias("sb"), F.col("k").alias("kb")), "sb")
        .select("ka", "kb", "similarity")
    )
    within = (
        members.alias("x").join(members.alias("y"), "set_key")
        .where(F.col("x.k") < F.col("y.k"))
        .select(F.col("x.k").alias("ka"), F.col("y.k").alias("kb"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within).where(F.col("ka") != F.col("kb"))
    return pairs.groupBy(
        F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b")
    ).agg(F.max("similarity").alias("similarity"))
