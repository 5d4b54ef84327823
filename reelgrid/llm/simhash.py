"""Near duplicates by SimHash: fingerprints that differ in few bits are linked."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.components import components
from reelgrid.llm.exact_dedup import single_spaced
from reelgrid.llm.text import LOWER, SPACED_WORDS, slices, stored, utf8, word_ranges

SHINGLE = 4
MOST_BITS = 4
SEED = 42
SLICE = 1 << 20  # bytes of short texts that are read at a time
PIECE = 1 << 16  # shingles that are hashed at a time


def fingerprint(text: memoryview, starts: np.ndarray, ends: np.ndarray) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes of the given byte ranges."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):  # so that a very long text needs little more memory than its bytes
        ranges = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in ranges], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">u8")[0])


def _fingerprints(shingle: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            data, at = single_spaced(*utf8(batch.column("text")))
            starts, ends = word_ranges(SPACED_WORDS[data], at)
            bounds = np.searchsorted(starts, at).tolist()
            text, out = memoryview(LOWER[data]), []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if lo == hi:
                    out.append(0)
                    continue
                n = max(1, hi - lo - shingle + 1)
                out.append(fingerprint(text, starts[lo : lo + n], ends[hi - n : hi]))
            marks = pa.array(np.array(out, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], ["doc_id", "fingerprint"])

    return task


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SimHash of each text over its runs of ``shingle`` words, repeats included: ``doc_id, fingerprint``.

    A text of fewer words is one shingle; a text without words (or null) has fingerprint 0.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(_fingerprints(shingle), f"doc_id {dict(slim.dtypes)['doc_id']}, fingerprint long")


def bit_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64))


def spanning_links(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join the values as all pairs within ``most_bits`` would, one for each joined value."""
    left, links = values, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = bit_distance(left, (value := queue.pop())) <= most_bits
            found, left = left[near], left[~near]
            links += [(int(value), int(x)) for x in found]
            queue.extend(found)
    return links


def _linker(most_bits: int):
    def link(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n = np.diff(np.append(first, len(keys)))
        two = first[n == 2]
        a, b = values[two], values[two + 1]
        # Count filter: bytes that agree in place; each of most_bits bits can spoil one of 8.
        agree = (np.bitwise_xor(a, b).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) if len(a) else np.zeros(0)
        near = (agree >= 8 - most_bits) & (bit_distance(a, b) <= most_bits)
        more = [x for i, k in zip(first[n > 2].tolist(), n[n > 2].tolist()) for x in spanning_links(values[i : i + k], most_bits)]
        more = np.array(more, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(np.append(a[near], more[:, 0])), pa.array(np.append(b[near], more[:, 1]))], ["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the posting list that may go on in the next batch
        for batch in batches:
            keys, values = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "value"))
            if not len(keys):
                continue
            if held and keys[-1] == held[0][0][0]:
                held.append((keys, values))
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            done = [*held, (keys[:last], values[:last])]
            if sum(len(k) for k, _ in done):
                yield link(*(np.concatenate(x) for x in zip(*done)))
            held = [(keys[last:], values[last:])]
        if held:
            yield link(*(np.concatenate(x) for x in zip(*held)))

    return task


def near_links(values: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links among distinct 64-bit ``value``s that join all within ``most_bits`` bits: columns ``a, b``.

    Two such values agree in at least ``8 - most_bits`` of their 8 bytes, in place. The inverted index
    therefore has a posting list for each choice of that many places and their bytes. A list's pairs
    are tallied and verified where it lies; it gives one link for each value it joins, not all pairs.
    """
    if not 0 <= most_bits < 8:
        raise ValueError("most_bits must be between 0 and 7")
    masks = [reduce(int.__or__, (0xFF << 8 * i for i in places)) for places in combinations(range(8), 8 - most_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    index = values.select(lists.alias("key"), "value").repartition("key").sortWithinPartitions("key")
    return index.mapInArrow(_linker(most_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE,
    most_bits: int = MOST_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fingerprint`` (16 hex digits) ``, component_id``.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked, and links are
    followed; ``component_id`` is the smallest id in the group. Equal fingerprints are compared once,
    so thousands of copies cost as much as one document.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Repeated rows each
    keep their row. Null ids are linked, but name a group only if it has no other id. An empty table gives
    an empty table; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = components(near_links(distinct.select("value"), most_bits))
    named = distinct.join(joined, F.col("value") == F.col("node"), "left").select("value", "first", F.coalesce("component", "value").alias("component"))
    smallest = named.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, F.col("component") == F.col("of")).select("value", "component_id")
    return marked.join(classes, F.col("fingerprint") == F.col("value")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_copies(spark, root: str) -> DataFrame:
    """SimHash groups of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
