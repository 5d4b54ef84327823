"""Sum counts of 64-bit keys over blocks of documents, and give each block the sums of its own keys.

A key can be a word, a pair of words or a piece of text. A block sends each of its keys once, packed with
the others of one range of keys (as differences, since they are sorted), so a key that is everywhere costs one entry a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

RANGE_KEYS = 1 << 20  # keys that are sorted at a time
PACKED = "bucket int, block int, keys binary, counts binary"


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers byte by byte: first all lowest bytes, last all highest, which are mostly 0."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def bucket_edges(keys: np.ndarray, buckets: int) -> list[int]:
    """Where each bucket's part of the sorted ``keys`` begins, and the end."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return [0, *np.searchsorted(keys, edges).tolist(), len(keys)]


def dealt(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket that has some of the sorted ``keys``."""
    at = bucket_edges(keys, buckets)
    some = [b for b in range(buckets) if at[b] < at[b + 1]]
    return pa.table({
        "bucket": pa.array(some, pa.int32()),
        "block": pa.array([block] * len(some), pa.int32()),
        "keys": pa.array([pack(np.diff(keys[at[b] : at[b + 1]], prepend=np.uint64(0))) for b in some], pa.binary()),
        "counts": pa.array([pack(counts[at[b] : at[b + 1]].astype(np.uint32)) for b in some], pa.binary()),
    })


def summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Total count of every key in a bucket's rows, row after row; first places of keys; ends of rows."""
    rows = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(c, np.uint32) for c in table["counts"].to_pylist()])
    ends = np.cumsum([len(k) for k in rows])
    # Sorted range by range, since sorting needs several times the memory of the keys.
    ranges, low, high = len(counts) // RANGE_KEYS + 1, min(int(k[0]) for k in rows), max(int(k[-1]) for k in rows)
    edges = np.array([low + (high - low) * r // ranges for r in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(k, edges), len(k)] for k in rows]) + (ends - [len(k) for k in rows])[:, None]
    keys, totals, firsts = np.concatenate(rows), np.empty(len(counts), np.int64), []
    del rows
    for r in range(ranges):
        at = np.concatenate([np.arange(a, b) for a, b in cuts[:, r : r + 2].tolist()])
        _, first, inverse = np.unique(keys[at], return_index=True, return_inverse=True)
        totals[at] = np.bincount(inverse, weights=counts[at]).astype(np.int64)[inverse]
        firsts.append(at[first])
    return totals, np.concatenate(firsts), ends.tolist()


def answers(asked: DataFrame) -> DataFrame:
    """Sums for the rows that dealt() made: ``bucket, block, sums`` in the order of their keys."""

    def answer(table: pa.Table) -> pa.Table:
        sums, _, ends = summed(table)
        parts = [pack(sums[a:b].astype(np.uint64)) for a, b in zip([0, *ends], ends)]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "sums": pa.array(parts, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, "bucket int, block int, sums binary")


def sums_of(answered: pa.Table, keys: np.ndarray) -> np.ndarray:
    """The sums for a block's sorted distinct ``keys`` from the answers to it."""
    order = np.argsort(answered["bucket"].to_numpy()).tolist()
    sums = np.concatenate([np.zeros(0, np.uint64), *(unpack(answered["sums"][i].as_py(), np.uint64) for i in order)])
    if len(sums) != len(keys):
        raise ValueError("a block's documents changed between two passes")
    return sums
