"""Vectorised text helpers shared by the corpus operators.

Tasks receive texts as Arrow arrays and work on their UTF-8 bytes with numpy, a few megabytes
at a time, so memory follows the slice (or one single long document), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelgrid.session import run_folder

SLICE_BYTES = 4 << 20

#: Maps A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: White space (0x20 and 0x09 to 0x0D) is 0, the rest as in LOWER; 0x00 moves to a byte that UTF-8 lacks.
SPACED_WORDS = LOWER.copy()
SPACED_WORDS[0] = 255
SPACED_WORDS[[32, *range(9, 14)]] = 0

#: Keeps digits, letters (A-Z as a-z) and every byte of a non-ASCII character; the rest is 0.
ALPHANUMERIC_WORDS = np.zeros(256, dtype=np.uint8)
ALPHANUMERIC_WORDS[48:58] = np.arange(48, 58)
ALPHANUMERIC_WORDS[97:123] = np.arange(97, 123)
ALPHANUMERIC_WORDS[65:91] = np.arange(97, 123)
ALPHANUMERIC_WORDS[128:] = np.arange(128, 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch root and read it back.

    This cuts the lineage: later jobs read the files, and a lost executor costs no recomputation.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and ``n + 1`` offsets of the texts in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about ``limit`` text bytes."""
    for batch in batches:
        at = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several texts: byte ranges, a 64-bit hash each, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_values() -> np.ndarray:
    return mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_BASE = 0x5851F42D4C957F2D
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + (64 << 10)), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges: a polynomial over prefix sums, so ranges may overlap."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix64((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_ranges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of the texts ``at`` in ``data``: runs of bytes other than 0."""
    inside = data != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = at[:-1] < at[1:]  # words do not run from one text into the next
    first[at[:-1][full]] = inside[at[:-1][full]]
    last[at[1:][full] - 1] = inside[at[1:][full] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, at: np.ndarray, kinds: np.ndarray) -> Words:
    """Words of the texts ``at`` in ``data``: runs of bytes that ``kinds`` does not map to 0."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    data = kinds[data]
    starts, ends = word_ranges(data, at)
    return Words(starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, at))
