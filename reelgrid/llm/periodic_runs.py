"""Words that repeat with a short period, such as a phrase that a generator or a page template stutters.

The words of a text are compressed with Re-Pair: the most frequent pair of neighbouring symbols becomes a new
symbol until no pair occurs twice. A periodic stretch then lies across the inner boundary of some symbol. That
boundary is searched once per symbol, and what it gives holds at every place where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.text import mix64, slices, utf8, words

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"

#: White space (0x20 and 0x09 to 0x0D) is 0, the rest stays; 0x00 moves to a byte that UTF-8 lacks.
PLAIN_WORDS = np.arange(256, dtype=np.uint8)
PLAIN_WORDS[0] = 255
PLAIN_WORDS[[32, *range(9, 14)]] = 0

_BASE = 0x5851F42D4C957F2D
_AT_ONCE = 1 << 21


@dataclass
class Nodes:
    """Places of symbols in the sequence: symbol, first word, inner boundary, and end."""

    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The symbol for two neighbours."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + mix64(right + np.uint64(1)))


class Sequence:
    """Symbols with hashes of all their ranges."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        powers = np.full(len(symbols) + 1, _BASE, np.uint64)
        self.back = np.full(len(symbols) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` symbols from ``a`` on equal those from ``b`` on."""
        return (self.sums[a + n] - self.sums[a]) * self.back[a] == (self.sums[b + n] - self.sums[b]) * self.back[b]

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many symbols, ``most`` at most, are equal from ``a`` and ``b`` on (backwards: before them)."""
        n = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(n + step <= most)
            shift = -n[fits] - step if backwards else n[fits]
            n[fits[self.same(a[fits] + shift, b[fits] + shift, np.full(len(fits), step))]] += step
        return n


def grammar(symbols: np.ndarray) -> Iterator[Nodes]:
    """Compress with Re-Pair and yield every place where a pair became a symbol.

    In each round all pairs that are more frequent than their neighbours are replaced, so about
    log(n) rounds suffice; frequencies count in powers of two and ties go by the pair's hash. What is left
    when no pair occurs twice is joined two by two; those symbols occur once.
    """
    starts = np.arange(len(symbols) + 1)
    while len(symbols) > 1:
        pairs = _joined(symbols[:-1], symbols[1:])
        _, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        counts = counts[inverse]
        if counts.max() < 2:
            at = np.arange(0, len(pairs), 2)
        else:
            rank = np.frexp(counts)[1].astype(np.uint64) << np.uint64(57) | pairs >> np.uint64(7)
            rank[counts < 2] = 0
            best = rank > 0
            best[1:] &= rank[1:] >= rank[:-1]
            best[:-1] &= rank[:-1] >= rank[1:]
            at = np.flatnonzero(best)  # neighbours among these are equal pairs, as in "a a a": take every second
            opens = np.diff(at, prepend=-2) > 1
            at = at[(np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]) % 2 == 0]
        yield Nodes(pairs[at], starts[at], starts[at + 1], starts[at + 2])
        symbols = symbols.copy()
        symbols[at] = pairs[at]
        symbols, starts = np.delete(symbols, at + 1), np.delete(starts, at + 1)


def _crossing(text: Sequence, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs across the middles of the given ranges, as far as they lie in them: number of the range, start, length, period.

    A run of four periods has two whole ones on one side of the middle.
    """
    most = (end - start) // LEAST_PERIODS
    found, low = [np.zeros((4, 0), np.int64)], 0
    ends = np.cumsum(most)
    while low < len(most):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - most[low] + _AT_ONCE)))
        which = np.repeat(np.arange(low, high), most[low:high])
        period = np.arange(len(which)) - np.repeat(ends[low:high] - most[low:high] - (ends[low] - most[low]), most[low:high]) + 1
        for before in (True, False):
            anchor = middle[which] - period if before else middle[which]
            inside = anchor - period >= start[which] if before else anchor + 2 * period <= end[which]
            at = np.flatnonzero(inside)
            other = anchor[at] - period[at] if before else anchor[at] + period[at]
            at = at[text.symbols[anchor[at]] == text.symbols[other]]
            other = anchor[at] - period[at] if before else anchor[at] + period[at]
            at = at[text.same(anchor[at], other, period[at])]
            w, q, x = which[at], period[at], anchor[at]
            back = text.shared(x, x + q, x - start[w], backwards=True)
            on = text.shared(x, x + q, end[w] - x - q)
            long = back + on + q >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            found.append(np.stack([w, x - back, back + on + q, q])[:, long])
        low = high
    return _least_periods(np.concatenate(found, axis=1))


def _least_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs over the same stretch keep the one with the least period."""
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(axis=0)
    return runs[:, new]


def _merged(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Join runs of one period that share at least a period; columns start, length, period, by start."""
    order = np.lexsort((start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    far = int(end.max(initial=0)) + 1
    level = np.cumsum(np.diff(period, prepend=period[:1]) != 0) * far
    reached = np.maximum.accumulate(end + level) if len(end) else end
    opens = np.ones(len(end), bool)
    opens[1:] = start[1:] + level[1:] > reached[:-1] - period[1:]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(end))[: len(first)] - 1
    runs = np.stack([np.zeros(len(first), np.int64), start[first], (reached - level)[last] - start[first], period[first]])
    runs = _least_periods(runs)[1:]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def runs_in(symbols: np.ndarray) -> np.ndarray:
    """All runs in a sequence of 64-bit symbols: columns start, length, period, by start and period."""
    if len(symbols) < LEAST_WORDS:
        return np.zeros((3, 0), np.int64)
    # Each pair of neighbours in a run occurs three times at least, so only stretches of such pairs are searched.
    _, inverse, counts = np.unique(_joined(symbols[:-1], symbols[1:]), return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], counts[inverse] >= LEAST_PERIODS - 1, [False]])))
    first, last = edges[::2], edges[1::2] + 1
    long = last - first >= LEAST_WORDS
    first, last = first[long], last[long]
    if not len(first):
        return np.zeros((3, 0), np.int64)
    size = last - first + 1  # one symbol of its own ends each stretch
    ends = np.cumsum(size)
    place = np.arange(ends[-1]) + np.repeat(first - ends + size, size)
    stretch = symbols[np.minimum(place, len(symbols) - 1)]
    stretch[ends - 1] = mix64(np.arange(len(ends), dtype=np.uint64) ^ np.uint64(0xC2B2AE3D27D4EB4F))
    text, out = Sequence(stretch), []
    for nodes in grammar(stretch):
        own = np.searchsorted(ends, nodes.middle, side="right")
        start, end = np.maximum(nodes.start, (ends - size)[own]), np.minimum(nodes.end, ends[own] - 1)
        _, once, inverse, n = np.unique(nodes.symbol, return_index=True, return_inverse=True, return_counts=True)
        which, at, length, period = _crossing(text, start[once], nodes.middle[once], end[once])
        copies = n[which]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        symbol = np.repeat(which, copies)
        places = np.argsort(inverse, kind="stable")[(np.cumsum(n) - n)[symbol] + nth]
        moved = np.repeat(at - nodes.start[once][which], copies) + nodes.start[places]
        out.append(np.stack([moved, np.repeat(length, copies), np.repeat(period, copies)]))
    start, length, period = _merged(*np.concatenate(out, axis=1))
    return np.stack([place[start], length, period])


def _collapsed(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.searchsorted(bounds, np.arange(len(starts)), side="right")[kept]
    more = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
    edges = np.zeros(len(data) + 2, np.int8)
    np.add.at(edges, starts[kept], 1)
    np.subtract.at(edges, ends[kept] + more, 1)
    out = np.cumsum(edges[: len(data)], dtype=np.int8) > 0
    spaced = np.where(PLAIN_WORDS[data] == 0, np.uint8(32), data)[out]
    offsets = np.concatenate([[0], np.cumsum(out)])[at].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(offsets), pa.py_buffer(spaced))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = utf8(batch.column("text"))
        found = words(data, at, PLAIN_WORDS)
        text = np.repeat(np.arange(len(at) - 1), np.diff(found.bounds))
        start, length, period = runs_in(mix64(found.hashes ^ mix64(text + np.uint64(1))))
        repeats = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(repeats, start + period, 1)
        np.subtract.at(repeats, start + length, 1)
        kept = np.flatnonzero(np.cumsum(repeats)[:-1] == 0)
        own = np.searchsorted(found.bounds, start, side="right") - 1
        rows = pa.StructArray.from_arrays([pa.array(start - found.bounds[own]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(start, found.bounds).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, rows), _collapsed(data, at, found.starts, found.ends, found.bounds[1:], kept)],
            ["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words that repeat at least four times in a row, and the texts without the repeats.

    Words are what white space separates, numbered from 0. A run is a longest stretch of words with one least
    period, at least four periods and six words long. Returns one row per row of ``docs``: ``doc_id, runs``
    (start, length and period in words, by start and period) and ``collapsed``, the words outside the
    repeats joined by one space: each run keeps its first period.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Ids may be null or repeat;
    rows are never compared with each other. An empty table gives an empty table; other columns are ignored.
    Words and stretches are compared by 64-bit hashes. Memory follows a few megabytes of text or the longest one.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(_search, f"doc_id {dict(slim.dtypes)['doc_id']}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per text from the result of periodic_runs(): its longest run, and checksums of runs and text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
