"""Remove every byte that a long string seen earlier covers, by merged Burrows-Wheeler transforms.

Three passes over blocks of documents share one exchange of the texts:

1. Each window of ``length`` bytes is filed under the least hash of its 32-byte pieces, which equal
   windows share. Neighbouring windows mostly share it too and form one piece of text. Hashes that
   very many texts have come last, so the windows around a common phrase are filed by what surrounds
   it. Blocks learn which of these keys occur more than once in the whole corpus.
2. Only pieces under such keys are sent to the key's bucket, equal pieces of a block once. A bucket
   sorts the suffixes of small shards, merges the shards' transforms and reads the repeats off the
   merged order.
3. Blocks get back the byte ranges that stand earlier and cut them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.tally import PACKED, answers, bucket_edges, dealt, sums_of
from reelgrid.llm.text import mix64, range_hashes, slices, task_count, utf8

LENGTH = 100
GRAM = 32  # bytes under one hash
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 19
SAMPLE = 0.001  # share of the texts in which frequent hashes are looked for
OFTEN = 25  # texts of the sample that make a hash frequent: about 4 MB of pieces under one key
NONE = np.zeros(0, np.uint64)
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # the least of many hashes is low; times this it can be anywhere
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def joined(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Copies of byte ranges of ``data`` in a row."""
    view = memoryview(data)
    return np.frombuffer(b"".join([view[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist())]), np.uint8)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit gear hash of the 32 bytes from each place on (fewer at the end of ``data``)."""
    h, width = _GEAR[data], 1
    while width < GRAM:
        longer = h << np.uint64(width)
        longer[:-width] += h[width:]
        h, width = longer, 2 * width
    return h


def filing_hashes(data: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """gram_hashes() in an order that puts the sorted ``frequent`` ones after all others."""
    h = gram_hashes(data)
    if len(frequent):
        marks = np.zeros(1 << 16, bool)
        marks[frequent >> np.uint64(48)] = True
        some = np.flatnonzero(marks[h >> np.uint64(48)])
        place = np.minimum(np.searchsorted(frequent, h[some]), len(frequent) - 1)
        some = some[frequent[place] == h[some]]
        h >>= np.uint64(1)
        h[some] |= np.uint64(1 << 63)
    return h


def frequent_hashes(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of 32-byte pieces that very many different texts have, judged by a sample.

    They only decide where windows are compared, not which are equal.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                if len(data) >= GRAM:
                    found = np.unique(gram_hashes(data)[: len(data) - GRAM + 1])
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    sample = texts.select("text").sample(SAMPLE, seed=1).distinct()
    found = sample.mapInArrow(distinct, "hash long").groupBy("hash").count().where(F.col("count") >= OFTEN)
    return np.sort(np.array([r[0] for r in found.select("hash").collect()], np.int64).view(np.uint64))


def pieces(data: np.ndarray, at: np.ndarray, length: int, frequent: np.ndarray = NONE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one least hash: their first windows, numbers of windows, the hashes, and which may repeat in themselves.

    If two windows of a run are equal, the first place of the least hash in the earlier one lies before the
    later one. So a run can only repeat in itself if the least hash starts a window of it other than the last.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), NONE, np.zeros(0, bool)
    hashes = filing_hashes(data, frequent)[: len(data) - GRAM + 1]
    least, width, span = hashes, 1, length - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    changes = np.flatnonzero(least[1:] != least[:-1]) + 1
    inner = at[:-1][at[:-1] < len(least)]
    closed = np.maximum(at[1:] - length + 1, at[:-1])  # windows from here on leave the text
    starts = np.unique(np.concatenate([[0], changes, inner, closed[closed < len(least)]]))
    ends = np.append(starts[1:], len(least))
    inside = starts + length <= at[np.searchsorted(at, starts, side="right")]
    starts, ends = starts[inside], ends[inside]
    leading = np.concatenate([[0], np.cumsum(hashes[: len(least)] == least)])
    return starts, ends - starts, least[starts] * SPREAD, leading[ends - 1] > leading[starts]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``data``, sorted by at least the ``depth`` bytes from there on; the end is followed by the start."""
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key |= np.roll(data, -i).astype(np.uint64) << np.uint64(56 - 8 * i)
    width = 8
    while True:
        order = np.argsort(key)
        if width >= depth:
            return order
        by_key = key[order]
        ranks = np.zeros(len(data), np.uint64)
        ranks[order] = np.concatenate([[0], np.cumsum(by_key[1:] != by_key[:-1])]).astype(np.uint64)
        key = ranks << np.uint64(32) | np.roll(ranks, -width)
        width *= 2


def merged_repeats(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of ``shards``; returns all places in merged order, and their groups.

    Places of one group are followed by the same ``depth`` bytes. Every shard is sorted on its own. Then
    only the interleaving of the shards is refined: sorting it by the two bytes before each suffix (the
    transform) orders it by two bytes more, and a group splits where those bytes differ. No suffix is
    compared again. ``depth`` must be even; places count through the concatenated shards.
    """
    orders = [suffix_order(s, depth + 2) for s in shards]
    bases = np.cumsum([0, *map(len, shards)])
    before = []  # for each suffix in its shard's order, the two bytes before it
    for s, order in zip(shards, orders):
        s = s.astype(np.uint16)
        before.append((np.roll(s, 2) << np.uint16(8) | np.roll(s, 1))[order])
    shard = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), [len(s) for s in shards])
    group = np.zeros(len(shard), np.int32)
    here = [shard == i for i in range(len(shards))]
    two = np.zeros(len(shard), np.uint16)
    for _ in range(depth // 2):
        for own, bytes_ in zip(here, before):
            two[own] = bytes_
        order = np.argsort(two, kind="stable")
        shard, group, sorted_two = shard[order], group[order], two[order]
        opens = (group[1:] != group[:-1]) | (sorted_two[1:] != sorted_two[:-1])
        group[0], group[1:] = 0, np.cumsum(opens, dtype=np.int32)
        here = [shard == i for i in range(len(shards))]
    places = np.zeros(len(shard), np.int64)
    for own, order, base in zip(here, orders, bases):
        places[own] = order + base
    return places, group


def _sorted_rows(table: pa.Table) -> pa.Table:
    """A block's rows in an order that does not depend on how they arrived."""
    return table.take(pc.sort_indices(table, [("doc", "ascending"), ("copy", "ascending")]))


def _block_pieces(table: pa.Table, length: int, frequent: np.ndarray) -> Iterator[tuple]:
    first = 0
    for batch in slices(iter(_sorted_rows(table).to_batches()), limit=2 << 20):
        data, at = utf8(batch.column("text"))
        yield first, batch, data, at, *pieces(data, at, length, frequent)
        first += batch.num_rows


def _keys(table: pa.Table, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a block's pieces, and how many pieces have them; one that may repeat in itself counts twice."""
    found, counts = [NONE], [np.zeros(0, np.int64)]
    for *_, own, twice in _block_pieces(table, length, frequent):
        found.append(own)
        counts.append(1 + twice)
    keys, inverse = np.unique(np.concatenate(found), return_inverse=True)
    return keys, np.bincount(inverse, weights=np.concatenate(counts), minlength=len(keys))


PIECES = "bucket int, block int, docs binary, copies binary, starts binary, windows binary, keys binary, digests binary, text binary"
RANGES = "block int, docs binary, copies binary, starts binary, ends binary"


def _ranges(block: int, docs, copies, starts, ends) -> pa.Table:
    columns = {"docs": docs, "copies": copies, "starts": starts, "ends": ends}
    return pa.table({"block": pa.array([block], pa.int32())} | {k: pa.array([v.astype(np.int64).tobytes()], pa.binary()) for k, v in columns.items()})


def earlier_windows(text: np.ndarray, sizes: np.ndarray, keys: np.ndarray, place: np.ndarray, length: int, frequent: np.ndarray = NONE) -> tuple[np.ndarray, np.ndarray]:
    """Windows of distinct pieces that stand earlier: piece numbers and offsets.

    ``text`` has the pieces in a row, ``sizes`` bytes each; ``place`` has a row (document, copy, start) for
    each piece. Pieces can only share windows with others under their key, or with themselves if the
    32 bytes that gave the key occur twice in them; the rest is left out.
    """
    none = np.zeros(0, np.int64)
    if not len(sizes):
        return none, none
    starts = np.cumsum(sizes) - sizes
    _, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.zeros(len(sizes), bool)
    for some in np.split(np.arange(len(sizes)), np.unique(np.searchsorted(starts, np.arange(SHARD_BYTES, len(text), SHARD_BYTES)))):
        if len(some):
            a = starts[some[0]]
            found = filing_hashes(text[a : starts[some[-1]] + sizes[some[-1]]], frequent) * SPREAD == np.repeat(keys[some], sizes[some])
            again[some] = np.add.reduceat(found.astype(np.int32), starts[some] - a) > 1
    chosen = np.flatnonzero((n[inverse] > 1) | again)
    if not len(chosen):
        return none, none
    chosen = chosen[np.argsort(keys[chosen], kind="stable")]  # a key's pieces come together
    out, at = [], 0
    bytes_before = np.cumsum(sizes[chosen])
    while at < len(chosen):  # a few shards at a time, cut between keys
        end = int(np.searchsorted(bytes_before, (bytes_before[at - 1] if at else 0) + 4 * SHARD_BYTES, side="right"))
        end = int(np.searchsorted(keys[chosen], keys[chosen[max(end, at + 1) - 1]], side="right"))
        own = chosen[at:end]
        at = end
        size = sizes[own]
        first = np.cumsum(size) - size
        own_text = joined(text, starts[own], size)
        cuts = np.unique(np.searchsorted(first, np.arange(SHARD_BYTES, len(own_text), SHARD_BYTES)))
        shards = np.split(own_text, first[cuts[(cuts > 0) & (cuts < len(first))]])
        places, group = merged_repeats(shards, length)
        piece = np.searchsorted(first, places, side="right") - 1
        offset = places - first[piece]
        whole = offset + length <= size[piece]
        piece, offset, group = own[piece[whole]], offset[whole], group[whole]
        shared = np.bincount(group)[group] > 1
        piece, offset, group = piece[shared], offset[shared], group[shared]
        if not len(piece):
            continue
        where = place[piece, 0], place[piece, 1], place[piece, 2] + offset
        order = np.lexsort((where[2], where[1], where[0], group))
        g = group[order]
        leads = np.concatenate([[True], g[1:] != g[:-1]])
        lead = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
        later = np.any([w[order] != w[lead] for w in where], axis=0)
        out.append((piece[order[later]], offset[order[later]]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (none, none)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out of each text of ``docs`` every byte that a ``length``-byte string seen earlier covers.

    Earlier means in a document with a smaller (whole-number) id, or further left in the same one. Texts are
    UTF-8 bytes and strings do not run from one into the next. All strings are judged on the input.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) ``, kept`` (the
    remaining bytes). Null texts are empty. A null id counts as the smallest. Of rows that repeat an id, the one
    whose text has the smaller hash is earlier, and rows equal in both count as one document. An empty table
    gives an empty table; other columns are ignored. ``length`` is even and more than 32.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = slim.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(int(size // BLOCK_BYTES) + 1, task_count(spark))
    buckets = blocks
    slim = slim.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("copy"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    )

    frequent = frequent_hashes(slim)

    def ask(table: pa.Table) -> pa.Table:
        return dealt(table["block"][0].as_py(), *_keys(table, length, frequent), buckets)

    def send(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        keys, _ = _keys(table, length, frequent)
        often = keys[sums_of(answered, keys) > 1]
        parts, texts = [], []
        for _, batch, data, at, starts, windows, own, _ in _block_pieces(table, length, frequent):
            if len(often):
                place = np.minimum(np.searchsorted(often, own), len(often) - 1)
                some = often[place] == own
                starts, windows, own = starts[some], windows[some], own[some]
                text = np.searchsorted(at, starts, side="right") - 1
                doc, copy = (batch.column(c).to_numpy()[text] for c in ("doc", "copy"))
                ends = starts + windows + length - 1
                parts.append(np.array([doc, copy, starts - at[text], windows, own.view(np.int64), range_hashes(data, starts, ends).view(np.int64)]))
                texts.append(joined(data, starts, ends - starts))
        if not parts:
            return pa.table({n: pa.array([], pa.binary() if i > 1 else pa.int32()) for i, n in enumerate(("bucket", "block", "docs", "copies", "starts", "windows", "keys", "digests", "text"))})
        doc, copy, start, windows, own, digest = np.concatenate(parts, axis=1)
        text, size = np.concatenate(texts), windows + length - 1
        # Rows come in order of document and place, so the first of equal pieces is the earliest.
        order = np.lexsort((np.arange(len(own)), digest, own.view(np.uint64)))
        repeats = np.concatenate([[False], (digest[order][1:] == digest[order][:-1]) & (own[order][1:] == own[order][:-1])])
        lead = order[np.flatnonzero(~repeats)[np.cumsum(~repeats) - 1]]
        same_place = (doc[order] == doc[lead]) & (copy[order] == copy[lead]) & (start[order] == start[lead])
        later, order = order[repeats & ~same_place], order[~repeats]
        first = np.cumsum(size) - size
        edges = bucket_edges(own[order].view(np.uint64), buckets)
        rows = []
        for bucket, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                o = order[a:b]
                rows.append((bucket, *(x[o].tobytes() for x in (doc, copy, start, windows, own, digest)), joined(text, first[o], size[o]).tobytes()))
        # The block's own later copies of a piece go back to it by a bucket of its own.
        rows.append((buckets + block, *(x[later].tobytes() for x in (doc, copy, start, windows, own, digest)), b""))
        columns = list(zip(*rows))
        return pa.table({
            "bucket": pa.array(columns[0], pa.int32()), "block": pa.array([block] * len(rows), pa.int32()),
            **{n: pa.array(c, pa.binary()) for n, c in zip(("docs", "copies", "starts", "windows", "keys", "digests", "text"), columns[1:])},
        })

    def find(table: pa.Table) -> pa.Table:
        doc, copy, start, windows, own, digest = (
            np.concatenate([np.frombuffer(x, np.int64) for x in table[c].to_pylist()]) for c in ("docs", "copies", "starts", "windows", "keys", "digests")
        )
        block = np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["docs"].to_pylist()])
        if table["bucket"][0].as_py() >= buckets:
            return _ranges(int(table["block"][0].as_py()), doc, copy, start, start + windows + length - 1)
        text = np.concatenate([np.frombuffer(x, np.uint8) for x in table["text"].to_pylist()])
        size = windows + length - 1
        first = np.cumsum(size) - size
        order = np.lexsort((start, copy, doc, digest, own))
        repeats = np.concatenate([[False], (digest[order][1:] == digest[order][:-1]) & (own[order][1:] == own[order][:-1])])
        lead = order[np.flatnonzero(~repeats)[np.cumsum(~repeats) - 1]]
        same_place = (doc[order] == doc[lead]) & (copy[order] == copy[lead]) & (start[order] == start[lead])
        later, kept = order[repeats & ~same_place], np.sort(order[~repeats])
        place = np.array([doc[kept], copy[kept], start[kept]]).T
        piece, offset = earlier_windows(joined(text, first[kept], size[kept]), size[kept], own[kept].view(np.uint64), place, length, frequent)
        order = np.lexsort((offset, piece))
        piece, offset = piece[order], offset[order]
        opens = np.concatenate([[True], (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)])[: len(piece)]
        a = np.flatnonzero(opens)
        b = np.append(a[1:], len(piece)) - 1 if len(a) else a
        hit = kept[piece[a]]
        numbers = np.concatenate([later, hit])
        starts = np.concatenate([start[later], start[hit] + offset[a]])
        ends = np.concatenate([start[later] + size[later], start[hit] + offset[b] + length])
        order = np.argsort(block[numbers], kind="stable")
        blocks_, first = np.unique(block[numbers][order], return_index=True)
        parts = np.split(order, first[1:]) if len(first) else []
        return pa.concat_tables([
            _ranges(-1, *[own[:0]] * 4), *(_ranges(int(x), doc[numbers[o]], copy[numbers[o]], starts[o], ends[o]) for x, o in zip(blocks_, parts))
        ])

    def cut(table: pa.Table, ranges: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        doc, copy, start, end = (
            np.concatenate([none, *(np.frombuffer(x, np.int64) for x in ranges[c].to_pylist())]) for c in ("docs", "copies", "starts", "ends")
        )
        spans: dict[tuple, list] = {}
        order = np.lexsort((start, copy, doc))
        for d, c, a, b in zip(*(x[order].tolist() for x in (doc, copy, start, end))):
            own = spans.setdefault((d, c), [])
            if own and a <= own[-1][1]:
                own[-1][1] = max(b, own[-1][1])
            else:
                own.append([a, b])
        removed, counts, kept, sizes = [], [], [], []
        for d, c, text in zip(*(table[x].to_pylist() for x in ("doc", "copy")), table["text"].cast(pa.large_binary()).to_pylist()):
            own, at, parts = spans.get((d, c), []), 0, []
            for a, b in own:
                parts.append(text[at:a])
                at = b
            kept.append(b"".join([*parts, text[at:]]))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            counts.append(len(own))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": sizes, "n_removed": removed, "n_spans": counts, "kept": pa.array(kept, pa.binary())})

    by_block = slim.groupBy("block")
    answered = answers(by_block.applyInArrow(ask, PACKED))
    sent = by_block.cogroup(answered.groupBy("block")).applyInArrow(send, PIECES)
    ranges = sent.groupBy("bucket").applyInArrow(find, RANGES).where("block >= 0")
    return by_block.cogroup(ranges.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark, root: str) -> DataFrame:
    """What remains of each of the ``documents`` without 100-byte strings that stand earlier."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
