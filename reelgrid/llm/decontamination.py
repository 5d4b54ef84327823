"""Find benchmark text in documents: an exact containment join on the rarest word of each window."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.text import ALPHANUMERIC_WORDS, slices, utf8, words

WINDOW = 10
BLOCK_BYTES = 32 << 20  # benchmark text that tasks hold at a time


@dataclass
class Windows:
    """Windows of benchmark words, each filed under its rarest word."""

    keys: np.ndarray  # sorted distinct rarest words
    first: np.ndarray  # windows of key k: first[k] to first[k + 1]
    offset: np.ndarray  # place of the rarest word in the window
    length: np.ndarray
    words: np.ndarray  # windows x WINDOW, padded with 0
    item: np.ndarray


def item_windows(ids: list, texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words of each item, or all words of a shorter one: words, lengths, item numbers."""
    found = words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC_WORDS)
    rows, lengths, items = [], [], []
    for i in range(len(ids)):
        own = found.hashes[found.bounds[i] : found.bounds[i + 1]]
        for start in range(max(1, len(own) - size + 1) if len(own) else 0):
            run = own[start : start + size]
            rows.append(np.pad(run, (0, size - len(run))))
            lengths.append(len(run))
            items.append(i)
    return np.array(rows, np.uint64).reshape(-1, size), np.array(lengths, np.int64), np.array(items, np.int64)


def by_rarest_word(runs: np.ndarray, lengths: np.ndarray, items: np.ndarray, vocabulary: np.ndarray, counts: np.ndarray) -> Windows:
    """File each window under the word that documents have least often.

    A document contains a window only if it has all its words, so one word, the rarest, is the whole
    prefix that a containment of 1 needs.
    """
    often = counts[np.minimum(np.searchsorted(vocabulary, runs), len(vocabulary) - 1)].astype(np.float64)
    often[np.arange(runs.shape[1]) >= lengths[:, None]] = np.inf
    offset = often.argmin(axis=1)
    key = runs[np.arange(len(runs)), offset]
    order = np.argsort(key, kind="stable")
    keys, first = np.unique(key[order], return_index=True)
    return Windows(keys, np.append(first, len(order)), offset[order], lengths[order], runs[order], items[order])


def _find(values: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``values`` that hold one of ``sorted_keys``, and which one."""
    at = np.searchsorted(sorted_keys, values)
    at[at == len(sorted_keys)] = 0
    places = np.flatnonzero(sorted_keys[at] == values)
    return places, at[places]


def occurrences(hashes: np.ndarray, bounds: np.ndarray, table: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows occur in texts: text number, first word and window number."""
    places, key = _find(hashes, table.keys)
    n = table.first[key + 1] - table.first[key]
    window = np.repeat(table.first[key] - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else n, n) + np.arange(n.sum())
    start = np.repeat(places, n) - table.offset[window]
    text = np.repeat(np.searchsorted(bounds, places, side="right") - 1, n)
    # The rare word's place fixes where the window must lie; it has to fit into the text.
    fits = (start >= bounds[text]) & (start + table.length[window] <= bounds[text + 1])
    text, start, window = text[fits], start[fits], window[fits]
    for j in range(table.words.shape[1]):
        inside = j < table.length[window]
        same = ~inside | (hashes[np.where(inside, start + j, 0)] == table.words[window, j])
        text, start, window = text[same], start[same], window[same]
    return text, start, window


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Words of ``docs`` that lie in runs of ``window`` words taken from ``benchmark`` items.

    Words are runs of digits, letters and non-ASCII characters, compared in lower case for A-Z. A
    shorter item counts as one run. Windows are filed under their rarest word (counted over all
    documents), documents look up their words, and place, length and every word are then compared, as
    64-bit hashes. The benchmark is the query side: it is sent to the tasks in blocks of at most
    ``block_bytes`` of text, one pass over the documents for each, and the hits are joined.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_hit, items`` (sorted ids of the items found,
    as strings) ``, hits`` (word ranges, from and to). Null and empty texts have no words; null or empty
    items are never found; items of equal text are all found; empty tables give no rows or no hits;
    other columns are ignored.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    kind = dict(slim.dtypes)["doc_id"]
    schema = f"doc_id {kind}, row long, n_words long, items array<string>, hits array<struct<from:long,to:long>>"
    slim = slim.withColumn("row", F.xxhash64("doc_id", "text") if blocks > 1 else F.lit(0).cast("long"))
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        names = [r["item"] for r in rows]
        runs, lengths, numbers = item_windows(names, [r["text"] for r in rows], window)
        table = None
        if len(runs):
            vocabulary = np.unique(runs[np.arange(window) < lengths[:, None]])
            table = by_rarest_word(runs, lengths, numbers, vocabulary, _word_counts(slim, vocabulary))
        parts.append(slim.mapInArrow(_searcher(spark.sparkContext.broadcast((table, names))), schema))
    if blocks == 1:
        return parts[0].drop("row")
    # Rows equal in id and text have equal hits: one of them is joined over the blocks, then repeated.
    once = [
        p.groupBy("doc_id", "row", "n_words").agg(F.count("*").alias("n"), F.first("items").alias("items"), F.first("hits").alias("hits"))
        for p in parts
    ]
    return (
        reduce(DataFrame.unionByName, once)
        .groupBy("doc_id", "row", "n_words")
        .agg(
            F.max("n").alias("n"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        )
        .select("doc_id", "n_words", "items", "hits", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("doc_id", "n_words", "items", "hits")
    )


def _word_counts(slim: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches):
            own = words(*utf8(batch.column("text")), ALPHANUMERIC_WORDS)
            seen += np.bincount(_find(own.hashes, vocabulary)[1], minlength=len(vocabulary))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for row in slim.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def _searcher(shared):
    """A task function that looks up the windows in ``shared`` (a broadcast table and item names)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = shared.value
        spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        for batch in slices(batches):
            own = words(*utf8(batch.column("text")), ALPHANUMERIC_WORDS)
            hits: list[list] = [[] for _ in range(batch.num_rows)]
            held: list[set] = [set() for _ in range(batch.num_rows)]
            if table is not None:
                text, start, w = occurrences(own.hashes, own.bounds, table)
                order = np.argsort(start, kind="stable")
                begin = start - own.bounds[text]
                for i, a, b, item in zip(*(x[order].tolist() for x in (text, begin, begin + table.length[w], table.item[w]))):
                    held[i].add(names[item])
                    if hits[i] and a <= hits[i][-1]["to"]:
                        hits[i][-1]["to"] = max(b, hits[i][-1]["to"])
                    else:
                        hits[i].append({"from": a, "to": b})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("row"), pa.array(np.diff(own.bounds)),
                    pa.array([sorted(h) for h in held], pa.list_(pa.string())), pa.array(hits, spans),
                ],
                ["doc_id", "row", "n_words", "items", "hits"],
            )

    return search


def hit_words(hits: str = "hits") -> Column:
    """Number of words in the union of sorted word ranges."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        hits,
        start,
        lambda acc, hit: F.struct(
            F.greatest(acc["end"], hit["to"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0).cast("long"), hit["to"] - F.greatest(hit["from"], acc["end"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def document_leaks(spark, root: str) -> DataFrame:
    """How much of each of the ``documents`` is text of ``benchmark`` items, and of which."""
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_text(docs, benchmark).withColumn("n_hit", hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
