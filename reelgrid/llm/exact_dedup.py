"""Exact duplicates found by comparing ordered lists of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.chunking import gear_hashes
from reelgrid.llm.text import SPACED_WORDS, slices, stored, utf8

CHUNK_BITS = 11  # chunks of about 2 KB
LEAST_CHUNK = 256
RECIPE = "row long, doc_id {id}, digests array<binary>, text_sha256 string"


def single_spaced(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of white space by one space; returns the bytes and the texts' new offsets."""
    if not len(data):
        return data, at
    white = SPACED_WORDS[data] == 0
    keep = np.ones(len(data), bool)
    keep[1:] = ~(white[1:] & white[:-1])
    keep[at[:-1][at[:-1] < at[1:]]] = True
    moved = np.cumsum([0, *(np.count_nonzero(keep[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist()))])
    return np.where(white, np.uint8(32), data)[keep], moved


def text_chunks(text: memoryview, cuts: np.ndarray) -> list[memoryview]:
    """The pieces of one text between cuts, none but the last shorter than LEAST_CHUNK; an empty text is one."""
    chunks, start = [], 0
    for cut in [*cuts.tolist(), len(text)]:
        if cut - start >= LEAST_CHUNK or cut == len(text):
            chunks.append(text[start:cut])
            start = cut
    return chunks


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[memoryview], list[list[memoryview]]]]:
    """Runs of rows with their single-spaced texts, whole and as chunks."""
    for batch in slices(batches):
        data, at = single_spaced(*utf8(batch.column("text")))
        cuts = np.flatnonzero((gear_hashes(data) & ((1 << CHUNK_BITS) - 1)) == 0) + 1
        ranges = np.searchsorted(cuts, [at[:-1] + LEAST_CHUNK, at[1:]])
        view = memoryview(data)
        texts = [view[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        yield batch, texts, [text_chunks(t, cuts[lo:hi] - a) for t, a, lo, hi in zip(texts, at[:-1].tolist(), *ranges.tolist())]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts, chunks in _cut(batches):
        lists = pa.array([[hashlib.sha256(c).digest() for c in own] for own in chunks], pa.list_(pa.binary()))
        whole = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), lists, whole], ["row", "doc_id", "digests", "text_sha256"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, chunks in _cut(batches):
        found = {bytes(c) for own in chunks for c in own}
        rows = [hashlib.sha256(c).digest() for c in found], list(found)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in rows], ["digest", "chunk"])


def chunk_identifiers(docs: DataFrame) -> DataFrame:
    """A number for every distinct chunk of the texts (column text): ``digest, chunk_id``.

    Chunks of one digest are brought together and compared byte by byte. Should two differ, the job fails.
    """
    same = F.col("least") == F.col("greatest")
    chunks = docs.select("text").mapInArrow(_contents, "digest binary, chunk binary")
    distinct = chunks.groupBy("digest").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    number = F.when(same, F.monotonically_increasing_id()).otherwise(F.raise_error(F.lit("different chunks have one digest")).cast("long"))
    return stored(distinct.select("digest", number.alias("chunk_id")), "chunk-identifiers")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after each run of white space becomes one space.

    Texts are cut where a rolling hash of their content says. Equal chunks are found once, verified by their
    bytes and numbered; a text's recipe is the list of its chunks' numbers, and two documents are equal when
    their recipes are. Each task sends a chunk's bytes once, however many of its texts hold it; everything after
    that moves only numbers and digests, never long documents.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``. The
    smallest id of a group stays; of rows that repeat that id, all count as kept. Null texts equal
    empty ones. A null id sorts last: it stays only in a group without other ids. An empty table gives
    an empty table; other columns are ignored.
    """
    slim = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lists = stored(slim.mapInArrow(_digests, RECIPE.format(id=dict(slim.dtypes)["doc_id"])), "chunk-digests")
    places = lists.select("row", "doc_id", "text_sha256", F.posexplode("digests").alias("place", "digest"))
    recipe = F.transform(F.sort_array(F.collect_list(F.struct("place", "chunk_id"))), lambda c: c["chunk_id"])
    recipes = places.join(chunk_identifiers(slim), "digest").groupBy("row", "doc_id", "text_sha256").agg(recipe.alias("recipe"))
    recipes = stored(recipes, "recipes")
    groups = recipes.groupBy(F.col("recipe").alias("same")).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, F.col("recipe") == F.col("same")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark, root: str) -> DataFrame:
    """Exact copies among ``documents``: which document of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
