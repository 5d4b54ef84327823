"""Passages that repeat across documents, found as runs of equal content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelgrid.llm.chunking import least_cuts
from reelgrid.llm.text import range_hashes, slices, stored, utf8

REACH = 14  # chunks of about 29 bytes, so that nearly every 100 shared bytes hold a whole one
LEAST_BYTES = 100
CONTEXT = 160  # bytes compared on each side of a run; a longer equal stretch has equal chunks of its own


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = utf8(batch.column("text"))
        starts, ends = least_cuts(data, at, REACH)
        text = np.searchsorted(at, starts, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(text)),
                pa.array(starts - at[text]),
                pa.array(ends - starts),
                pa.array(range_hashes(data, starts, ends).view(np.int64)),
            ],
            ["doc_id", "start", "n_bytes", "digest"],
        )


def _shared(a: bytes | None, b: bytes | None) -> int:
    """How many first bytes are equal."""
    return next((i for i, (x, y) in enumerate(zip(a or b"", b or b"")) if x != y), min(len(a or b""), len(b or b"")))


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move the ends of runs outwards as far as the bytes there equal those beside the originals.

    White space around a passage is not taken.
    """
    for batch in batches:
        before, first_before, after, first_after = (
            batch.column(c).to_pylist() for c in ("before", "first_before", "after", "first_after")
        )
        left = [_shared((a or b"")[::-1], (b or b"")[::-1]) for a, b in zip(before, first_before)]
        left = [len(a[len(a) - n :].lstrip()) if n else 0 for a, n in zip(before, left)]
        right = [_shared(a, b) for a, b in zip(after, first_after)]
        right = [len(a[:n].rstrip()) if n else 0 for a, n in zip(after, right)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(batch.column("start").to_numpy() - np.array(left, np.int64)),
                pa.array(batch.column("end").to_numpy() + np.array(right, np.int64)),
                batch.column("first_docs"),
            ],
            ["doc_id", "start", "end", "first_docs"],
        )


def _with_neighbours(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the bytes before and after each run, and those before and after its originals."""
    places = F.array(*[
        F.struct(F.lit(name).alias("name"), doc.alias("doc"), at.alias("at"))
        for name, doc, at in (
            ("before", F.col("doc_id"), F.col("start")), ("first_before", F.col("left.doc"), F.col("left.at")),
            ("after", F.col("doc_id"), F.col("end")), ("first_after", F.col("right.doc"), F.col("right.at")),
        )
    ])
    wanted = runs.select("doc_id", "start", "end", "first_docs", F.explode(places).alias("place")).select(
        "doc_id", "start", "end", F.when(F.col("place.name") == "before", F.col("first_docs")).alias("first_docs"), "place.*"
    )
    texts = docs.select(F.col("doc_id").alias("text_doc"), F.col("text").cast("binary").alias("text"))
    first = F.when(F.col("name").endswith("before"), F.greatest(F.col("at") - CONTEXT, F.lit(0))).otherwise(F.col("at"))
    size = F.when(F.col("name").endswith("before"), F.least("at", F.lit(CONTEXT))).otherwise(F.lit(CONTEXT))
    found = wanted.join(texts, F.col("doc") == F.col("text_doc")).select(
        "doc_id", "start", "end", "first_docs", "name", F.col("text").substr((first + 1).cast("int"), size.cast("int")).alias("bytes")
    )
    return found.groupBy("doc_id", "start", "end").agg(
        F.max("first_docs").alias("first_docs"),
        *[F.max(F.when(F.col("name") == n, F.col("bytes"))).alias(n) for n in ("before", "first_before", "after", "first_after")],
    )


def repeated_passages(
    docs: DataFrame, least_bytes: int = LEAST_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages of ``docs`` that stand earlier in the same or another document.

    Texts are cut where a gear rolling hash of the last 16 bytes is lowest, so an insertion moves
    only the cuts beside it. Of chunks with one digest the first (smallest id, then place) is the
    original. Neighbouring later copies form a run, which is extended byte by byte while the text beside
    it equals the text beside the originals. Runs that then touch are one passage; one of ``least_bytes``
    or more is returned:
    ``doc_id, start, n_bytes, first_docs`` (byte range in the UTF-8 text, and the documents that hold
    the originals of its chunks). Documents without repeated passages have no row.

    The 64-bit digests stand for the chunks: a passage needs several equal ones in a row, so a chance
    collision of one does not make a passage. Null and empty texts have no chunks. Rows that repeat
    an id and text count as one document; documents with a null id are not compared. An empty table
    gives an empty table; other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = dict(slim.dtypes)["doc_id"]
    chunks = slim.mapInArrow(_chunks, f"doc_id {kind}, start long, n_bytes long, digest long")
    # Few digests repeat. They are found from the digests alone, and only their chunks are looked at again.
    repeated = chunks.groupBy(F.col("digest").alias("same")).count().where("count > 1")
    shared = stored(chunks.join(repeated, F.col("digest") == F.col("same"), "left_semi"), "shared-chunks")
    originals = shared.groupBy(F.col("digest").alias("same")).agg(F.min(F.struct("doc_id", "start")).alias("first"))
    copies = (
        shared.join(originals, F.col("digest") == F.col("same"))
        .where(F.struct("doc_id", "start") != F.col("first"))
        .select("doc_id", "start", "n_bytes", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start"))
    )
    by_place = Window.partitionBy("doc_id").orderBy("start")
    ends = F.lag(F.col("start") + F.col("n_bytes")).over(by_place)
    runs = (
        copies.distinct()
        .withColumn("opens", F.when(ends == F.col("start"), 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(by_place))
        .groupBy("doc_id", "run")
        .agg(
            F.min_by(F.struct(F.col("first_doc").alias("doc"), F.col("first_start").alias("at")), "start").alias("left"),
            F.max_by(F.struct(F.col("first_doc").alias("doc"), (F.col("first_start") + F.col("n_bytes")).alias("at")), "start").alias("right"),
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("n_bytes")).alias("end"),
            F.array_sort(F.collect_set("first_doc")).alias("first_docs"),
        )
    )
    extended = _with_neighbours(runs, slim).mapInArrow(_extended, f"doc_id {kind}, start long, end long, first_docs array<{kind}>")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        extended.withColumn("opens", F.when(reached >= F.col("start"), 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("n_bytes"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("first_docs")))).alias("first_docs"),
        )
        .where(F.col("n_bytes") >= least_bytes)
        .drop("passage")
    )


def document_passages(spark, root: str) -> DataFrame:
    """Repeated passages in the texts of ``documents``."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
