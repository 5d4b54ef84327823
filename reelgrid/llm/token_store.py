"""Token ids in binary shards with a minimal perfect hash index from document keys to offsets.

A shard file holds, one after another: the ids of its documents (little-endian, 16 bits if the
vocabulary allows, else 32), the document keys (64 bits), each document's first id, the document
numbers in ascending key order (null keys first), the levels of the index's hash, and per hash number a
fingerprint of the key and where the key begins in that order. A JSON footer names these parts, followed
by its length (8 bytes) and the mark ``TOKSHARD``.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm.encoding import encoder
from reelgrid.llm.perfect_hash import MinimalHash, build
from reelgrid.llm.text import mix64, slices, stored
from reelgrid.session import run_folder

MARK = b"TOKSHARD"
READ_IDS = 4 << 20
SHARDS = "shard int, path string, n_docs long, n_tokens long, low long, high long"
TOKENS = "doc_id long, shard int, start long, n_tokens long, ids binary"


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def write_shard(path: str, documents: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Write one shard from runs of (ids, ids per document, keys); returns documents and ids.

    Null keys are masked values. The file appears under its name only when it is whole, so a task that
    is run twice leaves one good file.
    """
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    draft, counts, keys, missing, parts = f"{name}.{uuid.uuid4().hex}", [], [], [], {}
    with store.open_output_stream(draft) as out:

        def put(part: str, array: np.ndarray) -> None:
            parts[part] = [out.tell(), str(array.dtype), len(array)]
            out.write(array.tobytes())

        kind = "uint16"
        for ids, n, own in documents:
            kind = str(ids.dtype)
            out.write(ids.tobytes())
            counts.append(n)
            missing.append(np.ma.getmaskarray(own))
            keys.append(np.ma.filled(own, 0).astype(np.int64))
        keys, missing = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*missing, np.zeros(0, bool)])
        order, nulls = np.lexsort((keys, ~missing)), int(missing.sum())
        first = np.concatenate([[0], *counts]).cumsum().astype(np.int64)
        parts["ids"] = [0, kind, int(first[-1])]
        put("keys", keys)
        put("first", first)
        put("order", order)
        known, at = np.unique(keys[order[nulls:]].view(np.uint64), return_index=True)
        levels = build(known)
        slot = MinimalHash(levels)(known) if len(known) else np.zeros(0, np.int64)
        marks, numbers = np.zeros(len(known), np.uint32), np.zeros(len(known), np.int64)
        marks[slot], numbers[slot] = _fingerprint(known), at + nulls
        for i, level in enumerate(levels):
            put(f"level{i}", level)
        put("marks", marks)
        put("numbers", numbers)
        footer = json.dumps({"parts": parts, "nulls": nulls}).encode()
        out.write(footer + len(footer).to_bytes(8, "little") + MARK)
    store.move(draft, name)
    return len(keys), int(first[-1])


class TokenShard:
    """Reads one shard file: all documents in order, or those of a key in constant time."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size()
        tail = self.file.read_at(16, end - 16)
        if tail[8:] != MARK:
            raise ValueError(f"{path} is not a token shard")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(self.file.read_at(length, end - 16 - length))
        self.parts, self.nulls = footer["parts"], footer["nulls"]
        self.keys, self.first, self.order, self.marks, self.numbers = map(self._part, ("keys", "first", "order", "marks", "numbers"))
        self.hash = MinimalHash([self._part(p) for p in self.parts if p.startswith("level")])

    def _part(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        at, kind, n = self.parts[name]
        kind, end = np.dtype(kind), n if end is None else end
        return np.frombuffer(self.file.read_at((end - start) * kind.itemsize, at + start * kind.itemsize), kind)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` (not included), in a row."""
        return self._part("ids", int(self.first[first]), int(self.first[last]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where the documents with each key begin in ``order``, or -1."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.marks):
            return np.full(len(keys), -1)
        slot = self.hash(keys)
        return np.where((slot >= 0) & (self.marks[slot] == _fingerprint(keys)), self.numbers[slot], -1)

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key."""
        place, out = int(self.find(np.array([key]))[0]), []
        while 0 <= place < len(self.order) and self.keys[number := int(self.order[place])] == key:
            out.append(self.ids(number, number + 1))
            place += 1
        return out


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end: int, id_col: str = "doc_id", text_col: str = "text", keep_order: bool = False
) -> DataFrame:
    """Encode the texts of ``docs`` and write them as shards under ``path``, in ascending key order.

    With ``keep_order`` the documents stay in the order of ``docs``, as training on a shuffled mix needs: each
    partition becomes a shard and nothing is exchanged.

    ``tokenizer_json`` is a tokenizer of the ``tokenizers`` library as text; each document's ids are
    followed by ``end``. Keys are whole numbers. Returns one row per shard: number, path, documents, ids,
    and its least and greatest key.

    Null and empty texts are only ``end``. Null keys come first in key order and can be read but not looked
    up. In key order, documents that repeat a key lie side by side, ordered by a hash of their texts, and may
    fill several shards. An empty table gives no shards; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ends = TaskContext.get().partitionId(), []
        target = f"{path}/shard-{number:06d}.tok"

        def encoded():
            encode = encoder(shared.value, end)
            for batch in slices(batches):
                ids, n = encode(batch.column("text").to_pylist())
                keys = batch.column("doc_id")
                known = keys.drop_null().to_numpy()
                ends.extend([int(known.min()), int(known.max())] if len(known) else [])
                yield ids if encode.wide else ids.astype(np.uint16), n, np.ma.array(keys.fill_null(0).to_numpy(), mask=keys.is_null().to_numpy(zero_copy_only=False))

        filled = encoded()
        head = next(filled, None)
        if head is not None:
            n_docs, n_ids = write_shard(target, _again(head, filled))
            row = [number], [target], [n_docs], [n_ids], [min(ends, default=None)], [max(ends, default=None)]
            kinds = pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], ["shard", "path", "n_docs", "n_tokens", "low", "high"])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if keep_order:
        return stored(slim.mapInArrow(write, SHARDS), "token-shards")
    slim = slim.withColumn("nth", F.monotonically_increasing_id())
    # Equal rows may part at a shard's edge, so that one repeated row cannot fill a task.
    dealt = slim.repartitionByRange(*order, "nth").sortWithinPartitions(*order)
    return stored(dealt.mapInArrow(write, SHARDS), "token-shards")


def _again(head, rest):
    yield head
    yield from rest


def read_tokens(shards: DataFrame) -> DataFrame:
    """Every document in the files of write_tokens(), found through their indexes.

    Columns: ``doc_id, shard, start`` (ids of all documents before it) ``, n_tokens, ids`` (little-endian
    unsigned 32-bit integers).
    """
    sizes = {r["shard"]: r["n_tokens"] for r in shards.select("shard", "n_tokens").collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[s] for s in sorted(sizes))]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, path in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist()):
                shard = TokenShard(path)
                nulls = np.zeros(len(shard.keys), bool)
                nulls[shard.order[: shard.nulls]] = True
                known = shard.keys[~nulls]
                found = shard.find(known)
                if (found < 0).any() or (shard.keys[shard.order[found]] != known).any():
                    raise ValueError(f"the index of {path} misses a document")
                low = 0
                while low < len(shard.keys):
                    high = max(low + 1, int(np.searchsorted(shard.first, shard.first[low] + READ_IDS, side="right")) - 1)
                    data, at = shard.ids(low, high).astype("<u4").tobytes(), shard.first[low : high + 1]
                    edges = (4 * (at - at[0])).tolist()
                    keys = pa.array(shard.keys[low:high], mask=nulls[low:high])
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys, pa.array(np.full(high - low, number, np.int32)), pa.array(at[:-1] + before[number]), pa.array(np.diff(at)),
                            pa.array([data[a:b] for a, b in zip(edges, edges[1:])], pa.binary()),
                        ],
                        ["doc_id", "shard", "start", "n_tokens", "ids"],
                    )
                    low = high

    tasks = max(1, len(sizes))
    return shards.select("shard", "path").repartitionByRange(tasks, "shard").mapInArrow(read, TOKENS)


def look_up(shards: DataFrame, keys: list[int]) -> dict[int, list[np.ndarray]]:
    """The ids of the documents with the given keys, read from the shards that may hold them."""
    out: dict[int, list[np.ndarray]] = {k: [] for k in keys}
    for row in shards.orderBy("shard").toLocalIterator():
        if own := [k for k in out if row["low"] is not None and row["low"] <= k <= row["high"]]:
            shard = TokenShard(row["path"])
            for k in own:
                out[k] += shard.get(k)
    return out


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, end: int = 2, keep_order: bool = False) -> DataFrame:
    """Write ``docs`` as token shards in the shared folder and read them back, one row per document.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Documents are
    written by ascending ``doc_id`` or, with ``keep_order``, as they come.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    shards = write_tokens(docs, f"{run_folder(docs.sparkSession, 'tokens')}/shards", text, end, keep_order=keep_order)
    return read_tokens(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document of ``documents`` in its token shards."""
    return tokenized(spark.read.parquet(f"{root}/documents.parquet"))
