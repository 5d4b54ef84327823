"""Language identification: averaged subword embeddings under a linear softmax, with rejection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgrid.llm.text import slices, utf8

BUCKETS = 1 << 16
SIZES = (3, 4)
WIDTH = 16
SAMPLE = 600  # labelled documents of each language, at most about this many, that training reads
UNKNOWN = "und"
SLICE = 1 << 20  # bytes of short texts that are read at a time
PIECE = 1 << 18  # subwords whose scores are held at a time

#: Letters of A-Z in lower case and all bytes of non-ASCII characters stay; the rest becomes a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def subwords(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of every run of 3 and of 4 bytes, for all texts in a row.

    Texts are lower-cased and set between spaces, so word ends count. Runs of spaces and runs that
    leave their text get the number ``BUCKETS``. Returns an array for each size, the offsets of the
    texts in them, and whether each text has a letter of a-z.
    """
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.binary_join_element_wise(space, pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), space, none)
    data, at = utf8(texts)
    data = LETTERS[data]
    latin = np.concatenate([[0], np.cumsum((data > 32) & (data < 128))])[at]
    out = []
    for size in SIZES:
        run = np.zeros(len(data), np.uint32)
        for i in range(size):
            run[: len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
        bucket = ((run * np.uint32(0x9E3779B1)) ^ (run >> np.uint32(15))) >> np.uint32(16)
        bucket = bucket.astype(np.int32)
        bucket[run == np.uint32(int.from_bytes(b" " * size, "little"))] = BUCKETS
        for i in range(1, size):
            bucket[at[1:] - i] = BUCKETS
        out.append(bucket)
    return out, at, np.diff(latin) > 0


@dataclass
class LanguageModel:
    """Scores of each bucket for each language; a text's are the mean over its subwords, plus ``bias``."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float  # calibrates the probabilities
    least: float  # texts whose best probability is lower are rejected

    def _text_sums(self, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each text's sum of its buckets' scores, a piece at a time, so that a very long text needs no more memory."""
        sums = np.zeros((len(at) - 1, len(self.labels)))
        for low in range(0, len(buckets), PIECE):
            first, last = np.searchsorted(at, low, side="right") - 1, np.searchsorted(at, min(low + PIECE, len(buckets)))
            sums[first:last] += np.add.reduceat(self.table[buckets[low : low + PIECE]], np.maximum(at[first:last] - low, 0), axis=0)
        return sums

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Best language, its probability, and whether the text is accepted."""
        buckets, at, latin = subwords(texts)
        sums, n = 0, 0
        for own in buckets:
            sums = sums + self._text_sums(own, at)
            n = n + np.add.reduceat((own < BUCKETS).astype(np.int64), at[:-1])
        p = softmax(self.sharpness * (sums / np.maximum(n, 1)[:, None] + self.bias))
        best, score = p.argmax(axis=1), p.max(axis=1)
        written = latin.copy()
        for i in np.flatnonzero(~latin).tolist():
            written[i] = any(map(str.isalpha, texts[i].as_py() or ""))
        score[~written] = 0
        names = [self.labels[b] if w else UNKNOWN for b, w in zip(best.tolist(), written.tolist())]
        return names, score, written & (score >= self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 6, rate: float = 4.0, accuracy: float = 0.99, seed: int = 3) -> LanguageModel:
    """Train on texts given as (distinct buckets, counts) by stochastic gradient descent.

    A step sees a random part of one text's subwords, so that short texts are learned too. A fifth
    of the texts is left out to calibrate: it sets the sharpness of the probabilities and the least
    one at which ``accuracy`` of the accepted texts are right (0.5 at least, which leaves alone all
    texts that have one clearly best language).
    """
    names = sorted(set(labels))
    truth, rng = np.searchsorted(names, labels), np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    held, train = order[: len(bags) // 5], order[len(bags) // 5 :]
    embeddings = rng.normal(0, 0.1, (BUCKETS + 1, WIDTH)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for i in rng.permutation(train):
            buckets, counts = bags[i]
            if len(buckets) > 8:
                part = rng.random(len(buckets)) < rng.choice([0.05, 0.3, 1])
                buckets, counts = (buckets[part], counts[part]) if part.any() else (buckets, counts)
            share = (counts / counts.sum()).astype(np.float32) if len(counts) else counts
            mean = share @ embeddings[buckets]
            error = softmax(mean @ output + bias)
            error[truth[i]] -= 1
            pace = rate * (1 - step / steps)
            embeddings[buckets] -= (pace * 10 * share)[:, None] * (output @ error)
            output -= pace * 0.1 * np.outer(mean, error)
            bias -= pace * 0.01 * error
            step += 1
    embeddings[BUCKETS] = 0
    model = LanguageModel(names, embeddings @ output, bias, 1.0, 0.5)
    if len(held):
        # Each text counts twice: whole, and as a few of its subwords, as a very short text has.
        parts = [bags[i] for i in held]
        few = [rng.permutation(len(b))[: rng.integers(1, 12)] for b, _ in parts]
        parts += [(b[some], c[some]) for (b, c), some in zip(parts, few)]
        logits = np.array([(c @ model.table[b]) / max(1, c.sum()) + bias for b, c in parts])
        own = np.concatenate([truth[held], truth[held]])
        losses = {s: -np.log(softmax(s * logits)[np.arange(len(own)), own] + 1e-12).mean() for s in 2.0 ** np.arange(-3, 4.5, 0.5)}
        model.sharpness = float(min(losses, key=losses.get))
        p = softmax(model.sharpness * logits)
        score, right = p.max(axis=1)[: len(held)], (p.argmax(axis=1) == own)[: len(held)]
        by_score = np.argsort(-score)
        good = np.cumsum(right[by_score]) >= accuracy * np.arange(1, len(held) + 1)
        lowest = score[by_score[np.flatnonzero(good)[-1]]] if good.any() else 1.0
        model.least = 0.5 if good[-1] else max(0.5, float(lowest))
    return model


def train_language_model(docs: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit a model on about ``sample`` documents of each language in ``docs`` (all, if it has fewer).

    Tasks turn each sampled text, whole, into counts of its buckets; only these reach the driver.
    Rows without text or language are ignored; without any labelled text there is no model.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(11)), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (drawn < int(1_000_000 * min(1, sample / n))))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, at, _ = subwords(batch.column("text"))
            found = []
            for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
                own, n = np.unique(np.concatenate([b[lo:hi] for b in buckets]), return_counts=True)
                found.append((own[own < BUCKETS], n[own < BUCKETS]))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([f[0] for f in found], lists), pa.array([f[1] for f in found], lists)], ["lang", "buckets", "counts"])

    rows = labelled.where(chosen).select("text", "lang").mapInArrow(bags, "lang string, buckets array<int>, counts array<int>").toArrow()
    rows = rows.take(pc.sort_indices(rows.append_column("n", pc.list_value_length(rows["buckets"])), [("lang", "ascending"), ("n", "ascending")]))
    both = zip(*(rows[c].combine_chunks() for c in ("buckets", "counts")))
    return fit([(b.values.to_numpy(), c.values.to_numpy()) for b, c in both], rows["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to ``docs``, from whole texts only.

    A null text, or one without a letter, is ``und`` with score 0; so is every text without a model.
    Columns of ``docs`` with these names are replaced. Repeated rows are predicted alike; an empty table
    gives an empty table.
    """
    new = {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    docs = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, SLICE):
            n = batch.num_rows
            found = shared.value.predict(batch.column(text_col)) if shared.value else ([UNKNOWN] * n, [0.0] * n, [False] * n)
            added = [pa.array(x, kind) for x, kind in zip(found, new.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *new])

    schema = StructType(list(docs.schema))
    for name, kind in zip(new, ("string", "double", "boolean")):
        schema = schema.add(name, kind)
    return docs.mapInArrow(predict, schema)


def held_out() -> Column:
    """Documents that training leaves out: about a quarter, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark, root: str) -> DataFrame:
    """Language of each of the ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_language_model(docs.where(~F.coalesce(held_out(), F.lit(False))))
    slim = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return identify_languages(slim, model).drop("text")
