"""Language-model scores of documents from a weighted backoff automaton over runs of up to three words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.tally import PACKED, answers, dealt, summed, sums_of
from reelgrid.llm.text import SPACED_WORDS, mix64, slices, task_count, utf8, words

BLOCK_BYTES = 6 << 20  # text that a task scores at a time
PRIORS = (500.0, 5.0)  # weight of the shorter history against one and two known words: about the best on held-out documents
NO_ARC = 1.0  # no log-probability is above 0
WALK = 1 << 16  # tokens whose arcs are held as Python numbers at a time
END = np.uint64(0xE4D0F7EC5)  # the token after each text's words; also the history of its first word


def token_stream(texts: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (odd) of all tokens of all texts, each text closed by END, and how many each text has."""
    batches = texts.to_batches() if isinstance(texts, pa.Table) else [texts]
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in slices(iter(batches), limit=2 << 20):
        own = words(*utf8(batch.column("text")), SPACED_WORDS)
        parts.append(np.insert(own.hashes, own.bounds[1:], END))
        counts.append(np.diff(own.bounds) + 1)
    return np.concatenate(parts) | np.uint64(1), np.concatenate(counts)


def runs(tokens: np.ndarray, n: np.ndarray, bits: int = 56) -> np.ndarray:
    """Keys of the runs of one, two and three tokens that end at each token, one after another.

    A text begins after the end of another. Runs of three do not reach further back, so the first token of a
    text has a run of its own that is never looked at. Keys of longer runs have ``bits`` bits and are even: they
    are never taken for single tokens, and the bits they lack cost nothing when packed.
    """
    kept = np.uint64((1 << 64) - (1 << (64 - bits)))

    def joined(before: np.ndarray) -> np.ndarray:
        return mix64(before * np.uint64(0xD6E8FEB86659FD93) + tokens) & kept

    if not len(tokens):
        return tokens
    two = joined(np.concatenate([[END], tokens[:-1]]))
    before = np.concatenate([[END], two[:-1]])
    before[np.cumsum(n) - n] = END
    return np.concatenate([tokens, two, joined(before + np.uint64(1))])


@dataclass
class Totals:
    """What scoring needs to know of all training tokens."""

    tokens: int
    distinct: int


def training_totals(docs: DataFrame, buckets: int) -> Totals:
    """Number of tokens and of distinct tokens in ``docs`` (column text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches):
            held.append(np.unique(token_stream(batch)[0], return_counts=True))
            if len(held) == 8:
                yield from merged(held)
                held = []
        yield from merged(held)

    def merged(held) -> Iterator[pa.RecordBatch]:
        if held:
            keys, inverse = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            yield from dealt(0, keys, np.bincount(inverse, weights=np.concatenate([c for _, c in held])), buckets).to_batches()

    def total(table: pa.Table) -> pa.Table:
        totals, first, _ = summed(table)
        return pa.table({"tokens": [int(totals[first].sum())], "distinct": [len(first)]})

    sums = docs.select("text").mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(total, "tokens long, distinct long")
    found = sums.agg(F.sum("tokens"), F.sum("distinct")).first()
    return Totals(found[0] or 0, found[1] or 0)


@dataclass
class BackoffAutomaton:
    """The part of the model's automaton that a stream of texts can reach.

    States are the runs of one or two tokens that training has, and the root, which knows no history. A run
    with one more token is an arc, if training has it, to the state of its last two tokens. Every state has a
    failure arc to the state of one token less. The root has an arc for every token, unknown ones too.

    ``counts`` has three rows: how often training has the runs of one, two and three tokens that end at each
    token of the stream; ``n`` is the number of tokens of each text.
    """

    counts: np.ndarray
    n: np.ndarray
    totals: Totals
    priors: tuple[float, float]

    def __post_init__(self) -> None:
        one, two, three = self.counts
        history = np.concatenate([[0.0], one[:-1]])[: len(one)]
        history[np.cumsum(self.n) - self.n] = one[np.cumsum(self.n) - 1]  # every text begins after an end
        longer = np.concatenate([[0.0], two[:-1]])[: len(two)]
        root = (one + 0.5) / (self.totals.tokens + 0.5 * (self.totals.distinct + 1))
        word = (two + self.priors[0] * root) / (history + self.priors[0])
        pair = (three + self.priors[1] * word) / (longer + self.priors[1])
        self.root = np.log10(root)
        self.arcs = self.root, np.where(two > 0, np.log10(word), NO_ARC), np.where(three > 0, np.log10(pair), NO_ARC)
        self.failures = np.log10(self.priors[0] / (history + self.priors[0])), np.log10(self.priors[1] / (longer + self.priors[1]))

    def walk(self) -> list[float]:
        """The log10 probability of each text, gathered in one pass from left to right."""
        ends = np.zeros(len(self.root), bool)
        ends[np.cumsum(self.n) - 1] = True
        scores, score, state = [], 0.0, 1  # the state's number of tokens; a text begins in the state of an end
        for at in range(0, len(ends), WALK):
            part = slice(at, at + WALK)
            arcs, failures = (zip(*(x[part].tolist() for x in rows)) for rows in (self.arcs, self.failures))
            for arc, failure, known, end in zip(arcs, failures, (self.counts[0][part] > 0).tolist(), ends[part].tolist()):
                while arc[state] == NO_ARC:
                    state -= 1
                    score += failure[state]
                score += arc[state]
                if end:
                    scores.append(score)
                    score, state = 0.0, 1
                elif state < 2:
                    state = state + 1 if known else 0
        return scores


def score_texts(docs: DataFrame, train: Column, priors: tuple[float, float] = PRIORS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` with a model of the rows for which ``train`` holds.

    Tokens are the words between white space, A-Z in lower case, then one end. The probability of a word
    after two others is the count of the three, smoothed by ``priors[1]`` times its probability after one; that
    is smoothed by ``priors[0]`` times the word's own. Counts cover all training texts and are never cut off:
    blocks of documents send their distinct runs of up to three words to the buckets that sum them, and get the
    sums back for the runs they hold, as their part of the automaton. Runs are told apart by hashes.

    Returns one row per row of ``docs``: ``doc_id, n_tokens, n_known`` (tokens that training has)
    ``, train_tokens, base_score`` (log10 probability by single words) ``, score`` (by the automaton). Null and
    empty texts are one end. A row whose ``train`` is null is not learned from. Without training rows all tokens
    are unknown; an empty table gives an empty table; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = slim.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(int(size // BLOCK_BYTES) + 1, task_count(spark))
    buckets = max(blocks // 3, 1)
    bits = min(56, int(size).bit_length() + 20)  # at any size, about one run in a million shares its key
    totals = training_totals(slim.where("train"), buckets)
    slim = slim.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    kind = dict(slim.dtypes)["doc_id"]

    def ask(table: pa.Table) -> pa.Table:
        tokens, n = token_stream(table)
        learned = np.repeat(table["train"].to_numpy(), n)
        keys, inverse = np.unique(runs(tokens, n, bits), return_inverse=True)
        counts = np.bincount(inverse, weights=np.tile(learned, 3), minlength=len(keys))
        return dealt(table["block"][0].as_py(), keys, counts, buckets)

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        tokens, n = token_stream(table)
        keys, inverse = np.unique(runs(tokens, n, bits), return_inverse=True)
        counts = sums_of(answered, keys)[inverse].astype(np.float64).reshape(3, -1)
        automaton = BackoffAutomaton(counts, n, totals, priors)

        def text_sums(x: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(x, np.cumsum(n) - n) if len(n) else x)

        return pa.table({
            "doc_id": table["doc_id"], "n_tokens": pa.array(n), "n_known": text_sums((counts[0] > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(n), totals.tokens)), "base_score": text_sums(automaton.root),
            "score": pa.array(automaton.walk(), pa.float64()),
        })

    answered = answers(slim.groupBy("block").applyInArrow(ask, PACKED))
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return slim.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark, root: str) -> DataFrame:
    """Scores of all ``documents``; about a fifth of them, chosen by id, is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scores.withColumn("held_out", held_out)
