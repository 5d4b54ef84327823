"""Spelling variants: words one letter apart, found through grams of variable length, and each one's usual form.

A gram starts at every letter of a word. It has two letters, and one more while its letters so far are a frequent
gram, so that common letter pairs alone never bring words together. One wrong letter changes only the grams
that reach it; how many that can be is known for each word. Two words one letter apart therefore share two of
their rarest grams, and the text outside these grams too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.text import slices, stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
SHORTEST, LONGEST = 2, 3
SHARED = 2  # grams that two near words of LEAST_LETTERS letters share at least
#: A gram of more than this share of all grams is extended; one of the lesser share has its frequency noted. Both
#: bound the dictionary, whatever the number of words: to 1,000 and 20,000 grams of each length.
FREQUENT, NOTED = 1 / 1_000, 1 / 20_000
MOST_COUNTED = 200_000

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
OTHERS = re.compile("[^A-Za-zÀ-ÿ]")
LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
PIECE = 1 << 20


def lowered(run: str) -> str:
    """``run`` with A to Z in lower case."""
    return run.lower() if run.isascii() else run.translate(LOWER_ASCII)


def letter_runs(text: str) -> Iterator[list[str]]:
    """The longest runs of letters in a text, for about a million characters at a time."""
    start = 0
    while start < len(text):
        cut = OTHERS.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield LETTERS.findall(text, start, end)
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        lower: Counter[str] = Counter()
        for word, n in counts.items():
            if len(word) >= LEAST_LETTERS:
                lower[lowered(word)] += n
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            for runs in letter_runs(text or ""):
                counts.update(runs)
            if len(counts) > MOST_COUNTED:
                yield rows()
    yield rows()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of six letters and more that occur at least five times: ``word, n``.

    A word is a longest run of the letters A to Z and U+00C0 to U+00FF; only A to Z are put in lower case. Null and
    empty texts have none. Repeated rows count each time. An empty table gives an empty table.
    """
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def gram_dictionary(words: DataFrame) -> dict[str, float]:
    """Share of all grams that each frequent gram of the words' column ``word`` has."""
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("size")
    places = words.select("word", sizes).where(F.length("word") >= F.col("size"))
    places = places.select("word", "size", F.explode(F.expr("sequence(1, length(word) - size + 1)")).alias("at"))
    grams = places.groupBy("size", F.expr("substring(word, at, size)").alias("gram")).count()
    total = places.where(F.col("size") == SHORTEST).count()
    return {r["gram"]: r["count"] / total for r in grams.where(F.col("count") > total * NOTED).collect()}


def rare_grams(word: str, dictionary: dict[str, float]) -> list[tuple[int, int]]:
    """Start and end of the word's rarest grams, in their order in the word.

    They are so many that a word one letter away has two of them among its own.
    """
    grams, reached = [], [0] * (len(word) + 2)
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end - start < LONGEST and dictionary.get(word[start:end], 0) > FREQUENT:
            end += 1
        for at in range(start, end):  # a changed letter here may change the gram
            reached[min(at, len(word) + 1)] += 1
        end = min(end, len(word))
        gram = word[start:end]
        grams.append((dictionary.get(gram, 0), gram, start, end))
    return sorted((start, end) for _, _, start, end in sorted(grams)[: max(reached) + SHARED])


def _frames(dictionary: dict[str, float]):
    """For each pair of a word's rare grams, the text outside a wrong letter after, between or before them."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, rows = [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                own = set()
                for (start, end), (start2, end2) in combinations(rare_grams(word, dictionary), 2):
                    own |= {f"{word[: max(end, end2)]} ", f"{word[:end]} {word[start2:]}", f" {word[start:]}"}
                out += own
                rows += [row] * len(own)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), batch.column("word").take(at), batch.column("n").take(at)], ["frame", "word", "n"])

    return frames


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: ``word, n, near, near_n``, both ways."""
    # The dictionary is a few thousand grams at most, so it travels with the tasks.
    frames = words.mapInArrow(_frames(gram_dictionary(words)), "frame string, word string, n long")
    other = frames.select("frame", F.col("word").alias("near"), F.col("n").alias("near_n"))
    apart = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
    # Spark takes the frames for as small as the words they come from, and would broadcast them.
    pairs = frames.join(other.hint("merge"), "frame").where(apart & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word ends that follows ``word`` to ``form``. The way doubles in every round; counts grow along it, so it ends."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        new = stored(roots.join(on.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = new.select("word", "root")
        if new.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of each word of a table ``word, n`` (no word twice, six letters at least).

    A word's form is the most frequent word one letter away (ties: first in code-point order), if that is at
    least ``times`` as frequent. Returns ``word, n, form, form_n, n_near`` (words one letter away) and ``root``,
    reached by going from form to form; null forms mean that the word is its own root. Every pair is checked
    letter by letter. An empty table gives an empty table.
    """
    words = stored(words.select("word", "n"), "words")
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    )
    found = words.join(best.hint("merge"), "word", "left")
    usual = -F.col("best.less") >= times * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near")
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The usual forms of all words in the texts of ``docs``."""
    return spelling_variants(word_counts(docs))
