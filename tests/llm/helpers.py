"""Small document tables for the corpus operators' tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The last columns clash with names that operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, block string, value string"


def passage(seed: int, n: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n))


def texts() -> list[str | None]:
    """Plain, copied, nearly copied, tiny, empty, blank, null, non-ASCII and one very long text."""
    plain = [passage(i, 60 + 7 * i) for i in range(12)]
    near = plain[3].split()
    near[20] = "changed"
    return [
        *plain, plain[1], plain[2].replace(" ", "\n\t "), " ".join(near), passage(90, 20) + " " + plain[5] + " " + passage(91, 20),
        None, "", "   \n", None, "one", "One two three", "été über 日本語 " * 3, "a" * 3000, passage(77, 40_000, 9), "\x00 \x1f odd\r\nbreaks \x0b",
    ]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """The texts with ids from 0, one source holding most rows, null sources, and clashing columns."""
    found = texts() if rows is None else rows
    return spark.createDataFrame(
        [(i, t, None if i % 7 == 3 else "en", None if i % 9 == 4 else ("big" if i % 3 else f"s{i % 4}"), len(t or ""), "x", None, "v") for i, t in enumerate(found)],
        SCHEMA,
    ).repartition(3)


def by_id(df: DataFrame) -> dict[int, dict]:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out
