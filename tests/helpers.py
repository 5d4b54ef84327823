"""Comparison helpers: run reference SQL in DuckDB over stored tables and compare bags of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

CATALOGUE_TABLES = (
    "movies", "themes", "theme_groups", "genres", "actors", "crew", "releases", "countries",
    "languages", "studios", "movie_feed",
)


def duck(root: str, sql: str, prelude: tuple[str, ...] = ()) -> list[tuple]:
    """Run ``sql`` in DuckDB with every catalogue table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in CATALOGUE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    for stmt in prelude:
        con.execute(stmt)
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def assert_same_rows(spark_df, expected_rows, msg: str = "") -> None:
    got = bag(spark_df.collect())
    want = bag(expected_rows)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{msg} rows differ: {sum(got.values())} got vs {sum(want.values())} expected; "
            f"missing {missing}; extra {extra}"
        )
