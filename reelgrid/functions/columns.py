"""Reusable column expressions. All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decade(year: Column | str) -> Column:
    """Decade of a year: ``year - (year mod 10)``, flooring toward minus infinity."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - F.pmod(y, F.lit(10))).cast("bigint")


def is_person(name: Column | str) -> Column:
    """A person is an exact name string; NULL and empty names are not people."""
    n = F.col(name) if isinstance(name, str) else name
    return n.isNotNull() & (n != F.lit(""))


def pick_key(seed: int | str, key: Column | str, value: Column | str) -> Column:
    """Seeded, reproducible sort key: hex MD5 of ``'<seed>|<key>|<value>'``.

    Ordering candidates by this key and keeping the first is a uniform random pick that a
    fresh seed redraws, yet it does not depend on partitioning, row order or retries.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.md5(F.concat_ws("|", F.lit(str(seed)), k.cast("string"), v))
