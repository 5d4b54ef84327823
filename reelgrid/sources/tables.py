"""Read catalogue tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.schemas import SPECS, widen_schema


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A catalogue table as stored in the lake (typed Parquet)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def widen(df: DataFrame) -> DataFrame:
    """Cast a lake table to its RAW (warehouse) types: int to bigint, float to double."""
    target = widen_schema(df.schema)
    return df.select(
        [F.col(f.name).cast(t.dataType).alias(f.name) if f.dataType != t.dataType else F.col(f.name)
         for f, t in zip(df.schema.fields, target.fields)]
    )


def load_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A catalogue table with RAW types, as the warehouse load would hold it."""
    df = load(spark, root, name)
    return widen(df) if name in SPECS else df
