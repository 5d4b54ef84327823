"""The warehouse: RAW, STAGED and MAIN layers as databases of the Spark catalog.

Tables are external Parquet tables under one warehouse root that any executor can reach.
A replace never overwrites the files a table currently reads: the new contents go to a
fresh version folder, and only after that write succeeds is the catalog entry repointed and
the layer's ``_current`` pointer for the table updated. A failed load therefore keeps the
old table, and a new session can re-attach every table from its pointer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.sources.versions import current_version, point_to, write_version

LAKE, RAW, STAGED, MAIN = "lake", "raw", "staged", "main"


class Warehouse:
    """Catalog databases ``<prefix><layer>`` whose tables live under ``root/<layer>/``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._ready: set[str] = set()

    # names and folders
    def database(self, layer: str) -> str:
        db = f"{self.prefix}{layer}"
        if db not in self._ready:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}/_db'")
            self._ready.add(db)
        return db

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # reading
    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def current_location(self, layer: str, table: str) -> str | None:
        """The version folder the table's pointer names, or None if it was never written."""
        return current_version(self.spark, self.folder(layer, table))

    def attach(self, layer: str, table: str) -> bool:
        """Register an existing table from its pointer (for a new session); False if none."""
        location = self.current_location(layer, table)
        if location is None:
            return False
        self._register(layer, table, location)
        return True

    # writing
    def replace_table(
        self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None
    ) -> int:
        """Replace ``layer.table`` with ``df`` and return the number of rows written."""
        folder = self.folder(layer, table)
        location, rows = write_version(df, folder, partition_by)
        self._register(layer, table, location)
        point_to(self.spark, folder, location)
        return rows

    def _register(self, layer: str, table: str, location: str) -> None:
        """Point the catalog's table at ``location``: in one step, unless its columns changed or it has partitions."""
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(name):
            same = self.spark.table(name).schema == self.spark.read.parquet(location).schema
            if same and not any(c.isPartition for c in self.spark.catalog.listColumns(name)):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(name)
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(
            f"{self.database(layer)}.{table}", path=location, source="parquet"
        )
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            self.spark.catalog.recoverPartitions(name)

    def create_view(self, layer: str, view: str, sql: str) -> None:
        """Publish ``sql`` as a catalog view ``layer.view``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {sql}")

    def drop(self, layer: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")


def copy_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by name, ignoring case.

    Target columns missing from ``df`` become NULL, extra columns are dropped and matched
    columns are cast to the target type (the bulk-load rules of a warehouse COPY by name).
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(f"`{src}`").cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(cols)
