"""Per-batch versions of a table kept by a ``foreachBatch`` sink.

A micro-batch writes the new contents of its tables under ``<root>/<table>/batch_id=<n>``
and then a commit marker ``<root>/_commits/batch_id=<n>``. The current contents are those
of the highest committed batch, so a batch that stopped half-way is invisible, and a
batch replayed after a restart either finds its own commit (already applied: skip) or
rewrites its version from the previous committed one. Together with the stream's
checkpoint this gives exactly-once results without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class BatchVersions:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def committed(self, spark: SparkSession) -> list[int]:
        try:
            rows = spark.read.parquet(f"{self.root}/_commits").select("batch_id").distinct().collect()
        except AnalysisException:
            return []
        return sorted(int(r.batch_id) for r in rows)

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return batch_id in self.committed(spark)

    def latest_before(self, spark: SparkSession, batch_id: int | None = None) -> int | None:
        done = [b for b in self.committed(spark) if batch_id is None or b < batch_id]
        return done[-1] if done else None

    def read(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.path(table, batch_id))

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        spark.range(1).select(F.lit(batch_id).alias("committed")).write.mode("overwrite").parquet(
            f"{self.root}/_commits/batch_id={batch_id}"
        )
