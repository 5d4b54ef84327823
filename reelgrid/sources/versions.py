"""Tables kept as versions: each replacement is a new folder, and a pointer names the one that counts.

Readers of the old version are never disturbed, and a write that stops halfway leaves the old table as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelgrid.session import remember


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The version folder that the pointer of the table in ``folder`` names; None if it was never written."""
    try:
        entries = spark.read.text(f"{folder}/_current")
    except AnalysisException:
        return None
    last = entries.agg(F.max("value")).first()[0]
    return last and last.split(" ", 1)[1]


def write_version(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version, which does not count yet; returns its folder and rows.

    Rows are counted by an observation during the write itself, with no second pass.
    """
    location = remember(f"{folder}/v-{uuid.uuid4().hex}")
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(location)
    return location, int(obs.get["rows"])


def point_to(spark: SparkSession, folder: str, location: str) -> None:
    """Let ``location`` be the version that counts. Earlier entries stay readable at any moment."""
    entry = spark.createDataFrame([(f"{time.time_ns()} {location}",)], "value string")
    entry.coalesce(1).write.mode("append").text(f"{folder}/_current")


def unused_versions(spark: SparkSession, folder: str) -> list[str]:
    """Version folders of the table in ``folder`` that its pointer does not name."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return []
    current = (current_version(spark, folder) or "").rpartition("/")[2]
    names = sorted(entry.getPath().getName() for entry in store.listStatus(place))
    return [f"{folder}/{n}" for n in names if n.startswith("v-") and n != current]
