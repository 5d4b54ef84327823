"""Session helpers: a tuned SparkSession for command-line runs and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every reelgrid job relies on. AQE re-plans joins from runtime sizes (a side
# becomes a broadcast only when its measured size is under the threshold) and splits
# skewed shuffle partitions; ANSI mode makes lossy casts fail instead of producing NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelgrid", **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings reelgrid expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    When the session names no checkpoint folder and runs in local mode (a laptop or a unit
    test), a fresh local folder is created and registered as the checkpoint folder, so
    ``checkpoint()`` works. On a cluster a machine-local folder would be unreachable from
    other executors, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelgrid-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared scratch root."""
    return f"{shared_root(spark)}/reelgrid-runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch root and read back, for results that several steps read."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


_written_here: set[str] = set()


def remember(path: str) -> str:
    """Note that this process writes the new file or folder ``path``, so that discard() may delete it."""
    _written_here.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder that this process wrote itself. Whatever else is at ``path`` stays."""
    if path not in _written_here:
        return False
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    _written_here.discard(path)
    return True
