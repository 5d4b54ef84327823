"""Streaming jobs over movie export files: validated ingest, merge into RAW movies, and the
flagship year-and-theme counts maintained while film rows arrive.

Each job reads its folder with the file source (new files are picked up in arrival order,
``maxFilesPerTrigger`` sets the batch size) and writes through ``foreachBatch``. Progress
is saved in the checkpoint folder, and each batch's writes are keyed by its batch id, so a
stop at any point followed by a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelgrid.plans.feed import accepted, as_raw_movies, latest_feed_rows, merge_feed, quarantined, validate_feed
from reelgrid.plans.marts import MAX_YEAR
from reelgrid.schemas import MOVIE_FEED_SCHEMA, RAW_MOVIES_SCHEMA
from reelgrid.sources.warehouse import RAW, Warehouse
from reelgrid.streaming.state import BatchVersions


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, query_name: str, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(query_name).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def feed_stream(spark: SparkSession, landing: str, max_files: int | None = None,
                schema: T.StructType = MOVIE_FEED_SCHEMA) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


# --- validated ingest -----------------------------------------------------------------------

def start_feed_ingest(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate each arriving batch of export rows; append ok rows to ``<sink>/ok`` and
    rejected rows with their reason to ``<sink>/quarantine``, once each."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = validate_feed(batch).persist()
        accepted(v).write.mode("overwrite").parquet(f"{sink}/ok/batch_id={batch_id}")
        quarantined(v).write.mode("overwrite").parquet(f"{sink}/quarantine/batch_id={batch_id}")
        v.unpersist()

    return _start(feed_stream(spark, landing, max_files), handle, checkpoint, available_now, "feed_ingest")


def read_ingested(spark: SparkSession, sink: str, part: str = "ok") -> DataFrame:
    """The ingested rows (``part`` ok or quarantine), without the batch key."""
    return spark.read.parquet(f"{sink}/{part}").drop("batch_id")


# --- merge into RAW movies ----------------------------------------------------------------

def start_feed_upsert(
    spark: SparkSession, landing: str, state_root: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each batch's accepted export rows into RAW movies by id.

    Each batch writes its newest row per id, with the row's export position, to a log keyed by batch
    id; a replayed batch overwrites its own part. Readers replace every logged id by its newest row
    in (source_file, line_no) order, so a late row never replaces a newer one, whatever the order in
    which files arrive. ``compact_feed_upsert`` keeps the log at one row per id, and
    ``publish_movies`` writes the merged table.
    """
    versions = BatchVersions(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if versions.is_committed(s, batch_id):
            return
        versions.write(latest_feed_rows(accepted(validate_feed(batch))), "log", batch_id)
        versions.commit(s, batch_id)

    return _start(feed_stream(spark, landing, max_files), handle, checkpoint, available_now, "feed_upsert")


def _applied_rows(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The newest export row of every id fed so far, or None before the first batch."""
    versions, folds = BatchVersions(state_root), BatchVersions(f"{state_root}/_folds")
    folded = folds.latest_before(spark)
    parts = [] if folded is None else [folds.path("log", folded)]
    parts += [versions.path("log", b) for b in versions.committed(spark) if folded is None or b > folded]
    return latest_feed_rows(spark.read.parquet(*parts)) if parts else None


def current_movies(spark: SparkSession, state_root: str, initial_movies: DataFrame) -> DataFrame:
    """RAW movies as of the last committed batch: ``initial_movies`` with the logged rows merged in by id."""
    newest = _applied_rows(spark, state_root)
    return as_raw_movies(initial_movies) if newest is None else merge_feed(initial_movies, newest)


def compact_feed_upsert(spark: SparkSession, state_root: str) -> int | None:
    """Fold the log of all committed batches into one row per id, so later reads open fewer files.

    Export positions are kept, so rows that arrive later still lose to newer ones. Returns the last
    folded batch id (None when nothing was applied).
    """
    last = BatchVersions(state_root).latest_before(spark)
    folds = BatchVersions(f"{state_root}/_folds")
    if last is not None and not folds.is_committed(spark, last):
        folds.write(_applied_rows(spark, state_root), "log", last)
        folds.commit(spark, last)
    return last


def publish_movies(spark: SparkSession, wh: Warehouse, state_root: str, initial_movies: DataFrame) -> DataFrame:
    """Replace ``raw.movies`` with the merged table and return it. ``initial_movies`` is the table before
    the stream began, not an earlier result, so publishing again changes nothing."""
    wh.replace_table(current_movies(spark, state_root, initial_movies), RAW, "movies")
    return wh.table(RAW, "movies")


# --- year-and-theme counts with retraction -----------------------------------------------

MART_STATE_SCHEMA = "date bigint, theme string, cnt_movies bigint, sum_minute bigint, cnt_movies_w_length bigint"


def film_count_deltas(rows: DataFrame) -> DataFrame:
    """Signed changes ``id, date, minute, sign`` that each batch of the stream ``rows`` (id, date, minute) makes.

    A film whose first and only row arrives is added (sign 1); a film counted before is retracted (sign -1)
    once more rows arrive. Each id's state is its number of rows, the sum of their batches' times, and its first and
    last row by that time. These tell whether exactly one row came before the current batch, and which.
    """
    # The time is the same for all rows of a batch, also when it is replayed.
    rows, row = rows.withColumn("at", F.unix_millis(F.current_timestamp())), F.struct("at", "date", "minute")
    films = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("at").cast("decimal(18,0)")).alias("total"), F.min(row).alias("first"), F.max(row).alias("last"))
    films = films.withColumn("now", F.unix_millis(F.current_timestamp()))
    # The clock may have been set back, so an earlier batch can have the later time.
    films = films.withColumn("earlier", F.when(F.col("first.at") != F.col("now"), F.col("first")).otherwise(F.col("last")))
    current = (F.col("first.at") == F.col("now")) | (F.col("last.at") == F.col("now"))
    others = F.col("total") - F.col("earlier.at") == (F.col("n") - 1) * F.col("now").cast("decimal(18,0)")
    counted = (F.col("n") > 1) & current & (F.col("earlier.at") != F.col("now")) & others
    sign = F.when(F.col("n") == 1, 1).when(counted, -1)
    return films.select("id", "earlier.date", "earlier.minute", sign.alias("sign")).where("sign is not null")


def start_year_theme_counts(
    spark: SparkSession, landing: str, singles: DataFrame, state_root: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True, max_year: int = MAX_YEAR,
) -> StreamingQuery:
    """Maintain the flagship year-and-theme counts while RAW movies rows stream in.

    Per-film state lives in Spark's state store (a streaming aggregate by id, checkpointed with the stream), so each batch touches only the ids it carries. The
    emitted deltas are joined to the static theme picks and summed into the mart, which is
    small (years x groups) and kept as per-batch committed versions for exactly-once replay.
    """
    versions = BatchVersions(state_root)
    picks = singles.select("id", "theme")
    rows = feed_stream(spark, landing, max_files, schema=RAW_MOVIES_SCHEMA).select("id", "date", "minute")

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if versions.is_committed(s, batch_id):
            return
        prev = versions.latest_before(s, batch_id)
        mart = s.createDataFrame([], MART_STATE_SCHEMA) if prev is None else versions.read(s, "mart", prev)
        counted = batch.where(F.col("date").isNotNull() & (F.col("date") <= max_year))
        delta = counted.join(picks, "id", "left").select(
            "date", "theme", F.col("sign").cast("bigint").alias("cnt_movies"),
            (F.coalesce(F.col("minute"), F.lit(0)) * F.col("sign")).alias("sum_minute"),
            F.when(F.col("minute").isNotNull(), F.col("sign")).otherwise(F.lit(0)).cast("bigint")
            .alias("cnt_movies_w_length"),
        )
        new_mart = mart.unionByName(delta).groupBy("date", "theme").agg(
            F.sum("cnt_movies").alias("cnt_movies"), F.sum("sum_minute").alias("sum_minute"),
            F.sum("cnt_movies_w_length").alias("cnt_movies_w_length"),
        ).where(F.col("cnt_movies") > 0)
        versions.write(new_mart.coalesce(1), "mart", batch_id)
        versions.commit(s, batch_id)

    return _start(film_count_deltas(rows), handle, checkpoint, available_now, "year_theme_counts", "update")


def current_year_theme_counts(spark: SparkSession, state_root: str) -> DataFrame:
    versions = BatchVersions(state_root)
    last = versions.latest_before(spark)
    mart = spark.createDataFrame([], MART_STATE_SCHEMA) if last is None else versions.read(spark, "mart", last)
    return mart.select(
        "date", "theme", F.col("cnt_movies").cast("bigint"),
        F.when(F.col("cnt_movies_w_length") > 0, F.col("sum_minute")).cast("bigint").alias("total_length_min"),
        F.col("cnt_movies_w_length").cast("bigint"),
    )
