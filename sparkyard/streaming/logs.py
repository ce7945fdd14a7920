"""Structured Streaming jobs over access-log files arriving in a folder.

Files are picked up in arrival (modification-time) order; a trigger takes
every file that has arrived unless ``files_per_trigger`` caps it.  Lines are
split on line feeds only, so a carriage return inside a line stays part of
it.  All jobs use Spark's splittable line reader, so a large file is spread
over many tasks; the parsed-table job numbers lines from each split's
offset.  Every job keeps its progress in a checkpoint folder: stopping and
restarting with the same folder resumes where it left off, without losing or
double-counting a line.

* :func:`start_status_counts`: running count per HTTP status since the stream
  began, the complete table written on every trigger.
* :func:`start_logs_to_table`: parsed lines appended to a table, malformed
  lines to a quarantine table; one committed folder per trigger makes both
  exactly-once.
* :func:`start_hourly_status_counts`: counts per event-time hour and status;
  a line older than the watermark (latest event time of earlier triggers
  minus the allowance) is dropped, and each hour is appended once, when the
  watermark passes its end.  :func:`hourly_status_counts_result` adds the
  hours still open when the input ends.
"""

from __future__ import annotations

import uuid
from collections import Counter

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkyard.functions import logs as L
from sparkyard.plans.logs import PARSED_COLUMNS, parse_access_log
from sparkyard.sources.folders import committed_subfolder, numbered_folders, path_exists

HOUR_MS = 3_600_000


def log_line_stream(
    spark: SparkSession, source_dir: str, files_per_trigger: int | None = None, with_position: bool = False
) -> DataFrame:
    """Streaming ``(file_name, value)`` rows for every line of arriving files.

    ``files_per_trigger`` caps the files read by one trigger; by default a
    trigger takes every file that has arrived.  Files are split into lines by
    Spark's splittable line reader, so a large file is read by many tasks.
    ``with_position`` adds ``_path`` and ``_block`` (the file split a line
    came from), which :func:`number_file_lines` turns into line numbers.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    position = (
        [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")]
        if with_position
        else []
    )
    return reader.load(source_dir).select(*position, F.col("_metadata.file_name").alias("file_name"), "value")


# --- running status counts ----------------------------------------------


def attempt_path(table_dir: str, batch_id: int) -> str:
    """A new folder for one attempt at writing trigger ``batch_id``'s rows.

    A retried trigger writes a fresh attempt instead of replacing the old
    one; every attempt of a trigger holds the same rows, because a trigger's
    input is fixed by its id, and readers take one committed attempt.
    """
    return f"{table_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def batch_path(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """The committed attempt of trigger ``batch_id``, or None."""
    return committed_subfolder(spark, f"{table_dir}/batch={batch_id}")


def write_snapshot(table_dir: str):
    """A ``foreachBatch`` writer keeping each trigger's complete result under ``batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_path(table_dir, batch_id))

    return write


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The complete result written by the newest trigger, or None before the first."""
    batches = numbered_folders(spark, table_dir, "batch")
    if not batches:
        return None
    return spark.read.parquet(batch_path(spark, table_dir, batches[-1]))


def start_status_counts(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    query_name: str = "status_counts",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the named running count ``(status, n)`` over the log folder."""
    lines = log_line_stream(spark, source_dir, files_per_trigger)
    counts = lines.select(L.status(F.col("value")).alias("status")).groupBy("status").agg(
        F.count(F.lit(1)).alias("n")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot(table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def status_counts_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete ``(status, n)`` table, NULL status first."""
    snapshot = latest_snapshot(spark, table_dir)
    if snapshot is None:
        return spark.createDataFrame([], "status int, n bigint")
    return snapshot.orderBy(F.col("status").asc_nulls_first())


# --- parsed lines and quarantine ----------------------------------------


def number_file_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)`` for rows of Spark's line reader.

    ``lines`` carries ``_path`` and ``_block`` (the file path and the start of
    the file split each row came from).  A split is read in order by one
    task, so within a task the rows of one split are contiguous and ordered:
    a running id gives each line's index in its split, and a table with one
    row per split gives the lines of the file's earlier
    splits.  Files of any size are numbered without reading them whole.
    """
    tagged = lines.withColumn("_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "value",
    )


def start_logs_to_table(
    spark: SparkSession,
    source_dir: str,
    parsed_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query appending well-formed lines and quarantining malformed ones.

    A line is malformed when it has no status or no timestamp.  Quarantined
    rows keep ``file_name``, ``line_no`` and the raw text.  Each trigger
    writes its rows under ``batch=<id>`` in both tables and readers take one
    committed attempt per trigger, so every line lands exactly once.
    """
    raw = log_line_stream(spark, source_dir, files_per_trigger, with_position=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both tables are written from one reading of the files.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        parsed = parse_access_log(number_file_lines(batch).withColumn("raw", F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        malformed = F.col("status").isNull() | (F.col("timestamp") == "")
        parsed.where(~malformed).select(*PARSED_COLUMNS).write.mode("errorifexists").parquet(
            attempt_path(parsed_dir, batch_id)
        )
        parsed.where(malformed).select("file_name", "line_no", F.col("raw").alias("value")).write.mode(
            "errorifexists"
        ).parquet(attempt_path(quarantine_dir, batch_id))
        parsed.unpersist()
        batch.unpersist()

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows of every committed ``batch=<id>`` folder of a table written by a stream."""
    batches = numbered_folders(spark, table_dir, "batch")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(spark, table_dir, b) for b in batches])


PARSED_SCHEMA = (
    "file_name string, line_no int, host string, timestamp string, method string, endpoint string, "
    "protocol string, status int, content_size int"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, value string"


# --- hourly counts with a lateness allowance -----------------------------


def _count_day(key, frames, state):
    """Count one (day, status) group's on-time lines by hour; emit each hour once it is final.

    The hours of a day share one state, because a state costs more than the lines in it.
    """
    _, status = key
    watermark = state.getCurrentWatermarkMs()
    counts = Counter(dict(zip(*state.get)) if state.exists else {})
    if not state.hasTimedOut:
        for frame in frames:
            counts.update(frame.loc[frame["event_ms"] >= watermark, "hour_s"].value_counts().to_dict())
    final = sorted(hour_s for hour_s in counts if hour_s * 1000 + HOUR_MS <= watermark)
    still_open = sorted(counts.keys() - final)
    if still_open:
        state.update((still_open, [counts[hour_s] for hour_s in still_open]))
        state.setTimeoutTimestamp(still_open[0] * 1000 + HOUR_MS)
    elif state.exists:
        state.remove()
    if final:
        yield pd.DataFrame({"hour_s": final, "status": [status] * len(final), "n": [counts[hour_s] for hour_s in final]})


def start_hourly_status_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "24 hours",
    files_per_trigger: int = 1,
    available_now: bool = True,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Start the hourly ``(hour_start, status, n)`` count with a lateness allowance.

    The watermark moves between triggers, so lateness is judged per trigger:
    with the default of one file per trigger, a line is late when it is older
    than the latest event time of the earlier files minus ``lateness``.

    Every trigger opens and commits all ``state_partitions``, however few lines
    it has.  A checkpoint keeps the number that it was begun with.
    """
    parsed = parse_access_log(log_line_stream(spark, source_dir, files_per_trigger))
    timed = parsed.where(F.col("timestamp") != "").select(
        L.event_time(F.col("timestamp")).alias("event_time"), "status"
    ).where(F.col("event_time").isNotNull())
    keyed = timed.select(
        "event_time",
        F.unix_millis("event_time").alias("event_ms"),
        (F.floor(F.unix_seconds("event_time") / 3600) * 3600).cast("bigint").alias("hour_s"),
        F.floor(F.unix_seconds("event_time") / 86400).alias("day"),
        "status",
    ).withWatermark("event_time", lateness)
    counted = keyed.groupBy("day", "status").applyInPandasWithState(
        _count_day,
        outputStructType="hour_s bigint, status int, n bigint",
        stateStructType="hour_s array<bigint>, n array<bigint>",
        outputMode="append",
        timeoutConf="EventTimeTimeout",
    )
    writer = (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query takes the session's settings as they are when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _hourly_rows(frame: DataFrame) -> DataFrame:
    return frame.select(
        F.timestamp_seconds(F.col("hour_s")).alias("hour_start"), F.col("status").cast("int"), F.col("n").cast("bigint")
    )


def hourly_status_counts_result(spark: SparkSession, out_dir: str, checkpoint: str, final: bool = True) -> DataFrame:
    """Finished hours appended so far; with ``final``, also the hours still open.

    Open hours are read from the query's state store at its last committed
    trigger, which is how an ended input finalises them.
    """
    schema = "hour_s bigint, status int, n bigint"
    if path_exists(spark, f"{out_dir}/_spark_metadata"):
        emitted = _hourly_rows(spark.read.schema(schema).parquet(out_dir))
    else:
        emitted = _hourly_rows(spark.createDataFrame([], schema))
    if not final or not path_exists(spark, f"{checkpoint}/state"):
        return emitted
    state = spark.read.format("statestore").load(checkpoint)
    hours = F.arrays_zip(F.col("value.groupState.hour_s").alias("hour_s"), F.col("value.groupState.n").alias("n"))
    still_open = state.select(F.col("key.status").alias("status"), F.inline(hours).alias("hour_s", "n"))
    return emitted.unionByName(_hourly_rows(still_open))
