"""The word-update log as a stream.

Four streaming jobs read the log:

* ``start_dedup``: each update once, in whatever order the updates arrive.
* ``start_late_quarantine``: updates later than the lateness, once each.
* ``start_window_totals``: hourly totals per word by ``written_at``,
  counting updates whose delay is at most the lateness.  A watermark closes
  windows, so state stays bounded; it needs the log in arrival order, and
  ``finish`` fails if it has passed any update by.
* ``start_upsert``: the newest write per key of each micro-batch, appended
  beside a keyed table and merged on read, so a batch costs what it holds.

Outputs are written per batch id with mode ``overwrite``: a batch replayed
after a restart replaces what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeshift.operators import keyed, updates

# Margin added to the lateness for the watermark, so an update within the
# lateness is never behind the watermark.
WATERMARK_MARGIN_SECONDS = 60


def update_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The update log files under ``path`` as a stream with a fixed schema.

    A micro-batch takes all files that have arrived, or the oldest ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def finish(query: StreamingQuery) -> None:
    """Wait for a stream that stops by itself; fail if its watermark has passed any row by."""
    query.awaitTermination()
    dropped = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    if dropped:
        raise RuntimeError(f"{dropped} updates came after the watermark; feed the log in arrival order")


def _append_once(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the updates of a micro-batch that no earlier batch has written.

    Copies of an update share ``arrived_at``, so only stored rows within the
    batch's span of arrivals are looked at; the span prunes the Parquet scan.
    """
    fresh = updates.dedupe_updates(batch)
    span = batch.agg(F.min(F.unix_micros("arrived_at")).alias("low"), F.max(F.unix_micros("arrived_at")).alias("high")).first()
    if batch_id > 0 and span["low"] is not None:
        low, high = (F.timestamp_micros(F.lit(v)) for v in span)
        stored = batch.sparkSession.read.parquet(out_dir).where(
            (F.col("batch_id") < batch_id) & F.col("arrived_at").between(low, high))
        fresh = fresh.join(stored.select("update_id"), "update_id", "left_anti")
    fresh.select(batch.columns).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def _start_append_once(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: _append_once(batch, batch_id, out_dir))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def appended_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``start_dedup`` or ``start_late_quarantine`` has written so far."""
    return spark.read.parquet(out_dir).drop("batch_id")


def start_dedup(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each distinct update once to Parquet files under ``out_dir``."""
    return _start_append_once(stream, out_dir, checkpoint, available_now)


def start_late_quarantine(stream: DataFrame, out_dir: str, checkpoint: str, lateness_seconds: int = 7200,
                          available_now: bool = True) -> StreamingQuery:
    """Write updates whose delay exceeds the lateness, once each, to a side table."""
    late = stream.select("update_id", "written_at", "arrived_at", updates.delay_seconds().alias("delay_seconds")).where(
        F.col("delay_seconds") > F.lit(float(lateness_seconds)))
    return _start_append_once(late, out_dir, checkpoint, available_now)


def start_window_totals(stream: DataFrame, changes_dir: str, checkpoint: str, lateness_seconds: int = 7200,
                        window: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Hourly event-time totals per word from updates no later than the lateness."""
    counted = (
        stream.where(F.col("word").isNotNull() & (updates.delay_seconds() <= F.lit(lateness_seconds)))
        .withWatermark("written_at", f"{lateness_seconds + WATERMARK_MARGIN_SECONDS} seconds")
        .dropDuplicates(["update_id", "written_at"])
    )
    totals = counted.groupBy(F.window("written_at", window).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("updates"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("total_count"),
    ).select(F.col("w.start").alias("window_start"), "word", "updates", "total_count")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def window_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Current totals: per window and word, the value from the latest batch that changed it."""
    latest = F.max_by(F.struct("updates", "total_count"), "batch_id")
    return spark.read.parquet(changes_dir).groupBy("window_start", "word").agg(latest.alias("v")).select(
        "window_start", "word", "v.updates", "v.total_count"
    )


def start_upsert(stream: DataFrame, deltas_dir: str, quarantine_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append the newest write per key of each micro-batch under ``deltas_dir``.

    Updates with a null key part go to ``quarantine_dir``.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        updates.rejected_updates(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        updates.winning_updates(batch).write.mode("overwrite").parquet(f"{deltas_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def upserted(spark: SparkSession, table: str, deltas_dir: str) -> DataFrame:
    """Keyed table ``table`` with the streamed writes merged in on read, the newest write per key winning.

    To fold them into the table itself, pass the same rows to ``keyed.upsert_newer``; doing so twice, or
    while they are still merged on read, changes nothing.
    """
    deltas = spark.read.parquet(deltas_dir).drop("batch_id")
    return keyed.with_newer(spark, table, deltas, ["written_at", "update_id"])
