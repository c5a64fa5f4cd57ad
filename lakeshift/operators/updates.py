"""Word-update log: de-duplication, rejects, winners per key and their effect.

An update log row is ``(update_id, user_name, word, word_count, written_at,
arrived_at)``.  Redelivered copies repeat a row with the same update_id.
The winning update of a key ``(user_name, word)`` has the latest
``written_at``, ties going to the larger ``update_id``; it is found with
``max_by`` in a partial aggregate, so a key or user with a large share of
the log is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_KEY = ("user_name", "word")
UPDATE_COLUMNS = ("update_id", "user_name", "word", "word_count", "written_at", "arrived_at")


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (copies are identical, so any copy is kept)."""
    return updates.dropDuplicates(["update_id"])


def reject_reason():
    user_null = F.col("user_name").isNull()
    word_null = F.col("word").isNull()
    return (
        F.when(user_null & word_null, F.lit("null_user_and_word"))
        .when(user_null, F.lit("null_user"))
        .when(word_null, F.lit("null_word"))
    )


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Distinct updates with a null key part, with ``reason``."""
    return (
        updates.where(F.col("user_name").isNull() | F.col("word").isNull())
        .select("update_id", reject_reason().alias("reason"))
        .dropDuplicates(["update_id"])
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("user_name").isNotNull() & F.col("word").isNotNull())


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per key, the winning valid update: ``user_name, word, word_count, written_at, update_id``.

    Copies of an update share its ordering value, so they need no separate
    de-duplication here.
    """
    order = F.struct("written_at", "update_id")
    win = F.max_by(F.struct("word_count", "written_at", "update_id"), order)
    return (
        valid_updates(updates)
        .groupBy(*WORD_KEY)
        .agg(win.alias("w"))
        .select(*WORD_KEY, "w.word_count", "w.written_at", "w.update_id")
    )


def change_log(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Per key touched by a valid update: old count, new count, insert/update/same."""
    s = stored.select(*WORD_KEY, F.col("word_count").alias("old_count"), F.lit(True).alias("_stored"))
    joined = winners.select(*WORD_KEY, F.col("word_count").alias("new_count")).join(
        s, list(WORD_KEY), "left"
    )
    action = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(F.col("old_count").eqNullSafe(F.col("new_count")), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return joined.select(
        *WORD_KEY,
        F.col("old_count").cast("int").alias("old_count"),
        F.col("new_count").cast("int").alias("new_count"),
        action.alias("action"),
    )


def change_summary(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Keys inserted, updated and unchanged, plus the number of rejected updates; always these four rows."""
    actions = change_log(stored, winning_updates(updates)).agg(
        *[F.count(F.when(F.col("action") == name, 1)).alias(name) for name in ("insert", "update", "same")]
    )
    rejected = rejected_updates(updates).agg(
        F.lit("rejected").alias("action"), F.count(F.lit(1)).alias("keys")
    )
    return actions.unpivot([], ["insert", "update", "same"], "action", "keys").unionByName(rejected)


def key_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Each count a key has held: ``user_name, word, word_count, valid_from, valid_to``.

    A stored row is its key's first version, with ``valid_from`` null. Of valid updates with one key and time of
    writing, the one with the largest ``update_id`` counts. A version ends when the key's next one begins; the last
    has no end. The next version is looked up within the day of writing and, for a day's last version, among the
    first ones of the key's days, so the versions of a key that is written all the time spread over many tasks.
    """
    written = (
        valid_updates(updates)
        .groupBy(*WORD_KEY, F.col("written_at").alias("valid_from"))
        .agg(F.max_by("word_count", "update_id").alias("word_count"))
    )
    first = stored.select(*WORD_KEY, "word_count", F.lit(None).cast("timestamp").alias("valid_from"))
    # The stored row's day comes before all others.
    day = F.coalesce(utc_day("valid_from"), F.lit("0001-01-01").cast("date"))
    versions = first.unionByName(written).withColumn("_day", day)
    within = versions.withColumn("_next", F.lead("valid_from").over(Window.partitionBy(*WORD_KEY, "_day").orderBy("valid_from")))
    starts = versions.groupBy(*WORD_KEY, "_day").agg(F.min("valid_from").alias("_start"))
    later = starts.select(*WORD_KEY, "_day", F.lead("_start").over(Window.partitionBy(*WORD_KEY).orderBy("_day")).alias("_later"))
    return within.join(later, [*WORD_KEY, "_day"]).select(
        *WORD_KEY, "word_count", "valid_from", F.coalesce("_next", "_later").alias("valid_to")
    )


def utc_day(c: str):
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def delay_seconds():
    """Seconds from ``written_at`` to ``arrived_at``, with the fraction."""
    return (F.unix_micros("arrived_at") - F.unix_micros("written_at")) / F.lit(1_000_000.0)


def late_update_report(updates: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of writing: distinct updates, late ones, longest delay in seconds."""
    distinct = dedupe_updates(updates).select("written_at", delay_seconds().alias("delay"))
    return distinct.groupBy(utc_day("written_at").alias("day")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("delay") > lateness_seconds, 1)).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def late_updates(updates: DataFrame, lateness_seconds: float = 7200.0) -> DataFrame:
    """Distinct updates whose delay exceeds the lateness, with the delay in seconds."""
    return (
        dedupe_updates(updates)
        .select("update_id", "written_at", "arrived_at", delay_seconds().alias("delay_seconds"))
        .where(F.col("delay_seconds") > lateness_seconds)
    )


def busiest_users(updates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most distinct updates and their share of all updates.

    The ranking is a global top-k (each task keeps its best ``k``), and the
    total is a one-row aggregate joined by broadcast.
    """
    distinct = dedupe_updates(updates).select("update_id", "user_name")
    total = distinct.agg(F.count(F.lit(1)).alias("_total"))
    per_user = (
        distinct.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    top = per_user.orderBy(F.col("updates").desc(), F.col("user_name").asc()).limit(k)
    one = F.lit(1).alias("_one")
    ranked = top.select("*", one).join(F.broadcast(total.select("*", one)), "_one")
    w = Window.orderBy(F.col("updates").desc(), F.col("user_name").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_name",
        "updates",
        (F.col("updates") / F.col("_total")).alias("share"),
    )


def append_new_updates(spark, log: DataFrame, name: str) -> DataFrame:
    """Append the updates of ``log`` not yet in lake table ``name``, partitioned by arrival day.

    Copies of an update share every column, so they share ``arrival_day``:
    the check against stored ids only needs the stored partitions of the
    days this slice touches.  Those days are read to the driver (one value
    per calendar day, so the list stays small) and prune the scan of the
    table to them.  The first run creates the table.  Returns a scan of the
    table.
    """
    from lakeshift.sources import lake

    fresh = dedupe_updates(log).select(*UPDATE_COLUMNS, utc_day("arrived_at").alias("arrival_day"))
    if not spark.catalog.tableExists(name):
        return lake.create_lake_table(spark, fresh, name, partition_by=["arrival_day"])
    days = [r["arrival_day"] for r in fresh.select("arrival_day").distinct().collect()]
    stored = spark.table(name).where(F.col("arrival_day").isin(days)).select("arrival_day", "update_id")
    new = fresh.join(stored, ["arrival_day", "update_id"], "left_anti")
    new.write.mode("append").format("parquet").partitionBy("arrival_day").saveAsTable(name)
    spark.sql(f"REFRESH TABLE {lake.quote_name(name)}")
    return spark.table(name)
