"""Streaming jobs over small made-up inputs, with a stop and restart between arrivals.

Each stream's final result must equal the batch job over the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import keyed, updates
from lakeshift.plans import words
from lakeshift.runtime import run_folder, unique_name
from lakeshift.streaming import update_log

LOG_DDL = ("update_id bigint, user_name string, word string, word_count int, "
           "written_at timestamp, arrived_at timestamp")
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _log_rows():
    """A made-up update log in arrival order: ties, a null key, a late write, copies."""
    rows = []
    uid = 0
    for i in range(60):
        uid += 1
        written = T0 + dt.timedelta(minutes=7 * i)
        delay = dt.timedelta(hours=5) if i % 17 == 5 else dt.timedelta(seconds=3)
        user = None if i == 11 else ("mossgrove" if i % 3 == 0 else f"u{i % 5}")
        rows.append((uid, user, f"w{i % 4}", i, written, written + delay))
    rows.append((rows[2][0], *rows[2][1:]))  # a redelivered copy
    rows.append((999, "u1", "w1", 77, rows[20][4], rows[20][4] + dt.timedelta(seconds=5)))  # tie in written_at
    return sorted(rows, key=lambda r: r[5])


def _write_chunks(spark, rows, folder, parts):
    size = -(-len(rows) // 4)
    for i in parts:
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, LOG_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/c{i}")


def _run_twice(spark, rows, start):
    folder = run_folder(spark, "log-test")
    schema = spark.createDataFrame([], LOG_DDL).schema
    _write_chunks(spark, rows, folder, [0, 1])
    start(update_log.update_stream(spark, f"{folder}/*", schema)).awaitTermination()
    _write_chunks(spark, rows, folder, [2, 3])
    start(update_log.update_stream(spark, f"{folder}/*", schema)).awaitTermination()


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_dedup_and_late_quarantine(spark):
    rows = _log_rows()
    log = spark.createDataFrame(rows, LOG_DDL)
    base = run_folder(spark, "stream-test")
    rows = random.Random(3).sample(rows, len(rows))  # both jobs take updates in any order
    _run_twice(spark, rows, lambda s: update_log.start_dedup(s, f"{base}/d", f"{base}/dc"))
    assert _multiset(update_log.appended_updates(spark, f"{base}/d")) == _multiset(updates.dedupe_updates(log))
    _run_twice(spark, rows, lambda s: update_log.start_late_quarantine(s, f"{base}/l", f"{base}/lc"))
    assert _multiset(update_log.appended_updates(spark, f"{base}/l")) == _multiset(
        updates.late_updates(log, 7200.0).select("update_id", "written_at", "arrived_at", "delay_seconds"))


def test_stream_window_totals(spark):
    rows = _log_rows()
    log = spark.createDataFrame(rows, LOG_DDL)
    base = run_folder(spark, "window-test")
    _run_twice(spark, rows, lambda s: update_log.start_window_totals(s, f"{base}/c", f"{base}/cc"))
    got = _multiset(update_log.window_totals(spark, f"{base}/c"))
    counted = updates.dedupe_updates(log).where(
        F.col("word").isNotNull() & (updates.delay_seconds() <= 7200))
    want = _multiset(counted.groupBy(F.window("written_at", "1 hour").start.alias("window_start"), "word").agg(
        F.count("*").alias("updates"), F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("total_count")))
    assert got == want


def test_window_totals_fail_when_the_watermark_passes_updates_by(spark):
    rows = _log_rows()[::-1]
    base = run_folder(spark, "window-order-test")
    folder = run_folder(spark, "log-test")
    schema = spark.createDataFrame([], LOG_DDL).schema
    with pytest.raises(RuntimeError, match="after the watermark"):
        for part in range(4):
            _write_chunks(spark, rows, folder, [part])
            update_log.finish(update_log.start_window_totals(
                update_log.update_stream(spark, f"{folder}/*", schema), f"{base}/c", f"{base}/cc"))


def test_stream_upsert_equals_batch(spark):
    rows = _log_rows()
    stored = [("mossgrove", "w0", 5), ("u1", "w1", None), ("zed", "w9", 1)]
    name = unique_name("stream_words_test")
    keyed.declare(spark, name, words.VERSIONED_WORD_TABLE_DDL, ["user_name", "word"])
    keyed.load(spark, name, spark.createDataFrame(stored, words.WORD_TABLE_DDL).select(
        "*", F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("bigint").alias("update_id")))
    base = run_folder(spark, "upsert-test")
    _run_twice(spark, rows, lambda s: update_log.start_upsert(s, f"{base}/d", f"{base}/q", f"{base}/c"))
    got = _multiset(update_log.upserted(spark, name, f"{base}/d").select("user_name", "word", "word_count"))
    want = {(u, w): n for u, w, n in stored}
    for _, u, w, n, _, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        if u is not None and w is not None:
            want[u, w] = n
    assert got == Counter((u, w, n) for (u, w), n in want.items())
    deltas = spark.read.parquet(f"{base}/d").drop("batch_id")
    folded = keyed.upsert_newer(spark, name, deltas, ["written_at", "update_id"])
    assert _multiset(folded.select("user_name", "word", "word_count")) == got
    assert spark.read.parquet(f"{base}/q").count() == 1
