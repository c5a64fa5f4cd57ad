"""Tables that change over time: appended upserts, histories, rewritten partitions, clustered files and refreshed extracts.

User names and words are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshift import runtime
from lakeshift.operators import keyed, keyed_log, updates
from lakeshift.plans import exchange, landing, words
from lakeshift.runtime import run_folder, unique_name
from lakeshift.sources import lake
from tests.compare import assert_same

ROWS = "user_name string, word string, word_count int, written_at int, update_id int"
KEYS, VERSION = ["user_name", "word"], ["written_at", "update_id"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _table(spark, rows):
    name = unique_name("log_test")
    keyed_log.create(spark, name, spark.createDataFrame(rows, ROWS), KEYS, VERSION, buckets=3)
    return name


def test_appended_upserts_in_any_order_and_again(spark):
    stored = [("ann", "kalo", 1, None, None), ("bob", "x", None, None, None)]
    batches = [[("ann", "kalo", 5, 10, 1), ("cid", "é", 2, 3, 2)], [("ann", "kalo", None, 10, 7), ("bob", "x", 4, 9, 8)]]
    wanted = _rows(spark.createDataFrame([("ann", "kalo", None, 10, 7), ("bob", "x", 4, 9, 8), ("cid", "é", 2, 3, 2)], ROWS))
    for order in ([0, 1], [1, 0, 1]):
        name = _table(spark, stored)
        for k in order:
            keyed_log.upsert(spark, name, spark.createDataFrame(batches[k], ROWS))
        assert _rows(spark.table(name)) == wanted
        assert _rows(keyed_log.compact(spark, name)) == wanted
        assert _rows(keyed_log.upsert(spark, name, spark.createDataFrame(batches[0], ROWS))) == wanted


def test_reading_and_compacting_move_no_stored_row(spark):
    name = _table(spark, [("ann", "kalo", 1, None, None)])
    table = keyed_log.upsert(spark, name, spark.createDataFrame([("ann", "kalo", 2, 1, 1)], ROWS))
    for df in (table, table.repartition(3, *KEYS)):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_refused_and_failed_batches_leave_the_rows(spark):
    name = _table(spark, [("ann", "kalo", 1, None, None)])
    with pytest.raises(keyed.KeyViolation):
        keyed_log.upsert(spark, name, spark.createDataFrame([("ann", None, 2, 1, 1)], ROWS))
    with pytest.raises(Exception, match="boom"):
        keyed_log.upsert(spark, name, spark.createDataFrame([("bob", "x", 2, 1, 1)], ROWS).withColumn(
            "word_count", F.when(F.rand() < 2, F.raise_error(F.lit("boom"))).cast("int")))
    assert _rows(spark.table(name)) == [("ann", "kalo", 1, None, None)]


@pytest.mark.parametrize("job,sql", [(words.keyed_word_history, words.KEYED_WORD_HISTORY_SQL), (words.erase_user_words, words.ERASE_USER_WORDS_SQL),
                                     (words.keyed_merge_handles, words.KEYED_MERGE_HANDLES_SQL), (words.csv_export_updates, words.UPDATES_WITH_ARRIVAL_DAY_SQL)])
def test_jobs_match_reference_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_open_versions_are_the_table_after_all_updates(spark, odd):
    history = updates.key_history(words.stored_words(spark, odd), words.update_log(spark, odd))
    assert_same(history.where("valid_to IS NULL").select("user_name", "word", "word_count"), odd, words.WORDS_AFTER_UPSERT_SQL)


def _days(spark, loads):
    name = unique_name("days_test")
    rows = spark.range(40).select("id", F.when(F.col("id") % 4 == 0, "ann").when(F.col("id") % 4 == 1, "bob").alias("user_name"), (F.col("id") % 5).cast("int").alias("day"))
    lake.create_lake_table(spark, rows.limit(0).union(rows.where("day < 3")).repartition(1), name, partition_by=["day"])
    for k in range(loads):
        rows.where((F.col("day") >= 3) & (F.col("id") % loads == k)).repartition(1).write.mode("append").format("parquet").partitionBy("day").saveAsTable(name)
    spark.sql(f"REFRESH TABLE {name}")
    return name, rows


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    for path in (str(tmp_path), "/", run_folder(spark, "x") + "/../..", runtime.shared_root(spark)):
        with pytest.raises(ValueError):
            runtime.remove_made(spark, path)
    assert tmp_path.exists()


def test_one_users_rows_come_from_few_clustered_files(spark, odd):
    path = run_folder(spark, "clustered-test")
    report = words.lake_clustered_updates(spark, odd, target=1000, folder=path).orderBy("file_no").collect()
    log = words.update_log(spark, odd)
    assert sum(r["row_count"] for r in report) == log.count() and max(r["row_count"] for r in report) <= 2000
    assert log.count() / len(report) >= 500
    ends = [((r["first_user"] or "").encode(), r["first_written_at"], (r["last_user"] or "").encode(), r["last_written_at"]) for r in report]
    assert all(a[2:] <= b[:2] for a, b in zip(ends, ends[1:]))
    user = report[len(report) // 2]["first_user"]
    found = lake.read_clustered(spark, path, "user_name", user)
    assert _rows(found) == _rows(log.where(F.col("user_name") == user))
    assert len(found.inputFiles()) < len(report)
    assert lake.read_clustered(spark, path, "user_name", "\x01 nobody").count() == 0


def test_an_extract_is_copied_only_after_a_change(spark):
    name, remote = unique_name("extract_test"), spark.range(5).withColumn("v", F.lit("a"))
    assert exchange.refresh_extract(spark, remote.limit(0), name, "id") == {"remote_rows": 0, "max_key": None, "extracted": True}
    assert not exchange.refresh_extract(spark, remote.limit(0), name, "id")["extracted"]
    assert exchange.refresh_extract(spark, remote, name, "id")["extracted"]
    with pytest.raises(Exception, match="boom"):
        exchange.refresh_extract(spark, spark.range(9).withColumn("v", F.when(F.col("id") > 7, F.raise_error(F.lit("boom"))).otherwise("a")), name, "id")
    assert spark.table(name).count() == 5 and not exchange.refresh_extract(spark, remote, name, "id")["extracted"]


def test_extract_declares_measured_widths(spark, odd):
    stock = exchange.stones(spark, odd).select(*[F.max(F.length(c)).alias(c) for c in ("cut", "color", "clarity")]).first().asDict()
    found = exchange.sized_stone_extract(spark, odd, "widths_test").collect()
    assert [r["column_name"] for r in found] == ["carat", "cut", "color", "clarity", "depth", "_table", "price", "x", "y", "z"]
    assert {r["column_name"]: r["maxlength"] for r in found if r["maxlength"]} == stock
    assert spark.table("widths_test").count() == exchange.stones(spark, odd).count()


def test_listings_meet_the_usual_price_of_their_kind(spark):
    listed = spark.createDataFrame([("f", k, 0.5, cut) for k, cut in enumerate(["Ideal"] * 50 + ["ideal", None])], "file_name string, line_no long, carat double, cut string")
    stock = spark.createDataFrame([(0.5, "Ideal", 100), (0.5, "Ideal", 200), (0.5, "Ideal", None), (0.5, None, 7)], "carat double, cut string, price int")
    found = {r["line_no"]: r["avg_price"] for r in landing.with_usual_price(listed, stock).collect()}
    assert found == {**dict.fromkeys(range(50), 150.0), 50: None, 51: None}
    assert landing.with_usual_price(listed, stock).count() == 52


def test_spellings_of_a_handle_are_united(spark):
    stored = spark.createDataFrame([("ann", "x", 1), ("Ann ", "x", 9), ("ann", "y", None), ("Élo", "x", 2)], "user_name string, word string, word_count int")
    log = spark.createDataFrame([(1, "ANN", "y", None, 5), (2, " ann", "y", 7, 4), (3, None, "y", 8, 9)], "update_id long, user_name string, word string, word_count int, t int").select(
        "update_id", "user_name", "word", "word_count", F.timestamp_seconds("t").alias("written_at"))
    assert _rows(words.merged_handles(stored, log)) == [("ann", "x", 9, 2), ("ann", "y", None, 3), ("Élo", "x", 2, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_beside_the_word_table_and_daily_totals_equal_single_counts(spark, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    path, name = run_folder(spark, "ledger-test"), unique_name("days_test")
    assert_same(words.keyed_totals_refresh(spark, data_dir, path), data_dir, words.WORD_TOTALS_AFTER_UPDATES_SQL)
    assert_same(words.word_ledger(path).rows(spark).select("user_name", "word", "word_count"), data_dir, words.WORDS_AFTER_UPSERT_SQL)
    assert_same(words.late_day_restatement(spark, data_dir, name), data_dir, words.UPDATE_DAYS_SQL)
    log = words.update_log(spark, data_dir)
    first = words.updates_by_day(log).agg(F.min("week")).first()[0]
    again = words.restate_days(spark, name, log, first).select("day", "updates", "users", "loads")
    assert_same(again, data_dir, words.UPDATE_DAYS_SQL)


def test_loads_keep_table_and_totals_in_agreement(spark):
    loads = [[("ann", "kalo", 1, None, None), ("bob", "kalo", None, None, None)],
             [("ann", "kalo", 5, 10, 1), ("cid", "é", None, 3, 2)], [("ann", "kalo", 4, 9, 8), ("bob", "kalo", 2, 9, 9)], []]
    for order in ([0, 1, 2, 3], [2, 0, 1, 1, 2]):
        book = words.word_ledger(run_folder(spark, "ledger-test"))
        for k in order:
            book.load(spark, spark.createDataFrame(loads[k], ROWS))
            fresh = book.rows(spark).groupBy("word").agg(F.count("*"), F.coalesce(F.sum("word_count"), F.lit(0)))
            assert _rows(book.totals(spark)) == _rows(fresh)
        assert _rows(book.totals(spark)) == [("kalo", 2, 7), ("é", 1, 0)]
    broken = spark.createDataFrame([("ann", "kalo", 9, 99, 99)], ROWS).withColumn("word_count", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        book.load(spark, broken)
    assert _rows(book.totals(spark)) == [("kalo", 2, 7), ("é", 1, 0)]
