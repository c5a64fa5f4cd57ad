"""Keyed tables, conforming, staged and versioned lake writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakeshift.operators import generate, keyed
from lakeshift.plans import staff, words
from lakeshift.runtime import run_folder, unique_name
from lakeshift.sources import lake

WORDS = "user_name string, word string, word_count int"


def _table(spark, rows):
    name = unique_name("words_test")
    keyed.declare(spark, name, WORDS, ["user_name", "word"])
    if rows:
        keyed.load(spark, name, spark.createDataFrame(rows, WORDS))
    return name


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_refuses_null_or_repeated_keys_and_keeps_old_rows(spark):
    name = _table(spark, [("ann", "kalo", 1)])
    for bad in ([("bob", None, 2)], [("bob", "x", 1), ("bob", "x", 2)]):
        with pytest.raises(keyed.KeyViolation):
            keyed.load(spark, name, spark.createDataFrame(bad, WORDS))
        assert _rows(spark.table(name)) == [("ann", "kalo", 1)]


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    name = _table(spark, [("ann", "kalo", 1), ("ann", "Kalo", 2), ("bob", "x", None)])
    batch = spark.createDataFrame([("ann", "kalo", 5), ("cid", "é", None)], WORDS)
    first = _rows(keyed.upsert(spark, name, batch))
    again = _rows(keyed.upsert(spark, name, batch))
    assert first == again == sorted([("ann", "kalo", 5), ("ann", "Kalo", 2), ("bob", "x", None), ("cid", "é", None)])


def test_newer_write_wins_whatever_the_batch_order(spark):
    ddl = words.VERSIONED_WORD_TABLE_DDL
    log = [("ann", "kalo", 1, "2026-03-02 10:00:00", 1), ("ann", "kalo", 2, "2026-03-02 11:00:00", 2),
           ("ann", "kalo", 3, "2026-03-02 11:00:00", 3)]
    frames = [spark.createDataFrame([r], "user_name string, word string, word_count int, t string, update_id bigint")
              .select("user_name", "word", "word_count", F.to_timestamp("t").alias("written_at"), "update_id")
              for r in log]
    results = []
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 2]):
        name = unique_name("versioned")
        keyed.declare(spark, name, ddl, ["user_name", "word"])
        for i in order:
            keyed.upsert_newer(spark, name, frames[i], ["written_at", "update_id"])
        results.append(_rows(spark.table(name).select("user_name", "word", "word_count")))
    assert results == [[("ann", "kalo", 3)]] * 3


def test_conform_matches_by_name_and_refuses_mismatches(spark):
    target = StructType([StructField("id", StringType()), StructField("dep_id", StringType()),
                         StructField("age", IntegerType())])
    df = spark.createDataFrame([(31, -7, 1042)], "age int, dep_id int, id bigint")
    assert [tuple(r) for r in keyed.conform(df, target).collect()] == [("1042", "-7", 31)]
    with pytest.raises(ValueError):
        keyed.conform(df.drop("age"), target)
    with pytest.raises(ValueError):
        keyed.conform(df.withColumn("extra", F.lit(1)), target)
    with pytest.raises(ValueError):
        keyed.conform(spark.createDataFrame([("1", "2", "3")], "id string, dep_id string, age string"), target)


def test_intake_resolution(spark):
    rows = spark.createDataFrame(
        [(1, 0, 30), (1, 0, 30), (2, 1, 40), (2, 1, None), (None, 1, 20), (3, 3, 17)],
        "id bigint, dep_id int, age int")
    accepted, conflicting = staff.resolve_by_key(rows, "id")
    assert _rows(accepted) == [(1, 0, 30), (3, 3, 17)]
    assert _rows(conflicting) == [(2,)]
    reasons = sorted((r.id if r.id is not None else -1, r.reason)
                     for r in staff.intake_checks(rows).collect() if r.reason)
    assert reasons == [(-1, "null_id"), (2, "conflicting_id"), (2, "conflicting_id"), (3, "bad_dep_id")]


def test_generated_rows_do_not_depend_on_partitioning(spark):
    ranges = {"dep_id": (0, 2), "age": (20, 59)}
    a = _rows(generate.synthetic(spark, 500, ranges, seed=3, partitions=1))
    b = _rows(generate.synthetic(spark, 500, ranges, seed=3, partitions=7))
    assert a == b and len(a) == 500
    assert {r[1] for r in a} == {0, 1, 2} and min(r[2] for r in a) >= 20 and max(r[2] for r in a) <= 59


def test_synthetic_load_fills_the_staff_table(spark, sf001):
    out = staff.synthetic_keyed_load(spark, sf001, n=3)
    assert sorted(r.id for r in out.collect()) == ["0", "1", "2"]
    assert dict(out.dtypes) == {"id": "string", "dep_id": "string", "age": "int"}


def test_rewrite_from_self_keeps_old_version_readable(spark):
    name = unique_name("lake_test")
    table = lake.create_lake_table(spark, spark.range(10).withColumn("v", F.col("id") % 3), name)
    old = lake.table_location(spark, name)
    new = lake.rewrite_table(spark, name, table.where("v > 0"))
    assert new.count() == 6
    assert spark.read.parquet(old).count() == 10
    with pytest.raises(Exception):
        lake.rewrite_table(spark, name, spark.table(name).select(F.raise_error("boom").alias("id")))
    assert spark.table(name).count() == 6


def test_overwrite_path_from_itself(spark):
    path = run_folder(spark, "overwrite-test")
    lake.write_new(spark.range(10), path)
    lake.overwrite_path(spark, spark.read.parquet(path).where("id < 4"), path)
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(Exception, match="boom"):
        lake.overwrite_path(spark, spark.read.parquet(path).select(F.raise_error(F.lit("boom")).alias("id")), path)
    assert spark.read.parquet(path).count() == 4


def test_both_names_of_a_keyed_table_read_the_same_rows(spark, sf0001):
    full = _rows(words.keyed_read_words(spark, sf0001, table="words_read_test"))
    assert full == _rows(keyed.read(spark, "words_read_test", words.KEYSPACE)) and full


def test_refused_load_keeps_the_declared_table(spark, sf0001, tmp_path):
    before = _rows(words.keyed_declare_table(spark, sf0001, table="words_refused_test"))
    spark.createDataFrame([("ann", None, 1)], WORDS).write.parquet(f"{tmp_path}/word_counts.parquet")
    with pytest.raises(keyed.KeyViolation):
        words.keyed_declare_table(spark, str(tmp_path), table="words_refused_test")
    assert _rows(spark.table(f"{words.KEYSPACE}.words_refused_test")) == before


def test_update_log_append_reruns_add_nothing(spark, sf001):
    name = unique_name("update_lake_test")
    log = words.update_log(spark, sf001)
    first = log.where("update_id % 2 = 0")
    words.updates.append_new_updates(spark, first, name)
    words.updates.append_new_updates(spark, log, name)
    table = words.updates.append_new_updates(spark, log, name)
    assert table.count() == log.select("update_id").distinct().count()
    assert table.groupBy("update_id").count().where("count > 1").count() == 0
