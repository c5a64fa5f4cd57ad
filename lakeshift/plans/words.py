"""Jobs over the keyed word table (``word_counts``) and its update log (``word_updates``).

The keyed table has the compound key ``(user_name, word)``.  Key parts
compare exactly, so case, blanks and accents make different keys.  The
log's winner per key is its latest ``written_at``, ties to the larger
``update_id``; redelivered copies share their ``update_id`` and all values.
"""

from __future__ import annotations

import datetime
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import estimates, keyed, keyed_log, ledger, reports, updates
from lakeshift.runtime import read_table, run_folder, unique_name
from lakeshift.sources import csv_files, lake, partitions

WORDS = "word_counts"
LOG = "word_updates"
WORD_TABLE_DDL = "user_name string, word string, word_count int"
# The stored word table plus the version of the write that set each row.
VERSIONED_WORD_TABLE_DDL = WORD_TABLE_DDL + ", written_at timestamp, update_id bigint"
KEYSPACE = "test_keyspace"
TABLE = "words_new"


def stored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORDS)


def update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def word_totals_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored words and their total count per user."""
    return reports.totals_by(stored_words(spark, data_dir), "user_name", "n_words").select(
        "user_name", "n_words", "total_count"
    )


def word_totals_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding each word and its total count."""
    return reports.totals_by(stored_words(spark, data_dir), "word", "users").select(
        "word", "users", "total_count"
    )


def top_words_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` stored words with the highest counts, ties by word."""
    counted = stored_words(spark, data_dir).where(F.col("word_count").isNotNull())
    top = reports.top_k_per_group(
        counted, ["user_name"], [F.col("word_count").desc(), F.col("word").asc()], k
    )
    return top.select("user_name", F.col("rank").cast("int").alias("rank"), "word", "word_count")


def user_words_lookup(spark: SparkSession, data_dir: str, user: str = "mossgrove") -> DataFrame:
    """All stored words of one user, ordered by word; the filter reaches the Parquet scan."""
    return (
        stored_words(spark, data_dir)
        .where(F.col("user_name") == F.lit(user))
        .orderBy("word")
    )


def width_violations(spark: SparkSession, data_dir: str, width: int = 256) -> DataFrame:
    """Stored rows whose user name or word is longer than ``width`` characters."""
    return reports.width_violations(stored_words(spark, data_dir), ["user_name", "word"],
                                    ["user_name", "word"], width)


def _load_word_table(spark: SparkSession, data_dir: str, name: str, keyspace: str | None = None) -> str:
    full = f"{keyspace}.{name}" if keyspace else name
    if not spark.catalog.tableExists(full):
        keyed.declare(spark, full, WORD_TABLE_DDL, ["user_name", "word"])
    keyed.load(spark, full, stored_words(spark, data_dir))
    return full


def keyed_read_words(spark: SparkSession, data_dir: str, keyspace: str = KEYSPACE,
                     table: str = TABLE, catalog: str = "spark_catalog") -> DataFrame:
    """Load the word table as ``keyspace.table`` and read it through the catalog-qualified name.

    ``keyed.read(spark, table, keyspace)`` reads the same rows without the
    catalog part.
    """
    _load_word_table(spark, data_dir, table, keyspace=keyspace)
    return keyed.read(spark, table, keyspace, catalog)


def keyed_declare_table(spark: SparkSession, data_dir: str, keyspace: str = KEYSPACE,
                        table: str = TABLE) -> DataFrame:
    """Declare the typed word table with key (user_name, word) if absent, load it and read it back.

    The load checks the key first: a batch with a null key part or a
    repeated key raises ``KeyViolation`` and the table stays as it was.
    """
    full = _load_word_table(spark, data_dir, table, keyspace=keyspace)
    return spark.table(full)


def word_log_table(spark: SparkSession, stored: DataFrame, name: str, buckets: int = 32) -> DataFrame:
    """Store the word table such that updates cost what they hold; a stored row is older than any update."""
    versioned = stored.select("*", F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("bigint").alias("update_id"))
    return keyed_log.create(spark, name, versioned, ["user_name", "word"], ["written_at", "update_id"], buckets)


def apply_updates(spark: SparkSession, name: str, log: DataFrame, quarantine: str) -> DataFrame:
    """Apply a batch of the update log to a word table that ``word_log_table`` has made.

    Updates with a null key part are written to the ``quarantine`` folder
    (replacing what an earlier attempt of the same batch wrote). Of the others
    the batch's winner of each key is appended; it counts if it is newer than the
    stored row, so reruns and late batches cannot undo a newer write.
    """
    updates.rejected_updates(log).write.mode("overwrite").parquet(quarantine)
    winners = updates.winning_updates(log)
    return keyed_log.upsert(spark, name, winners.select("user_name", "word", "word_count", "written_at", "update_id"))


def keyed_upsert_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed word table after applying the whole update log; stored rows are neither rewritten nor moved."""
    name = unique_name("words_upserted")
    word_log_table(spark, stored_words(spark, data_dir), name)
    table = apply_updates(spark, name, update_log(spark, data_dir),
                          run_folder(spark, "update-rejects"))
    return table.select("user_name", "word", "word_count")


def keyed_word_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every count that each key of the word table has held, with the time it held from and to, as a lake table.

    See ``updates.key_history``. The rows with no ``valid_to`` are the word table after all updates.
    """
    path = folder or run_folder(spark, "word-history")
    lake.write_new(updates.key_history(stored_words(spark, data_dir), update_log(spark, data_dir)), path)
    return spark.read.parquet(path)


def clean_handle(name: str) -> Column:
    """A user name without blanks at its ends and with A to Z in lower case; accents and other letters stay as they are."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def merged_handles(stored: DataFrame, log: DataFrame) -> DataFrame:
    """One row per clean handle and word of the stored rows and valid updates, with the number of spellings it unites.

    The latest update under any spelling gives the count, ties going to the larger ``update_id``; without an update the
    largest stored count does. Updates are reduced to one row per spelling and word before handles meet.
    """
    old = stored.select("user_name", "word", F.col("word_count").alias("stored"), F.lit(None).cast("int").alias("word_count"),
                        F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("bigint").alias("update_id"))
    new = updates.winning_updates(log).withColumn("stored", F.lit(None).cast("int"))
    rows = old.unionByName(new)
    latest = F.max_by(F.struct("word_count", "update_id"), F.struct("written_at", "update_id"))
    merged = rows.groupBy(clean_handle("user_name").alias("handle"), "word").agg(
        latest.alias("latest"), F.max("stored").alias("stored"), F.count_distinct("user_name").alias("spellings"))
    count = F.when(F.col("latest.update_id").isNotNull(), F.col("latest.word_count")).otherwise(F.col("stored"))
    return merged.select(F.col("handle").alias("user_name"), "word", count.alias("word_count"), "spellings")


def keyed_merge_handles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The keyed word table with all spellings of a user united under one handle.

    The mended rows replace the table's in one step, so a failed write leaves the old ones.
    """
    name = table or unique_name("words_mended")
    if not spark.catalog.tableExists(name):
        keyed.declare(spark, name, WORD_TABLE_DDL + ", spellings bigint", ["user_name", "word"])
    return keyed.load(spark, name, merged_handles(stored_words(spark, data_dir), update_log(spark, data_dir)), keys_checked=True)


def csv_export_updates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the update log as CSV files, one folder an arrival day, and read them back."""
    path = folder or run_folder(spark, "csv-export")
    log = by_arrival_day(update_log(spark, data_dir))
    csv_files.write_exact(log, path, ["arrival_day"])
    return csv_files.read_exact(spark, path, log.schema)


USER_PARTS = 32


def erase_user_words(spark: SparkSession, data_dir: str, users: Sequence[str] = ("mossgrove",)) -> DataFrame:
    """Take users out of the stored word table and the stored update log, and report rows removed and kept.

    The word table is partitioned by a hash of the user and the log by arrival day. Only partitions with rows of
    these users are rewritten, and the files that held them are removed. Running it again completes a stopped run.
    """
    words, log = unique_name("stored_words"), unique_name("stored_updates")
    part = F.pmod(F.xxhash64("user_name"), F.lit(USER_PARTS)).cast("int")
    lake.create_lake_table(spark, stored_words(spark, data_dir).withColumn("user_part", part), words, partition_by=["user_part"])
    lake.create_lake_table(spark, by_arrival_day(update_log(spark, data_dir)), log, partition_by=["arrival_day"])
    return erase_users(spark, {WORDS: (words, "user_part"), LOG: (log, "arrival_day")}, users)


def erase_users(spark: SparkSession, tables: Mapping[str, tuple[str, str]], users: Sequence[str]) -> DataFrame:
    """Erase the users' rows from partitioned tables, given by label as table name and partition column."""
    report = None
    for label, (name, column) in tables.items():
        removed = partitions.erase_rows(spark, name, column, F.col("user_name").isin(list(users)))
        kept = spark.table(name).agg(F.lit(label).alias("table_name"), F.lit(removed).cast("bigint").alias("removed"),
                                     F.count(F.lit(1)).alias("kept"))
        report = kept if report is None else report.unionByName(kept)
    return report


def by_arrival_day(log: DataFrame) -> DataFrame:
    return log.withColumn("arrival_day", updates.utc_day("arrived_at"))


def compact_update_lake(spark: SparkSession, name: str, target: int = partitions.FILE_BYTES) -> DataFrame:
    """Merge the small files of an update-log lake table within each arrival day; report rows, files and bytes a day."""
    partitions.compact_partitions(spark, name, "arrival_day", target)
    return partitions.partition_files(spark, name, "arrival_day")


def lake_clustered_updates(spark: SparkSession, data_dir: str, target: int = 100_000, folder: str | None = None) -> DataFrame:
    """Store the update log sorted by user and time of writing; report what each of its files holds.

    ``lake.read_clustered`` reads one user's rows from the few files whose range holds that user.
    """
    path = folder or run_folder(spark, "clustered-updates")
    order = ["user_name", "written_at", "update_id"]
    lake.write_clustered(spark, update_log(spark, data_dir), path, order, target)
    files = lake.clustered_files(spark, path)
    return files.select("file_no", "row_count", F.col("first.user_name").alias("first_user"), F.col("first.written_at").alias("first_written_at"),
                        F.col("last.user_name").alias("last_user"), F.col("last.written_at").alias("last_written_at"))


def word_ledger(folder: str) -> ledger.Ledger:
    return ledger.Ledger(folder, ["user_name", "word"], ["written_at", "update_id"], "word", "word_count")


def keyed_totals_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Users and total count of each word, kept right while the log is applied to the word table month by month of arrival.

    See ``ledger``: each load corrects the stored totals of the words it touches.
    """
    book = word_ledger(folder or run_folder(spark, "word-ledger"))
    book.load(spark, stored_words(spark, data_dir).withColumns({"written_at": F.lit(None).cast("timestamp"), "update_id": F.lit(None).cast("bigint")}))
    log = update_log(spark, data_dir).withColumn("month", F.trunc(updates.utc_day("arrived_at"), "month"))
    for (month,) in log.select("month").distinct().orderBy("month").collect():
        book.load(spark, updates.winning_updates(log.where(F.col("month").eqNullSafe(F.lit(month)))))
    return book.totals(spark).select("word", F.col("keys").alias("users"), F.col("total").alias("total_count"))


LOADED_WEEK = "lakeshift.loaded_week"


def updates_by_day(log: DataFrame) -> DataFrame:
    """Each update's day of writing and the Monday of the week it arrived in, both in UTC; updates without either time are left out."""
    return log.select("update_id", "user_name", updates.utc_day("written_at").alias("day"),
                      F.trunc(updates.utc_day("arrived_at"), "week").alias("week")).where("day IS NOT NULL AND week IS NOT NULL")


def restate_days(spark: SparkSession, name: str, log: DataFrame, week: datetime.date) -> DataFrame:
    """Load the updates that arrived in the week from this Monday on into the table of daily totals.

    Only days for which the week brings updates are counted again, over all weeks loaded so far, and rewritten. A
    week loaded again, the last or an earlier one, changes nothing.
    """
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {lake.quote_name(name)}").collect()}
    last = max(week, datetime.date.fromisoformat(found.get(LOADED_WEEK, str(week))))
    known = updates_by_day(log)
    days = [r["day"] for r in known.where(F.col("week") == F.lit(week)).select("day").distinct().orderBy("day").collect()]
    totals = known.where(F.col("day").isin(days) & (F.col("week") <= F.lit(last))).groupBy("day").agg(
        F.count_distinct("update_id").alias("updates"), F.count_distinct("user_name").alias("users"), F.count_distinct("week").alias("loads"))
    partitions.replace_partitions(spark, name, "day", days, totals)
    spark.sql(f"ALTER TABLE {lake.quote_name(name)} SET TBLPROPERTIES ({lake.quote_literal(LOADED_WEEK)} = {lake.quote_literal(str(last))})")
    return spark.table(name)


def late_day_restatement(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily totals of updates by day of writing, loaded week by week of arrival; late updates restate the days they belong to."""
    name, log = table or unique_name("update_days"), update_log(spark, data_dir)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.quote_name(name)} (updates bigint, users bigint, loads bigint, day date) USING parquet "
              f"PARTITIONED BY (day) LOCATION {lake.quote_literal(run_folder(spark, 'update-days'))}")
    for (week,) in updates_by_day(log).select("week").distinct().orderBy("week").collect():
        restate_days(spark, name, log, week)
    return spark.table(name).select("day", "updates", "users", "loads")


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key touched by a valid update: stored count, winning count and the action."""
    return updates.change_log(stored_words(spark, data_dir),
                              updates.winning_updates(update_log(spark, data_dir)))


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated and unchanged by the log, and its rejected updates."""
    return updates.change_summary(stored_words(spark, data_dir), update_log(spark, data_dir))


def update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update log with redelivered copies removed."""
    return updates.dedupe_updates(update_log(spark, data_dir))


def update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates with a null key part, written to a quarantine folder and read back."""
    path = run_folder(spark, "update-rejects")
    lake.write_new(updates.rejected_updates(update_log(spark, data_dir)), path)
    return spark.read.parquet(path)


def late_update_report(spark: SparkSession, data_dir: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of writing: updates, late updates and the longest delay."""
    return updates.late_update_report(update_log(spark, data_dir), lateness_seconds)


def busiest_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most updates and their share of all updates."""
    return updates.busiest_users(update_log(spark, data_dir), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per user (HyperLogLog++, 2% relative deviation)."""
    return estimates.distinct_per_group(update_log(spark, data_dir), "user_name", "word", "distinct_words")


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most often updated words with estimated counts of distinct updates."""
    distinct = updates.dedupe_updates(update_log(spark, data_dir)).select("word")
    return estimates.top_items(distinct, "word", k, "est_updates")


def update_log_lake_append(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Land the update log in a lake table partitioned by arrival day, each update once.

    Running it again with the same or an overlapping log adds nothing;
    see ``updates.append_new_updates``.
    """
    name = table or unique_name("update_lake")
    return updates.append_new_updates(spark, update_log(spark, data_dir), name)


def keyed_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyed table: rows, null keys, distinct keys and keys held twice."""
    words = reports.key_integrity(stored_words(spark, data_dir), "word_counts", ["user_name", "word"])
    staff = reports.key_integrity(read_table(spark, data_dir, "staff_roster"), "staff_roster", ["id"])
    return words.unionByName(staff)


# Reference SQL (DuckDB dialect) over views ``word_counts`` and
# ``word_updates``; the tests compare each job with its statement.
STORED_WORDS_SQL = "SELECT user_name, word, word_count FROM word_counts"

WORD_TOTALS_BY_USER_SQL = """
SELECT user_name, count(*) AS n_words, CAST(coalesce(sum(word_count), 0) AS BIGINT) AS total_count
FROM word_counts GROUP BY user_name
"""

WORD_TOTALS_OVERALL_SQL = """
SELECT word, count(*) AS users, CAST(coalesce(sum(word_count), 0) AS BIGINT) AS total_count
FROM word_counts GROUP BY word
"""

TOP_WORDS_PER_USER_SQL = """
SELECT user_name, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT user_name, word, word_count,
         row_number() OVER (PARTITION BY user_name ORDER BY word_count DESC, word ASC) AS rank
  FROM word_counts WHERE word_count IS NOT NULL) WHERE rank <= 3
"""

USER_WORDS_LOOKUP_SQL = """
SELECT user_name, word, word_count FROM word_counts WHERE user_name = 'mossgrove' ORDER BY word
"""

WIDTH_VIOLATIONS_SQL = """
SELECT user_name, word, 'user_name' AS column_name, CAST(length(user_name) AS INTEGER) AS chars
FROM word_counts WHERE length(user_name) > 256
UNION ALL
SELECT user_name, word, 'word', CAST(length(word) AS INTEGER) FROM word_counts WHERE length(word) > 256
"""

KEYED_INTEGRITY_SQL = """
SELECT 'word_counts' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE user_name IS NULL OR word IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT user_name, word FROM word_counts
                              WHERE user_name IS NOT NULL AND word IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT user_name, word FROM word_counts
                              WHERE user_name IS NOT NULL AND word IS NOT NULL
                              GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
FROM word_counts
UNION ALL
SELECT 'staff_roster', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(DISTINCT id) FROM staff_roster),
       (SELECT count(*) FROM (SELECT id FROM staff_roster WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1))
FROM staff_roster
"""

DISTINCT_UPDATES_SQL = "SELECT DISTINCT * FROM word_updates"

_WINNERS = """
SELECT user_name, word, word_count FROM word_updates
WHERE user_name IS NOT NULL AND word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name, word ORDER BY written_at DESC, update_id DESC) = 1
"""

WORDS_AFTER_UPSERT_SQL = f"""
WITH winners AS ({_WINNERS})
SELECT s.user_name, s.word, s.word_count FROM word_counts s
ANTI JOIN winners w ON s.user_name = w.user_name AND s.word = w.word
UNION ALL SELECT * FROM winners
"""

UPSERT_CHANGE_LOG_SQL = f"""
WITH winners AS ({_WINNERS})
SELECT w.user_name, w.word, s.word_count AS old_count, w.word_count AS new_count,
       CASE WHEN s.user_name IS NULL THEN 'insert'
            WHEN s.word_count IS NOT DISTINCT FROM w.word_count THEN 'same' ELSE 'update' END AS action
FROM winners w LEFT JOIN word_counts s ON s.user_name = w.user_name AND s.word = w.word
"""

UPSERT_CHANGE_SUMMARY_SQL = f"""
SELECT a.action, count(c.action) AS keys FROM (VALUES ('insert'), ('update'), ('same')) a(action)
LEFT JOIN ({UPSERT_CHANGE_LOG_SQL}) c ON c.action = a.action GROUP BY a.action
UNION ALL
SELECT 'rejected', count(DISTINCT update_id) FROM word_updates WHERE user_name IS NULL OR word IS NULL
"""

KEYED_WORD_HISTORY_SQL = """
WITH versions AS (
  SELECT user_name, word, word_count, NULL::TIMESTAMPTZ AS valid_from FROM word_counts
  UNION ALL
  SELECT user_name, word, word_count, written_at FROM word_updates
  WHERE user_name IS NOT NULL AND word IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_name, word, written_at ORDER BY update_id DESC) = 1)
SELECT user_name, word, word_count, valid_from,
       lead(valid_from) OVER (PARTITION BY user_name, word ORDER BY valid_from NULLS FIRST) AS valid_to
FROM versions
"""

KEYED_MERGE_HANDLES_SQL = """
WITH valid AS (
  SELECT user_name, word, word_count, written_at, update_id FROM word_updates WHERE user_name IS NOT NULL AND word IS NOT NULL),
rows AS (
  SELECT user_name, word, word_count, NULL AS written_at, NULL AS update_id FROM word_counts UNION ALL SELECT * FROM valid),
clean AS (
  SELECT *, translate(trim(user_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle FROM rows),
counts AS (SELECT handle, word, count(DISTINCT user_name) AS spellings FROM clean GROUP BY ALL)
SELECT handle AS user_name, word, word_count, spellings FROM clean JOIN counts USING (handle, word)
QUALIFY row_number() OVER (PARTITION BY handle, word ORDER BY written_at DESC NULLS LAST, update_id DESC NULLS LAST, word_count DESC NULLS LAST) = 1
"""

ERASE_USER_WORDS_SQL = """
SELECT 'word_counts' AS table_name, count(*) FILTER (WHERE user_name = 'mossgrove') AS removed,
       count(*) FILTER (WHERE user_name IS DISTINCT FROM 'mossgrove') AS kept FROM word_counts
UNION ALL
SELECT 'word_updates', count(*) FILTER (WHERE user_name = 'mossgrove'),
       count(*) FILTER (WHERE user_name IS DISTINCT FROM 'mossgrove') FROM word_updates
"""

UPDATE_REJECTS_SQL = """
SELECT DISTINCT update_id,
       CASE WHEN user_name IS NULL AND word IS NULL THEN 'null_user_and_word'
            WHEN user_name IS NULL THEN 'null_user' ELSE 'null_word' END AS reason
FROM word_updates WHERE user_name IS NULL OR word IS NULL
"""

LATE_UPDATE_REPORT_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(written_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS updates,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(written_at) > 3600000000) AS late,
       max((epoch_us(arrived_at) - epoch_us(written_at)) / 1e6) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM word_updates) GROUP BY 1
"""

BUSIEST_USERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM word_updates),
     per_user AS (SELECT user_name, count(*) AS updates FROM d WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY updates DESC, user_name ASC) AS INTEGER) AS rank, user_name, updates,
       updates / (SELECT count(*) FROM d) AS share
FROM per_user ORDER BY updates DESC, user_name ASC LIMIT 10
"""

LATE_UPDATES_SQL = """
SELECT DISTINCT update_id, written_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(written_at)) / 1e6 AS delay_seconds
FROM word_updates WHERE epoch_us(arrived_at) - epoch_us(written_at) > 7200000000
"""

UPDATES_BY_ARRIVAL_DAY_SQL = """
SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS arrival_day
FROM (SELECT DISTINCT * FROM word_updates)
"""

UPDATES_WITH_ARRIVAL_DAY_SQL = """
SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS arrival_day FROM word_updates
"""

WORD_TOTALS_AFTER_UPDATES_SQL = f"""
SELECT word, count(*) AS users, CAST(coalesce(sum(word_count), 0) AS BIGINT) AS total_count FROM ({WORDS_AFTER_UPSERT_SQL}) GROUP BY word
"""

UPDATE_DAYS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(written_at) / 86400000000) AS INTEGER) AS day,
       count(DISTINCT update_id) AS updates, count(DISTINCT user_name) AS users,
       count(DISTINCT floor((epoch_us(arrived_at) / 86400000000 + 3) / 7)) AS loads
FROM word_updates WHERE written_at IS NOT NULL AND arrived_at IS NOT NULL GROUP BY 1
"""
