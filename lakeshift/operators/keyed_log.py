"""Primary-key tables whose upserts cost what the batch holds.

The rows live in one bucketed table, hashed by key. An upsert only appends its rows to the buckets; the
table's name is a view that keeps, for each key, the row with the greatest version. Rows of a key share a
bucket, so reading merges each bucket on its own and moves no stored row between tasks, and so does
``compact``, which writes the merged rows as a new bucketed table and points the view at it.

Versions are compared column by column, a null being lower than any value. Appending the same rows again, or
the rows of a log in any split into batches, leaves the same table. A failed append or compaction leaves the
rows as they were: files count once their write has committed, and the view changes last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import keyed
from lakeshift.runtime import run_folder, unique_name
from lakeshift.sources.lake import quote_literal, quote_name

ROWS, KEYS, VERSION, BUCKETS = (f"lakeshift.log_{part}" for part in ("rows", "keys", "version", "buckets"))


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}
    if ROWS not in found:
        raise ValueError(f"{name} is not a keyed log table")
    return found


def _write(rows: DataFrame, table: str, keys: Sequence[str], buckets: int, mode: str, path: str | None = None) -> None:
    """One file a bucket: rows are dealt by the hash that names the buckets; rows that lie that way already stay."""
    writer = rows.repartition(buckets, *keys).write.format("parquet").mode(mode).bucketBy(buckets, *keys).sortBy(*keys)
    (writer.option("path", path) if path else writer).saveAsTable(table)


def _name_rows(spark: SparkSession, name: str, table: str, keys: Sequence[str], version: Sequence[str], buckets: int) -> None:
    """Point the view at the rows of ``table``, merged by key; one catalog change."""
    columns = spark.table(table).columns
    others = [quote_name(c) for c in columns if c not in keys]
    key_list = ", ".join(quote_name(k) for k in keys)
    newest = f"max_by(struct({', '.join(others)}), struct({', '.join(quote_name(v) for v in version)}))"
    kept = ", ".join(quote_name(c) if c in keys else f"newest.{quote_name(c)}" for c in columns)
    properties = {ROWS: table, KEYS: ",".join(keys), VERSION: ",".join(version), BUCKETS: str(buckets)}
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(name)} "
        f"TBLPROPERTIES ({', '.join(f'{quote_literal(k)} = {quote_literal(v)}' for k, v in properties.items())}) "
        f"AS SELECT {kept} FROM (SELECT {key_list}, {newest} AS newest FROM {quote_name(table)} GROUP BY {key_list})"
    )


def create(spark: SparkSession, name: str, rows: DataFrame, keys: Sequence[str], version: Sequence[str], buckets: int = 32) -> DataFrame:
    """Store ``rows`` as keyed table ``name``; a null key part is refused, of rows with one key the greatest version counts.

    ``buckets`` is the number of files a batch is written to, and of tasks that read the table: choose it so that a
    bucket of the whole table fits a task.
    """
    keyed.refuse_null_keys(rows, keys)
    table = unique_name(name.replace(".", "_"))
    _write(rows, table, keys, buckets, "errorifexists", run_folder(spark, "keyed-log"))
    _name_rows(spark, name, table, keys, version, buckets)
    return spark.table(name)


def upsert(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` by key: each replaces the stored row of its key unless that has a greater version.

    Only ``rows`` are read, dealt into buckets and written.
    """
    found = _properties(spark, name)
    keys, table = found[KEYS].split(","), found[ROWS]
    batch = keyed.conform(rows, spark.table(table).schema)
    keyed.refuse_null_keys(batch, keys)
    _write(batch, table, keys, int(found[BUCKETS]), "append")
    return spark.table(name)


def compact(spark: SparkSession, name: str) -> DataFrame:
    """Write the merged rows as a new bucketed table, each bucket by itself, and name them; the old rows stay for their readers."""
    found = _properties(spark, name)
    keys, version, buckets = found[KEYS].split(","), found[VERSION].split(","), int(found[BUCKETS])
    table = unique_name(name.replace(".", "_"))
    _write(spark.table(name), table, keys, buckets, "errorifexists", run_folder(spark, "keyed-log"))
    _name_rows(spark, name, table, keys, version, buckets)
    return spark.table(name)
