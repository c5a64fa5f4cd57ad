"""Primary-key tables on the Spark catalog.

A keyed table is a catalog table over a version folder of Parquet files,
with its key columns kept in ``TBLPROPERTIES``.  Spark enforces no keys,
so these operators do: every write checks that the new rows hold one row
per key and no null key part, writes a new version folder and only then
moves the table's location to it.  A failed write therefore leaves the
old rows in place, and readers of the old version keep their files.

Upserts are copy-on-write: the stored rows whose key is not in the batch
(a shuffled anti join on the key) plus the batch.  Key checks are
aggregates with partial aggregation, so a key or key prefix holding a
large share of the rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.runtime import run_folder
from lakeshift.sources.lake import quote_literal, quote_name, switch_location, table_location

KEY_PROPERTY = "lakeshift.primary_key"


class KeyViolation(ValueError):
    """Rows to write break the one-row-per-key rule."""


def declare(spark: SparkSession, name: str, schema: StructType | str, keys: Sequence[str],
            location: str | None = None, replace: bool = False) -> DataFrame:
    """Create an empty keyed table ``[keyspace.]table`` with typed columns.

    The keyspace is created if missing.  ``schema`` is a ``StructType`` or a
    DDL column list such as ``"user_name string, word string, n int"``.
    """
    ddl = schema.toDDL() if isinstance(schema, StructType) else schema
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name.rsplit('.', 1)[0])}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    root = location or run_folder(spark, "keyed")
    spark.createDataFrame([], ddl).write.mode("errorifexists").parquet(f"{root}/v-0000")
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({ddl}) USING parquet "
        f"LOCATION {quote_literal(root + '/v-0000')} "
        f"TBLPROPERTIES ({quote_literal(KEY_PROPERTY)} = {quote_literal(','.join(keys))})"
    )
    return spark.table(name)


def key_columns(spark: SparkSession, name: str) -> list[str]:
    """The primary-key columns recorded for table ``name``."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}
    if KEY_PROPERTY not in props:
        raise ValueError(f"{name} is not a keyed table")
    return props[KEY_PROPERTY].split(",")


def read(spark: SparkSession, table: str, keyspace: str, catalog: str | None = None) -> DataFrame:
    """Read a keyed table by keyspace and name, optionally qualified by catalog."""
    parts = ([catalog] if catalog else []) + [keyspace, table]
    return spark.table(".".join(quote_name(p) for p in parts))


def key_problems(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row summary of ``rows``: rows with a null key part and keys held twice."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_key).alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(~F.col("_null") & (F.col("_n") > 1), 1)).alias("repeated_keys"),
    )


def check_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``KeyViolation`` unless ``rows`` hold one row per key, no null key part."""
    found = key_problems(rows, keys).first()
    if found["null_key_rows"] or found["repeated_keys"]:
        raise KeyViolation(
            f"{found['null_key_rows']} rows with a null key part and "
            f"{found['repeated_keys']} keys held twice or more"
        )


def refuse_null_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``KeyViolation`` if a row of ``rows`` has a null key part; stops at the first."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if not rows.where(null_key).isEmpty():
        raise KeyViolation(f"a row has no value for a part of the key {list(keys)}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``df``'s columns by name to ``schema``'s types and order.

    Every target column must be present and no other column may be; numbers
    become their decimal text where the target is text.  Text is never cast
    to a number silently: such a conversion is an error.
    """
    have = {c.lower(): c for c in df.columns}
    want = [f.name for f in schema.fields]
    missing = [c for c in want if c.lower() not in have]
    extra = [c for c in df.columns if c.lower() not in {w.lower() for w in want}]
    if missing or extra:
        raise ValueError(f"columns do not match: missing {missing}, extra {extra}")
    by_name = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = by_name[field.name.lower()]
        if source.dataType == field.dataType:
            cols.append(F.col(source.name).alias(field.name))
            continue
        if source.dataType.typeName() == "string" and field.dataType.typeName() != "string":
            raise ValueError(f"column {field.name}: text does not convert to {field.dataType.simpleString()}")
        cols.append(F.col(source.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _write_version(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    old = table_location(spark, name).rstrip("/")
    parent = old.rsplit("/", 1)[0]
    leaf = run_folder(spark, "version").rsplit("/", 1)[1]
    target = f"{parent}/{leaf}"
    rows.write.mode("errorifexists").parquet(target)
    return switch_location(spark, name, target)


def load(spark: SparkSession, name: str, rows: DataFrame, keys_checked: bool = False) -> DataFrame:
    """Replace all rows of keyed table ``name``; the batch must respect the key.

    The rows are conformed to the table's schema first; a batch with a null
    key part or a repeated key is refused and the table is left unchanged.
    ``keys_checked`` skips the check for batches that are unique by
    construction (the result of a ``groupBy`` on the key, say).
    """
    target = spark.table(name)
    keys = key_columns(spark, name)
    batch = conform(rows, target.schema)
    if not keys_checked:
        check_keys(batch, keys)
    return _write_version(spark, name, batch)


overwrite = load


def upsert(spark: SparkSession, name: str, rows: DataFrame, keys_checked: bool = False) -> DataFrame:
    """Write ``rows`` by key: a batch row replaces the stored row of its key.

    The batch must hold one row per key and no null key part.  Stored keys
    absent from the batch keep their rows.  Applying the same batch twice
    gives the same table.
    """
    target = spark.table(name)
    keys = key_columns(spark, name)
    batch = conform(rows, target.schema)
    if not keys_checked:
        check_keys(batch, keys)
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return _write_version(spark, name, kept.unionByName(batch))


def upsert_newer(spark: SparkSession, name: str, rows: DataFrame, version: Sequence[str]) -> DataFrame:
    """Write ``rows`` by key, keeping per key the row with the greatest ``version``.

    ``version`` names columns of the table compared in order (a null part
    loses to any value), so a late-arriving older write never replaces a
    newer stored one.  Applying the same rows again, or the rows of a log in
    any split into batches, gives the same table.  The batch may repeat a
    key; its greatest version wins there too.
    """
    return _write_version(spark, name, with_newer(spark, name, rows, version))


def with_newer(spark: SparkSession, name: str, rows: DataFrame, version: Sequence[str]) -> DataFrame:
    """Keyed table ``name`` as ``upsert_newer`` would leave it, merged on read; nothing is written."""
    target = spark.table(name)
    keys = key_columns(spark, name)
    batch = conform(rows, target.schema)
    others = [c for c in target.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in version])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), order)
    return (
        target.unionByName(batch)
        .groupBy(*keys)
        .agg(best.alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*target.columns)
    )
