"""Exchange tables with a database reached over JDBC.

Everything goes through Spark's built-in ``jdbc`` source, so any database
with a JDBC driver on the classpath works.  Reads are parallel when a
numeric, date or timestamp column and its bounds are given; writes run one
connection per partition.

Three rules keep the remote side whole:

* A load never reads the frame it writes while the target is being
  changed.  ``load_staged`` first writes every partition as Parquet to a
  fresh staging folder, and only then creates or replaces the target from
  that copy, so a query over the target itself can be written back to it.
* Text columns get a declared width.  ``measure_widths`` finds the largest
  character count of each text column in one aggregate pass;
  ``with_widths`` stores it as ``maxlength`` column metadata and
  ``column_types`` turns that metadata into ``createTableColumnTypes``
  (``VARCHAR(n)``).  Columns without metadata get the default width.
* ``check_widths`` runs before the load and fails on any value longer than
  its declared width, so no database truncates or rejects rows mid-load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeshift.runtime import run_folder
from lakeshift.sources.lake import quote_literal, quote_name

DEFAULT_TEXT_WIDTH = 256


@dataclass(frozen=True)
class Warehouse:
    """Where the remote tables live: a JDBC URL plus connection properties.

    ``properties`` holds ``user``, ``password``, ``driver`` and any other
    JDBC option (``fetchsize``, ``batchsize``, ``isolationLevel`` ...).
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self, **extra: str) -> dict[str, str]:
        return {"url": self.url, **self.properties, **{k: str(v) for k, v in extra.items()}}


def read_table(spark: SparkSession, wh: Warehouse, table: str, partition_column: str | None = None,
               lower: object = None, upper: object = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a whole remote table, mapping its column types to Spark's.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; the bounds only decide the stride, rows
    outside them still land in the first or last range.
    """
    reader = spark.read.format("jdbc").options(**wh.options(dbtable=table))
    if partition_column is not None:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower),
                                upperBound=str(upper), numPartitions=str(num_partitions or 1))
    return reader.load()


def read_query(spark: SparkSession, wh: Warehouse, sql: str) -> DataFrame:
    """Run ``sql`` inside the database and read back only its result."""
    return spark.read.format("jdbc").options(**wh.options(query=sql)).load()


def remote_schema(spark: SparkSession, wh: Warehouse, table: str) -> StructType:
    """Column names and Spark types of a remote table; resolving it fetches no rows."""
    return read_table(spark, wh, table).schema


def bind_table(spark: SparkSession, name: str, wh: Warehouse, table: str) -> DataFrame:
    """Name an existing remote table in the catalog without moving rows; returns a scan of it."""
    spark.sql(f"CREATE TABLE {quote_name(name)} USING jdbc OPTIONS ({_option_list(wh, table)})")
    return spark.table(name)


def temp_view(spark: SparkSession, name: str, wh: Warehouse, table: str) -> DataFrame:
    """Name a remote table for this session only; returns a scan of it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote_name(name)} USING jdbc "
              f"OPTIONS ({_option_list(wh, table)})")
    return spark.table(name)


def _option_list(wh: Warehouse, table: str) -> str:
    return ", ".join(f"{quote_name(k)} {quote_literal(v)}" for k, v in wh.options(dbtable=table).items())


def measure_widths(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    """Largest character count of each text column, 1 where all values are null or empty.

    ``length`` counts characters, so an accented letter is one.  All
    columns are measured by one aggregate (partial maxima per partition,
    one small final merge); the single result row is all that reaches the
    driver.
    """
    text = list(columns) if columns is not None else text_columns(df)
    if not text:
        return {}
    row = df.agg(*[F.max(F.length(F.col(c))).alias(c) for c in text]).first()
    return {c: max(int(row[c] or 0), 1) for c in text}


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def with_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """The same rows, each listed text column carrying ``maxlength`` metadata."""
    for c, n in widths.items():
        old = df.schema[c].metadata or {}
        df = df.withMetadata(c, {**old, "maxlength": int(n)})
    return df


def declared_widths(df: DataFrame, default: int = DEFAULT_TEXT_WIDTH) -> dict[str, int]:
    """Width each text column will be created with: its ``maxlength`` or the default."""
    return {f.name: int((f.metadata or {}).get("maxlength", default))
            for f in df.schema.fields if isinstance(f.dataType, StringType)}


def column_types(df: DataFrame, default: int = DEFAULT_TEXT_WIDTH) -> str:
    """``createTableColumnTypes`` text declaring every text column at its width."""
    return ", ".join(f"{quote_name(c)} VARCHAR({n})" for c, n in declared_widths(df, default).items())


def check_widths(df: DataFrame, default: int = DEFAULT_TEXT_WIDTH) -> None:
    """Fail if any value is longer than its column's declared width.

    One aggregate pass counts the offending values per column.
    """
    widths = declared_widths(df, default)
    if not widths:
        return
    row = df.agg(*[F.count(F.when(F.length(c) > n, 1)).alias(c) for c, n in widths.items()]).first()
    over = {c: row[c] for c in widths if row[c]}
    if over:
        raise ValueError(f"values longer than the declared width: {over} (widths {widths})")


def stage(spark: SparkSession, df: DataFrame, label: str = "warehouse-stage") -> DataFrame:
    """Write every partition of ``df`` to a fresh staging folder and read the copy back.

    The copy keeps the column metadata (widths) of ``df``.  Once this
    returns, nothing the later load does can change what is loaded.
    """
    folder = run_folder(spark, label)
    df.write.mode("errorifexists").parquet(folder)
    staged = spark.read.parquet(folder)
    for f in df.schema.fields:
        if f.metadata:
            staged = staged.withMetadata(f.name, f.metadata)
    return staged


def load_staged(spark: SparkSession, df: DataFrame, wh: Warehouse, table: str, mode: str = "errorifexists",
                default: int = DEFAULT_TEXT_WIDTH, num_partitions: int | None = None) -> DataFrame:
    """Stage ``df``, check text widths, then write it to the remote table.

    ``mode`` is ``errorifexists`` (create; fails if the table exists),
    ``append`` (adds rows, duplicates kept) or ``overwrite`` (drop and
    recreate at the declared widths; ``truncate`` stays off so the new
    definition applies).  Returns the staged rows that were loaded.
    """
    staged = stage(spark, df)
    check_widths(staged, default)
    write_jdbc(staged, wh, table, mode, default, num_partitions)
    return staged


def write_jdbc(df: DataFrame, wh: Warehouse, table: str, mode: str,
               default: int = DEFAULT_TEXT_WIDTH, num_partitions: int | None = None) -> None:
    """One JDBC write; new tables declare text columns at their widths."""
    writer = df.write.format("jdbc").mode(mode).options(**wh.options(dbtable=table))
    if mode != "append":
        writer = writer.option("createTableColumnTypes", column_types(df, default))
        writer = writer.option("truncate", "false")
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def overwrite_staged(spark: SparkSession, df: DataFrame, wh: Warehouse, table: str,
                     default: int = DEFAULT_TEXT_WIDTH) -> DataFrame:
    """Replace a remote table with ``df``, which may read that same table.

    Both the new rows and the current rows are staged as files before the
    target is touched.  The table is then dropped, recreated and loaded
    from the staged new rows; if that load fails, it is reloaded from the
    staged old rows and the error is raised, so the old rows stay readable
    throughout.  Returns the staged new rows.
    """
    new_rows = stage(spark, df, "warehouse-new")
    old_rows = stage(spark, read_table(spark, wh, table), "warehouse-old")
    check_widths(new_rows, default)
    try:
        write_jdbc(new_rows, wh, table, "overwrite", default)
    except Exception:
        write_jdbc(with_widths(old_rows, measure_widths(old_rows)), wh, table, "overwrite", default)
        raise
    return new_rows


def write_sized(spark: SparkSession, df: DataFrame, wh: Warehouse, table: str,
                rename: Mapping[str, str] | None = None) -> dict[str, int]:
    """Measure text widths, attach them, rename columns and create and load a new remote table.

    Returns the width each text column was declared with.
    """
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    sized = with_widths(df, measure_widths(df))
    load_staged(spark, sized, wh, table)
    return declared_widths(sized)


def copy_as_select(spark: SparkSession, wh: Warehouse, select_sql: str, table: str, name: str) -> DataFrame:
    """Copy a query result into a new remote table and bind ``name`` to it."""
    load_staged(spark, spark.sql(select_sql), wh, table)
    return bind_table(spark, name, wh, table)


def staged_read(spark: SparkSession, wh: Warehouse, table: str,
                export: Callable[[str], None] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a remote table through files exported to a fresh staging folder.

    ``export(folder)`` runs the database's own bulk export (an ``UNLOAD``
    or ``COPY ... TO``) into ``folder``, in format ``fmt``.  Without it,
    Spark exports the table itself through a JDBC scan written as Parquet.
    The files are then read in parallel with the remote table's column
    names and types.
    """
    folder = run_folder(spark, "warehouse-export")
    schema = remote_schema(spark, wh, table)
    if export is None:
        read_table(spark, wh, table).write.mode("errorifexists").parquet(folder)
        fmt = "parquet"
    else:
        export(folder)
    return spark.read.format(fmt).schema(schema).load(folder)


def extract(spark: SparkSession, source: DataFrame, name: str, label: str = "extract") -> DataFrame:
    """Copy ``source`` once into Parquet, name the copy in the catalog, return a scan of it.

    Later reports read the named extract, so they neither query the source
    again nor see its later changes.
    """
    folder = run_folder(spark, label)
    source.write.mode("errorifexists").parquet(folder)
    spark.sql(f"CREATE TABLE {quote_name(name)} USING parquet LOCATION {quote_literal(folder)}")
    return spark.table(name)
