"""Jobs that exchange the project tables with a JDBC database, and extracts.

Each warehouse job takes the session, the folder of tables, a
``Warehouse`` (JDBC URL and properties) and the remote table name; it
reads the local table, talks to the database only through Spark's
``jdbc`` source and returns what the remote side holds afterwards, read
back through Spark.  ``extract_to_parquet`` needs no database: it copies
any source frame once into a named Parquet extract and reports from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakeshift.runtime import read_table, run_folder, unique_name
from lakeshift.sources import csv_lines
from lakeshift.sources import warehouse as wh_io
from lakeshift.sources.lake import quote_name, register_table, switch_location, table_location
from lakeshift.sources.warehouse import Warehouse

STONE = "diamond_stock"
WORDS = "word_counts"
UPDATES = "word_updates"


def stones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STONE)


# Reference SQL: stones per stored cut value.
CUT_COUNTS_SQL = "SELECT cut, count(*) AS n FROM diamond_stock GROUP BY cut"


def cut_counts(extract: DataFrame) -> DataFrame:
    """Rows per cut value exactly as stored; a null cut is one group."""
    return extract.groupBy("cut").agg(F.count(F.lit(1)).alias("n"))


def extract_to_parquet(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Copy the stone source once to a named Parquet extract and report stones per cut from it.

    ``source`` is the remote stone table (for example ``read_table`` of a
    ``Warehouse``); by default the stone table of ``data_dir``.
    """
    extract = wh_io.extract(spark, source if source is not None else stones(spark, data_dir),
                            unique_name("stone_extract"))
    return cut_counts(extract)


def sized_stone_extract(spark: SparkSession, data_dir: str, view: str = "stone_extract") -> DataFrame:
    """Write the stones as an extract whose text columns carry their widths; report the widths that the extract declares.

    The extract stays readable under the session's name ``view``. A later load declares its columns from the metadata
    (``warehouse.column_types``) without measuring again. ``table_pct`` becomes ``_table``.
    """
    stock = stones(spark, data_dir).withColumnRenamed("table_pct", "_table")
    folder = run_folder(spark, "sized-extract")
    wh_io.with_widths(stock, wh_io.measure_widths(stock)).write.mode("errorifexists").parquet(folder)
    spark.read.parquet(folder).createOrReplaceTempView(view)
    columns = [(k, f.name, (f.metadata or {}).get("maxlength")) for k, f in enumerate(spark.table(view).schema.fields, 1)]
    return spark.createDataFrame(columns, "position int, column_name string, maxlength bigint")


def refresh_extract(spark: SparkSession, remote: DataFrame, name: str, key: str) -> dict[str, object]:
    """Copy ``remote`` to the extract named ``name`` if it has changed since the last copy.

    Its row count and largest ``key`` are compared with those held beside the extract. A new copy gets a folder of its
    own, with its numbers in it; binding the name to the rows there is the last step, so a failed refresh leaves the
    old extract with its old numbers. Returns ``remote_rows``, ``max_key`` and whether the table was ``extracted``.
    The numbers are those of the rows copied, should the remote table change meanwhile.
    """
    numbers = [F.count(F.lit(1)).alias("remote_rows"), F.max(key).alias("max_key")]
    found = remote.agg(*numbers).first()
    if spark.catalog.tableExists(name):
        held = spark.read.parquet(table_location(spark, name).rstrip("/").rsplit("/", 1)[0] + "/numbers").first()
        if held == found:
            return {**found.asDict(), "extracted": False}
    folder = run_folder(spark, "extract")
    remote.write.parquet(f"{folder}/rows")
    copied = spark.read.parquet(f"{folder}/rows").agg(*numbers)
    copied.write.parquet(f"{folder}/numbers")
    if spark.catalog.tableExists(name):
        switch_location(spark, name, f"{folder}/rows")
    else:
        register_table(spark, name, f"{folder}/rows")
    return {**copied.first().asDict(), "extracted": True}


def warehouse_create_load(spark: SparkSession, data_dir: str, wh: Warehouse, table: str) -> DataFrame:
    """Create ``table`` from the stone schema (fails if it exists), load every row via staging."""
    wh_io.load_staged(spark, stones(spark, data_dir), wh, table, mode="errorifexists")
    return wh_io.read_table(spark, wh, table)


def warehouse_append_rows(spark: SparkSession, data_dir: str, wh: Warehouse, table: str, n: int = 10) -> DataFrame:
    """Append any ``n`` stone rows to the remote copy; stored rows and duplicates are kept."""
    wh_io.load_staged(spark, stones(spark, data_dir).limit(n), wh, table, mode="append")
    return wh_io.read_table(spark, wh, table)


def warehouse_overwrite_table(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Replace the remote stone table with a query over itself (here: all of its rows)."""
    wh_io.overwrite_staged(spark, wh_io.read_table(spark, wh, table), wh, table)
    return wh_io.read_table(spark, wh, table)


def warehouse_bind_table(spark: SparkSession, wh: Warehouse, table: str, name: str | None = None) -> DataFrame:
    """Bind a catalog name to the remote table; nothing is copied and a drop keeps the remote rows."""
    return wh_io.bind_table(spark, name or unique_name("remote_stones"), wh, table)


def warehouse_copy_as_select(spark: SparkSession, data_dir: str, wh: Warehouse, table: str,
                             name: str | None = None) -> DataFrame:
    """Copy the stones, ``table_pct`` renamed to the keyword ``table``, into a new remote table and bind it."""
    name = name or unique_name("remote_copy")
    if spark.catalog.tableExists(name):
        raise ValueError(f"catalog name {name} already exists")
    view = unique_name("stones")
    stones(spark, data_dir).createOrReplaceTempView(view)
    select = ("SELECT carat, cut, color, clarity, depth, table_pct AS `table`, price, x, y, z "
              f"FROM {quote_name(view)}")
    return wh_io.copy_as_select(spark, wh, select, table, name)


def warehouse_temp_preview(spark: SparkSession, wh: Warehouse, table: str, n: int = 5) -> DataFrame:
    """Bind a session-scoped name to the remote table and take any ``n`` rows; the limit is pushed down."""
    return wh_io.temp_view(spark, unique_name("remote_preview"), wh, table).limit(n)


def warehouse_query_pushdown(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Mean price per (carat, cut), computed inside the database as a fraction."""
    sql = (f"SELECT carat, cut, AVG(CAST(price AS DOUBLE PRECISION)) AS avg_price "
           f"FROM {table} GROUP BY carat, cut")
    return wh_io.read_query(spark, wh, sql).select(
        F.col("carat").cast("double"), F.col("cut").cast("string"), F.col("avg_price").cast("double"))


def declared(widths: dict[str, int]) -> list[tuple[str, int]]:
    return sorted(widths.items())


WIDTH_SCHEMA = StructType([StructField("column_name", StringType()), StructField("declared_width", IntegerType())])


def right_size_strings(spark: SparkSession, data_dir: str, wh: Warehouse, table: str) -> DataFrame:
    """Write the stones with ``table_pct`` as ``_table`` and each text column at its measured width."""
    widths = wh_io.write_sized(spark, stones(spark, data_dir), wh, table, rename={"table_pct": "_table"})
    return spark.createDataFrame(declared(widths), WIDTH_SCHEMA)


def keyed_export_words_sized(spark: SparkSession, data_dir: str, wh: Warehouse, table: str) -> DataFrame:
    """Write the word table with its text columns at their measured widths; check it reads back whole."""
    words = read_table(spark, data_dir, WORDS)
    widths = wh_io.write_sized(spark, words, wh, table)
    back = wh_io.read_table(spark, wh, table).select(*words.columns)
    fits = back.exceptAll(words).isEmpty() and words.exceptAll(back).isEmpty()
    return spark.createDataFrame([(c, n, fits) for c, n in declared(widths)],
                                 "column_name string, declared_width int, fits boolean")


def staged_read_export(spark: SparkSession, wh: Warehouse, table: str, export=None) -> DataFrame:
    """Read the remote word table through exported files, typed by the remote schema."""
    return wh_io.staged_read(spark, wh, table, export)


def staged_load_batches(spark: SparkSession, data_dir: str, wh: Warehouse, table: str) -> DataFrame:
    """Stage the whole update log as files, then create and load the remote table from them."""
    wh_io.load_staged(spark, read_table(spark, data_dir, UPDATES), wh, table, mode="errorifexists")
    return wh_io.read_table(spark, wh, table)


def csv_to_warehouse_sized(spark: SparkSession, lines: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Load accepted gem CSV rows into a new remote table with text columns at measured widths."""
    rows = csv_lines.accepted_rows(lines)
    widths = wh_io.write_sized(spark, rows, wh, table, rename={"table": "_table"})
    count = wh_io.read_table(spark, wh, table).count()
    return spark.createDataFrame([(c, n, count) for c, n in declared(widths)],
                                 "column_name string, declared_width int, rows bigint")
