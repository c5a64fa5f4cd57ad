"""Lake tables: columnar files at a path, named in the catalog.

A lake table here is a folder of Parquet files (or another file format)
plus, optionally, a catalog name whose ``LOCATION`` is that folder.  Writes
never delete the files a reader may still be using:

* ``write_new`` refuses to touch an existing path.
* ``overwrite_path`` writes the new rows beside the path and then swaps the
  two folders, so the old rows stay readable until the new ones are whole.
* ``rewrite_table`` writes a new version folder and then switches the
  catalog name to it with ``ALTER TABLE ... SET LOCATION``; a failed write
  leaves the name on the old files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.runtime import run_folder, unique_name


def quote_name(name: str) -> str:
    """Backtick-quote a possibly qualified identifier (``db.table``)."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_new(df: DataFrame, path: str, fmt: str = "parquet",
              partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a path that must not exist yet; returns the path.

    Rows are gathered by partition value first, so the number of files follows the size of the data.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_clustered(spark: SparkSession, df: DataFrame, path: str, order: Sequence[str], target: int = 100_000) -> str:
    """Write ``df`` as files of about ``target`` rows that follow each other in ``order``, and a list of their ranges.

    Rows are range-partitioned and sorted, nulls first. A range that turns out long is cut into files of at most
    twice the target. The list, in ``path/files``, tells readers which files can hold a value.
    """
    parts = max(1, -(-df.count() * 4 // (target * 3)))
    rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows.write.mode("errorifexists").option("maxRecordsPerFile", 2 * target).parquet(f"{path}/rows")
    key = F.struct(*order)
    files = spark.read.parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(key).alias("first"), F.max(key).alias("last"))
    place = F.row_number().over(Window.orderBy("first", "last", "path")).cast("int")
    files.select(place.alias("file_no"), "*").write.parquet(f"{path}/files")
    return path


def clustered_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file of a clustered table: ``file_no``, ``path``, ``row_count``, and its ``first`` and ``last`` key."""
    return spark.read.parquet(f"{path}/files")


def read_clustered(spark: SparkSession, path: str, column: str, value: object) -> DataFrame:
    """The rows with ``column`` (the first of the order) equal to ``value``, from the files whose range holds it."""
    holding = clustered_files(spark, path).where(
        F.coalesce(F.col("first")[column] <= F.lit(value), F.lit(True)) & (F.col("last")[column] >= F.lit(value)))
    rows = spark.read.schema(spark.read.parquet(f"{path}/rows").schema).parquet(*[r["path"] for r in holding.select("path").collect()] or [f"{path}/rows"])
    return rows.where(F.col(column) == F.lit(value))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents if they are missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fails if ``target`` exists."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    make_folder(spark, target.rstrip("/").rsplit("/", 1)[0])
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"could not rename {source} to {target}")


def overwrite_path(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: Sequence[str] = ()) -> str | None:
    """Replace the files at ``path`` with the rows of ``df``, which may read ``path`` itself.

    The rows are written beside the path first, then the two folders are swapped by renaming. A failed write
    leaves ``path`` as it was; a failed swap puts the old folder back. Returns the folder that now holds the
    old files (frames over them are stale), or None if there were none.
    """
    path = path.rstrip("/")
    mark = unique_name("")
    new = write_new(df, f"{path}.new{mark}", fmt, partition_by)
    if not path_exists(spark, path):
        move_path(spark, new, path)
        return None
    old = f"{path}.old{mark}"
    move_path(spark, path, old)
    try:
        move_path(spark, new, path)
    except Exception:
        move_path(spark, old, path)
        raise
    return old


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a catalog name if present; the files it pointed at stay."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, replace: bool = True) -> DataFrame:
    """Name the files at ``location`` as table ``name``; the schema is read from them.

    With ``replace`` an existing name is dropped first, which only removes
    the catalog entry.
    """
    if replace:
        drop_table(spark, name)
    opts = dict(options or {})
    opt_sql = ""
    if opts:
        opt_sql = " OPTIONS (" + ", ".join(f"{quote_literal(k)} {quote_literal(v)}" for k, v in opts.items()) + ")"
    spark.sql(
        f"CREATE TABLE {quote_name(name)} USING {fmt}{opt_sql} LOCATION {quote_literal(location)}"
    )
    if spark.catalog.tableExists(name) and _is_partitioned(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {quote_name(name)}")
    return spark.table(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def table_location(spark: SparkSession, name: str) -> str:
    """The ``LOCATION`` of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def switch_location(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Point table ``name`` at new files and return a fresh scan of it."""
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {quote_literal(location)}")
    if _is_partitioned(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {quote_name(name)}")
    spark.sql(f"REFRESH TABLE {quote_name(name)}")
    return spark.table(name)


def create_lake_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                      fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the first version of a lake table and name it.

    Versions live in fresh folders under ``root`` (a new run folder by
    default); the catalog name points at the current one.
    """
    base = root or run_folder(spark, "lake")
    first = write_new(df, f"{base}/v-0000", fmt, partition_by)
    return register_table(spark, name, first, fmt)


def rewrite_table(spark: SparkSession, name: str, new_rows: DataFrame, fmt: str = "parquet",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the rows of table ``name`` by ``new_rows``, which may read the table.

    The new rows go to a sibling version folder; only once that write has
    committed does the name move to it.  Readers of the old version keep
    their files, and a failed write leaves the table as it was.
    """
    old = table_location(spark, name).rstrip("/")
    parent = old.rsplit("/", 1)[0]
    target = run_folder(spark, "version").rsplit("/", 1)[1]
    new_path = write_new(new_rows, f"{parent}/{target}", fmt, partition_by)
    return switch_location(spark, name, new_path)
