"""Jobs that load landed gem CSV files (``diamond_lines``) into lake tables.

The landed files are held as numbered text lines, one row per line; see
``lakeshift.sources.csv_lines`` for how lines are placed by their own
file's header, accepted or rejected.  Files on disk become the same kind
of frame through ``lakeshift.sources.csv_files.read_lines``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.runtime import read_table, run_folder, unique_name
from lakeshift.sources import csv_lines, lake

LINES = "diamond_lines"
# The gem columns with prices as written, fractions included.
EXACT_PRICES = replace(csv_lines.GEM_LAYOUT, doubles=(*csv_lines.GEM_LAYOUT.doubles, "price"), ints=())


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and header column, the narrowest type its values parse as."""
    return csv_lines.infer_column_types(landed_lines(spark, data_dir))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: data lines, accepted, rejected, blank and repeated lines."""
    return csv_lines.load_report(landed_lines(spark, data_dir))


def load_with_quarantine(spark: SparkSession, lines: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Load ``lines`` into ``base/classified``, split into accepted rows and rejected lines.

    The lines are parsed once and written once, partitioned by outcome
    (``status=accepted`` and ``status=rejected``): accepted rows carry their
    typed values and no text, rejected ones their text and reason and no
    values.  Returns the accepted rows ``(file_name, <typed columns>)`` and
    the quarantine ``(file_name, line_no, line, reason)``, each read back
    from its own partition folder.
    """
    classified = csv_lines.classify_lines(lines)
    accepted = F.col("status") == "accepted"
    rejected = F.col("status") == "rejected"
    stored = classified.where(accepted | rejected).select(
        "file_name",
        *[F.when(accepted, F.col(c)).alias(c) for c in csv_lines.GEM_LAYOUT.order],
        "line_no",
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        "status",
    )
    path = lake.write_new(stored, f"{base}/classified", partition_by=["status"])
    back = spark.read.schema(stored.schema).parquet(path)
    rows = back.where(accepted).select("file_name", *csv_lines.GEM_LAYOUT.order)
    bad = back.where(rejected).select("file_name", "line_no", "line", "reason")
    return rows, bad


def csv_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files, putting every rejected line with its reason in a quarantine folder."""
    _, bad = load_with_quarantine(spark, landed_lines(spark, data_dir), run_folder(spark, "gem-load"))
    return bad


def csv_dedupe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of all files without exact repeats, written as a lake table."""
    rows = csv_lines.accepted_rows(landed_lines(spark, data_dir)).distinct()
    return lake.create_lake_table(spark, rows, unique_name("gems_distinct"))


def lake_partitioned_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rows partitioned by color, name the table, count rows per partition.

    A missing color lands in Spark's default partition and reads back as
    null.  The counts come from the table, so the partition column is
    answered from the folder names and no data file column is read.
    """
    rows = csv_lines.accepted_rows(landed_lines(spark, data_dir))
    table = lake.create_lake_table(spark, rows, unique_name("gems_by_color"), partition_by=["color"])
    return table.groupBy("color").agg(F.count(F.lit(1)).alias("n"))


def append_new_files(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Append to the lake table in ``folder`` the accepted rows of files it has not loaded yet.

    Every run is a load with a name of its own. It writes the list of its new files, then their rows, and
    commits by renaming the list into the manifest. Reads take only the rows of loads in the manifest, so a
    run that stops at any step leaves nothing behind that counts, and the next run loads those files again.
    A file arrives with all its lines in one run; runs on one folder must not overlap.
    """
    load = unique_name("load")
    manifest, planned = f"{folder}/manifest", f"{folder}/planned/{load}"
    lake.make_folder(spark, manifest)
    lake.make_folder(spark, f"{folder}/rows")
    files = lines.select("file_name").distinct().join(loaded_files(spark, folder), "file_name", "left_anti")
    lake.write_new(files, planned)
    new_lines = lines.join(spark.read.parquet(planned), "file_name", "left_semi")
    lake.write_new(csv_lines.accepted_rows(new_lines, keep_file=True), f"{folder}/rows/load={load}")
    lake.move_path(spark, planned, f"{manifest}/load={load}")
    return loaded_rows(spark, folder)


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of an incremental lake table: ``file_name, load``."""
    return spark.read.schema("file_name string, load string").parquet(f"{folder}/manifest")


def loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all committed loads with their ``file_name``."""
    columns = ", ".join(f"`{c}` {csv_lines.GEM_LAYOUT.spark_type(c)}" for c in csv_lines.GEM_LAYOUT.order)
    rows = spark.read.schema(f"file_name string, {columns}, load string").parquet(f"{folder}/rows")
    return rows.join(loaded_files(spark, folder).select("load").distinct(), "load", "left_semi").drop("load")


def lake_incremental_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the landed files not loaded before; stored rows per file."""
    stored = append_new_files(spark, landed_lines(spark, data_dir), folder or run_folder(spark, "gems-incremental"))
    return stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))


def elt_csv_to_lake(spark: SparkSession, data_dir: str, path: str | None = None,
                    name: str | None = None) -> DataFrame:
    """Load the landed files into a lake table at ``path``, name it and report mean price per color.

    The accepted, typed rows replace the lake folder once they are written;
    any earlier catalog name is dropped
    and the name is bound to the folder again, taking the stored schema.
    The report then reads the table by name: a partial and final hash
    aggregate on color over two pruned columns, sorted by color with a
    missing color first.
    """
    name = name or unique_name("gems")
    path = path or run_folder(spark, "gems-lake")
    rows = csv_lines.accepted_rows(landed_lines(spark, data_dir))
    lake.overwrite_path(spark, rows, path)
    lake.register_table(spark, name, path)
    return spark.sql(
        f"SELECT color, avg(price) AS price FROM {lake.quote_name(name)} GROUP BY color ORDER BY color"
    )


def with_usual_price(listings: DataFrame, stock: DataFrame, spread: int = 16) -> DataFrame:
    """Each listing with ``avg_price``, the mean price of the stones in ``stock`` with its carat and cut.

    The means are small next to the listings, so each is kept ``spread`` times and the listings of a common carat and
    cut are dealt over as many tasks. Where Spark finds the means small enough to broadcast, nothing is dealt at all.
    Equal carats are equal numbers; cuts compare exactly. Without priced stones of that kind ``avg_price`` is null.
    """
    means = stock.where(F.col("price").isNotNull() & F.col("cut").isNotNull()).groupBy("carat", "cut").agg(F.avg("price").alias("avg_price"))
    copies = means.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(spread)).cast("int")
    return listings.withColumn("_part", part).join(copies, ["carat", "cut", "_part"], "left").drop("_part")


def listing_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted listing with its price, the usual price of such a stone in stock, and the ratio of both."""
    accepted = csv_lines.classify_lines(landed_lines(spark, data_dir), EXACT_PRICES).where(F.col("status") == "accepted")
    listed = accepted.select("file_name", "line_no", "carat", "cut", "price")
    priced = with_usual_price(listed, read_table(spark, data_dir, "diamond_stock"))
    ratio = F.when(F.col("avg_price") != 0, F.col("price") / F.col("avg_price"))
    return priced.select("file_name", "line_no", "carat", "cut", "price", "avg_price", ratio.alias("price_ratio"))
