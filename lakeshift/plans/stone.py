"""Jobs over the stone table (``diamond_stock``): reports, quarantines, lake rewrites, models.

Every job takes the session and the folder holding the tables, reads
``diamond_stock.parquet`` from it and returns a DataFrame.  Jobs that write
(lake tables, quarantines, models) do so under a fresh run folder in the
session's shared working folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import estimates, learn, reports
from lakeshift.runtime import read_table, run_folder
from lakeshift.sources import lake

STONE = "diamond_stock"


def stones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STONE)


def grade_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stones and min, mean and max price per (cut, color, clarity)."""
    return reports.grade_price_summary(stones(spark, data_dir))


def price_per_carat_by_clarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per carat for each clarity grade."""
    return reports.price_per_carat_by_clarity(stones(spark, data_dir))


def clarity_color_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price with one row per clarity and one column per color D to J."""
    return reports.clarity_color_pivot(stones(spark, data_dir))


def carat_band_counts(spark: SparkSession, data_dir: str, width: float = 0.25) -> DataFrame:
    """Stones and mean price per quarter-carat band."""
    return reports.carat_band_counts(stones(spark, data_dir), width)


def duplicate_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical stone rows with their number of copies."""
    return reports.duplicate_rows(stones(spark, data_dir), "copies")


def string_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widest value in characters and bytes, nulls and empties of every text column."""
    df = stones(spark, data_dir)
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return reports.string_width_profile(df, text)


def dimension_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stones into a clean table and a quarantine of rows with a null or zero x, y or z.

    Both tables are written; the quarantine is returned as read back.
    """
    checked = reports.dimension_checks(stones(spark, data_dir))
    base = run_folder(spark, "dimension-check")
    lake.write_new(checked.where(F.col("reason").isNull()).drop("reason"), f"{base}/clean")
    lake.write_new(checked.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def lake_overwrite_from_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stones as a lake table at a path, then overwrite that path from itself without the unpriced rows.

    The new rows are written beside the path and the folders swapped after
    that, so a failed write leaves the old rows in place.
    """
    path = lake.write_new(stones(spark, data_dir), run_folder(spark, "stone-lake"))
    lake.overwrite_path(spark, spark.read.parquet(path).where(F.col("price").isNotNull()), path)
    return spark.read.parquet(path)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per color, rank error at most 1e-4."""
    return estimates.price_quartiles(stones(spark, data_dir), "color", "price")


def stratified_stock_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 7) -> DataFrame:
    """Each stone kept independently with probability ``fraction``, so every color is sampled alike."""
    return estimates.bernoulli_sample(stones(spark, data_dir), fraction, seed)


def approx_mean_price(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Sampled mean price per color with a 95% interval and the exact priced count."""
    return estimates.sampled_mean(stones(spark, data_dir), "color", "price", seed)


def price_regression(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Linear model of log price; held-out R^2."""
    return learn.price_model(stones(spark, data_dir), run_folder(spark, "price-model"), seed)


def cut_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random forest for the cut grade from proportions; held-out accuracy."""
    return learn.cut_model(stones(spark, data_dir), run_folder(spark, "cut-model"), seed)


def price_kmeans(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-means over scaled (carat, price); centers in original units."""
    return learn.weight_price_clusters(stones(spark, data_dir), k, seed)


# Reference SQL (DuckDB dialect) for the exact reports, over a view named
# ``diamond_stock``; the tests compare each job with its statement.
GRADE_PRICE_SUMMARY_SQL = """
SELECT cut, color, clarity, count(*) AS n, count(price) AS priced,
       min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
FROM diamond_stock GROUP BY cut, color, clarity
"""

PRICE_PER_CARAT_BY_CLARITY_SQL = """
SELECT clarity, count(price) AS n, avg(price / carat) AS avg_price_per_carat
FROM diamond_stock GROUP BY clarity
"""

CLARITY_COLOR_PIVOT_SQL = """
SELECT clarity,
       avg(price) FILTER (WHERE color = 'D') AS "D", avg(price) FILTER (WHERE color = 'E') AS "E",
       avg(price) FILTER (WHERE color = 'F') AS "F", avg(price) FILTER (WHERE color = 'G') AS "G",
       avg(price) FILTER (WHERE color = 'H') AS "H", avg(price) FILTER (WHERE color = 'I') AS "I",
       avg(price) FILTER (WHERE color = 'J') AS "J"
FROM diamond_stock GROUP BY clarity
"""

CARAT_BAND_COUNTS_SQL = """
SELECT CAST(floor(carat / 0.25) * 0.25 AS DOUBLE) AS band_low, count(*) AS n, avg(price) AS avg_price
FROM diamond_stock GROUP BY 1
"""

DUPLICATE_STOCK_ROWS_SQL = """
SELECT carat, cut, color, clarity, depth, table_pct, price, x, y, z, count(*) AS copies
FROM diamond_stock GROUP BY ALL HAVING count(*) >= 2
"""

STRING_WIDTH_PROFILE_SQL = """
SELECT 'cut' AS column_name, CAST(coalesce(max(length(cut)), 0) AS INTEGER) AS max_chars,
       CAST(coalesce(max(octet_length(encode(cut))), 0) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE cut IS NULL) AS nulls, count(*) FILTER (WHERE cut = '') AS empties
FROM diamond_stock
UNION ALL
SELECT 'color', CAST(coalesce(max(length(color)), 0) AS INTEGER),
       CAST(coalesce(max(octet_length(encode(color))), 0) AS INTEGER),
       count(*) FILTER (WHERE color IS NULL), count(*) FILTER (WHERE color = '')
FROM diamond_stock
UNION ALL
SELECT 'clarity', CAST(coalesce(max(length(clarity)), 0) AS INTEGER),
       CAST(coalesce(max(octet_length(encode(clarity))), 0) AS INTEGER),
       count(*) FILTER (WHERE clarity IS NULL), count(*) FILTER (WHERE clarity = '')
FROM diamond_stock
"""

DIMENSION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN x IS NULL OR x = 0 THEN 'x' WHEN y IS NULL OR y = 0 THEN 'y'
                 WHEN z IS NULL OR z = 0 THEN 'z' END AS reason
  FROM diamond_stock) WHERE reason IS NOT NULL
"""

PRICED_STONES_SQL = "SELECT * FROM diamond_stock WHERE price IS NOT NULL"
