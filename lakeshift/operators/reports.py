"""Grouped reports over stone, word and staff tables.

All reports are hash aggregates with partial aggregation on the map side,
so a group that holds a large share of the rows is combined inside each
task before the shuffle.  Text keys compare exactly and null keys form
their own group, which is what ``groupBy`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Color grades from best to worst, the columns of the clarity-by-color table.
COLOR_GRADES = ("D", "E", "F", "G", "H", "I", "J")


def grade_price_summary(stock: DataFrame) -> DataFrame:
    """Per (cut, color, clarity): rows, priced rows, min, mean and max price."""
    return stock.groupBy("cut", "color", "clarity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def price_per_carat_by_clarity(stock: DataFrame) -> DataFrame:
    """Per clarity: priced rows and the mean of price / carat over them."""
    ratio = F.when(F.col("price").isNotNull(), F.col("price") / F.col("carat"))
    return stock.groupBy("clarity").agg(
        F.count("price").alias("n"),
        F.avg(ratio).alias("avg_price_per_carat"),
    )


def clarity_color_pivot(stock: DataFrame, colors: Sequence[str] = COLOR_GRADES) -> DataFrame:
    """One row per clarity, one mean-price column per listed color.

    The color values are given, so the pivot needs no extra job to find them
    and rows of other colors are left out by the aggregate itself.
    """
    cols = [
        F.avg(F.when(F.col("color") == c, F.col("price"))).alias(c) for c in colors
    ]
    return stock.groupBy("clarity").agg(*cols)


def carat_band_counts(stock: DataFrame, width: float = 0.25) -> DataFrame:
    """Rows and mean price per carat band ``[w*floor(carat/w), +w)``.

    The division runs on decimals, so boundaries such as 0.5 fall into the
    band they start.
    """
    w = F.lit(str(width)).cast("decimal(20,10)")
    band = F.floor(F.col("carat").cast("decimal(20,10)") / w) * w
    return (
        stock.select(band.cast("double").alias("band_low"), "price")
        .groupBy("band_low")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"))
    )


def dimension_checks(stock: DataFrame) -> DataFrame:
    """Stone rows with ``reason``: the first of x, y, z that is null or 0, else null."""
    reason = F.lit(None).cast("string")
    for c in ("z", "y", "x"):
        reason = F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(c)).otherwise(reason)
    return stock.withColumn("reason", reason)


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of fully equal rows (nulls equal) with at least two rows."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


def mean_and_count(df: DataFrame, key: str, measure: str, mean_name: str) -> DataFrame:
    """Rows and mean of non-null ``measure`` per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(measure).alias(mean_name))


def totals_by(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows and sum of non-null ``word_count`` per ``key`` (0 when all null)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("total_count"),
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank`` 1..k.

    Spark cuts each task's rows to the first ``k`` of a group before the shuffle, so a group holding a large
    share of all rows is ranked by many tasks.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def string_width_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: widest value in characters and UTF-8 bytes, nulls, empties.

    One aggregate pass computes all columns; the one-row result is turned
    into one row per column with ``stack``.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.coalesce(F.max(F.length(c)), F.lit(0)).cast("int").alias(f"{c}__chars"),
            F.coalesce(F.max(F.octet_length(c)), F.lit(0)).cast("int").alias(f"{c}__bytes"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(F.col(c) == "", 1)).alias(f"{c}__empties"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__chars`, `{c}__bytes`, `{c}__nulls`, `{c}__empties`" for c in columns
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, max_chars, max_bytes, nulls, empties)"
    )


def width_violations(df: DataFrame, keys: Sequence[str], columns: Sequence[str], width: int = 256) -> DataFrame:
    """Rows and text columns whose value has more than ``width`` characters."""
    parts = [
        df.where(F.length(c) > width).select(
            *keys, F.lit(c).alias("column_name"), F.length(c).cast("int").alias("chars")
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_integrity(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: rows, rows with a null key part, distinct keys, keys held twice or more."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    flagged = df.select(*keys, null_key.alias("_null"))
    per_key = flagged.groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("k"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("k"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~F.col("_null"), 1)).alias("distinct_keys"),
        F.count(F.when(~F.col("_null") & (F.col("k") > 1), 1)).alias("duplicate_keys"),
    )
