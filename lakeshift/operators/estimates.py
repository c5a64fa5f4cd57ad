"""Approximate answers: quantiles, distinct counts, frequent items, samples.

Each estimate is one distributed aggregate with bounded state per group:
``percentile_approx`` keeps a quantile summary, ``approx_count_distinct``
a HyperLogLog++ sketch, and both merge partial states across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantile summary size: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02
# Items that the sketch of frequent items follows in each task.
TRACKED_ITEMS = 10_000
# Two-sided 95% normal quantile.
Z95 = 1.959963984540054


def price_quartiles(stock: DataFrame, key: str = "color", measure: str = "price") -> DataFrame:
    """Per key: exact count and approximate 25th, 50th and 75th percentiles."""
    q = F.percentile_approx(measure, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        stock.groupBy(key)
        .agg(F.count(measure).alias("n"), q.alias("_q"))
        .select(
            key,
            "n",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def distinct_per_group(df: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """Per key, the approximate number of distinct non-null items."""
    return (
        df.where(F.col(key).isNotNull() & F.col(item).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(item, DISTINCT_RSD).alias(name))
    )


def top_items(df: DataFrame, item: str, k: int, name: str, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most frequent non-null items with their estimated counts, ranked 1..k.

    One pass keeps a sketch of at most ``tracked`` items per task, whatever the number of distinct items.
    Its counts are off by a few rows in every ``tracked``.
    """
    sketch = df.where(F.col(item).isNotNull()).agg(F.expr(f"approx_top_k({item}, {int(k)}, {int(tracked)})").alias("_top"))
    return sketch.select(F.posexplode("_top").alias("_pos", "_t")).select(
        (F.col("_pos") + 1).alias("rank"), F.col("_t.item").alias(item), F.col("_t.count").alias(name)
    )


def row_draw(seed: int) -> Column:
    """A number in [0, 1) for each row of a Parquet scan, set by the seed, the row's file and its place there."""
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(h, F.lit(1 << 52)) / F.lit(float(1 << 52))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet scan independently with probability ``fraction``.

    The same fraction applies within every stratum, so the sample is
    stratified by any column; the same seed over the same files gives the
    same rows, however the files are split into tasks.
    """
    return df.where(row_draw(seed) < F.lit(fraction))


def sampled_mean(df: DataFrame, key: str, measure: str, seed: int,
                 precision_rows: int = 40_000) -> DataFrame:
    """Per key: exact count of non-null measures, sampled mean and a 95% interval.

    A first aggregate counts each group's ``n`` non-null measures; its rows
    are then kept at rate ``m / (m + n)`` with ``m = precision_rows``. With
    the finite-population correction, that gives every group the same
    standard error: its standard deviation over the root of ``m``, 0.5 % of
    it by default. Groups without any measure give nulls. ``df`` is a
    Parquet scan.
    """
    counts = df.groupBy(key).agg(F.count(measure).alias("n"))
    m = F.lit(float(precision_rows))
    rates = counts.where(F.col("n") > 0).select(F.col(key).alias("_rk"), "n", (m / (m + F.col("n"))).alias("_rate"))
    priced = df.where(F.col(measure).isNotNull()).select(
        key, F.col(measure).cast("double").alias("_v"), row_draw(seed).alias("_draw"))
    sample = priced.join(rates, priced[key].eqNullSafe(rates["_rk"])).where(F.col("_draw") < F.col("_rate"))
    stats = sample.groupBy(key).agg(
        F.count(F.lit(1)).alias("m"),
        F.max("n").alias("_n"),
        F.avg("_v").alias("est_price"),
        F.var_samp("_v").alias("_var"),
    )
    se = F.sqrt(
        F.greatest(F.lit(0.0), 1 - F.col("m") / F.col("_n"))
        * F.coalesce(F.col("_var"), F.lit(0.0))
        / F.col("m")
    )
    est = stats.select(
        F.col(key).alias("_sk"),
        "est_price",
        (F.col("est_price") - F.lit(Z95) * se).alias("low"),
        (F.col("est_price") + F.lit(Z95) * se).alias("high"),
    )
    return counts.join(est, counts[key].eqNullSafe(est["_sk"]), "left").select(
        key, F.col("n").cast("bigint").alias("n"), "est_price", "low", "high"
    )
