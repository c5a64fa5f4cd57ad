"""Generated rows: a range of ids with bounded random whole numbers.

Draws are a hash of (seed, column name, id) mapped to ``[0, 1)``, so each
row's values depend only on its id, not on how the range is partitioned:
rerunning a load, or running it on another cluster size, gives the same
rows.  Different columns use different hash inputs, so draws are
independent of each other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(name: str, seed: int, id_col: str = "id") -> Column:
    """A uniform double in ``[0, 1)`` determined by ``seed``, ``name`` and the row id."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col(id_col))
    return F.pmod(h, F.lit(2**32)).cast("double") / F.lit(TWO_POW_32)


def synthetic(spark: SparkSession, n: int, int_ranges: Mapping[str, tuple[int, int]], seed: int = 0,
              partitions: int | None = None) -> DataFrame:
    """``n`` rows with ``id`` 0..n-1 and, per column, a whole number drawn from ``[low, high]``.

    Each value is ``uniform * (high - low + 1) + low`` cast to int, which
    truncates toward zero.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    cols = [
        (uniform(c, seed) * F.lit(hi - lo + 1) + F.lit(lo)).cast("int").alias(c)
        for c, (lo, hi) in int_ranges.items()
    ]
    return ids.select("id", *cols)
