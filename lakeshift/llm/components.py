"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.runtime import shared_root


def all_stars(pairs: DataFrame) -> bool:
    """Whether every `high` node has one `low` node, which has no lower one itself."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("higher")).union(pairs.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher")).where("lower + higher > 1 AND lower > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component`, its smallest connected node, for every node in the first two columns.

    Each pass links every node's neighbours to the smallest of them, first the larger ones and then
    the smaller ones, until each hangs on one that hangs on none; the number of passes grows with the
    logarithm of the graph. Edges are shuffled once by their node, both for the minimum and for the join with it. Each
    pass is checkpointed in the shared folder, so a lost executor doesn't cost the passes before it.
    """
    shared_root(edges.sparkSession)
    a, b = edges.columns[:2]
    pairs = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    loops = pairs.where("high = low").select("high", "low")
    pairs = pairs.where("high != low")
    while not all_stars(pairs):
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other").repartition("node")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).repartition("node")
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").where("other != least").select("other", "least").union(least.select("node", "least"))
        pairs = small.toDF("high", "low").distinct().checkpoint()
    return pairs.union(pairs.select("low", "low")).union(loops).toDF("node", "component").groupBy("node").agg(F.min("component").alias("component"))
