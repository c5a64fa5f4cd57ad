"""A keyed table with totals per group stored beside it, which every load changes together.

A load writes the rows it wins and, for each group that these touch, by how much they change its totals. Neither
counts before the load is in the list of loads, which is one small write and comes last. So a failed load leaves
table and totals as they were and in agreement, and is simply run again.

Per key the row with the greatest version counts, a null being lower than any value. Totals are sums of changes, so
the order of loads doesn't matter, and rows loaded again change nothing. One load may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import keyed
from lakeshift.sources.lake import path_exists


@dataclass(frozen=True)
class Ledger:
    """Where a keyed table and its totals are stored, and which columns make its keys, versions, groups and sums."""

    folder: str
    keys: Sequence[str]
    version: Sequence[str]
    group: str
    value: str

    def _loaded(self, spark: SparkSession, part: str) -> DataFrame | None:
        """The rows or totals of all finished loads; their number is small, as each is one batch."""
        if not path_exists(spark, f"{self.folder}/loads"):
            return None
        loads = [r["load"] for r in spark.read.parquet(f"{self.folder}/loads").collect()]
        return spark.read.parquet(*[f"{self.folder}/{part}/{load}" for load in loads])

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.struct(*self.version)).alias("newest")).select(*self.keys, "newest.*")

    def rows(self, spark: SparkSession) -> DataFrame:
        """The keyed table after all finished loads."""
        return self._newest(self._loaded(spark, "rows").drop("_added", "_change"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Per group the number of its keys and the sum of their values, 0 if all are null; from the stored totals alone."""
        return self._loaded(spark, "totals").groupBy(self.group).agg(F.sum("keys").alias("keys"), F.sum("total").alias("total"))

    def load(self, spark: SparkSession, batch: DataFrame) -> None:
        """Write `batch` by key. Stored rows are read to find those with its keys, but not counted; a null key part is refused."""
        keyed.refuse_null_keys(batch, self.keys)
        new, stored = self._newest(batch), self._loaded(spark, "rows")
        stored = new.limit(0) if stored is None else stored.select(*new.columns)
        old = self._newest(stored.join(new.select(*self.keys), list(self.keys), "left_semi"))
        old = old.select(*self.keys, F.struct(*self.version).alias("_version"), F.col(self.value).alias("_value"))
        won = new.join(old, list(self.keys), "left").where(F.col("_version").isNull() | (F.struct(*self.version) > F.col("_version")))
        change = F.coalesce(F.col(self.value), F.lit(0)).cast("bigint") - F.coalesce("_value", F.lit(0))
        name = f"load-{uuid.uuid4().hex[:12]}"
        won.select(*new.columns, F.col("_version").isNull().alias("_added"), change.alias("_change")).write.parquet(f"{self.folder}/rows/{name}")
        written = spark.read.parquet(f"{self.folder}/rows/{name}")
        (written.groupBy(self.group).agg(F.count_if("_added").alias("keys"), F.sum("_change").alias("total"))
                .write.parquet(f"{self.folder}/totals/{name}"))
        spark.range(1, numPartitions=1).select(F.lit(name).alias("load")).write.mode("append").parquet(f"{self.folder}/loads")
