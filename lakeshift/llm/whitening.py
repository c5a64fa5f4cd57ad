"""Whitening of embedding vectors: projection on their principal components, each scaled to variance 1.

Every entry c becomes the whole number floor(1024 * c) + 100000, so all sums are exact. A first pass
adds up each dimension. A second one takes the values from the whole number nearest to their mean and
adds up the squares of every dimension and of every sum of two dimensions. What the mean lies off that
whole number is taken out exactly. With the variances known, the polarisation identity
2 cov(a, b) = var(a + b) - var(a) - var(b) gives every covariance, and `eigh` the components. Tasks send
on one number for each pair of dimensions, whatever the number of rows.

Rows are dropped if their vector is null, holds null, NaN, infinite entries or entries beyond 2**40, or
has another length than most vectors (the longer, if two lengths are equally common). Repeated rows
count as often as they occur. A component without variance, as in a table of equal vectors, gives 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import read_table

SCALE, SHIFT = 1024, 100_000
LARGEST = float(1 << 40)
#: Rows whose pair sums are squared at once.
ROWS = 2048
TOTALS = "position int, total decimal(38,0)"


@dataclass
class Whitening:
    """What the fit found: number of rows, sums, covariances, and the components in columns by falling variance."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def centres(self) -> np.ndarray:
        """The whole numbers nearest to the means."""
        return nearest(self.sums, self.n)

    @property
    def explained(self) -> list[float]:
        """Each component's share of all variance."""
        trace = float(np.trace(self.covariance))
        return [float(e) / trace if trace else 0.0 for e in self.variances]


def nearest(sums: list[int], n: int) -> np.ndarray:
    return np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * entries).astype(np.int64) + SHIFT).reshape(len(column), -1)


def exact(values: np.ndarray, bound: int) -> np.ndarray:
    """The values as they are if results up to the bound fit 64 bits, else as Python's whole numbers."""
    return values if bound < 1 << 63 else values.astype(object)


def pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums over the rows of a squared and (a + b) squared, for each dimension a and each later b in turn."""
    top = int(np.abs(centred).max(initial=0))
    centred = exact(centred, 4 * top * top * len(centred))
    found = []
    for a in range(centred.shape[1]):
        sums = centred[:, a:] + centred[:, a : a + 1]
        sums[:, 0] = centred[:, a]
        found.append((sums * sums).sum(axis=0))
    return np.concatenate(found).astype(object)


def totals(vectors: DataFrame, column: str, measure) -> list[int]:
    """Add up what `measure` returns for each block of rows; tasks send one row for each place in it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = matrix(batch.column(0))
            for at in range(0, len(rows), ROWS):
                part = measure(rows[at : at + ROWS])
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"position": pa.array(range(len(total)), pa.int32()), "total": pa.array([int(x) for x in total], pa.decimal128(38, 0))})

    added = vectors.select(column).mapInArrow(add, TOTALS).groupBy("position").agg(F.sum("total").alias("total"))
    return [int(row["total"]) for row in sorted(added.collect(), key=lambda row: row["position"])]


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vectors can be compared, as the module's text says."""
    entries = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    whole = vectors.where(~F.coalesce(entries, F.lit(True)) & (F.size(column) > 0))
    common = whole.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.where(F.size(column) == (common["width"] if common else 0))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit on all rows, which `usable` has returned; None for an empty table."""
    sums = totals(vectors, column, lambda rows: np.append(rows.sum(axis=0), len(rows)).astype(object))
    if not sums:
        return None
    *sums, n = sums
    centres, width = nearest(sums, n), len(sums)
    squares = totals(vectors, column, lambda rows: pair_squares(rows - centres))
    rest = [s - n * int(m) for s, m in zip(sums, centres)]
    # n * n times the variances of each dimension and each sum of two, as whole numbers
    spread, at = {}, 0
    for a in range(width):
        for b in range(a, width):
            off = rest[a] if a == b else rest[a] + rest[b]
            spread[a, b], at = n * squares[at] - off * off, at + 1
    covariance = np.empty((width, width))
    for (a, b), value in spread.items():
        covariance[a, b] = covariance[b, a] = value / (n * n) if a == b else (value - spread[a, a] - spread[b, b]) / (2 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    variances, axes = variances[order], axes[:, order]
    variances = np.where(variances > variances[0] * width * np.finfo(float).eps, variances, 0.0)
    return Whitening(n, sums, covariance, variances, axes)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Return `row`, the given row as a struct, `whitened`, one number a component, and `deviation`.

    The deviation is the sum over all dimensions of (n * x - sum) squared: n * n times the squared distance from the mean.
    """
    n, centres = model.n, model.centres
    rest = np.array([s - n * int(m) for s, m in zip(model.sums, centres)], np.int64)
    scale = np.divide(1.0, np.sqrt(model.variances), out=np.zeros(len(model.variances)), where=model.variances > 0)
    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))])

    @ta.arrow_function(kind)
    def project(column: pa.Array) -> pa.Array:
        if len(column) == 0:
            return pa.array([], kind)
        centred = matrix(column) - centres
        whitened = (centred - rest / n) @ model.components * scale
        top = n * (int(np.abs(centred).max()) + 1)
        bound = centred.shape[1] * top * top
        off = exact(centred, bound) * n - exact(rest, bound)
        return pa.StructArray.from_arrays([pa.array(list(whitened), pa.list_(pa.float64())),
                                           pa.array([int(x) for x in (off * off).sum(axis=1)], pa.decimal128(38, 0))], fields=list(kind))

    return vectors.select(F.struct("*").alias("row"), project(column).alias("made")).select("row", "made.*")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariances of the whitened values and those of independent ones of variance 1."""
    kept = [k for k, variance in enumerate(model.variances) if variance > 0]
    pairs = [(a, b) for a in kept for b in kept if a <= b]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every usable vector, with the share of variance that each explains."""
    vectors = usable(read_table(spark, data_dir, "embeddings"), "embedding")
    model = fit_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    whitened = whiten(vectors, model)
    explained = F.array(*[F.lit(share) for share in model.explained])
    return (whitened.select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(identity_error(whitened, model)).alias("identity_error")))
