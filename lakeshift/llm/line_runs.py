"""Lines that many documents share: counted in levelled sorted runs and cut out of every text.

A line's key is the line without white space at its ends and with A-Z in lower case. Documents
come in batches. Each batch's keys are anti-joined with the runs of keys already known to be
frequent, and the rest is added as a new sorted run of document counts. Once a level holds
`FANOUT` runs they are merged into one run of the next level, and keys that reach the limit move
to the frequent ones. So a batch costs its own size, and all counts stay on disk in the shared
working folder.

Every row counts as one document, so a repeated row counts again. A null or empty text is one
empty line. Empty keys are never cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.llm.key_filter import KeyFilter
from lakeshift.runtime import read_table, run_folder

FANOUT = 3
KEY = ["key", "check"]


def line_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every line: is its key non-empty, and two independent 64-bit hashes of the key; then each text's first line."""
    starts, ends, first = ta.line_spans(data, bounds)
    left, right = ta.trim_spans(data, bounds, starts, ends)
    low = ta.lower_ascii(data)
    return right > left, ta.span_hashes(low, left, right).view(np.int64), ta.span_hashes(low, left, right, seed=1).view(np.int64), first


@ta.arrow_function(pa.list_(pa.struct([("key", pa.int64()), ("check", pa.int64())])))
def distinct_keys(text: pa.Array) -> pa.Array:
    """Each text's different non-empty line keys."""
    lists = []
    for part in ta.slices(text):
        filled, key, check, first = line_keys(*ta.text_bytes(part))
        owner = ta.owners(first)[filled]
        order = np.lexsort([check[filled], key[filled], owner])
        rows = np.stack([owner, key[filled], check[filled]])[:, order]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        owner, key, check = rows[:, new]
        keys = pa.StructArray.from_arrays([pa.array(key), pa.array(check)], KEY)
        lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)), keys))
    return pa.concat_arrays(lists)


_CUT = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


@ta.arrow_function(_CUT)
def cut_lines(text: pa.Array, frequent: pa.Array) -> pa.Array:
    """Each text without the lines whose key is in its list of frequent keys."""
    parts, at = [], 0
    for part in ta.slices(text):
        data, bounds = ta.text_bytes(part)
        filled, key, check, first = line_keys(data, bounds)
        starts, ends, _ = ta.line_spans(data, bounds)
        cut = frequent[at : at + len(part)].flatten()
        at += len(part)
        known = np.unique(cut.field("key").to_numpy(zero_copy_only=False) * 31 + cut.field("check").to_numpy(zero_copy_only=False))
        keep = ~(filled & np.isin(key * 31 + check, known))
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        owner = ta.owners(first)
        joined = keep & (kept_before[:-1] > kept_before[first[owner]])
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, starts[keep] - joined[keep], 1)
        np.add.at(edges, ends[keep], -1)
        stays = np.cumsum(edges[:-1]) > 0
        offsets = np.concatenate([[0], np.cumsum(ta.text_sums(stays, bounds))]).astype(np.int64)
        kept = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[stays])))
        parts.append({"text": kept, "n_lines": np.diff(first), "n_dropped": ta.text_sums(~keep, first)})
    return ta.struct_of(_CUT, parts)


class LineRuns:
    """Document counts of line keys in levelled runs, and the keys found in `limit` documents or more."""

    def __init__(self, spark: SparkSession, folder: str, limit: int):
        self.spark, self.folder, self.limit = spark, folder, limit
        self.levels: list[list[str]] = [[]]
        self.frequent_runs: list[str] = []
        self.written = 0

    def _read(self, runs: list[str]) -> DataFrame:
        schema = "key bigint, check bigint, documents bigint"
        return self.spark.read.schema(schema).parquet(*runs) if runs else self.spark.createDataFrame([], schema)

    def frequent(self) -> DataFrame:
        """Keys known to be in `limit` documents or more."""
        return self._read(self.frequent_runs).select(*KEY)

    def _add_run(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        over = F.col("documents") >= self.limit
        counts.withColumn("frequent", over).sortWithinPartitions("frequent", *KEY).write.partitionBy("frequent").parquet(path)
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        made = {status.getPath().getName() for status in files.listStatus(folder)}
        if "frequent=true" in made:
            self.frequent_runs.append(f"{path}/frequent=true")
        if "frequent=false" in made:
            while len(self.levels) <= level:
                self.levels.append([])
            self.levels[level].append(f"{path}/frequent=false")

    def _merged(self, runs: list[str]) -> DataFrame:
        return self._read(runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def add(self, batch: DataFrame) -> None:
        """Take in one batch: a row for each document and different key."""
        new = batch.groupBy(*KEY).agg(F.count("*").alias("documents"))
        self._add_run(new.join(self.frequent(), KEY, "left_anti"), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._add_run(self._merged(runs).join(self.frequent(), KEY, "left_anti"), level + 1)
            level += 1

    def finish(self) -> DataFrame:
        """Merge what all levels hold; return the frequent keys."""
        runs = [run for level in self.levels for run in level]
        self.levels = [[]]
        if len(runs) > 1:
            self._add_run(self._merged(runs).join(self.frequent(), KEY, "left_anti"), len(self.levels))
        return self.frequent()


def cut_frequent_lines(docs: DataFrame, min_documents: int = 10, batches: int = 6) -> DataFrame:
    """Return `row`, the given row as a struct, and `lines`: its text without frequent lines, `n_lines` and `n_dropped`.

    Other columns of `docs` may have any names. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-runs")
    row = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    pairs = f"{folder}/incoming"
    (row.select("row_key", F.explode(distinct_keys("row.text")).alias("line"))
        .select("row_key", "line.*", F.pmod("row_key", F.lit(batches)).alias("batch"))
        .write.partitionBy("batch").parquet(pairs))
    incoming = spark.read.schema("row_key bigint, key bigint, check bigint, batch int").parquet(pairs)
    runs = LineRuns(spark, folder, min_documents)
    for batch in range(batches):
        runs.add(incoming.where(F.col("batch") == batch))
    found = (incoming.join(runs.finish(), KEY).select("row_key", F.struct(*KEY).alias("line"))
             .groupBy("row_key").agg(F.collect_set("line").alias("frequent")))
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    rows = row.withColumn("touched", KeyFilter(found.select("row_key")).may_hold("row_key"))
    whole = rows.where(~F.col("touched")).withColumn("frequent", F.lit(None).cast(found.schema["frequent"].dataType))
    touched = rows.where("touched").join(found.hint("shuffle_hash"), "row_key", "left")
    return whole.union(touched.select(whole.columns)).select("row", cut_lines("row.text", "frequent").alias("lines"))


def without_frequent_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """The same documents and columns with frequent lines cut from `text`, and `n_chars`, if there, counted anew."""
    cut = cut_frequent_lines(docs, min_documents)
    new = {"text": F.col("lines.text"), "n_chars": F.length("lines.text").cast("bigint")}
    return cut.select(*[new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def frequent_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many lines it has, how many are cut, and the SHA-256 of what stays."""
    cut = cut_frequent_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
