"""Token counts of the documents in flat token files that have no index.

A stream is a folder of files with nothing but token ids, in the order of their names; an
end-of-document id closes each document, which may start in one file and end in a later one. Files
are only listed at first; each task reads the byte ranges of its own blocks, so a file may have any length,
but must be in a store that PyArrow can open. One vectorised search finds the end ids of a block. Prefix sums and a prefix
maximum over the blocks then tell where each block's first document began. They need three numbers
for each block, first within each file and then over the files.

Tokens after the last end id are a last document that is not `complete`. Empty documents count 0 tokens.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import run_folder


def open_file(path: str) -> pa.NativeFile:
    """Open a file by the path that Spark lists for it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    system, inside = fs.FileSystem.from_uri(path)
    return system.open_input_file(inside)


def document_tokens(spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2", block_tokens: int = 1 << 21) -> DataFrame:
    """Return `document` (its number in the stream), `start` (its first token's place), `n_tokens` and `complete`."""
    width = np.dtype(token_type).itemsize

    block_bytes = block_tokens * width

    @ta.arrow_function(pa.list_(pa.int64()))
    def ends(path: pa.Array, block: pa.Array) -> pa.Array:
        """The places just after each end id."""
        found = []
        for name, number in zip(path.to_pylist(), block.to_pylist()):
            with open_file(name) as file:
                part = file.read_at(block_bytes, number * block_bytes)
            found.append(np.flatnonzero(np.frombuffer(part, token_type) == end_id) + 1)
        return pa.array(found, pa.list_(pa.int64()))

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    tasks = 1 + (files.agg(F.sum("length")).first()[0] or 0) // block_bytes
    last_block = F.floor((F.col("length") - 1) / block_bytes)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("block")).repartition(tasks)
    tokens = F.least(F.lit(block_bytes), F.col("length") - F.col("block") * block_bytes) / width
    path = f"{run_folder(spark, 'separators')}/blocks"
    blocks.select("path", "block", tokens.cast("bigint").alias("tokens"), ends("path", "block").alias("ends")).write.parquet(path)
    found = spark.read.parquet(path).withColumn("found", F.size("ends").cast("bigint"))

    def before(order: WindowSpec, column: str, how: Callable[[str], Column] = F.sum) -> Column:
        return F.coalesce(how(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    per_file = found.groupBy("path").agg(F.sum("tokens").alias("file_tokens"), F.sum("found").alias("file_found"))
    stream = Window.orderBy("path")
    files_before = per_file.select("path", before(stream, "file_tokens").alias("tokens_before"), before(stream, "file_found").alias("found_before"))
    in_file = Window.partitionBy("path").orderBy("block")
    placed = (found.join(files_before, "path")
              .withColumns({"origin": F.col("tokens_before") + before(in_file, "tokens"), "number": F.col("found_before") + before(in_file, "found")})
              .withColumn("last_end", F.when(F.col("found") > 0, F.col("origin") + F.element_at("ends", -1))))
    last_of_file = placed.groupBy("path").agg(F.max("last_end").alias("file_end"))
    ends_before = last_of_file.select("path", before(stream, "file_end", F.max).alias("end_before"))
    opened = (placed.join(ends_before, "path").withColumn("open", F.greatest("end_before", before(in_file, "last_end", F.max)))
              .select("number", "origin", "open", F.posexplode("ends").alias("k", "end"), "ends"))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(F.col("origin") + F.get("ends", F.col("k") - 1))
    closed = opened.select((F.col("number") + F.col("k")).alias("document"), start.alias("start"),
                           (F.col("origin") + F.col("end") - 1 - start).alias("n_tokens"), F.lit(True).alias("complete"))
    rest = placed.agg(F.sum("found").alias("document"), F.coalesce(F.max("last_end"), F.lit(0)).alias("start"), F.sum("tokens").alias("all"))
    return closed.union(rest.where("all > start").select("document", "start", F.col("all") - F.col("start"), F.lit(False)))
