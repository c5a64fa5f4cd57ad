"""Quality rules: base counts for each text, and lines that one host repeats across its documents.

Lines are normalised (white space at the ends removed, A-Z in lower case), hashed, and counted by
the number of the host's documents that hold them. A line above the limit is boilerplate and is
removed. A document that keeps too few of its words is rejected as depleted.

Every row counts as one document. A null text has no words; documents without a source form one
host. Empty tables give empty results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.llm.line_runs import line_keys
from lakeshift.runtime import read_table, run_folder

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and which of them repeat an earlier one."""
    keys = ta.mix(hashes + ta.mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse] > 1, later


_COUNTS = pa.struct([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [("lines", pa.list_(pa.struct([("key", pa.int64()), ("words", pa.int64())])))])


@ta.arrow_function(_COUNTS)
def text_counts(text: pa.Array) -> pa.Array:
    """Counts over each whole text, and each line's key and number of words."""
    parts = []
    for part in ta.slices(text):
        data, bounds = ta.text_bytes(part)
        starts, ends, first_word = ta.word_spans(data, bounds)
        owner = ta.owners(first_word)
        characters = (data & 0xC0) != 0x80
        words = ta.span_hashes(data, starts, ends)

        windows = ta.shingle_hashes(words, WINDOW)
        inside = owner[: len(windows)] == owner[WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        twice, _ = repeated(windows[at], owner[at])
        edges = np.zeros(len(words) + 1, np.int64)
        edges[at[twice]] += 1
        edges[at[twice] + WINDOW] -= 1
        covered = np.cumsum(edges[:-1]) > 0

        line_starts, line_ends, first_line = ta.line_spans(data, bounds)
        in_line = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
        has_word = np.flatnonzero(in_line > 0)
        _, later = repeated(ta.span_hashes(data, line_starts, line_ends)[has_word], ta.owners(first_line)[has_word])
        is_copy = np.zeros(len(line_starts), bool)
        is_copy[has_word] = later

        _, key, _, _ = line_keys(data, bounds)
        share = np.searchsorted(has_word, first_line)
        lines = pa.StructArray.from_arrays([pa.array(key[has_word]), pa.array(in_line[has_word])], ["key", "words"])
        parts.append({
            "n_words": np.diff(first_word),
            "word_chars": ta.text_sums(characters & ~ta.SPACE[data], bounds),
            "n_symbols": ta.text_sums(SYMBOLS[data], bounds),
            "n_dup_lines": ta.text_sums(is_copy, first_line),
            "n_repeat_words": ta.text_sums(covered, first_word),
            "lines": pa.LargeListArray.from_arrays(pa.array(share.astype(np.int64)), lines),
        })
    return ta.struct_of(_COUNTS, parts)


def judge_documents(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, min_documents: int = 10,
                    min_left_percent: int = 30) -> DataFrame:
    """Return for each row its `doc_id`, the counts, the words lost to boilerplate, `base_failed`, `depleted` and `kept`.

    A line is boilerplate on a host when it is in at least `min_documents` of the host's documents,
    however many the host has. A document is depleted when fewer than `min_words` words or less than
    `min_left_percent` percent of them stay.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'host-lines')}/counts"
    (docs.select("doc_id", F.xxhash64("source").alias("host"), text_counts("text").alias("counts"))
         .select("doc_id", "host", "counts.*", F.monotonically_increasing_id().alias("row")).write.parquet(path))
    counts = spark.read.parquet(path)

    lines = counts.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    common = lines.groupBy("host", "key").agg(F.count_distinct("row").alias("documents")).where(F.col("documents") >= min_documents)
    lost = lines.join(common.select("host", "key"), ["host", "key"]).groupBy("row").agg(F.sum("words").alias("lost"))

    left = F.col("n_words") - F.col("lost_words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (counts.drop("lines", "host").join(lost, "row", "left").withColumn("lost_words", F.coalesce("lost", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("depleted", (left < min_words) | (100 * left < min_left_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted")).drop("row", "lost"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "lost_words", "depleted")
