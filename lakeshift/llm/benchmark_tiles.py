"""Benchmark decontamination by greedy string tiling, which also finds passages whose parts were reordered.

Texts are compared word by word, in lower case and without ASCII punctuation. Runs of
`min_match` words that a document shares with any benchmark item are seeds. A document and an item
that share a seed are tiled: the longest common run of words that no tile covers yet becomes a tile,
again and again, until no run of `min_match` words is left. Running Karp-Rabin hashes find the runs.
A document is contaminated if its tiles cover at least `min_coverage` of an item's words.

Only stretches of a text that hold seeds leave the scan, so whole texts are neither shuffled nor
joined. Items with fewer than `min_match` words can't be found, and null texts hold no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.llm.key_filter import KeyFilter
from lakeshift.runtime import read_table, run_folder

FILTER_BITS = 24


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of `length` words, each from the one before by way of running sums."""
    ups, downs = ta.powers(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * ups[: len(words)])])
    return (sums[length:] - sums[:-length]) * downs[: len(words) - length + 1]


def common_runs(text: np.ndarray, item: np.ndarray, free_text: np.ndarray, free_item: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Starts in text and item of equal runs of `length` words that no tile touches."""
    if length > min(len(text), len(item)):
        return []
    open_text = np.flatnonzero(np.convolve(free_text, np.ones(length, int), "valid") == length)
    open_item = np.flatnonzero(np.convolve(free_item, np.ones(length, int), "valid") == length)
    in_text, in_item = running_hashes(text, length)[open_text], running_hashes(item, length)[open_item]
    places: dict[int, list[int]] = {}
    for start, value in zip(open_item, in_item):
        places.setdefault(int(value), []).append(int(start))
    return [(int(i), j) for i, value in zip(open_text, in_text) if int(value) in places
            for j in places[int(value)] if np.array_equal(text[i : i + length], item[j : j + length])]


def greedy_tiles(text: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles as (start in text, start in item, number of words), longest first."""
    free_text, free_item, tiles = np.ones(len(text), int), np.ones(len(item), int), []
    top = min(len(text), len(item))
    while True:
        low, high = min_match - 1, top
        while low < high:
            middle = (low + high + 1) // 2
            if common_runs(text, item, free_text, free_item, middle):
                low = middle
            else:
                high = middle - 1
        if low < min_match:
            return tiles
        for i, j in common_runs(text, item, free_text, free_item, low):
            if free_text[i : i + low].all() and free_item[j : j + low].all():
                free_text[i : i + low] = free_item[j : j + low] = 0
                tiles.append((i, j, low))
        top = low


def word_hashes(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ta.text_bytes(part)
    plain = ta.plain_words(data)
    starts, ends, first = ta.word_spans(plain, bounds)
    return ta.span_hashes(plain, starts, ends), first


def seed_starts(first: np.ndarray, min_match: int) -> np.ndarray:
    """Numbers of the words that start a run of `min_match` words within their text."""
    places = np.arange(first[-1])
    return places[places + min_match <= np.repeat(first[1:], np.diff(first))]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Return `row_key`, `doc_id`, `item_id`, `coverage` and `tiles` for every contaminated document and item.

    `row_key` hashes doc_id and text. A tile gives the item's first word, and the number of words.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "benchmark-tiles")
    item_kind = pa.struct([("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])

    @ta.arrow_function(item_kind)
    def item_words(text: pa.Array) -> pa.Array:
        words, first = word_hashes(text)
        starts = seed_starts(first, min_match)
        seeds = ta.shingle_hashes(words, min_match)[starts]
        return ta.struct_of(item_kind, [{"words": ta.list_column(words.view(np.int64), first),
                                         "seeds": ta.list_column(seeds.view(np.int64), np.searchsorted(starts, first))}])

    benchmark.select("item_id", item_words(F.lower("text")).alias("w")).select("item_id", "w.*").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).distinct()
    likely = KeyFilter(seeds.select("seed"), FILTER_BITS)
    doc_kind = pa.struct([("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])

    @ta.arrow_function(doc_kind)
    def stretches(text: pa.Array) -> pa.Array:
        """The words of all stretches that may hold seeds, each stretch followed by 0, and the seeds."""
        parts = []
        for part in ta.slices(text):
            words, first = word_hashes(part)
            starts = seed_starts(first, min_match)
            found = ta.shingle_hashes(words, min_match)[starts]
            hit = likely.test(found)
            starts, found = starts[hit], found[hit]
            edges = np.zeros(len(words) + 1, int)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + min_match, -1)
            inside = np.cumsum(edges[:-1]) > 0
            after = np.zeros(len(words), bool)
            after[1:] = inside[:-1] & ~inside[1:]
            kept = np.flatnonzero(inside | after)
            values = np.where(inside, words, np.uint64(0))[kept]
            parts.append({"words": ta.list_column(values.view(np.int64), np.searchsorted(kept, first)),
                          "seeds": ta.list_column(found.view(np.int64), np.searchsorted(starts, first))})
        return ta.struct_of(doc_kind, parts)

    (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), stretches(F.lower("text")).alias("s"))
         .where(F.size("s.seeds") > 0).select("doc_id", "row_key", "s.*").write.parquet(f"{folder}/stretches"))
    found = spark.read.parquet(f"{folder}/stretches").dropDuplicates(["row_key"])
    shared = (found.select("row_key", F.explode("seeds").alias("seed")).distinct().join(seeds, "seed")
              .select("row_key", "item_id").distinct())
    tile_kind = pa.struct([("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64())])))])

    @ta.arrow_function(tile_kind)
    def tile(text: pa.Array, item: pa.Array) -> pa.Array:
        rows = []
        for a, b in zip(text, item):
            of_item = b.values.to_numpy().view(np.uint64)
            tiles = greedy_tiles(a.values.to_numpy().view(np.uint64), of_item, min_match)
            rows.append({"coverage": sum(t[2] for t in tiles) / len(of_item), "tiles": [{"first_word": j, "words": n} for _, j, n in tiles]})
        return pa.array(rows, tile_kind)

    pairs = shared.join(found.select("row_key", "doc_id", "words"), "row_key").join(items.select("item_id", F.col("words").alias("item")), "item_id")
    return (pairs.select("row_key", "doc_id", "item_id", tile("words", "item").alias("t"))
            .select("row_key", "doc_id", "item_id", "t.*").where(F.col("coverage") >= min_coverage))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The given documents without the contaminated ones."""
    found = benchmark_matches(docs, benchmark).select("row_key").distinct()
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    suspect = packed.withColumn("suspect", KeyFilter(found).may_hold("row_key"))
    clear = suspect.where(~F.col("suspect")).select("row.*")
    return clear.union(suspect.where("suspect").join(found, "row_key", "left_anti").select("row.*"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, how much of it, and in which pieces."""
    matches = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return matches.drop("row_key")
