"""Near-duplicate documents: a Jaccard join of word n-grams with prefix filters under several global orders.

A document's set holds its different runs of `words` words, A-Z in lower case; a shorter text is one
run, and a text without a word has an empty set and links with nothing. Two documents link when
their sets' Jaccard similarity is at least `percent` / 100.

Two sets that are this similar differ in few n-grams. So each set is cut into more parts than there can
be differences, by ranges of the n-grams' hashes, and some parts of two similar sets must be equal. A
part holds several n-grams, so other texts hardly ever share one. N-grams that are frequent over all
documents are left out of the parts, as many texts have them in common. A set with too many empty parts,
such as a text of frequent lines, also looks for others of this kind by its prefix: if all n-grams are
ordered, rare ones first, then the first few of two similar sets share one. Similar sets have similar
sizes, so sets meet only within bands of sizes. How rare an n-gram is comes from a table of hashed counts
over all documents; its size is fixed, and collisions in it only cost time, since any order is a valid one.

Copies with equal sets are one node from the start. Nodes that meet, over any number of others, form
clusters. These are compared tile by tile inside tasks, so pairs never become rows; a document leaves a
comparison once it is in the same component. A cluster of n different documents costs n * n / 2
vectorised comparisons at worst, spread over its pairs of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.llm.components import connected_components
from lakeshift.llm.key_filter import KeyFilter
from lakeshift.runtime import read_table, run_folder

SKETCH_BITS = 24
CHUNK = 1 << 16
TILE = 1500
ORDERS = 3
BAND = 1.5


def ngram_sets(part: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's set of n-gram hashes, sorted."""
    data, bounds = ta.text_bytes(part)
    low = ta.lower_ascii(data)
    starts, ends, first = ta.word_spans(low, bounds)
    hashes = ta.span_hashes(low, starts, ends)
    grams = ta.shingle_hashes(hashes, words)
    sets = []
    for at, to in zip(first[:-1], first[1:]):
        if to - at >= words:
            sets.append(np.unique(grams[at : to - words + 1]))
        else:
            sets.append(ta.shingle_hashes(hashes[at:to], int(to - at)) if to > at else grams[:0])
    return sets


def prefix_length(size: int, percent: int) -> int:
    """How many first n-grams a set needs so that a similar set must share one of them."""
    return size + (-percent * size) // 100 + 1


def differences(size: int, percent: int) -> int:
    """The most n-grams that are in only one of two similar sets, the smaller of which has this size."""
    return size * (100 - percent) // percent


def spare_parts(size: int, percent: int) -> int:
    """How many parts a set has beyond its possible differences; so many parts of two similar sets are equal."""
    return 2 + differences(size, percent) // 8


def band_of(size: int) -> int:
    return int(math.log(size) / math.log(BAND))


@lru_cache(maxsize=256)
def parts_in_band(band: int, percent: int) -> int:
    """Into how many parts the sets of a band are cut: as many as its largest set needs."""
    largest = math.ceil(BAND ** (band + 1)) + 1
    return differences(largest, percent) + spare_parts(largest, percent)


def prefix(grams: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """The set's first n-grams when rare ones come first, and then those with small hashes."""
    length = prefix_length(len(grams), percent)
    often = rarity[grams & np.uint64(len(rarity) - 1)].astype(np.uint64)
    rank = (often << np.uint64(58)) | (ta.mix(grams) >> np.uint64(6))
    return grams[np.argpartition(rank, length - 1)[:length]]


def meeting_keys(grams: np.ndarray, rarity: np.ndarray, usual: int, percent: int) -> np.ndarray:
    """Keys of a sorted set, one of which it shares with every similar set that is not equal to it.

    N-grams with more than `usual` digits in `rarity` are frequent. The set meets larger ones in their band.
    """
    size = len(grams)
    if differences(size, percent) == 0:
        return grams[:0]
    used = differences(size, percent) + spare_parts(size, percent)
    rare = grams[rarity[grams & np.uint64(len(rarity) - 1)] <= usual]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(rare, dtype=np.uint64)])
    keys = []
    for band in range(band_of(size), band_of(100 * size // percent) + 1):
        part = (rare >> np.uint64(32)) * np.uint64(parts_in_band(band, percent)) >> np.uint64(32)
        bounds = np.searchsorted(part, np.arange(used + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(bounds))
        keys.append(ta.mix(sums[bounds[filled + 1]] - sums[bounds[filled]] + ta.mix(filled.astype(np.uint64) + np.uint64(band << 32))))
        if used - len(filled) >= spare_parts(-(-size * percent // 100), percent):
            keys.append(ta.mix(prefix(grams, rarity, percent) + np.uint64(band + 1)))
    return np.concatenate(keys)


def ngram_rarity(docs: DataFrame, words: int) -> np.ndarray:
    """For each of 2**SKETCH_BITS hash buckets, the number of binary digits in its count of n-grams over all documents.

    A task reports at most 255 for a bucket: the order needs to know that an n-gram is frequent, not how much so.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint8)
        for batch in batches:
            for part in ta.slices(batch.column(0)):
                grams = np.concatenate([np.zeros(0, np.uint64), *ngram_sets(part, words)])
                slots, times = np.unique(grams & np.uint64(len(counts) - 1), return_counts=True)
                counts[slots] = np.minimum(counts[slots] + times, 255)
        rows = counts.reshape(-1, CHUNK)
        ta.give_back_memory()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([pa.compress(row.tobytes(), "zstd", asbytes=True) for row in rows], pa.binary())],
                                         ["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(pa.decompress(counts.as_buffer(), CHUNK, "zstd"), np.uint8)
        digits = np.ceil(np.log2(total + 1.0)).astype(np.uint8)
        return pa.table({"chunk": table["chunk"][:1], "digits": pa.array([digits.tobytes()], pa.binary())})

    chunks = (docs.select("text").mapInArrow(count, "chunk int, counts binary")
              .groupBy("chunk").applyInArrow(add, "chunk int, digits binary").collect())
    rarity = np.zeros(1 << SKETCH_BITS, np.uint8)
    for row in chunks:
        rarity[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = np.frombuffer(row["digits"], np.uint8)
    return rarity


def picked(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all items of these rows in a flat array, and where each row's items start among them."""
    sizes = first[rows + 1] - first[rows]
    at = np.cumsum(sizes) - sizes
    return np.repeat(first[rows] - at, sizes) + np.arange(sizes.sum()), at


def similar_pairs(nodes: np.ndarray, tiles: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every node to the smallest one that it reaches over similar sets; sets of two tiles are compared across tiles only.

    Only sets that meet in their prefixes under several orders are compared. The orders go by how many of
    these sets hold an n-gram, counted exactly. `nodes` ascend.
    """
    sizes = np.array([len(x) for x in sets])
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    prefixes = []
    for order in range(ORDERS):
        rank = (held[codes].astype(np.uint64) << np.uint64(40)) | (ta.mix(codes.astype(np.uint64) + np.uint64(order << 32)) >> np.uint64(24))
        heads = []
        for at, size in zip(first[:-1], sizes):
            length = prefix_length(int(size), percent)
            own = codes[at : at + size]
            own = own[np.argpartition(rank[at : at + size], length - 1)[:length]] if length < size else own
            heads.append(own[held[own] > 1])
        prefixes.append((np.concatenate(heads), np.concatenate([[0], np.cumsum([len(x) for x in heads])])))
    flat, heads = prefixes[0]
    by_gram = np.argsort(flat, kind="stable")
    holders = ta.owners(heads)[by_gram]
    lists = np.searchsorted(flat[by_gram], np.arange(len(held) + 1))
    component, across = np.arange(len(sets)), tiles.min() != tiles.max()
    marked = np.zeros(len(held), bool)
    for at in range(len(sets) - 1):
        others = np.unique(holders[picked(lists, flat[heads[at] : heads[at + 1]])[0]])
        others = others[(others > at) & (component[others] != component[at])
                        & (100 * np.minimum(sizes[others], sizes[at]) >= percent * np.maximum(sizes[others], sizes[at]))]
        if across:
            others = others[tiles[others] != tiles[at]]
        for grams, bounds in prefixes[1:]:
            others = others[bounds[others + 1] > bounds[others]]
            if len(others):
                marked[grams[bounds[at] : bounds[at + 1]]] = True
                places, starts = picked(bounds, others)
                others = others[np.logical_or.reduceat(marked[grams[places]], starts)]
                marked[grams[bounds[at] : bounds[at + 1]]] = False
        if len(others) == 0:
            continue
        marked[codes[first[at] : first[at + 1]]] = True
        places, starts = picked(first, others)
        shared = np.add.reduceat(marked[codes[places]].astype(np.int64), starts)
        marked[codes[first[at] : first[at + 1]]] = False
        for other in others[100 * shared >= percent * (sizes[at] + sizes[others] - shared)]:
            if component[other] != component[at]:
                component[component == component[other]] = component[at]
    _, smallest, which = np.unique(component, return_index=True, return_inverse=True)
    linked = np.flatnonzero(smallest[which] != np.arange(len(sets)))
    return nodes[smallest[which[linked]]], nodes[linked]


def shared_keys(postings: DataFrame) -> DataFrame:
    """Link every `node` to the smallest one that has a `key` in common with it; a key's rows move once, whatever the number of keys."""
    hub = F.min("node").over(Window.partitionBy("key"))
    return postings.select("node", hub.alias("hub")).where("hub != node").select("hub", "node")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return `row_key`, `doc_id`, `n_shingles`, `component` and `component_id`, the smallest doc_id a document links to, over any number of links.

    `row_key` hashes doc_id and text; repeated rows share it. `component` is the same number for all linked documents. A null doc_id is ignored as a component's
    smallest unless all are null.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    signature_kind = pa.struct([("n_shingles", pa.int64()), ("node", pa.int64())])
    posting_kind = pa.struct([("node", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def set_nodes(sets: list[np.ndarray]) -> tuple[np.ndarray, pa.Array]:
        sizes = np.array([len(x) for x in sets])
        node = ta.mix(np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64) + sizes.astype(np.uint64)).view(np.int64)
        return sizes, pa.array(node, mask=sizes == 0)

    @ta.arrow_function(signature_kind)
    def signature(text: pa.Array) -> pa.Array:
        parts = [set_nodes(ngram_sets(part, words)) for part in ta.slices(text)]
        return ta.struct_of(signature_kind, [{"n_shingles": sizes, "node": node} for sizes, node in parts])

    folder = run_folder(spark, "ngram-join")
    docs.select("doc_id", "row_key", signature("text").alias("s")).select("doc_id", "row_key", "s.*").write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    counted = ngram_rarity(docs, words)
    usual = max(3, int(np.median(counted)) + 1)
    rarity = spark.sparkContext.broadcast(counted)
    del counted

    @ta.arrow_function(posting_kind)
    def postings(text: pa.Array) -> pa.Array:
        parts = []
        for part in ta.slices(text):
            sets = ngram_sets(part, words)
            keys = [meeting_keys(x, rarity.value, usual, percent) for x in sets]
            parts.append({"node": set_nodes(sets)[1],
                          "keys": ta.list_column(np.concatenate(keys).view(np.int64), np.concatenate([[0], np.cumsum([len(x) for x in keys])]))})
        return ta.struct_of(posting_kind, parts)

    clusters = connected_components(shared_keys(docs.select(postings("text").alias("p")).select("p.node", F.explode("p.keys").alias("key"))))
    nodes = signatures.where("node IS NOT NULL").groupBy("node").agg(F.min("row_key").alias("row_key"))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = nodes.join(clusters, "node").join(sizes, "component")

    tile = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    wanted = KeyFilter(members.select("row_key")).may_hold("row_key")
    placed = (docs.select("row_key", "text").where(wanted).join(members.hint("shuffle_hash"), "row_key")
              .select("component", "node", "text", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
              .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other"))

    def compare(table: pa.Table) -> pa.Table:
        nodes, rows = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(rows)
        sets = [x for part in ta.slices(table["text"]) for x in ngram_sets(part, words)]
        least, linked = similar_pairs(nodes, table["tile"].to_numpy(), sets, percent)
        del table, sets
        ta.give_back_memory()
        return pa.table({"a": least, "b": linked})

    links = placed.groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    joined = signatures.join(connected_components(links), "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node")).drop("node")
    smallest = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        "row_key", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str, words: int = 4, percent: int = 85) -> DataFrame:
    """Every document's set size and the group of near duplicates it is in."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words, percent).drop("row_key", "component")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The given documents with one row left of each group of near duplicates, the one with the smallest doc_id."""
    groups = near_duplicates(docs, words, percent).where("n_shingles > 0")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.groupBy("component").agg(F.min(rank).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    path = f"{run_folder(docs.sparkSession, 'near-duplicates')}/grouped"
    (groups.join(first, "component").select("row_key", (F.col("row_key") == F.col("first.row_key")).alias("stays"))
           .distinct().write.parquet(path))
    grouped = docs.sparkSession.read.parquet(path)
    rows = (docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
            .withColumn("suspect", KeyFilter(grouped.select("row_key")).may_hold("row_key")))
    suspects = rows.where("suspect").join(grouped.hint("shuffle_hash"), "row_key", "left")
    single = suspects.where("stays IS NULL").select("row.*")
    chosen = suspects.where("stays").dropDuplicates(["row_key"]).select("row.*")
    return rows.where(~F.col("suspect")).select("row.*").union(single).union(chosen)
