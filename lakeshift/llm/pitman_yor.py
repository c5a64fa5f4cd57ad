"""A hierarchical Pitman-Yor language model over words in context and their spelling, for perplexity.

Each level is a restaurant in the Chinese-restaurant picture: customers are tokens, tables serve one
dish each, and every table sends one customer to the parent restaurant. A token of the training texts
sits in the restaurant of the word before it; a text's first word follows an end token. All of these
share the word restaurant as their parent. Its parent spells the word byte by byte: restaurants for contexts of two
bytes share the parent of their last byte, those share one parent without context, and that one has
a uniform parent. Gibbs sweeps seat every dish anew given all others. A word's probability without context is
the average of its predictive probabilities over the last sweeps. The vocabulary is closed: half of the
parent's weight goes to known words by spelling, half to all alike, and an unknown word counts as one more.

Words are runs of characters other than ASCII white space, with A-Z in lower case; each text ends with
one end token. Counts cover all training texts. Texts are turned into blocks of codes once and stored in
buckets. Blocks stay there: only their different words and word pairs are shuffled, as packed lists in the order of
their hashes, and what is known of them returns in the same order. A pair's tables are drawn from its hash, so every
block that holds the pair draws the same. A null text has the end token alone.

Lists of words are stored as bytes, with a space after each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import read_table, run_folder, unique_name

STOP = 256
GROUPS = 16
BLOCK = 1 << 24
BUCKET = 1 << 19
END = b"\n"
SPACE = 0x20
SYMBOLS = np.where(np.arange(256) == SPACE, STOP, np.arange(256)).astype(np.int32)


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator, singly: int = 12) -> np.ndarray:
    """Draw the number of tables for each dish; `fresh` is the weight of a new table.

    The first customers are seated one by one, the tables of all later ones are drawn together.
    """
    tables = (customers > 0).astype(float)
    for seated in range(1, min(singly, int(customers.max(initial=1)))):
        opens = rng.random(len(customers)) < fresh / (fresh + seated - discount * tables)
        tables += opens & (customers > seated)
    more = customers > singly
    base = fresh[more] + singly - discount * tables[more]
    tables[more] += rng.poisson(fresh[more] * np.log1p((customers[more] - singly) / base))
    return np.minimum(tables, customers)


class KeyedDraws:
    """Random numbers that depend on nothing but the keys, one for each key."""

    def __init__(self, keys: np.ndarray, seed: int) -> None:
        self.keys, self.calls = ta.mix(keys + np.uint64(seed)), 0

    def random(self, size: int) -> np.ndarray:
        self.calls += 1
        return ((ta.mix(self.keys + np.uint64(self.calls)) >> np.uint64(11)) + 0.5) / 2.0**53

    def poisson(self, mean: np.ndarray) -> np.ndarray:
        """Poisson numbers by their distribution function, and by the normal one for means above 50."""
        if not len(mean):
            return mean
        draw, angle = self.random(len(mean)), self.random(len(mean))
        small, drawn = np.minimum(mean, 50), np.zeros(len(mean))
        left, term = np.arange(len(mean)), np.exp(-small)
        below = term.copy()
        for k in range(1, 120):
            above = draw[left] > below
            left, term, below = left[above], term[above], below[above]
            if not len(left):
                break
            drawn[left] += 1
            term *= small[left] / k
            below += term
        normal = np.sqrt(-2 * np.log(draw)) * np.cos(2 * np.pi * angle)
        return np.where(mean > 50, np.maximum(np.rint(mean + np.sqrt(mean) * normal), 0), drawn)


class Words:
    """A list of words as stored: their bytes, and where each word starts, with the end of the last."""

    def __init__(self, stored: pa.Buffer) -> None:
        self.data = np.frombuffer(stored, np.uint8)
        self.first = np.append(0, np.flatnonzero(self.data == SPACE) + 1)

    def hashes(self) -> np.ndarray:
        return ta.span_hashes(self.data, self.first[:-1], self.first[1:])

    def column(self) -> pa.LargeBinaryArray:
        """The words as a column, each with its space."""
        return pa.Array.from_buffers(pa.large_binary(), len(self.first) - 1, [None, pa.py_buffer(self.first), pa.py_buffer(self.data)])


@dataclass
class Spelling:
    """Predictive probabilities of the next byte, or STOP, after each context of two bytes."""

    chances: np.ndarray

    def __reduce__(self) -> tuple:
        """Travel compressed: each sweep sends its spelling to all executors, which keep it on disk."""
        return Spelling.restore, (pa.compress(self.chances.astype(np.float32).tobytes(), "zstd", asbytes=True),)

    @staticmethod
    def restore(packed: bytes) -> Spelling:
        shape = ((STOP + 1) * GROUPS, STOP + 1)
        return Spelling(np.frombuffer(pa.decompress(packed, shape[0] * shape[1] * 4, "zstd"), np.float32).reshape(shape).astype(float))

    @staticmethod
    def cells(data: np.ndarray) -> np.ndarray:
        """For every byte of a list of words, where the table of chances has it after its context."""
        symbols = SYMBOLS[data]
        one, two = np.full((2, len(data)), STOP, np.int32)
        one[1:], two[2:] = symbols[:-1], symbols[:-2]
        return (one * GROUPS + np.where(one == STOP, 0, two & (GROUPS - 1))) * (STOP + 1) + symbols

    @cached_property
    def logs(self) -> np.ndarray:
        return np.log(self.chances).ravel()

    def of_words(self, words: Words) -> np.ndarray:
        """The probability of spelling each word."""
        return np.exp(np.add.reduceat(self.logs[self.cells(words.data)], words.first[:-1]))

    @staticmethod
    def sample(customers: np.ndarray, before: Spelling | None, rng: np.random.Generator, strength: float = 2.0, discount: float = 0.5) -> Spelling:
        """Seat the bytes of all spelled words, from the longest context to none, and return what the seating predicts."""
        width = STOP + 1
        levels = [customers.reshape(width * GROUPS, width)]
        guess = before.chances if before else np.full((width * GROUPS, width), 1 / width)
        tables = []
        for level in range(3):
            counts = levels[-1]
            seats = seat(counts.ravel(), (strength * guess).ravel(), discount, rng).reshape(counts.shape)
            tables.append(seats)
            if level == 0:
                levels.append(seats.reshape(width, GROUPS, width).sum(axis=1))
                guess = guess.reshape(width, GROUPS, width).mean(axis=1)
            elif level == 1:
                levels.append(seats.sum(axis=0, keepdims=True))
                guess = guess.mean(axis=0, keepdims=True)
        chances = np.full((1, width), 1 / width)
        for counts, seats in zip(levels[::-1], tables[::-1]):
            parent = np.repeat(chances, len(counts) // len(chances), axis=0)
            total, open_ = counts.sum(axis=1, keepdims=True), seats.sum(axis=1, keepdims=True)
            chances = (np.maximum(counts - discount * seats, 0) + (strength + discount * open_) * parent) / (strength + total)
        return Spelling(chances)


@dataclass
class Sweep:
    """One state of the sampler: the spelling, the tables of the word restaurant, and its parameters."""

    spelling: Spelling
    kinds: int
    tables: float
    tokens: float
    discount: float
    spelled: float = 1.0
    strength: float = 10.0

    def seat(self, words: Words, customers: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Draw each word's tables; return them and its weight of a new one: half by its spelling among the known words, half alike for all."""
        chance = self.spelling.of_words(words)
        spelled = chance / (self.spelled + np.where(customers == 0, chance, 0))
        fresh = (self.strength + self.discount * self.tables) * (spelled + 1 / (self.kinds + 1)) / 2
        tables, several = np.minimum(customers, 1).astype(float), np.flatnonzero(customers > 1)
        tables[several] = seat(customers[several], fresh[several], self.discount, rng)
        return tables, fresh


def tidy_batches(function: Callable) -> Callable:
    """Have a function over batches return freed memory to the system after each batch and at its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in function(batches):
            yield made
            ta.give_back_memory()
        ta.give_back_memory()

    return run


def tidy_groups(function: Callable) -> Callable:
    """The same for a function over a group of rows."""

    def run(rows: pa.Table) -> pa.Table:
        made = function(rows)
        ta.give_back_memory()
        return made

    return run


def tidy_blocks(function: Callable) -> Callable:
    """The same for a function over a block and what has come for it."""

    def run(key: tuple, block: pa.Table, found: pa.Table) -> pa.Table:
        made = function(block, found)
        ta.give_back_memory()
        return made

    return run


def joined(words: pa.Array) -> bytes:
    """A column of words, each with its space, as a list to store."""
    _, bounds, data = words.buffers()
    bounds = np.frombuffer(bounds, np.int64)[words.offset : words.offset + len(words) + 1]
    return data[int(bounds[0]) : int(bounds[-1])].to_pybytes()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, with their bytes of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes | pa.Buffer, size: int, kind: type = np.int64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def sorting(keys: np.ndarray) -> np.ndarray:
    """The order that sorts these hashes, equal ones by place.

    Sorting their upper bits with the places below them is much faster than `argsort`, and nearly always enough.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ranked = keys[order]
    return order if (ranked[1:] >= ranked[:-1]).all() else np.argsort(keys, kind="stable")


def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different hash stands first, in their order, and the rank of every hash among them."""
    order = sorting(keys)
    ranked, which = keys[order], np.empty(len(keys), np.int64)
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    which[order] = np.cumsum(new) - 1
    return order[new], which


def spans(ranked: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The buckets that these sorted hashes fall into, and the span of each."""
    bucket = ((ranked >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    return bucket[at], list(zip(at, np.append(at[1:], len(bucket))))


class Pairs:
    """The different pairs of a block's tokens with the token before, in the order of their hashes."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.first = row["first"].values.to_numpy()
        self.codes = np.frombuffer(pa.decompress(row["codes"].as_buffer(), int(self.first[-1]) * 4, "zstd"), np.int32)
        self.hashes, before = Words(row["words"].as_buffer()).hashes(), np.roll(self.codes, 1)
        keys = ta.mix(ta.mix(self.hashes)[before] + self.hashes[self.codes])
        at, self.of_token = ranks(keys)
        self.before, self.word, self.keys = before[at], self.codes[at], keys[at]

    def tables(self, counts: np.ndarray, fresh: np.ndarray, discount: float, seed: int) -> np.ndarray:
        """The tables of each pair; without weight for a new one, a single table."""
        tables, least = np.minimum(counts, 1).astype(float), [2, 3, 5, 8, 13, np.inf]
        for part in (np.flatnonzero((counts >= low) & (counts < high)) for low, high in zip(least, least[1:])):
            tables[part] = seat(counts[part], fresh[part], discount, KeyedDraws(self.keys[part], seed))
        return tables.astype(np.int64)

    def seated(self, tables: np.ndarray, own: np.ndarray) -> bytes:
        """For each of the block's words, the tables of the pairs that it opens, then of those that it closes, if the block stands for them."""
        return pack(np.concatenate([np.bincount(side[own], tables[own], len(self.hashes)) for side in (self.before, self.word)]).astype(np.int64))


def in_buckets(rows: DataFrame, path: str) -> DataFrame:
    """Write rows in buckets by their block, so that joins and groups by block leave them in place."""
    spark, name = rows.sparkSession, unique_name("blocks")
    rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes the name away; the files stay
    return stored


def count_pairs(blocks: DataFrame) -> DataFrame:
    """For each block its pairs' training counts over all blocks, doubled, plus 1 in the one block that stands for the pair.

    Each pair seen in training starts with one table; `seated` has the tables by word, as `Pairs.seated` gives them.
    """
    buckets = 1 + (blocks.agg(F.sum(F.element_at("first", -1))).first()[0] or 0) // BUCKET

    @tidy_batches
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            pairs = Pairs(row)
            train = np.repeat(~row["held_out"].values.to_numpy(zero_copy_only=False), np.diff(pairs.first))
            counts = np.bincount(pairs.of_token[train], minlength=len(pairs.keys))
            used, parts = spans(pairs.keys, buckets)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"].as_py()] * len(used), pa.int64()), "bucket": used, "size": np.array([b - a for a, b in parts], np.int64),
                "keys": pa.array([pack(np.diff(pairs.keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for a, b in parts], pa.binary())})

    def add(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        sizes = messages["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(x, n, np.uint64)) for x, n in zip(messages["keys"].to_pylist(), sizes)])
        counts = np.concatenate([unpack(x, n) for x, n in zip(messages["counts"].to_pylist(), sizes)])
        first, which = ranks(keys)
        counted = 2 * np.bincount(which, counts).astype(np.int64)[which]
        counted[first] += 1
        parts = np.split(counted, np.cumsum(sizes)[:-1])
        return messages.select(["block", "bucket", "size"]).append_column("counted", pa.array([pack(part) for part in parts], pa.binary()))

    @tidy_blocks
    def tally(block: pa.Table, counted: pa.Table) -> pa.Table:
        pairs, counted = Pairs({name: block[name][0] for name in block.column_names}), counted.sort_by("bucket")
        values = np.concatenate([unpack(x, n) for x, n in zip(counted["counted"].to_pylist(), counted["size"].to_pylist())])
        own, tables = values & 1 == 1, np.minimum(values >> 1, 1)
        return pa.table({"block": block["block"], "once": [int((values == 3).sum())], "twice": [int((values == 5).sum())],
                         "pairs": pa.array([pack(values)], pa.binary()), "tables": pa.array([pack(tables)], pa.binary()),
                         "seated": pa.array([pairs.seated(tables, own)], pa.binary())})

    counted = (blocks.select("block", "held_out", "first", "codes", "words").mapInArrow(deal, "block bigint, bucket bigint, size bigint, keys binary, counts binary")
               .groupBy("bucket").applyInArrow(add, "block bigint, bucket bigint, size bigint, counted binary"))
    return blocks.select("block", "first", "codes", "words").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        tally, "block bigint, once bigint, twice bigint, pairs binary, tables binary, seated binary")


def gather_words(blocks: DataFrame) -> DataFrame:
    """The different words of all blocks, dealt to rows by their hashes, with the sums of what each block has for them.

    A row's `sums` are its words' training counts, then the tables of the pairs that each word opens, then of
    those that it closes: these are its customers in the word restaurant. `places` says where the words of each
    block in `homes` stand in the row; `sizes` has their numbers.
    """
    buckets = 1 + (blocks.agg(F.sum("kinds")).first()[0] or 0) // BUCKET

    @tidy_batches
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words, size = Words(row["words"].as_buffer()), row["kinds"].as_py()
            hashes = words.hashes()
            order = sorting(hashes)
            used, parts = spans(hashes[order], buckets)
            sums = np.concatenate([unpack(row["counts"].as_buffer(), size), unpack(row["seated"].as_buffer(), 2 * size)]).reshape(3, -1)[:, order]
            dealt = words.column().take(pa.array(order))
            yield pa.RecordBatch.from_pydict({
                "home": pa.array([row["block"].as_py()] * len(used), pa.int64()), "bucket": used, "size": np.array([b - a for a, b in parts], np.int64),
                "words": pa.array([joined(dealt[a:b]) for a, b in parts], pa.binary()), "sums": pa.array([pack(sums[:, a:b]) for a, b in parts], pa.binary())})

    @tidy_groups
    def merge(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("home")
        sizes = messages["size"].to_pylist()
        words = Words(pa.py_buffer(b"".join(messages["words"].to_pylist()))).column().dictionary_encode()
        which, parts = words.indices.to_numpy(), np.concatenate([unpack(x, 3 * n).reshape(3, n) for x, n in zip(messages["sums"].to_pylist(), sizes)], axis=1)
        sums = np.array([np.bincount(which, part) for part in parts]).astype(np.int64)
        count, _, customers = sums
        return pa.table({"bucket": messages["bucket"][:1], "words": pa.array([joined(words.dictionary)], pa.binary()), "sums": pa.array([pack(sums)], pa.binary()),
                         "homes": pa.array([messages["home"].to_pylist()], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                         "places": pa.array([pack(which.astype(np.int32))], pa.binary()), "tokens": [int(count.sum())], "kinds": [int((count > 0).sum())],
                         "customers": [int(customers.sum())], "once": [int((customers == 1).sum())], "twice": [int((customers == 2).sum())]})

    return (blocks.select("block", "words", "kinds", "counts", "seated").mapInArrow(deal, "home bigint, bucket bigint, size bigint, words binary, sums binary")
            .groupBy("bucket").applyInArrow(merge, "bucket bigint, words binary, sums binary, homes array<bigint>, sizes array<bigint>, places binary, "
                                                   "tokens bigint, kinds bigint, customers bigint, once bigint, twice bigint"))


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts: ids and held-out marks, each text's first token, token codes, and the block's words with training counts."""

    @tidy_batches
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for part in ta.slices(batch.column("text"), BLOCK):
                rows = batch.slice(at, len(part))
                at += len(part)
                data, bounds = ta.text_bytes(part)
                data = ta.lower_ascii(data)
                starts, ends, first = ta.word_spans(data, bounds)
                sizes = np.append(ends - starts, 1)
                bytes_at = np.concatenate([[0], np.cumsum(sizes)])
                inside = np.concatenate([data[~ta.SPACE[data]], np.frombuffer(END, np.uint8)])
                words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bytes_at), pa.py_buffer(inside)).dictionary_encode()
                codes = words.indices.to_numpy()
                tokens = np.insert(codes[:-1], first[1:], codes[-1])
                first = first + np.arange(len(first))
                train = ~rows.column("held_out").to_numpy(zero_copy_only=False)
                counts = np.bincount(tokens[np.repeat(train, np.diff(first))], minlength=len(words.dictionary))
                kinds, bounds = ta.text_bytes(words.dictionary)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number], pa.int64()),
                    "doc_id": pa.array([rows.column("doc_id")], pa.list_(pa.int64())), "held_out": pa.array([rows.column("held_out")], pa.list_(pa.bool_())),
                    "first": pa.array([first], pa.list_(pa.int64())), "codes": pa.array([pa.compress(tokens.astype(np.int32).tobytes(), "zstd", asbytes=True)], pa.binary()),
                    "words": pa.array([np.insert(kinds, bounds[1:], SPACE).tobytes()], pa.binary()),
                    "kinds": [len(counts)], "counts": pa.array([pack(counts)], pa.binary()),
                })
                number += 1

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        encode, "block bigint, doc_id array<bigint>, held_out array<boolean>, first array<bigint>, codes binary, words binary, kinds bigint, counts binary")


def known_of(row: dict[str, pa.Scalar]) -> tuple[Words, np.ndarray]:
    """The words of a row of the vocabulary, and their sums."""
    words = Words(row["words"].as_buffer())
    return words, unpack(row["sums"].as_buffer(), 3 * (len(words.first) - 1)).reshape(3, -1)


def seat_words(vocabulary: DataFrame, state: Sweep, number: int) -> tuple[np.ndarray, float]:
    """Seat all words once; return how often each byte follows each context in the words their tables ask for, and the tables."""
    cells = (STOP + 1) ** 2 * GROUPS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tables = np.zeros(cells), 0.0
        for row in rows_of(batches):
            words, (_, _, customers) = known_of(row)
            seats, _ = state.seat(words, customers, np.random.default_rng([number, row["bucket"].as_py()]))
            total += np.bincount(Spelling.cells(words.data), np.repeat(seats, np.diff(words.first)), minlength=cells)
            tables += seats.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": np.append(used, -1), "customers": np.append(total[used], tables)})

    seen = (vocabulary.select("bucket", "words", "sums").mapInArrow(count, "cell bigint, customers double")
            .groupBy("cell").agg(F.sum("customers").alias("customers")).toArrow())
    cell, customers = seen["cell"].to_numpy(), seen["customers"].to_numpy()
    result = np.zeros(cells)
    result[cell[cell >= 0]] = customers[cell >= 0]
    return result, float(customers[cell < 0].sum())


def spelled_share(vocabulary: DataFrame, spelling: Spelling) -> float:
    """The probability that a spelled word is one of those in the training texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (known_of(row) for row in rows_of(batches))
        yield pa.RecordBatch.from_pydict({"share": [float(sum(spelling.of_words(words)[count > 0].sum() for words, (count, _, _) in known))]})

    return vocabulary.select("words", "sums").mapInArrow(add, "share double").agg(F.sum("share")).first()[0] or 1.0


def learn_words(vocabulary: DataFrame, start: Spelling | None, sweeps: int) -> list[Sweep]:
    """The sampler's states over the word restaurant, whose customers are the tables of all contexts."""
    customers, kinds, once, twice = vocabulary.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("customers", "kinds", "once", "twice")]).first()
    rng, spelling = np.random.default_rng(11), start or Spelling(np.full(((STOP + 1) * GROUPS, STOP + 1), 1 / (STOP + 1)))
    states = [Sweep(spelling, kinds, kinds, customers, discount_of(once, twice), spelled_share(vocabulary, spelling))]
    for number in range(sweeps):
        spelled, tables = seat_words(vocabulary, states[-1], number)
        spelling = Spelling.sample(spelled, states[-1].spelling if start or number else None, rng)
        states.append(Sweep(spelling, kinds, tables, customers, states[0].discount, spelled_share(vocabulary, spelling)))
    return states


def discount_of(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def score_texts(docs: DataFrame, sweeps: int = 5, averaged: int = 3, context_sweeps: int = 1, strength: float = 2.0) -> DataFrame:
    """Score `docs` (doc_id, text, held_out), learning from those not held out.

    The contexts start with one table for each of their words. Each of the `context_sweeps` seats them
    anew, and the word restaurant is learned again from their tables. `strength` is that of a context.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigrams with 0.1 added to each
    count) and score, both base-10 logarithms of the text's probability.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pitman-yor")
    texts = in_buckets(encode_blocks(docs), f"{folder}/blocks")
    counted = in_buckets(count_pairs(texts), f"{folder}/pairs")
    discount = discount_of(*counted.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("once", "twice")]).first())

    def predictor(states: list[Sweep]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        kept = spark.sparkContext.broadcast(states[-averaged:])

        @tidy_batches
        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Tell each block the training count, followers and chance without context of its words."""
            for row in rows_of(batches):
                words, sums = known_of(row)
                customers, chance = sums[2], np.zeros(sums.shape[1])
                for number, state in enumerate(kept.value):
                    seats, fresh = state.seat(words, customers, np.random.default_rng([1000 + number, row["bucket"].as_py()]))
                    chance += (np.maximum(customers - state.discount * seats, 0) + fresh) / (state.strength + state.tokens)
                sizes, chance = row["sizes"].values.to_numpy(), (chance / len(kept.value)).astype(np.float32)
                parts = np.split(unpack(row["places"].as_buffer(), int(sizes.sum()), np.int32), np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_pydict({
                    "home": row["homes"].values, "bucket": pa.array([row["bucket"].as_py()] * len(parts), pa.int64()), "size": sizes,
                    "sums": pa.array([pack(sums[:2, part]) for part in parts], pa.binary()), "chance": pa.array([pack(chance[part]) for part in parts], pa.binary())})

        return predict

    def in_context(block: pa.Table, answer: pa.Table) -> tuple[dict, Pairs, np.ndarray, np.ndarray, np.ndarray]:
        """The block, its pairs and their counts, its words' training counts, and the weight of a new table for each pair."""
        row, answer = {name: block[name][0] for name in block.column_names}, answer.sort_by("bucket")
        pairs, sizes = Pairs(row), answer["size"].to_pylist()
        order, sums, chance = sorting(pairs.hashes), np.empty((2, len(pairs.hashes)), np.int64), np.empty(len(pairs.hashes))
        sums[:, order] = np.concatenate([unpack(x, 2 * n).reshape(2, n) for x, n in zip(answer["sums"].to_pylist(), sizes)], axis=1)
        chance[order] = np.concatenate([unpack(x, n, np.float32) for x, n in zip(answer["chance"].to_pylist(), sizes)])
        fresh = (strength + discount * sums[1])[pairs.before] * chance[pairs.word]
        return row, pairs, unpack(row["pairs"].as_buffer(), len(pairs.keys)), sums[0], fresh

    def seater(seed: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        @tidy_blocks
        def reseat(block: pa.Table, answer: pa.Table) -> pa.Table:
            """Seat the block's pairs anew, and count the tables of those it stands for."""
            _, pairs, values, _, fresh = in_context(block, answer)
            tables = pairs.tables(values >> 1, fresh, discount, seed)
            return pa.table({"block": block["block"], "tables": pa.array([pack(tables)], pa.binary()),
                             "seated": pa.array([pairs.seated(tables, values & 1 == 1)], pa.binary())})

        return reseat

    spelling, seated = None, counted.select("block", "tables", "seated")
    for number in range(context_sweeps + 1):  # the joins by block need no shuffle
        blocks = texts.select("block", "words", "kinds", "counts").join(seated.select("block", "seated").hint("merge"), "block")
        gather_words(blocks).write.parquet(f"{folder}/vocabulary-{number}")
        vocabulary = spark.read.parquet(f"{folder}/vocabulary-{number}")
        states = learn_words(vocabulary, spelling, sweeps)
        spelling = states[-1].spelling
        answers = (vocabulary.select("bucket", "words", "sums", "homes", "sizes", "places")
                   .mapInArrow(predictor(states), "home bigint, bucket bigint, size bigint, sums binary, chance binary").groupBy("home"))
        if number < context_sweeps:
            blocks = texts.select("block", "first", "codes", "words").join(counted.select("block", "pairs").hint("merge"), "block")
            anew = blocks.groupBy("block").cogroup(answers).applyInArrow(seater(number + 1), "block bigint, tables binary, seated binary")
            seated = in_buckets(anew, f"{folder}/tables-{number}")
    tokens, kinds = vocabulary.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "kinds")]).first()

    @tidy_blocks
    def add_up(block: pa.Table, answer: pa.Table) -> pa.Table:
        row, pairs, values, counts, fresh = in_context(block, answer)
        tables, first = unpack(row["tables"].as_buffer(), len(values)), pairs.first
        base = np.log10((counts + 0.1) / (tokens + 0.1 * (kinds + 1)))
        scores = np.log10((np.maximum((values >> 1) - discount * tables, 0) + fresh) / (strength + counts[pairs.before]))
        return pa.table({"doc_id": row["doc_id"].values, "held_out": row["held_out"].values, "n_tokens": np.diff(first),
                         "n_known": ta.text_sums(counts[pairs.codes] > 0, first), "base_score": ta.text_sums(base[pairs.codes], first),
                         "score": ta.text_sums(scores[pairs.of_token], first)})

    blocks = (texts.select("block", "doc_id", "held_out", "first", "codes", "words").join(counted.select("block", "pairs").hint("merge"), "block")
              .join(seated.select("block", "tables").hint("merge"), "block"))
    scored = blocks.groupBy("block").cogroup(answers).applyInArrow(
        add_up, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def perplexity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document; those whose remainder of crc32(doc_id) by 10 is 0 are held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
