"""BPE encoding and decoding of whole texts, with very long texts encoded in parallel parts.

A text of more than `leaf` characters is halved until each part is short enough, wherever the cuts
fall. Tasks encode the parts in parallel. Neighbouring parts are then joined up the tree: a window
around the cut is encoded anew and grows until one of its tokens agrees with the left part and one
with the right part. BPE keeps two neighbouring tokens apart whatever stands around them, so tokens
beyond such agreements are those of the whole text, and the result is exact.

The tokenizer must drop white space between words, as word-level BPE does. Each different word of a
batch of short texts is encoded once. A null text encodes as an empty one.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import read_table

LEAF = 1 << 16
#: More characters than any special token has, so that one across a cut lies within the window.
MARGIN = 32


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Tokens:
    """Token ids with each token's start and end in the text, in code points."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.ids, self.starts, self.ends = ids, starts, ends

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.starts[part], self.ends[part])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([a, b]) for a, b in ((self.ids, other.ids), (self.starts, other.starts), (self.ends, other.ends))))

    def keys(self, start: int, end: int) -> dict[tuple[int, int, int], int]:
        """Tokens within [start, end) that begin where the one before has ended, with their numbers."""
        found = {}
        for k in range(int(np.searchsorted(self.starts, start)), len(self.ids)):
            if self.ends[k] > end:
                break
            if k == 0 or self.ends[k - 1] <= self.starts[k]:
                found[int(self.ids[k]), int(self.starts[k]), int(self.ends[k])] = k
        return found


def encode_span(tokenizer: Tokenizer, text: str, start: int, end: int) -> Tokens:
    """Encode text[start:end] as if it stood alone; offsets count from the start of the whole text."""
    made = tokenizer.encode(text[start:end], add_special_tokens=False)
    spans = np.array(made.offsets, np.int64).reshape(-1, 2) + start
    return Tokens(np.array(made.ids, np.int64), spans[:, 0], spans[:, 1])


def join_parts(tokenizer: Tokenizer, text: str, start: int, cut: int, end: int, left: Tokens, right: Tokens) -> Tokens:
    """The tokens of text[start:end] from those of its parts on both sides of the cut."""
    reach = 2 * MARGIN
    while True:
        before = int(np.searchsorted(left.starts, cut - reach, side="right")) - 1
        while before > 0 and left.ends[before - 1] > left.starts[before]:
            before -= 1
        low = int(left.starts[before]) if before > 0 else start
        high = min(end, cut + reach)
        window = encode_span(tokenizer, text, low, high)
        ours = window.keys(low, high)
        from_left = next(((k, ours[key]) for key, k in left.keys(low, cut - MARGIN).items() if key in ours), None) if low > start else (0, 0)
        to_right = (next(((ours[key], k) for key, k in right.keys(cut + MARGIN, high - MARGIN).items() if key in ours), None)
                    if high < end else (len(window.ids), len(right.ids)))
        if from_left and to_right and from_left[1] <= to_right[0]:
            return left[: from_left[0]] + window[from_left[1] : to_right[0]] + right[to_right[1] :]
        reach *= 2


def join_tree(tokenizer: Tokenizer, text: str, cuts: list[int], parts: list[Tokens]) -> Tokens:
    """Join neighbouring parts pair by pair; part k covers text[cuts[k]:cuts[k + 1]]."""
    while len(parts) > 1:
        joined = [join_parts(tokenizer, text, cuts[k], cuts[k + 1], cuts[k + 2], parts[k], parts[k + 1]) for k in range(0, len(parts) - 1, 2)]
        parts = joined + parts[2 * len(joined) :]
        cuts = cuts[:-1:2] + cuts[-1:]
    return parts[0]


def encode_apart(tokenizer: Tokenizer, words: pa.Array, chunk: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each has. Many words share one call, with a space between them."""
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)])
    ids, sizes, at = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64), 0
    while at < len(words):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + chunk, side="right")) - 1)
        made = tokenizer.encode(" ".join(words[at:to].to_pylist()), add_special_tokens=False)
        begins = np.fromiter((start for start, _ in made.offsets), np.int64, len(made.ids)) + starts[at]
        sizes[at:to] = np.bincount(np.searchsorted(starts, begins, side="right") - 1 - at, minlength=to - at)
        ids.append(np.array(made.ids, np.int32))
        at = to
    return np.concatenate(ids), sizes


def encode_words(tokenizer: Tokenizer, part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's start; every different word is encoded once."""
    lists = pc.ascii_split_whitespace(pc.fill_null(part.cast(pa.large_string()), ""))
    words = lists.flatten().dictionary_encode()
    flat, sizes = encode_apart(tokenizer, words.dictionary)
    ends = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return ta.list_column(flat, np.concatenate([[0], np.cumsum(sizes)])).take(words.indices).flatten().to_numpy(), ends[bounds]


def decode_rows(tokenizer: Tokenizer, ids: np.ndarray, first: np.ndarray) -> list[str]:
    return [tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(first[:-1], first[1:])]


def encode_column(tokenizer: Tokenizer, text: pa.Array, decode: bool) -> pa.StructArray:
    """Ids of each text and, with `decode`, the text that they decode to.

    The ids of all slices grow in one array, so that they never lie in memory twice.
    """
    ids, firsts, decoded = np.zeros(0, np.int32), [np.zeros(1, np.int64)], []
    for part in ta.slices(text):
        found, first = encode_words(tokenizer, part)
        at = len(ids)
        ids.resize(at + len(found), refcheck=False)
        ids[at:] = found
        firsts.append(first[1:] + at)
        decoded.append(pa.array(decode_rows(tokenizer, found, first), pa.string()) if decode else pa.nulls(len(part), pa.string()))
        del found
        ta.give_back_memory()
    lists = ta.list_column(ids, np.concatenate(firsts)).cast(pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([lists, pa.concat_arrays(decoded) if decoded else pa.array([], pa.string())], ["ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = True, leaf: int = LEAF) -> DataFrame:
    """Return `row`, the given row as a struct, `ids`, and `decoded`, the text that the ids decode to (null without `decode`)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @ta.arrow_function(kind)
    def encode(text: pa.Array) -> pa.Array:
        return encode_column(tokenizer_of(definition.value), text, decode)

    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    short = packed.where(F.col("size") <= leaf).select("row", encode("row.text").alias("code"))

    halvings = F.ceil(F.log2(F.col("size") / leaf)).cast("int")
    long = packed.where(F.col("size") > leaf).select("row", F.sha2("row.text", 256).alias("text_key"), "size",
                                                    F.ceil(F.col("size") / F.pow(F.lit(2), halvings)).cast("int").alias("width"))
    up_to_width = F.concat(F.lit("(?s).{1,"), F.col("width").cast("string"), F.lit("}"))  # cuts a text into all its parts in one pass
    pieces = (long.select("text_key", F.posexplode(F.regexp_extract_all("row.text", up_to_width, F.lit(0))).alias("part", "piece"))
              .dropDuplicates(["text_key", "part"]))
    token_kind = pa.struct([(name, pa.list_(pa.int32())) for name in ("ids", "starts", "ends")])

    @ta.arrow_function(token_kind)
    def encode_piece(column: pa.Array) -> pa.Array:
        made = [encode_span(tokenizer_of(definition.value), piece, 0, len(piece)) for piece in column.to_pylist()]
        return pa.array([{"ids": x.ids, "starts": x.starts, "ends": x.ends} for x in made], token_kind)

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        cuts = [0, *np.cumsum([len(row["piece"]) for row in rows]).tolist()]
        parts = [Tokens(np.array(row["ids"], np.int64), np.array(row["starts"], np.int64) + at, np.array(row["ends"], np.int64) + at)
                 for row, at in zip(rows, cuts)]
        tokenizer = tokenizer_of(definition.value)
        ids = join_tree(tokenizer, "".join(row["piece"] for row in rows), cuts, parts).ids
        del rows, parts
        ta.give_back_memory()
        return pa.table({"text_key": table["text_key"][:1], "ids": pa.array([ids], pa.list_(pa.int32())),
                         "decoded": pa.array([tokenizer.decode(ids.tolist(), skip_special_tokens=False) if decode else None], pa.string())})

    joined = (pieces.select("text_key", "part", "piece", encode_piece("piece").alias("code")).select("text_key", "part", "piece", "code.*")
              .groupBy("text_key").applyInArrow(join, "text_key string, ids array<int>, decoded string"))
    whole = long.select("row", "text_key").join(joined, "text_key").select("row", "ids", "decoded")
    return short.select("row", "code.*").union(whole)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the number of tokens, and SHA-256 digests of its ids and of the text they decode to."""
    coded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), default_tokenizer())
    return coded.select("row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
