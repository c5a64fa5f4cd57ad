"""Alignment of two tokenizers over the same texts: which tokens of one cover the bytes of which tokens of the other.

Both token rows of a text are cut at the byte offsets where a token of each ends. The cuts are found by
divide and conquer: the whole text is one interval that ends in a common cut; the first tokenizer's token
ends around its middle are looked up by bisection among the second one's ends, in windows that grow until a
common end is found, and both halves go on alike. An interval without a common end inside becomes a group.
All intervals of a batch of texts take each step together, as arrays.

The first tokenizer is a byte-level BPE that reads a space before the text, the second a SentencePiece model
that adds one itself. Neither joins what stands before a single space to what follows, so texts are taken
apart there and every different piece of a batch is encoded once. Strings of special tokens are plain text.

A text that is null or empty, or whose tokens of either kind don't spell it out exactly, has no tokens.
Repeated rows are aligned alike and each counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import read_table, run_folder

SPACE = 0x20
GROWTH = 8
#: Bytes of text that are encoded and aligned at once.
SLICE = 1 << 20
#: Different pieces of text that a process keeps the ids of, and those that one call encodes.
MOST_PIECES, PIECES_AT_ONCE = 1 << 18, 1 << 13


@dataclass
class Vocabulary:
    """The bytes of every token, in one row with the start of each, and the function that encodes pieces that each start with a space."""

    data: np.ndarray
    starts: np.ndarray
    encode: object

    @classmethod
    def of(cls, tokens: list[bytes], encode) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(token) for token in tokens])]).astype(np.int64), encode)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.starts[ids + 1] - self.starts[ids]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_vocabulary(definition: str) -> Vocabulary:
    """A byte-level BPE from its JSON definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    byte_of, tokens = byte_characters(), [b""] * tokenizer.get_vocab_size()
    for entry, number in json.loads(definition)["model"]["vocab"].items():
        tokens[number] = bytes(byte_of.get(c, 0) for c in entry)
    return Vocabulary.of(tokens, lambda pieces: [made.ids for made in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece model from the bytes of its file."""
    processor = SentencePieceProcessor(model_proto=model)
    tokens = []
    for number in range(processor.vocab_size()):
        piece = processor.id_to_piece(number)
        tokens.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(number) else piece.replace("▁", " ").encode())
    return Vocabulary.of(tokens, lambda pieces: processor.encode([piece[1:] for piece in pieces], num_threads=1))


def spaced_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a space before each that isn't empty, and where each starts, with the end of the last."""
    return ta.text_bytes(pc.if_else(pc.equal(pc.fill_null(column, ""), ""), "", pc.binary_join_element_wise("", pc.fill_null(column, ""), " ")))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Offsets at which no token of either kind crosses: single spaces between an ASCII character or an accented letter and more text."""
    space = data == SPACE
    cut = np.zeros(len(data), bool)
    if len(data) > 3:
        letter = (data[1:-2] > SPACE) & (data[1:-2] < 0x7F)
        accented = (data[1:-2] >= 0x80) & (data[1:-2] < 0xC0) & (data[:-3] >= 0xC3) & (data[:-3] < 0xE0)
        cut[2:-1] = space[2:-1] & (letter | accented) & (data[3:] > SPACE)
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


class Pieces:
    """The ids of both kinds for every different piece met so far; all are forgotten when there are too many."""

    def __init__(self, vocabularies: tuple[Vocabulary, Vocabulary]):
        self.vocabularies = vocabularies
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.first = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def learn(self, pieces: list[str]) -> None:
        for k, vocabulary in enumerate(self.vocabularies):
            made = vocabulary.encode(pieces)
            self.ids[k] = np.concatenate([self.ids[k], np.fromiter(chain.from_iterable(made), np.int32)])
            self.first[k] = np.concatenate([self.first[k], self.first[k][-1] + np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))])
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))

    def encode(self, pieces: np.ndarray, which: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each kind the ids of all pieces in a row, and where those of each piece start; `which` numbers the different pieces in order."""
        new = [piece for piece in pieces if piece not in self.places]
        if len(self.places) + len(new) > MOST_PIECES:
            self.forget()
            new = pieces.tolist()
        for at in range(0, len(new), PIECES_AT_ONCE):
            self.learn(new[at : at + PIECES_AT_ONCE])
        places = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))[which]
        found = []
        for ids, first in zip(self.ids, self.first):
            sizes = first[places + 1] - first[places]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            found.append((ids[np.repeat(first[places] - starts[:-1], sizes) + np.arange(starts[-1])], starts))
        return found


@lru_cache(maxsize=1)
def pieces_of(definition: str, model: bytes) -> Pieces:
    """The pieces that this process has met, with a byte-level BPE and a SentencePiece model."""
    return Pieces((byte_vocabulary(definition), piece_vocabulary(model)))


def spelled(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The bytes of the tokens in a row."""
    sizes = vocabulary.sizes(ids)
    ends = np.cumsum(sizes)
    return vocabulary.data[np.repeat(vocabulary.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def common_ends(ends: np.ndarray, others: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each token's end is also an end of the other tokenizer, found by divide and conquer.

    Token ends rise over all texts; `first` has the number of each text's first token, and one more. A text's last end is common.
    """
    common = np.zeros(len(ends), bool)
    low, high = first[:-1][first[:-1] < first[1:]], first[1:][first[:-1] < first[1:]]
    common[high - 1] = True
    low, high = low[high - low > 1], high[high - low > 1]
    reach = np.zeros(len(low), np.int64)
    while len(low):
        middle = (low + high - 1) // 2
        start, stop = np.maximum(low, middle - reach), np.minimum(high - 1, middle + reach + 1)
        sizes = stop - start
        begins = np.cumsum(sizes) - sizes
        tokens = np.repeat(start - begins, sizes) + np.arange(sizes.sum())
        found = others[np.searchsorted(others, ends[tokens])] == ends[tokens]
        far = np.where(found, np.abs(tokens - np.repeat(middle, sizes)) * 2 + (tokens < np.repeat(middle, sizes)), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(far, begins)
        hit = nearest < np.iinfo(np.int64).max
        cut = middle + np.where(nearest & 1, -(nearest // 2), nearest // 2)
        common[cut[hit]] = True
        wider = ~hit & (sizes < high - 1 - low)
        after = cut[hit] + 1
        low, high, reach = (np.concatenate([np.stack([low[hit], after], 1).ravel(), low[wider]]), np.concatenate([np.stack([after, high[hit]], 1).ravel(), high[wider]]),
                            np.concatenate([np.zeros(2 * len(after), np.int64), np.maximum(reach[wider], 1) * GROWTH]))
        split = high - low > 1
        low, high, reach = low[split], high[split], reach[split]
    return common


@dataclass
class Alignment:
    """Tokens of both kinds for a run of texts, and the groups between common cuts.

    For each kind: the ids, where each text's start, and the place after each group's last token. `groups` has
    the number of each text's first group, and one more.
    """

    ids: tuple[np.ndarray, np.ndarray]
    first: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    groups: np.ndarray


def align_texts(column: pa.Array, known: Pieces) -> Alignment:
    """Encode texts with both tokenizers and cut them into the smallest groups that cover the same bytes."""
    data, bounds = spaced_texts(column)
    starts = piece_starts(data, bounds)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
    at = np.searchsorted(starts, bounds)
    coded = [(ids, first[at]) for ids, first in known.encode(pieces.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False), pieces.indices.to_numpy())]
    kept = np.diff(bounds) > 0
    for vocabulary, (ids, first) in zip(known.vocabularies, coded):
        spelling, sizes = spelled(vocabulary, ids), ta.text_sums(vocabulary.sizes(ids), first)
        if len(spelling) == len(data) and (sizes == np.diff(bounds)).all():
            wrong = np.flatnonzero(spelling != data)
            kept[np.searchsorted(bounds, wrong, side="right") - 1] = False
        else:
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            kept &= np.array([np.array_equal(spelling[a:b], data[c:d]) for a, b, c, d in zip(offsets, offsets[1:], bounds, bounds[1:])], bool)
    ids, first, ends = [], [], []
    for vocabulary, (all_ids, begins) in zip(known.vocabularies, coded):
        counts = np.where(kept, np.diff(begins), 0)
        ids.append(all_ids[np.repeat(kept, np.diff(begins))])
        first.append(np.concatenate([[0], np.cumsum(counts)]))
        ends.append(np.cumsum(vocabulary.sizes(ids[-1])))
    cuts = np.flatnonzero(common_ends(ends[0], ends[1], first[0]))
    partners = np.searchsorted(ends[1], ends[0][cuts])
    return Alignment(tuple(ids), tuple(first), (cuts + 1, partners + 1), np.searchsorted(cuts, first[0]))


@lru_cache(maxsize=4)
def numbered(size: int) -> pa.Array:
    """The decimal form of each id below `size` followed by each of `,`, `|` and `;` and by nothing."""
    return pa.array([f"{number}{mark}" for number in range(size) for mark in (",", "|", ";", "")], pa.large_string())


def group_digests(found: Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as `1,2|3;4|5,6`; an empty text for one without tokens."""
    (a, b), (a_ends, b_ends) = found.ids, found.ends
    codes = np.empty(len(a) + len(b), np.int64)
    before = np.concatenate([[0], a_ends + b_ends])
    sizes = np.diff(np.concatenate([[0], a_ends])), np.diff(np.concatenate([[0], b_ends]))
    places = [np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum()) for begin, size in zip((before[:-1], before[:-1] + sizes[0]), sizes)]
    codes[places[0]], codes[places[1]] = a.astype(np.int64) * 4, b.astype(np.int64) * 4
    codes[before[:-1] + sizes[0] - 1] += 1
    codes[before[1:] - 1] += 2
    bounds = found.first[0] + found.first[1]
    codes[bounds[1:][np.diff(bounds) > 0] - 1] += 1
    written = numbered(1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length()).take(pa.array(codes))
    data, offsets = ta.text_bytes(written)
    return [hashlib.sha256(data[offsets[x] : offsets[y]]).hexdigest() if y > x else "" for x, y in zip(bounds, bounds[1:])]


TOKEN_GROUPS = pa.struct([(name, pa.list_(pa.int32())) for name in ("ids", "other_ids", "group_ends", "other_group_ends")])


def token_groups(found: Alignment) -> dict[str, object]:
    """Each text's ids of both kinds, and for each group the number of tokens up to its end."""
    group_texts = ta.owners(found.groups)
    ends = [end - first[group_texts] for end, first in zip(found.ends, found.first)]
    return {"ids": ta.list_column(found.ids[0], found.first[0]), "other_ids": ta.list_column(found.ids[1], found.first[1]),
            "group_ends": ta.list_column(ends[0], found.groups), "other_group_ends": ta.list_column(ends[1], found.groups)}


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, kind: pa.StructType = TOKEN_GROUPS, describe=token_groups) -> DataFrame:
    """Return `row`, the given row as a struct, and what `describe` makes of its alignment: the tokens and groups unless told otherwise."""
    with open(byte_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    @ta.arrow_function(kind)
    def align(text: pa.Array) -> pa.Array:
        known = pieces_of(*files.value)
        return ta.struct_of(kind, [describe(align_texts(part, known)) for part in ta.slices(text, SLICE)])

    return docs.select(F.struct("*").alias("row"), align("text").alias("made")).select("row", "made.*")


#: A link is the pair of tokens that end at a common cut, as one number: the first id times this, plus the second.
LINK_BASE = 1 << 15
#: Links that are looked up at once.
LINKS_AT_ONCE = 1 << 18
LINKED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.list_(pa.int32()))])


def linked_tokens(found: Alignment) -> dict[str, object]:
    """Counts, a digest of the groups, and the links, for vocabularies of up to 65,536 and 32,768 tokens."""
    pairs = found.ids[0][found.ends[0] - 1] * np.int32(LINK_BASE) + found.ids[1][found.ends[1] - 1]
    return {"n_a": np.diff(found.first[0]), "n_b": np.diff(found.first[1]), "groups_sha256": group_digests(found), "links": ta.list_column(pairs, found.groups)}


def link_strength(linked: DataFrame):
    """A Spark function from a text's links to the number of those that are their second token's most frequent link, and the sum of the links' counts.

    Of two tokens that end together one ends with the other's bytes, so there are fewer different links than bytes in both
    vocabularies: their counts fit the driver at every size of the corpus.
    """
    counted = linked.select(F.explode("links").alias("link")).groupBy("link").count().toArrow().sort_by("link")
    links, counts = counted["link"].to_numpy(), counted["count"].to_numpy()
    _, second = np.unique(links % LINK_BASE, return_inverse=True)
    highest = np.zeros(len(links), np.int64)
    np.maximum.at(highest, second, counts)
    table = linked.sparkSession.sparkContext.broadcast((links, counts, counts == highest[second]))
    kind = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])

    @ta.arrow_function(kind)
    def strength(column: pa.Array) -> pa.Array:
        known, times, best = table.value
        first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))])
        flat, parts, at = column.flatten().to_numpy(zero_copy_only=False), [], 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(first, first[at] + LINKS_AT_ONCE, side="right")) - 1)
            place, share = np.searchsorted(known, flat[first[at] : first[to]]), first[at : to + 1] - first[at]
            parts.append({"n_best": ta.text_sums(best[place], share), "count_sum": ta.text_sums(times[place], share)})
            at = to
        return ta.struct_of(kind, parts)

    return strength


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the tokens of both kinds, their groups, and how usual its links are in the corpus; written once, since the counts need all rows."""
    folder, tokenizers = run_folder(spark, "alignment"), os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    align_documents(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"),
                    LINKED, linked_tokens).select("row.doc_id", "n_a", "n_b", "groups_sha256", "links").write.parquet(folder)
    linked = spark.read.parquet(folder)
    n_links = F.size("links").cast("long")
    return (linked.select("*", link_strength(linked)("links").alias("strength"))
            .select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "strength.*", "groups_sha256"))
