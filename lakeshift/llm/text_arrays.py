"""Whole Arrow batches of texts as flat NumPy arrays: words, lines and hashes without a Python loop.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return. They never occur inside a multi-byte UTF-8 character, so words and lines are
found on the bytes. A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
NEWLINE = 0x0A
#: Bytes of ASCII letters and digits and of all characters beyond ASCII.
PLAIN = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end of the last."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more at the end)."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def plain_words(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and a space for every ASCII character that is no letter or digit."""
    return np.where(PLAIN[data], LOWER[data], np.uint8(0x20))


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and for each text the number of its first line; an empty text has one line."""
    breaks = np.flatnonzero(data == NEWLINE)
    order = np.arange(len(breaks)) + np.searchsorted(bounds, breaks, side="right") - 1
    first = np.arange(len(bounds)) + np.searchsorted(breaks, bounds)
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    starts[first[:-1]], starts[order + 1] = bounds[:-1], breaks + 1
    ends[first[1:] - 1], ends[order] = bounds[1:], breaks
    return starts, ends, first


def trim_spans(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at their ends; a span of white space alone becomes empty."""
    word_starts, word_ends, _ = word_spans(data, bounds)
    edge = np.append(word_starts, len(data))
    left = np.minimum(edge[np.searchsorted(word_starts, starts)], ends)
    back = np.concatenate([[0], word_ends])
    right = np.maximum(back[np.searchsorted(word_ends, ends, side="right")], left)
    return left, right


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `size` powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(max(2 * _BLOCK, 1 << int(size).bit_length()))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; spans are in order and don't overlap.

    It is a polynomial in the byte codes, read off running sums over short blocks of the texts.
    """
    hashes = np.zeros(len(starts), np.uint64)
    codes = _CODES if not seed else mix(_CODES + np.uint64(seed))
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        size = int(ends[to - 1] - low)
        ups, downs = powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * ups[:size], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * downs[s]
        at = to
    return mix(hashes + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each word on; the last `size - 1` words start none."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n] * _STEPS[k % len(_STEPS)]
    return mix(total)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; other characters stay."""
    return LOWER[data]


def slices(column: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """The column cut into runs of rows of at most `size` bytes, or one row, so that arrays over the bytes stay small."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield column[at:to]
        at = to


def struct_of(kind: pa.StructType, parts: list[dict[str, object]]) -> pa.Array:
    """One struct column out of the columns of several slices."""
    made = [pa.StructArray.from_arrays([pa.array(part[f.name]).cast(f.type) for f in kind], fields=list(kind)) for part in parts]
    return pa.concat_arrays(made) if made else pa.array([], kind)


def list_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list column: each text's share of the values."""
    return pa.LargeListArray.from_arrays(pa.array(first.astype(np.int64)), pa.array(values))


def give_back_memory() -> None:
    """Return freed memory to the system: Spark keeps idle Python processes, and each would hold on to what its last batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def arrow_function(kind: pa.DataType) -> Callable:
    """Decorator: a Spark function over whole Arrow columns that returns a column of this Arrow type."""

    def declare(function: Callable) -> Callable:
        @wraps(function)
        def run(*columns: pa.Array) -> pa.Array:
            made = function(*columns)
            give_back_memory()
            return made

        return F.arrow_udf(run, from_arrow_type(kind))

    return declare


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the number of the text that holds it."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[first[1:]] - running[first[:-1]]
