"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text's subwords are its runs of 3 and 4 bytes that lie in one word, with one white space allowed
at either end. Each is hashed to a row of the embedding table, the rows are averaged, and a linear
layer with softmax gives a probability for each language. The tables are trained by stochastic
gradient descent in NumPy on a bounded sample of labelled rows. Labelled rows that training never
sees then set the temperature, so that probabilities match how often the model is right. Texts
whose best probability stays under `min_probability` are rejected.

A null text, and one without a letter, is `und` with score 0. So is every text if no row is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import text_arrays as ta
from lakeshift.runtime import read_table

SIZES = (3, 4)
BUCKETS = 1 << 14
UNKNOWN = "und"


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every subword, in text order, and each text's first one."""
    low = ta.lower_ascii(data).astype(np.uint32)
    space = ta.SPACE[data]
    low[space] = 0x20
    at, buckets = [], []
    for size in SIZES:
        n = max(0, len(data) - size + 1)
        code, inside = np.zeros(n, np.uint32), np.ones(n, bool)
        for k in range(size):
            code = code * np.uint32(0x01000193) + low[k : k + n]
            if 0 < k < size - 1:
                inside &= ~space[k : k + n]
        for k in range(1, size):
            crossing = bounds[1:-1] - k
            inside[crossing[(crossing >= 0) & (crossing < n)]] = False
        where = np.flatnonzero(inside)
        at.append(where)
        buckets.append(((code[where] * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int32))
    order = np.argsort(np.concatenate(at), kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(np.concatenate(at)[order], bounds)


_SHARES = pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])


@ta.arrow_function(_SHARES)
def subword_shares(text: pa.Array) -> pa.Array:
    """For each text, the buckets of its subwords and the share of subwords in each."""
    parts = []
    for part in ta.slices(text):
        bucket, first = subwords(*ta.text_bytes(part))
        owner = ta.owners(first)
        keys, counts = np.unique(owner * BUCKETS + bucket, return_counts=True)
        row = keys // BUCKETS
        bounds = np.searchsorted(row, np.arange(len(part) + 1))
        parts.append({"buckets": ta.list_column((keys % BUCKETS).astype(np.int32), bounds),
                      "shares": ta.list_column((counts / np.diff(first)[row]).astype(np.float32), bounds)})
    return ta.struct_of(_SHARES, parts)


@dataclass
class LanguageModel:
    """Embeddings (buckets x width), the linear layer and its temperature."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        scores = (means @ self.weights + self.bias) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def text_means(self, part: pa.Array) -> np.ndarray:
        bucket, first = subwords(*ta.text_bytes(part))
        means = np.zeros((len(part), self.embeddings.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            means[filled] = np.add.reduceat(self.embeddings[bucket], first[filled], axis=0) / np.diff(first)[filled, None]
        return means


def train(shares: np.ndarray, labels: np.ndarray, languages: list[str], width: int = 8, epochs: int = 30, rate: float = 30.0,
          batch: int = 16, seed: int = 5) -> LanguageModel:
    """Fit the embeddings and the softmax by stochastic gradient descent; every fifth row sets the temperature instead."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32),
                          rng.normal(0, 0.5, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    held = np.arange(len(labels)) % 5 == 4
    fit = np.flatnonzero(~held)
    target = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            x = shares[rows]
            means = x @ model.embeddings
            error = (model.probabilities(means) - target[rows]) / len(rows)
            back = error @ model.weights.T
            model.weights -= 0.02 * step * (means.T @ error)
            model.bias -= 0.002 * step * error.sum(axis=0)
            used = np.flatnonzero(x.any(axis=0))
            model.embeddings[used] -= step * (x[:, used].T @ back)
    if held.any():
        means, right = shares[held] @ model.embeddings, labels[held]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(means)[np.arange(len(right)), right] + 1e-9).mean()

        model.temperature = min(np.geomspace(0.5, 20, 40), key=loss)
    return model


def fit_languages(labelled: DataFrame, max_rows: int = 2000) -> LanguageModel:
    """Train on at most `max_rows` rows of `text` and non-null `lang`, about as many of each language.

    The rows with the smallest hashes are taken, so the same table gives the same model however it is split.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_rows).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 0), np.float32), np.zeros(0, np.float32))
    share = F.try_element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max_rows / len(counts) / n)]), "lang")
    draw = (F.xxhash64("doc_id", "lang") / F.lit(2.0**64) + 0.5) / share
    sample = known.withColumn("draw", draw).where("draw < 1.2").select("draw", "doc_id", "lang", subword_shares("text").alias("x"))
    table = sample.orderBy("draw", "doc_id").limit(max_rows).select("lang", "x.*").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    shares = np.zeros((len(table), BUCKETS), np.float32)
    sizes = pc.list_value_length(table["buckets"]).to_numpy()
    rows = np.repeat(np.arange(len(table)), sizes)
    shares[rows, pc.list_flatten(table["buckets"]).to_numpy()] = pc.list_flatten(table["shares"]).to_numpy()
    return train(shares, np.searchsorted(languages, table["lang"].to_pylist()), languages)


#: Bytes of text whose subwords are looked up at once; several arrays hold a number for each.
GUESS_SLICE = 1 << 19
_GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def guess_language(model: LanguageModel, text: str = "text") -> Column:
    """A struct of the likeliest language and its probability."""

    @ta.arrow_function(_GUESS)
    def guess(column: pa.Array) -> pa.Array:
        parts = []
        for part in ta.slices(column, GUESS_SLICE):
            letters = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                letters[:] = False
                best, score = np.zeros(len(part), np.int64), np.zeros(len(part))
            else:
                chances = model.probabilities(model.text_means(part))
                best, score = chances.argmax(axis=1), chances.max(axis=1)
            names = np.array([*model.languages, UNKNOWN], object)
            parts.append({"lang": names[np.where(letters, best, len(model.languages))], "score": np.where(letters, score, 0.0).astype(float)})
        return ta.struct_of(_GUESS, parts)

    return guess(text)


def keep_known_languages(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """The documents whose language is recognised, unchanged; the model learns from their own `lang` labels.

    Without a label no language can be told apart, and all documents stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    guess = guess_language(model)
    return docs.where(guess.getField("score") >= min_probability)


def language_report(spark: SparkSession, data_dir: str, min_probability: float = 0.5) -> DataFrame:
    """The predicted language of every document, and whether the model rejects it.

    Rows whose remainder of crc32(doc_id) by 4 is 2 are held out from learning.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    guess = guess_language(fit_languages(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score",
                    (F.col("guess.score") < min_probability).alias("rejected")))
