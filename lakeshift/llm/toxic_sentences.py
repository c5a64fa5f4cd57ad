"""Toxicity as multiple-instance learning: documents carry labels, sentences carry scores.

A sentence's score is a logistic function of its hashed words and their first bytes, which inflected
and compound forms of a word share, so that forms never seen in training count too. A document's score is their
noisy-or, 1 - product(1 - sentence score): one toxic sentence is enough. Training sees only the
labels of documents, and the gradient of the noisy-or passes the blame to the sentences that earn
it. The scores therefore also locate the offending sentences.

Sentences end at `.`, `!`, `?` or a line feed. Words are runs of ASCII letters and digits and of
any character beyond ASCII, with A-Z in lower case. A null text, or one without a word, scores as
one sentence without words.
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

BITS = 18
STEM = 4
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Sentences:
    """Sentences of a batch of texts: their spans, each text's first one, and the buckets of their different words and word stems."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    buckets: np.ndarray
    first_word: np.ndarray


def read_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    cuts = np.unique(np.concatenate([np.flatnonzero(_ENDS[data]) + 1, bounds]))
    masked = ta.plain_words(data)
    starts, ends, _ = ta.word_spans(masked, bounds)
    sentence, long = np.searchsorted(cuts, starts, side="right") - 1, ends - starts > STEM
    stems = ta.span_hashes(masked, starts[long], starts[long] + STEM, seed=1)
    bucket = (np.concatenate([ta.span_hashes(masked, starts, ends), stems]) >> np.uint64(64 - BITS)).astype(np.int64)
    keys = np.unique((np.concatenate([sentence, sentence[long]]) << BITS) + bucket)
    return Sentences(cuts[:-1], cuts[1:], np.searchsorted(cuts, bounds), keys & ((1 << BITS) - 1),
                     np.searchsorted(keys >> BITS, np.arange(len(cuts))))


_BAG = pa.struct([("words", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32()))])


@ta.arrow_function(_BAG)
def sentence_words(text: pa.Array) -> pa.Array:
    """For each text, sentence by sentence, the buckets of its different words and stems, and how many each sentence has."""
    parts = []
    for part in ta.slices(text):
        found = read_sentences(*ta.text_bytes(part))
        parts.append({"words": ta.list_column(found.buckets.astype(np.int32), found.first_word[found.first]),
                      "sizes": ta.list_column(np.diff(found.first_word).astype(np.int32), found.first)})
    return ta.struct_of(_BAG, parts)


@dataclass
class SentenceModel:
    """A weight for each word bucket and a bias; `noise` is the share of clean texts that labels call toxic."""

    weights: np.ndarray
    bias: float
    noise: float = 0.05

    def sentence_scores(self, bucket: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(ta.text_sums(self.weights[bucket], first) + self.bias, -30, 30)))


def noisy_or(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the chance that at least one of its sentences is toxic."""
    return -np.expm1(ta.text_sums(np.log1p(-np.minimum(scores, 1 - 1e-12)), first))


def train(bucket: np.ndarray, sizes: np.ndarray, first: np.ndarray, toxic: np.ndarray, weight: np.ndarray, epochs: int = 15,
          rate: float = 0.3, batch: int = 64, sparsity: float = 0.01, start: float = -4.0, min_texts: int = 10, seed: int = 3) -> SentenceModel:
    """Maximise the likelihood of the document labels by AdaGrad steps over the noisy-or.

    `first` bounds each text's sentences and `sizes` their words. Words in fewer than `min_texts`
    texts get no weight, and `sparsity` draws weights to zero. Some labels call clean texts toxic;
    a noise term, learnt beside the sentences, takes the blame for those.
    """
    model = SentenceModel(np.zeros(1 << BITS), start)
    word_at = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(ta.owners(first), sizes)
    held = np.bincount(np.unique(owner * (1 << BITS) + bucket) & ((1 << BITS) - 1), minlength=1 << BITS) >= min_texts
    past, past_bias, rng = np.full(1 << BITS, 1e-2), 1e-2, np.random.default_rng(seed)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // batch)):
            picked = np.concatenate([np.arange(first[r], first[r + 1]) for r in rows])
            counts = np.diff(first)[rows]
            at = np.concatenate([[0], np.cumsum(counts)])
            inner = np.concatenate([np.arange(word_at[first[r]], word_at[first[r + 1]]) for r in rows])
            edges = np.concatenate([[0], np.cumsum(sizes[picked])])
            scores = model.sentence_scores(bucket[inner], edges)
            whole = np.clip(1 - (1 - noisy_or(scores, at)) * (1 - model.noise), 1e-9, 1 - 1e-9)
            blame = np.where(toxic[rows] == 1, (1 - whole) / whole, -1.0) * weight[rows]
            push = np.repeat(blame, counts) * scores
            used, spot = np.unique(bucket[inner], return_inverse=True)
            slope = np.bincount(spot, np.repeat(push, sizes[picked]), minlength=len(used)) * held[used]
            past[used] += slope**2
            moved = model.weights[used] + rate * slope / np.sqrt(past[used])
            model.weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity / np.sqrt(past[used]), 0)
            past_bias += push.sum() ** 2
            model.noise = float(np.clip(model.noise + 0.01 * model.noise * blame.mean(), 1e-3, 0.3))
            model.bias += rate * push.sum() / np.sqrt(past_bias)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> SentenceModel:
    """Train on at most `max_rows` labelled rows, half of them toxic if there are enough, weighted back to their true shares.

    The rows with the smallest hashes are taken. Without labelled rows the model scores every sentence alike.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    total = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == side).orderBy(draw, "doc_id").limit(max_rows // 2) for side in (0, 1)]
    rows = docs.select("doc_id", "text").join(picked[0].union(picked[1]), "doc_id")
    table = rows.select("doc_id", "toxic", sentence_words("text").alias("bag")).select("doc_id", "toxic", "bag.*").toArrow()
    if len(table) == 0:
        return SentenceModel(np.zeros(1 << BITS), -4.0)
    table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    toxic = table["toxic"].to_numpy()
    found = np.bincount(toxic, minlength=2)
    weight = np.array([total.get(side, 0) / max(1, found[side]) for side in (0, 1)])[toxic] * len(toxic) / sum(total.values())
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(table["sizes"]).to_numpy())])
    return train(pc.list_flatten(table["words"]).to_numpy().astype(np.int64), pc.list_flatten(table["sizes"]).to_numpy(), first, toxic, weight)


_SCORED = pa.struct([("score", pa.float64()),
                     ("sentences", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


def score_sentences(model: SentenceModel, text: str = "text", min_score: float = 0.5) -> Column:
    """A struct of the document's score and its sentences at or above `min_score`, in code points with the end exclusive."""

    @ta.arrow_function(_SCORED)
    def score(column: pa.Array) -> pa.Array:
        parts = []
        for part in ta.slices(column):
            data, bounds = ta.text_bytes(part)
            found = read_sentences(data, bounds)
            scores = model.sentence_scores(found.buckets, found.first_word)
            whole = np.where(np.diff(found.first) > 0, noisy_or(scores, found.first), 1 / (1 + np.exp(-model.bias)))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            bad = np.flatnonzero(scores >= min_score)
            base = characters[bounds[np.searchsorted(found.first, bad, side="right") - 1]]
            spans = pa.StructArray.from_arrays([pa.array(characters[found.starts[bad]] - base), pa.array(characters[found.ends[bad]] - base),
                                                pa.array(scores[bad])], ["start", "end", "score"])
            parts.append({"score": whole, "sentences": pa.LargeListArray.from_arrays(pa.array(np.searchsorted(bad, found.first)), spans)})
        return ta.struct_of(_SCORED, parts)

    return score(text)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document and its offending sentences.

    Labels whose remainder of crc32(doc_id) by 5 is 0 are held out from learning.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_sentences(model).alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.sentences"))
