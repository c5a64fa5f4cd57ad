"""Token alignment, whitening and main texts against plain readings of small tables, with nulls, empty, odd and repeated rows."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshift.llm import main_text, token_alignment, whitening

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["a", "the", " ", "  ", "\n", "\t", "é", "ñ ", "<|endoftext|>", "</s>", "▁", "😀", "漢", "12", " ", "　", "'s", ".", "x ", "́", "\x85"]


def plain_alignment(text: str | None) -> tuple[list[str], list[tuple[int, int]]]:
    """Groups and links by comparing the sets of all token ends."""
    tokenizer, processor = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    byte_of = token_alignment.byte_characters()
    entries = {number: bytes(byte_of.get(c, 0) for c in entry) for entry, number in json.load(open(FILES[0], encoding="utf-8"))["model"]["vocab"].items()}
    ids = [tokenizer.encode(" " + text, add_special_tokens=False).ids, processor.encode(text)] if text else [[], []]
    pieces = [[entries[k] for k in ids[0]], [bytes([int(processor.id_to_piece(k)[3:5], 16)]) if processor.is_byte(k)
                                             else processor.id_to_piece(k).replace("▁", " ").encode() for k in ids[1]]]
    if not text or any(b"".join(row) != (" " + text).encode() for row in pieces):
        return [], []
    ends = [np.cumsum([len(piece) for piece in row]).tolist() for row in pieces]
    groups, links, at = [], [], [0, 0]
    for end in sorted({*ends[0]} & {*ends[1]}):
        to = [row.index(end) + 1 for row in ends]
        groups.append("|".join(",".join(map(str, ids[k][at[k] : to[k]])) for k in (0, 1)))
        links.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
        at = to
    return groups, links


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(150)]
    return [None, "", " ", "a", "same text", "same text", "ends in a space ", "word " * 40_000, *made]


def test_alignment_equals_a_comparison_of_all_ends(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in token_alignment.alignment_report(spark, str(tmp_path)).collect()}
    wanted = [plain_alignment(text) for text in texts if text is None or len(text) < 1000]
    counts: dict[tuple[int, int], int] = {}
    long = "word " * 40_000
    for text in texts:
        for link in (plain_alignment("word " * 40)[1] + plain_alignment("word " * 40)[1][1:2] * 39_960 if text == long else plain_alignment(text)[1]):
            counts[link] = counts.get(link, 0) + 1
    highest: dict[int, int] = {}
    for (_, second), n in counts.items():
        highest[second] = max(n, highest.get(second, 0))
    for k, (groups, links) in zip([k for k, text in enumerate(texts) if text != long], wanted):
        row = found[k]
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert (row["n_groups"], row["n_links"], row["count_sum"]) == (len(groups), len(links), sum(counts[link] for link in links))
        assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)
    assert found[texts.index(long)]["n_groups"] >= 40_000


def test_aligned_groups_spell_the_same_text(spark):
    docs = spark.createDataFrame([("Some words, aligned.", "clash"), (None, None)], "text string, ids string")
    spelled, empty = token_alignment.align_documents(docs, *FILES).collect()
    assert spelled["group_ends"][-1] == len(spelled["ids"]) and spelled["other_group_ends"][-1] == len(spelled["other_ids"])
    assert empty["ids"] == [] and empty["group_ends"] == []


def test_ends_far_from_the_middle_are_found():
    ends, others = np.arange(1, 2001), np.array([1, 3, 2000])
    assert np.flatnonzero(token_alignment.common_ends(ends, others, np.array([0, 2000]))).tolist() == [0, 2, 1999]


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(0, [3, 1, 0.5, 0.1], (300, 4)) @ rng.normal(size=(4, 4))
    rows = [(k, row.tolist(), "clash") for k, row in enumerate(good)] + [(5, good[5].tolist(), None)]
    odd = [(900, None, ""), (901, [1.0, None, 2.0, 3.0], ""), (902, [1.0, float("nan"), 2.0, 3.0], ""), (903, [float("inf"), 1.0, 2.0, 3.0], ""), (904, [1.0], ""), (905, [], "")]
    vectors = whitening.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(3), "embedding")
    model = whitening.fit_whitening(vectors, components=3)
    x = np.floor(1024 * np.vstack([good, good[5]])).astype(np.int64) + 100_000
    covariance = np.cov(x.T, bias=True)
    assert model.n == len(x) and model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.covariance, covariance, rtol=1e-12)
    made = whitening.whiten(vectors, model)
    found = {row["row"]["vec_id"]: row for row in made.collect()}
    variances, axes = np.linalg.eigh(covariance)
    expected = (x - x.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    assert np.allclose(np.abs([found[k]["whitened"] for k in range(300)]), np.abs(expected[:300]), atol=1e-9)
    spread = len(x) * x.astype(object) - x.sum(axis=0)
    assert [int(found[k]["deviation"]) for k in range(300)] == (spread * spread).sum(axis=1)[:300].tolist()
    assert whitening.identity_error(made, model) < 1e-9


def test_whitening_of_huge_equal_and_missing_vectors(spark):
    huge = np.array([[1 << 45, -(1 << 45)], [5, 7]], np.int64)
    assert whitening.pair_squares(huge).tolist() == [(1 << 90) + 25, 144, (1 << 90) + 49]
    equal = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(whitening.usable(equal, "embedding"))
    assert [row["whitened"] for row in whitening.whiten(equal, model).collect()] == [[0.0, 0.0]] * 5
    assert whitening.fit_whitening(whitening.usable(equal.limit(0), "embedding")) is None


def page(article: str, marked: bool = True) -> str:
    menu = "<nav><ul>" + "".join(f"<li><a href=x>item {k}</a></li>" for k in range(6)) + "</ul></nav>"
    body = f"<article>{article}</article>" if marked else article
    return f"<html><head><title>T</title><script>var t='<p>no</p>'</script></head><body>{menu}<!-- x --><div class='ad'>Buy this now, it is good.</div>{body}<footer>&copy; us</footer></body></html>"


def test_main_texts(spark):
    rng = random.Random(5)
    learned = [page("<h1>Title</h1>" + "".join(f"<p>{' '.join(rng.choices(['some', 'words', 'here'], k=rng.randint(1, 20)))}</p>" for _ in range(6))) for _ in range(40)]
    extract = main_text.main_text(main_text.learn_weights(learned))
    wanted = {
        page("<h1>A  title</h1><p><b>Fish &amp; chips\n now.<br><p>End"): "A title\nFish & chips now.\nEnd",
        page("<h1>One</h1><p>Two three.</p><aside>See also</aside><form><input>Mail</form><p>Four.</p><section id='comments'><p>Nice post</p></section>", False): "One\nTwo three.\nFour.",
        page(""): "", "": "", " \n": "", "only a < b words": "only a < b words", "<p>x</p>" * 50_000: "\n".join(["x"] * 50_000), "<aside>lost<p>Kept by the rule for open tags": "Kept by the rule for open tags",
    }
    pages = spark.createDataFrame([*[(html,) for html in wanted], (None,)], "html string")
    found = {row["html"]: row["text"] for row in pages.select("html", extract("html").alias("text")).collect()}
    assert found == {**wanted, None: ""}


def test_tables_without_rows_or_marked_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert main_text.main_text_report(spark, str(tmp_path)).count() == 0
    assert token_alignment.alignment_report(spark, str(tmp_path)).count() == 0
    assert whitening.whitening_report(spark, str(tmp_path)).count() == 0
