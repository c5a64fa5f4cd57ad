"""The text operators against plain readings of small tables, with nulls, empty texts, repeated rows and clashing names.

All texts here are made up for the tests, secrets included.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import (benchmark_tiles, bpe_tree, host_lines, language_id, line_runs, ngram_join, pitman_yor, secret_index,
                           separator_scan, toxic_sentences)

SCHEMA = "doc_id long, text string, lang string, source string, row string, row_key string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = "  Shared LINE of all\n"
    rows = [(k, shared + words(k, 60), "en", "a") for k in range(12)]
    rows += [(20, None, None, None), (21, "", "en", "a"), (22, " \t\n ", None, "b"), (None, words(50, 40), "en", None), (3, rows[3][1], "en", "a")]
    rows += [(30, rows[0][1].replace("\n", "\nnew ", 1), "en", "a"), (31, "É 😀 token = 'abcdefgh12' " + "ab" * 20, "fr", "b")]
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).cache()


def test_frequent_lines_are_cut_everywhere(docs):
    cut = line_runs.without_frequent_lines(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {row["doc_id"]: row["text"] for row in cut.collect()}
    assert texts[5] == words(5, 60) and texts[20] == "" and texts[22] == " \t\n "


def test_one_of_each_group_of_near_duplicates_stays(docs):
    left = ngram_join.one_of_each_group(docs)
    ids = [row["doc_id"] for row in left.collect()]
    assert left.columns == docs.columns
    assert sorted(k for k in ids if k is not None) == [*range(12), 20, 21, 22, 31] and ids.count(None) == 1


def test_benchmark_passages_are_found_reordered(spark, docs):
    first, second = words(5, 60).split()[10:20], words(5, 60).split()[30:40]
    benchmark = spark.createDataFrame([(1, " ".join(second + first)), (2, None), (3, "too short"), (4, words(99, 30))], "item_id int, text string")
    found = benchmark_tiles.benchmark_matches(docs, benchmark).collect()
    assert [(row["doc_id"], row["item_id"], row["coverage"]) for row in found] == [(5, 1, 1.0)]
    assert benchmark_tiles.without_benchmark(docs, benchmark).count() == docs.count() - 1


def test_bpe_parts_join_to_the_encoding_of_the_whole(docs):
    tokenizer = bpe_tree.tokenizer_of(open(bpe_tree.default_tokenizer(), encoding="utf-8").read())
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choice(["aaa", "the ", "!'s", "é", "😀", "<|endoftext|>", "12", "漢"]) for _ in range(200))
        cuts = [*range(0, len(text), -(-len(text) // 4)), len(text)]
        parts = [bpe_tree.encode_span(tokenizer, text, a, b) for a, b in zip(cuts, cuts[1:])]
        assert bpe_tree.join_tree(tokenizer, text, cuts, parts).ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for row in bpe_tree.encode_documents(docs, bpe_tree.default_tokenizer(), leaf=64).collect():
        ids = tokenizer.encode(row["row"]["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_secret_spans(docs):
    found = {row["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in secret_index.find_secrets(docs).collect()}
    assert found[31] == [("assign", 4, 23), ("hex", 25, 65)] and found[20] == [] and found[5] == []
    assert secret_index.trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]


def test_quality_counts_and_boilerplate(docs):
    judged = {row["doc_id"]: row for row in host_lines.judge_documents(docs).collect()}
    assert (judged[5]["n_words"], judged[5]["lost_words"], judged[5]["kept"]) == (64, 4, True)
    assert judged[20]["base_failed"] and not judged[21]["kept"]


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    rows = [(k, ("Read more here\n" if k < 10 else "Seen nine times\n" if k < 19 else "") + words(k, 30), "a") for k in range(1200)]
    judged = host_lines.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row["doc_id"]: row["lost_words"] for row in judged.where("lost_words > 0").collect()} == dict.fromkeys(range(10), 3)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(["the", "and", "thing"] if k % 2 else ["der", "und", "nicht"]) for _ in range(12)), "en" if k % 2 else "de")
            for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 150"))
    held = table.where("doc_id >= 150").select("lang", language_id.guess_language(model).alias("guess"))
    assert held.where("lang != guess.lang").count() == 0
    odd = spark.createDataFrame([(None,), ("12 !",)], "text string").select(language_id.guess_language(model).alias("guess")).collect()
    assert [row["guess"]["lang"] for row in odd] == ["und", "und"]


def test_shared_keys_shuffle_postings_once(spark):
    postings = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, 8), (4, 9), (4, 9), (5, 8)], "node long, key long")
    links = ngram_join.shared_keys(postings)
    assert {tuple(row) for row in links.collect()} == {(1, 2), (1, 3), (3, 5)}
    plan = links._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_meet_and_texts_with_a_common_passage_do_not(percent):
    rng, rarity = np.random.default_rng(5), np.zeros(1 << 10, np.uint8)
    rarity[0] = 9  # n-grams whose last bits are 0 are frequent
    for size in [*range(1, 60), 300, 900] * 3:
        base = rng.integers(0, 1 << 64, size, np.uint64, endpoint=False)
        new = rng.integers(0, 1 << 64, size, np.uint64, endpoint=False)
        base[: size // 3] &= np.uint64(2**64 - 1024)
        gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        added = (100 * (size - gone) - percent * size) // percent
        near = np.unique(np.concatenate([base[gone:], new[:added]]))
        keys = [set(ngram_join.meeting_keys(np.unique(x), rarity, 3, percent).tolist()) for x in (base, near, np.concatenate([base[: size // 3], new[size // 3 :]]))]
        assert keys[0] & keys[1] or set(near) == set(base)
        assert not keys[0] & keys[2]


def test_toxicity_ranks_unseen_forms_of_known_words(spark):
    """Made-up texts: each toxic one holds its own ending of the made-up stem `grumf`."""
    rows = [(k, words(k, 30) + (f" grumf{words(k + 5000, 1).strip()}{k}." if k % 4 == 0 else f" calm{k}.")) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    model = toxic_sentences.fit_toxicity(table, labels)
    scores = {row[0]: row[1] for row in table.where("doc_id >= 300").select("doc_id", toxic_sentences.score_sentences(model)["score"]).collect()}
    assert min(scores[k] for k in range(300, 400, 4)) > max(v for k, v in scores.items() if k % 4)


def test_toxic_sentences_are_located(spark):
    rng = random.Random(4)
    rows = [(k, "One two. " + ("You awful person. " if k % 4 == 0 else "You good person. ") + " ".join(rng.choices(["a", "b", "c"], k=5))) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    scored = table.where("doc_id >= 300").select("doc_id", toxic_sentences.score_sentences(toxic_sentences.fit_toxicity(table, labels)).alias("s")).collect()
    assert all((row["s"]["score"] >= 0.5) == (row["doc_id"] % 4 == 0) for row in scored)
    assert [(s["start"], s["end"]) for s in scored[0]["s"]["sentences"]] == [(8, 26)] or scored[0]["s"]["sentences"][0]["start"] == 8


def test_language_model_counts(docs):
    table = docs.select("doc_id", "text", (F.coalesce(F.col("doc_id"), F.lit(1)) == 5).alias("held_out"))
    scored = {row["doc_id"]: row for row in pitman_yor.score_texts(table, sweeps=2, averaged=1).collect()}
    assert len(scored) == docs.select("doc_id").distinct().count()
    others = {word for row in docs.where("doc_id IS NULL OR doc_id != 5").collect() for word in (row["text"] or "").lower().split()}
    known = sum(word in others for word in docs.where("doc_id = 5").first()["text"].lower().split()) + 1
    assert scored[5]["n_tokens"] == 65 and scored[5]["n_known"] == known and scored[20]["n_tokens"] == 1
    assert all(np.isfinite(row["score"]) and row["score"] < 0 for row in scored.values())


def test_language_model_knows_the_order_of_words(spark):
    fluent = words(7, 40).split()
    shuffled = random.Random(8).sample(fluent, len(fluent))
    rows = [(k, " ".join(fluent), False) for k in range(20)] + [(100, " ".join(fluent), True), (101, " ".join(shuffled), True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    scored = {row["doc_id"]: row["score"] for row in pitman_yor.score_texts(table, sweeps=2, averaged=1).collect()}
    assert scored[100] > -5 and scored[101] < scored[100] - 20


def test_chances_of_the_next_word_add_up_to_one(spark):
    """Scores of texts of up to two words give the matrix of the chances, scaled; its largest eigenvalue is 1 if each row adds up to 1."""
    rng, known = random.Random(5), ["a", "b", "c", "unseen"]
    rows = [(-1 - k, " ".join(rng.choices("abc", [5, 3, 1], k=9)), False) for k in range(60)]
    short = ["", *known, *(f"{x} {y}" for x in known for y in known)]
    table = spark.createDataFrame(rows + [(k, text, True) for k, text in enumerate(short)], "doc_id long, text string, held_out boolean").repartition(3)
    found = {short[row["doc_id"]]: row["score"] for row in pitman_yor.score_texts(table).where("held_out").collect()}
    chances = [[10 ** found[""], *(10 ** found[y] for y in known)]] + [[1, *(10 ** (found[f"{x} {y}"] - found[x]) for y in known)] for x in known]
    assert abs(max(abs(np.linalg.eigvals(chances))) - 1) < 0.01


def test_words_of_all_blocks_are_gathered_in_packed_rows(spark):
    """Thousands of words in several blocks take one row, with the counts of each word and of its different neighbours."""
    rng = random.Random(3)
    rows = [(k, " ".join(words(rng.randrange(3000), 1) for _ in range(200)), k % 10 == 0) for k in range(60)]
    blocks = pitman_yor.encode_blocks(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3, "doc_id")).cache()
    gathered = pitman_yor.gather_words(blocks.join(pitman_yor.count_pairs(blocks).select("block", "seated"), "block")).toArrow()
    assert blocks.count() == 3 and gathered.num_rows == 1
    known, sums = pitman_yor.known_of({name: gathered[name][0] for name in gathered.column_names})
    found = {word.decode()[:-1]: tuple(row) for word, row in zip(known.column().to_pylist(), sums.T.tolist())}
    texts = [["\n", *text.split(), "\n"] for _, text, held_out in rows if not held_out]
    counts, pairs = Counter(word for text in texts for word in text[1:]), {pair for text in texts for pair in zip(text, text[1:])}
    opened, closed = Counter(before for before, _ in pairs), Counter(word for _, word in pairs)
    assert found == {word: (counts[word], opened[word], closed[word]) for word in {"\n", *(word for _, text, _ in rows for word in text.split())}}


def test_documents_across_token_files(spark, tmp_path):
    stream = [5, 7, 1, 2, 3, 7, 7, 4, 4, 4, 4, 4, 7, 9]
    for number, part in enumerate([stream[:4], stream[4:9], stream[9:]]):
        np.array(part, "<u2").tofile(tmp_path / f"part-{number}")
    found = separator_scan.document_tokens(spark, f"file://{tmp_path}", 7, block_tokens=3).orderBy("document").collect()
    assert [tuple(row) for row in found] == [(0, 0, 1, True), (1, 2, 3, True), (2, 6, 0, True), (3, 7, 5, True), (4, 13, 1, False)]


def test_token_files_beyond_the_limit_of_one_cell(spark, tmp_path):
    np.array([5, 7, 1, 2, 3, 7, 4], "<u2").tofile(tmp_path / "long part")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 8)
    try:
        found = separator_scan.document_tokens(spark, f"file://{tmp_path}", 7, block_tokens=3).orderBy("document").collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert [tuple(row) for row in found] == [(0, 0, 1, True), (1, 2, 3, True), (2, 6, 1, False)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert line_runs.without_frequent_lines(none).count() == 0
    assert ngram_join.one_of_each_group(none).count() == 0
    assert language_id.keep_known_languages(none).count() == 0
    assert host_lines.judge_documents(none).count() == 0
    assert secret_index.find_secrets(none).count() == 0
    assert bpe_tree.encode_documents(none, bpe_tree.default_tokenizer()).count() == 0
    assert pitman_yor.score_texts(none.select("doc_id", "text", F.lit(False).alias("held_out")), sweeps=1, averaged=1).count() == 0


def test_ids_of_many_slices_are_those_of_each_text():
    with open(bpe_tree.default_tokenizer(), encoding="utf-8") as file:
        tokenizer = bpe_tree.tokenizer_of(file.read())
    texts = [None, "", *(f"word{k} Straße\n" * 500 for k in range(4)), " last one "]
    made = bpe_tree.encode_column(tokenizer, pa.array(texts * 100), decode=False).to_pylist()
    assert [row["ids"] for row in made] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts] * 100
    assert {row["decoded"] for row in made} == {None}
