"""Shards, quality rules, tokens and languages: brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from monthcast.llm.byte_bpe import PATTERN, BytePairEncoder, decode_ids, default_rank_file, encode_texts, read_ranks
from monthcast.llm.language import fit_language_model, identify_languages
from monthcast.llm.line_model import LineModel, fit
from monthcast.llm.quality import fit_line_model, rate_documents
from monthcast.llm.shards import assign_shards

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up odd texts: blanks, other scripts, signs, long runs without a break.
ODD = [
    None,
    "",
    " \n\t ",
    "a",
    "Straße 日本語 😀😀 naïve ½ ² _x_ I'll don't",
    "<|endoftext|> is text",
    "a" * 5000,
    " " * 900 + "!?" * 400,
    "same line\nsame line\n\nsame line \n#5 $ & <b>",
    "é" * 700 + "ab" * 700,
]


def test_shards_are_contiguous_and_balanced(spark):
    draw = random.Random(1)
    rows = [(i, "é" * draw.randrange(2000)) for i in range(3000)] + [(5, "x"), (5, "x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = assign_shards(docs, shards=10).collect()
    assert len(got) == len(rows)
    shards = defaultdict(list)
    for row in got:
        shards[row["shard"]].append(row)
    sizes = [sum(r["size"] for r in shards[s]) for s in range(10)]
    assert max(sizes) - min(sizes) <= 2 * (4000 + 8)
    ends = -1
    for s in range(10):
        assert sorted(r["slot"] for r in shards[s]) == list(range(len(shards[s])))
        ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in shards[s]]
        assert min(ids) >= ends
        ends = max(ids)
    sums = Counter((i, zlib.crc32((text or "").encode())) for i, text in rows)
    assert Counter((r["doc_id"], r["text_crc32"]) for r in got) == sums


def test_fewer_documents_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert len({r["shard"] for r in assign_shards(docs).collect()}) == 2
    assert assign_shards(docs.limit(0)).collect() == []


def counts(text: str) -> tuple[int, ...]:
    words = WORDS.findall(text)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    again = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again)


def test_quality_counts_match_brute_force(spark):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices(["a ", "b ", "é ", "\n", "# ", " "], k=300)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rate_documents(docs, None).collect():
        expected = counts(texts[row["doc_id"]] or "")
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert row["kept"] == (not row["base_failed"])


def test_carried_columns_come_back_unchanged(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    plain = {r["doc_id"]: tuple(r) for r in rate_documents(docs, None).collect()}
    for row in rate_documents(docs, None, carry=docs.columns).collect():
        assert tuple(row["carried"]) == rows[row["doc_id"]]
        assert tuple(row)[:-1] == plain[row["doc_id"]]


def test_quality_verdict_agrees_with_labels(spark, sf001):
    """Of labelled documents that pass the simple rules, nearly all good ones are kept and poor ones dropped."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    taught, held_out = (labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == k) for k in (0, 1))
    rated = rate_documents(docs, fit_line_model(docs, taught), carry=["lang"]).where("NOT base_failed")
    found = Counter((r["quality"], r["kept"]) for r in rated.join(held_out, "doc_id").collect())
    assert found[1, True] >= 0.99 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.8 * (found[0, True] + found[0, False])
    assert fit_line_model(docs, labels.limit(0)) is None


def test_line_model_learns_from_long_documents(spark):
    """All poor documents here have more lines than are taken from one."""
    good = "\n".join(["This is a sentence with a number of words in it, as texts have."] * 5)
    poor = "\n".join(["$$ | ## | 77"] * 400)
    docs = spark.createDataFrame([(i, good if i % 2 else poor, i % 2) for i in range(80)], "doc_id long, text string, quality int")
    model = fit_line_model(docs, docs)
    kept = {r["doc_id"] for r in rate_documents(docs, model, max_repeated=1.0).where("kept").collect()}
    assert kept == {i for i in range(80) if i % 2}


def test_viterbi_finds_the_best_labels():
    draw = np.random.default_rng(4)
    for _ in range(20):
        model = LineModel(draw.normal(size=24), draw.normal(size=(2, 2)))
        features = draw.integers(0, 24, size=(7, 7))
        scores = model.unary[features].sum(axis=1)

        def value(labels, model=model, scores=scores):
            return scores[labels == 1].sum() + model.pairs[labels[:-1], labels[1:]].sum()

        every = [np.array([k >> i & 1 for i in range(7)]) for k in range(128)]
        assert value(model.label(features)) == pytest.approx(max(map(value, every)))


def test_line_model_learns_runs():
    """Features that say little are settled by the neighbouring lines."""
    first = [0, 4, 8, 12, 15, 18, 22]
    plain, marked, unclear = np.array(first), np.array(first) + 1, np.array([0, 5, 8, 13, 15, 19, 22])
    texts = [np.stack([plain] * 6), np.stack([marked, unclear, marked, unclear, marked]), np.stack([plain, unclear, plain])]
    labels = [np.zeros(6, int), np.ones(5, int), np.zeros(3, int)]
    model = fit(texts * 10, labels * 10)
    assert all((model.label(t) == y).all() for t, y in zip(texts, labels, strict=True))


@pytest.fixture(scope="module")
def reference():
    ranks = {token: rank for rank, token in enumerate(read_ranks(default_rank_file()))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_ids_equal_the_reference_library(spark, reference):
    draw = random.Random(6)
    texts = ODD + ["".join(draw.choices("abcthingoner e\n\té1.😀'", k=draw.randrange(900))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_ids(encode_texts(docs, decoded_column="same_pass")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["same_pass"] == row["decoded"]
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_long_and_short_pieces_follow_one_rule():
    """The heap for long pieces merges as the matrices do."""
    encoder = BytePairEncoder(read_ranks(default_rank_file()))
    draw = random.Random(7)
    parts = ["".join(draw.choices("etaoin ths", k=draw.randrange(1, 250))).encode() for _ in range(300)]
    assert encoder._merge_all(parts) == [encoder._merge_long(part) for part in parts]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_language_model(docs.where("NOT held_out"))
    rows = identify_languages(docs.where("held_out"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame(
        [("the cat and the dog and the cat", "en"), ("le chat et le chien et le chat", "fr"), (None, "en"), ("x", None)] * 5,
        "text string, lang string",
    )
    docs = spark.createDataFrame([(None,), ("",), ("12 ½ !",), ("the dog",), ("日本",)], "text string")
    found = {r["text"]: r["lang_pred"] for r in identify_languages(docs, fit_language_model(known)).collect()}
    assert found.pop("日本") in ("en", "fr")
    assert found == {None: "und", "": "und", "12 ½ !": "und", "the dog": "en"}
    nothing = fit_language_model(known.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
