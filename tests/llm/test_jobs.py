"""The jobs over whole tables and the corpus pipeline, each compared with a plain version on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken

import corpus_pipeline
from monthcast.llm import jobs
from monthcast.llm.byte_bpe import PATTERN, default_rank_file, read_ranks

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, lines: int = 12) -> str:
    """Made-up sentences, different for every seed."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(400)]
    return "\n".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(lines))


@pytest.fixture
def folder(spark, out_dir):
    """Documents with a copy, a near copy, a benchmark item, a repeated passage, junk, nulls and a repeated id."""
    item, passage = prose(900, 3), prose(901, 5)
    texts = {
        1: prose(1),
        2: prose(1),
        3: prose(3, 40),
        4: prose(3, 40).replace("\n", " \n", 1).upper().lower(),
        5: prose(5) + "\n" + item,
        6: prose(6) + "\n" + passage,
        7: prose(7) + "\n" + passage,
        8: "too short",
        9: "buy now " * 100,
        10: None,
        11: "",
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()] + [(None, prose(12), None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(os.path.join(out_dir, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(out_dir, "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(out_dir, "labels.parquet"))
    return out_dir, {row[0]: row[1] for row in rows}


def test_stages_keep_and_drop_what_they_should(spark, folder):
    path, texts = folder
    docs, kept = spark.read.parquet(os.path.join(path, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, path)
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["quality rules"]) == {1, 2, 3, 4, 5, 6, 7, None}
    # The second copy of a text or passage loses its lines, the first one stays as it was.
    lines = kept["line dedup"]
    assert lines[2] == "" and lines[1] == texts[1] and lines[6] == texts[6] and lines[7] == prose(7)
    near = kept["near duplicates"]
    assert {1, 2, 3, 5, 6, 7} <= set(near)
    assert set(kept["benchmark decontamination"]) == set(near) - {5}


def test_pipeline_returns_the_tokens_of_what_is_left(spark, folder):
    path, _ = folder
    encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={token: rank for rank, token in enumerate(read_ranks(default_rank_file()))}, special_tokens={})
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, path).collect()}
    assert {1, 3, 6, 7} <= set(rows) and not {5, 8, 9, 10, 11} & set(rows)
    assert all(r["round_trip"] for r in rows.values())
    assert list(struct.unpack(f"<{rows[7]['n_tokens']}I", rows[7]["ids"])) == encoder.encode_ordinary(prose(7))


def test_jobs_return_the_stated_digests(spark, folder):
    path, texts = folder
    encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={token: rank for rank, token in enumerate(read_ranks(default_rank_file()))}, special_tokens={})
    for row in jobs.token_ids(spark, path).collect():
        text = texts[row["doc_id"]] or ""
        ids = encoder.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    removed = {r["doc_id"]: r for r in jobs.passage_removal(spark, path).collect()}
    assert removed[2]["n_removed"] == removed[2]["n_words"] == len(prose(1).split())
    assert removed[2]["kept_sha256"] == hashlib.sha256(b"").hexdigest()
    assert removed[1]["kept_sha256"] == hashlib.sha256(" ".join(prose(1).split()).encode()).hexdigest()
    groups = {r["doc_id"]: r for r in jobs.near_duplicate_groups(spark, path).collect()}
    assert groups[2]["component_id"] == 1 and groups[2]["fingerprint"] == groups[1]["fingerprint"] and len(groups[1]["fingerprint"]) == 16
    assert groups[10]["fingerprint"] == "0" * 16 and groups[11]["component_id"] == 10
    shards = jobs.document_shards(spark, path).collect()
    assert {(r["doc_id"], r["size"]) for r in shards} == {(i, len((t or "").encode()) + 8) for i, t in texts.items()}
