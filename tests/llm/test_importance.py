"""Draws towards a target collection: every row compared with a plain version of the rule."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from monthcast.llm import importance
from monthcast.llm.importance import draw_like_target

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string"


def plain_features(text: str | None) -> tuple[list[int], int]:
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = WORD.findall(lowered)
    runs = words + [a + b" " + b for a, b in zip(words, words[1:], strict=False)]
    return [zlib.crc32(r) % 10_000 for r in runs], len(words)


def plain_draw(docs, target, percent, min_words):
    s = Counter(b for _, text in docs for b in plain_features(text)[0])
    t = Counter(b for text in target for b in plain_features(text)[0])
    size_s, size_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (size_s + 10_000) / ((s[b] + 1) * (size_t + 10_000))))

    rows = []
    for doc_id, text in docs:
        found, n_words = plain_features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((-score, doc_id) for doc_id, _, _, score, n_words in rows if n_words >= min_words)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: percent * len(able) // 100])}
    return sorted((*row[:4], rank.get(row[0])) for row in rows)


def made_up_docs(n: int) -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    words = ["ward", "Bed", "été", "42", "x-ray", "O'Neil", "日本", "rain", "sun", "Wind\tstorm", "a", "\x00b"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(n)]
    return [*docs, (n, None), (n + 1, ""), (n + 2, " .,! "), (n + 3, "sun " * 30_000), *((n + 4 + i, "rain sun " * 15) for i in range(n // 3))]


@pytest.mark.parametrize("percent", [0, 1, 25, 100])
def test_equals_the_plain_rule(spark, percent):
    docs, target = made_up_docs(400), ["rain and sun", None, "SUN wind", ""]
    frame = spark.createDataFrame([(*d, "same") for d in docs], SCHEMA + ", score string").repartition(5)
    got = draw_like_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert sorted(tuple(r) for r in got.collect()) == plain_draw(docs, target, percent, 20)


def test_bracket_is_widened_when_the_sketch_misses(spark, monkeypatch):
    scored = spark.range(5000).selectExpr("id AS rid", "id AS tie", "cast(id % 900 AS long) AS score")
    expected = sorted((-(i % 900), i) for i in range(5000))[1249]
    assert importance._last_drawn(scored, 25)["rid"] == expected[1]
    # A bracket beside the cutoff, as a bad sketch would give it.
    monkeypatch.setattr(importance, "SKETCH_ERROR", 0.4)
    assert importance._last_drawn(scored, 25)["rid"] == expected[1]


def test_repeated_ids_null_ids_and_empty_tables(spark):
    text = "one two three four " * 6
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, text)] * 4, SCHEMA)
    nothing = spark.createDataFrame([], SCHEMA)
    ranks = [r["rank"] for r in draw_like_target(docs, nothing, percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 8
    assert draw_like_target(nothing, docs).collect() == []
