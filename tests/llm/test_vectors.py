"""Searches over vectors, compared with scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from monthcast.llm.cover_tree import CoverTree, best_products, norms
from monthcast.llm.hard_negatives import can_matter, mine_hard_negatives, summarise
from monthcast.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n: int, width: int = 8) -> list[tuple]:
    """Clusters, a third of equal vectors, and rows that take no part."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, width))
    x = centres[draw.integers(0, 12, n)] + 0.1 * draw.normal(size=(n, width))
    x[draw.random(n) < 0.33] = centres[0]
    x = (x / norms(x)[:, None]).astype(np.float32)
    rows = [(i, v.tolist(), int(draw.integers(0, 10))) for i, v in enumerate(x)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0] * width, 2), (n + 50, [], 3), (n + 100, [0.5], 4)]


def whole(rows: list[tuple], scale: int = 256) -> dict[int, tuple[list[int], int]]:
    return {
        i: ([math.floor(scale * c) for c in v], label)
        for i, v, label in rows
        if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)
    }


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=False))


def plain_top(rows, k, every):
    held = whole(rows)
    out = []
    for q, (v, _) in held.items():
        if q % every == 0:
            scored = sorted((-product(v, w), i) for i, (w, _) in held.items() if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [32_768, 60])
def test_search_equals_scoring_every_pair(spark, block_rows):
    rows = made_up_vectors(900)
    vectors = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(6)
    got = top_products(vectors, vectors.where("vec_id % 10 = 0"), k=5, scale=256, block_rows=block_rows)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_top(rows, 5, 10)


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [float(3_000_000_000 + i), float(-i)], 0) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = top_products(vectors, vectors.where("vec_id = 0"), k=3).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, 3_000_000_000 * (3_000_000_000 + i)) for i in (19, 18, 17)]


def test_few_or_no_vectors(spark):
    pair = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0)], SCHEMA)
    assert [tuple(r) for r in top_products(pair, pair).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    nothing = pair.where("vec_id < 0")
    assert top_products(nothing, nothing).collect() == []
    assert top_products(nothing, pair).collect() == [] == top_products(pair, nothing).collect()


def test_cover_tree_covers_its_rows_and_prunes():
    draw = np.random.default_rng(1)
    centres = 1000 * draw.normal(size=(40, 16))
    x = np.round(centres[np.repeat(np.arange(40), 200)] + draw.normal(size=(8000, 16)))
    tree = CoverTree(x)
    assert sorted(tree.order) == list(range(len(x)))
    for centre, radius, (start, end) in zip(tree.centres, tree.radii, tree.stretches, strict=True):
        assert norms(x[tree.order[start:end]] - centre).max() <= radius + 1e-6
    scored = []

    class Watched(np.ndarray):
        """Notes how many rows are looked up to be scored."""

        def __getitem__(self, key):
            scored.append(len(key) if isinstance(key, np.ndarray) else 0)
            return super().__getitem__(key)

    queries = x[::20]
    best_products(queries, np.arange(400), np.full(400, -1e18), x.view(Watched), np.arange(len(x)) + 1000, tree, 5)
    groups = (CoverTree(queries).children[:, 1] == 0).sum()
    assert 0 < sum(scored) < 0.6 * len(x) * groups


def plain_negatives(rows, every):
    held = whole(rows)
    out = []
    for a, (v, label) in held.items():
        if a % every:
            continue
        scored = sorted((-product(v, w), i, other) for i, (w, other) in held.items() if i != a)
        for positive, p, _ in [(-s, i, o) for s, i, o in scored if o == label][:5]:
            fits = [(i, -s) for s, i, o in scored if o != label and 80 * positive <= -100 * s <= 100 * positive]
            out += [(a, p, rank + 1, i, positive, s) for rank, (i, s) in enumerate(fits[:5])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [32_768, 70])
def test_hard_negatives_equal_scoring_every_pair(spark, block_rows):
    rows = made_up_vectors(700)
    vectors = spark.createDataFrame([*rows, *rows[:30], (9000, [1.0] * 8, None)], SCHEMA).repartition(5)
    got = mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), scale=256, block_rows=block_rows)
    expected = plain_negatives(rows, 10)
    assert len(expected) > 500 and sorted(tuple(r) for r in got.collect()) == expected


def test_hard_negatives_without_candidates(spark):
    alone = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 1)], SCHEMA)
    assert mine_hard_negatives(alone, alone).collect() == []
    nothing = alone.where("vec_id < 0")
    assert mine_hard_negatives(nothing, nothing).collect() == [] == mine_hard_negatives(alone, nothing).collect()


def test_segment_bounds_hold_and_prune():
    draw = np.random.default_rng(2)
    x = np.round(100 * draw.normal(size=(2000, 21)) + 300 * draw.normal(size=(2000, 1)))
    anchors, low, high = x[:3], np.full(3, 1.5e6), np.full(3, 2e6)
    scores = anchors @ x.T
    kept = can_matter(summarise(anchors), summarise(x), low, high)
    assert set(np.flatnonzero(((scores >= 1.5e6) & (scores <= 2e6)).any(axis=0))) <= set(kept)
    assert len(kept) < 1000
