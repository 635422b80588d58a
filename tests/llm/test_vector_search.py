"""Vector search against the full matrix of scores."""

from __future__ import annotations

import math
import random

from spindex.llm import vector_search


def by_all_pairs(rows: list[tuple], k: int) -> list[tuple[int, int, int, int]]:
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in good:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in good if j != i)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


def search(spark, rows: list[tuple], k: int):
    vectors = spark.createDataFrame([(i, v, "own") for i, v in rows], "vec_id long, embedding array<float>, score string").repartition(4)
    found = vector_search.search(vectors.where("vec_id % 20 = 0"), vectors, k)
    return sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found.collect())


def test_equals_all_pairs_with_ties_copies_and_odd_vectors(spark):
    rng = random.Random(4)
    half = lambda: rng.randrange(-8, 9) / 8  # exact in floats, so that many scores are equal
    rows = [(k, [half() for _ in range(16)]) for k in range(400)]
    rows += [(k, rows[0][1]) for k in range(400, 500)] + [(k, [0.0] * 16) for k in range(500, 520)]
    rows += [(520, None), (521, [None] * 16), (540, [float("nan")] * 16), (541, [float("inf")] + [0.0] * 15), (560, [100.0] * 16), (561, [-1e-9] * 16)]
    assert search(spark, rows, 20) == by_all_pairs(rows, 20)


def test_repeated_rows_of_a_query_hide_no_neighbours(spark):
    rng = random.Random(5)
    rows = [(0, [9.0] * 8)] + [(k, [rng.random() for _ in range(8)]) for k in range(1, 400) if k % 20]
    assert search(spark, rows + rows[:1] * 200, 5) == by_all_pairs(rows, 5)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, -0.5]), (20, [3.0, 0.0])]
    assert search(spark, rows, 20) == by_all_pairs(rows, 20)
    assert search(spark, rows[:1], 20) == []
    assert search(spark, [(1, None)], 20) == []


def test_scores_beyond_exact_floats(spark):
    rows = [(k, [float(2 ** 24 + 2 * k), float(-k)]) for k in range(30)]
    assert search(spark, rows, 5) == by_all_pairs(rows, 5)


def test_query_blocks_give_the_same(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(k, [rng.gauss(0, 1) for _ in range(8)]) for k in range(300)]
    whole = search(spark, rows, 7)
    monkeypatch.setattr(vector_search, "BLOCK", 4)
    assert search(spark, rows, 7) == whole
