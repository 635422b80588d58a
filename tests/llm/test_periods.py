"""Periodic runs against a comparison of all words at all distances."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from spindex.llm import periods


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        low = None
        for k in range(len(words) - q + 1):
            same = k + q < len(words) and words[k] == words[k + q]
            if same and low is None:
                low = k
            elif not same and low is not None:
                length = k - low + q
                if length >= max(12, 2 * q):
                    found.setdefault((low, length), q)
                low = None
    return sorted((low, q, length) for (low, length), q in found.items())


def expected(docs):
    rows = []
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {k for low, q, length in runs for k in range(low + q, low + length)}
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        low, q, length = min(runs, key=lambda r: (-r[2], r[0], r[1]), default=(None, None, None))
        rows.append((doc, len(runs), low, length, q, 1000 * length // q if runs else None, sha("".join(f"{a},{n},{p}\n" for a, p, n in runs)),
                     sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    return sorted(rows, key=repr)


def made_up_documents():
    """Few distinct words with planted periods of all octaves, next to and inside each other, and odd texts."""
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "a " * 150, "a b " * 6, "a b " * 5 + "a", "é \x0b" * 13]
    for k in range(150):
        words = [rng.choice("abcd"[:2 + k % 3]) + (str(rng.randrange(30)) if k % 2 else "") for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            piece = [rng.choice("ab") + str(rng.randrange(9)) for _ in range(rng.choice([1, 2, 3, 4, 7, 8, 15, 16, 17, 33]))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (piece * 9)[:int(len(piece) * rng.uniform(1.5, 8))]
        texts.append(" ".join(words))
    return [(k, t) for k, t in enumerate(texts)] + [(12, texts[12]), (None, texts[13]), (14, texts[15])]


@pytest.mark.parametrize("tile,long", [(periods.TILE, periods.LONG), (8, periods.LONG), (8, 100)])
def test_runs_equal_plain_comparison(spark, tile, long):
    docs = made_up_documents()
    rows = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, period int, runs string").repartition(3)
    assert sorted(map(tuple, periods.collapse_runs(rows, tile, long).collect()), key=repr) == expected(docs)


def test_fragments_of_small_tiles_cover_each_run():
    rng = random.Random(1)
    for _ in range(300):
        piece = [rng.randrange(1, 5) for _ in range(rng.randrange(1, 12))]
        words = [rng.randrange(1, 5) for _ in range(rng.randrange(30))] + piece * rng.randrange(1, 7) + [rng.randrange(1, 5) for _ in range(20)]
        found = {}
        for tile in periods.tiles(np.array(words, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 8):
            for q, low, high in zip(*map(np.ndarray.tolist, periods.fragments(tile))):
                found.setdefault(q, []).append((low, high))
        runs = {}
        for q in sorted(found):
            at = None
            for low, high in sorted(found[q]) + [(10**9, 0)]:
                if at and low <= at[1]:
                    at = (at[0], max(at[1], high))
                    continue
                if at and at[1] - at[0] >= max(q, 12 - q):
                    runs.setdefault((at[0], at[1] - at[0] + q), q)
                at = (low, high)
        assert sorted((low, q, n) for (low, n), q in runs.items()) == runs_of(words)


def test_no_documents(spark):
    assert periods.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
