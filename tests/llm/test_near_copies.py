"""Near-copy components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from spindex.llm import near_copies
from spindex.llm.graph import components


def shingles(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def by_pairs(docs: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    sets = [shingles(t) for _, t in docs]
    parent = list(range(len(docs)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    smallest = {}
    for k, (doc, _) in enumerate(docs):
        smallest[root(k)] = min(doc, smallest.get(root(k), doc))
    return sorted((doc, len(sets[k]), smallest[root(k)]) for k, (doc, _) in enumerate(docs))


def made_up_documents() -> list[tuple[int, str | None]]:
    """Random words with exact copies, copies at all distances around the limit, chains and odd texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(40))
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "Ärger one two three", "ärger one two three",
                               "a b c d e f", "a b c d e f", "x " * 500, "x " * 7]
    for size in (5, 6, 12, 40, 45, 90, 200):
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 4, 5, 8):
            base = list(base) if rng.random() < 0.5 else base
            for _ in range(edits):
                base[rng.randrange(size)] = word()
            texts.append(" ".join(base).upper() if edits == 1 else " ".join(base))
        texts.append(" ".join(base[: size * 9 // 10]))
    common = [word() for _ in range(30)]
    texts += [" ".join([word() for _ in range(60)] + common) for _ in range(40)]
    return [(1000 - 3 * k, t) for k, t in enumerate(texts)]


def test_components_equal_all_pairs(spark):
    docs = made_up_documents()
    found = near_copies.link_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect())) == by_pairs(docs)


def test_components_equal_all_pairs_whatever_the_block_size(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 3)
    docs = made_up_documents()
    found = near_copies.link_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == by_pairs(docs)


def test_one_document_of_each_component_stays(spark):
    docs = made_up_documents()
    rows = spark.createDataFrame([(d, t, "own", d) for d, t in docs], "doc_id long, text string, component_id string, set_id long")
    kept = near_copies.without_copies(rows)
    assert kept.columns == rows.columns
    blank = {d for d, n, _ in by_pairs(docs) if not n}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, n, c in by_pairs(docs) if n} | blank)


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six"
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    assert sorted((r[0] or 0, r[1], r[2]) for r in near_copies.link_copies(rows).collect()) == [(0, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert near_copies.without_copies(rows).count() == 1
    assert near_copies.link_copies(rows.limit(0)).count() == 0
    assert near_copies.without_copies(rows.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 301), (301, 300)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    groups = {}
    for node, label in found.collect():
        groups.setdefault(label, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 160)), [300, 301]]


def test_only_sets_with_a_possible_copy_stay_in_a_cluster_that_a_passage_chains(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 3)
    rng = np.random.default_rng(4)
    grams = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    passage, text = grams(60), grams(300)
    found = [np.unique(np.append(passage, grams(300))) for _ in range(30)] + [np.unique(text[:295]), np.unique(text[5:])]
    ids = [near_copies._set_id(g) for g in found]
    sets = spark.createDataFrame([(i, len(g), g.tobytes()) for i, g in zip(ids, found)] * 2, "set_id long, n long, grams binary")
    sizes = spark.createDataFrame([(i, len(g), 7) for i, g in zip(ids, found)], "set_id long, n long, label long")
    assert {r["set_id"] for r in near_copies._without_chains(sets, sizes, 4).collect()} == set(ids[-2:])


def test_sets_that_are_not_wanted_are_dropped_before_any_shuffle(spark, capsys):
    sets = spark.range(10_000).select("id", F.xxhash64("id").alias("set_id"))
    kept = near_copies._maybe_among(sets, sets.where("id < 10").select("set_id"))
    kept.explain()
    assert "Exchange" not in capsys.readouterr().out
    ids = {r["id"] for r in kept.collect()}
    assert ids >= set(range(10)) and len(ids) < 20
