"""Benchmark items are found in texts, edited or not, and clean texts are left alone."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spindex.llm import leaks


def made_up_items() -> list[tuple[int, str]]:
    rng = random.Random(9)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "ll", "m")]
    return [(k, " ".join(rng.choice(words) for _ in range(rng.choice([8, 15, 40, 80])))) for k in range(60)]


def plain_text(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(["the", "of", "and", "to", "ban", "der", "fill", "gust", "mor"]) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Documents by id, and the item that each holds (none: clean)."""
    rng, items = random.Random(10), made_up_items()
    docs, held = [], {}
    for k in range(150):
        words = plain_text(rng, rng.choice([0, 5, 300, 4000]))
        if k % 2:
            item, text = items[k % len(items)]
            copy = text.split()
            for _ in range(len(copy) // 10 if k % 3 else 0):  # changed, missing and added words
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], ["changed"], [copy[at], "added"]])
            if k % 5 == 0:
                copy = [w.upper() + "," for w in copy]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            held[k] = item
        docs.append((k, " ".join(words)))
    return docs, held


def test_copies_are_found_and_clean_texts_stay(spark, corpus):
    docs, held = corpus
    rows = spark.createDataFrame([(d, t, "own", 0.0) for d, t in [*docs, (900, None), (901, "")]], "doc_id long, text string, item_id string, score double").repartition(4)
    items = spark.createDataFrame([*made_up_items(), (900, None), (901, ""), (902, "the of")], "item_id long, text string")
    found = leaks.find_leaks(rows, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == set(held.items())
    assert all(r["score"] >= 0.5 for r in found)
    kept = leaks.without_leaks(rows, items)
    assert kept.columns == rows.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs if d not in held} | {900, 901}


def test_heavily_edited_copies_are_found(spark):
    """15 to 25 % of the words replaced, evenly spread, and several copies of the same version."""
    rng, docs, held = random.Random(12), [], set()
    items = [(k, t) for k, t in made_up_items() if len(t.split()) > 8]
    for item, text in items:
        copy = text.split()
        step = rng.choice([4, 5, 6])
        copy[step - 1::step] = ["replaced"] * len(copy[step - 1::step])
        for _ in range(3):
            held.add((len(docs), item))
            docs.append((len(docs), " ".join([*plain_text(rng, 50), *copy, *plain_text(rng, 50)])))
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == held


def test_blocks_of_items_give_the_same(spark, corpus, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_WORDS", 900)
    docs, held = corpus
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(made_up_items(), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == set(held.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert leaks.find_leaks(docs, items).count() == 1
    assert leaks.find_leaks(docs.limit(0), items).count() == 0
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0
    assert leaks.without_leaks(docs, items.limit(0)).count() == 1


def by_table(item: list[int], text: list[int]) -> int:
    score = np.zeros((len(item) + 1, len(text) + 1), dtype=int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            score[i, j] = max(0, score[i - 1, j - 1] + (1 if a == b else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
    return int(score.max())


def test_alignment_equals_the_full_table():
    rng = random.Random(11)
    for _ in range(60):
        item, text = ([rng.randrange(5) for _ in range(rng.randrange(25))] for _ in range(2))
        assert leaks.align(np.array(item, dtype=int), np.array(text, dtype=int))[0] == by_table(item, text)
