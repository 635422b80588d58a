"""Find benchmark items that stand in training documents.

Documents are searched for seeds: every word n-gram of every item, because an
edited copy may have kept any of them. Around a seed hit, Smith-Waterman
alignment of the item with the text scores how much of the item is there, through
words that were changed, added or left out. Ordinary phrases hit too, but most
such texts lack half of the item's words and are passed over before alignment.

Items are taken in blocks of a bounded number of words, each held by all tasks;
documents never move.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N = 3
#: Words of benchmark items that tasks hold at a time.
BLOCK_WORDS = 2_000_000
_LEAK = "struct<item_id:long,score:double,end:long>"
_NOT_WORD = re.compile(r"\W+")


class _Words(dict):
    """Number of each raw word's plain form among the benchmark's words; 0: not there, -1: no letters or digits."""

    def __init__(self, plain: dict[str, int]):
        super().__init__()
        self.plain = plain

    def __missing__(self, raw: str) -> int:
        if len(self) > 500_000:
            self.clear()
        word = _NOT_WORD.sub("", raw.lower())
        self[raw] = number = self.plain.get(word, 0) if word else -1
        return number

    def numbers(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, text.split()), dtype=np.int64)

    def __reduce__(self):
        return _Words, (self.plain,)


class Items:
    """A block of benchmark items with their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        plain: dict[str, int] = {}
        for _, text in items:
            for raw in text.split():
                if word := _NOT_WORD.sub("", raw.lower()):
                    plain.setdefault(word, len(plain) + 1)
        self.words = _Words(plain)
        self.ids = [i for i, _ in items]
        self.texts = [x[x >= 0] for x in (self.words.numbers(t) for _, t in items)]
        grams = [self._grams(t)[0] for t in self.texts]
        self.seeds, inverse = np.unique(np.concatenate([np.empty(0, np.int64), *grams]), return_inverse=True)
        self.owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.places = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]]).astype(np.int64)
        order = np.argsort(inverse, kind="stable")
        self.owners, self.places = self.owners[order], self.places[order]
        self.first = np.searchsorted(inverse[order], np.arange(len(self.seeds) + 1))

    def _grams(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the n-grams whose words are all known, and their places."""
        if len(numbers) < N:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        parts = [numbers[k:len(numbers) - N + 1 + k] for k in range(N)]
        at = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
        key = np.zeros(len(at), dtype=np.int64)
        for p in parts:
            key = key << 21 | p[at]
        return key, at

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which seeds stand in a text, and where."""
        keys, at = self._grams(numbers)
        if not len(keys) or not len(self.seeds):
            return keys[:0], at[:0]
        found = np.searchsorted(self.seeds, keys)
        found[found == len(self.seeds)] = 0
        ok = self.seeds[found] == keys
        return found[ok], at[ok]

    def _likely(self, items: list[int], numbers: np.ndarray, least: float) -> list[int]:
        """Those of the items whose words stand in a text often enough for a score of ``least``."""
        if not items:
            return []
        sizes = np.array([len(self.texts[i]) for i in items])
        there = np.isin(np.concatenate([self.texts[i] for i in items]), numbers)
        shared = np.add.reduceat(there.astype(np.int64), np.cumsum(sizes) - sizes)
        return [items[k] for k in np.flatnonzero(shared >= least * sizes)]

    def leaks(self, text: str, least: float) -> list[dict]:
        """Items that a text holds, each once with its best score (1: word for word) and where that alignment ends."""
        numbers = self.words.numbers(text)
        numbers = numbers[numbers >= 0]
        found, at = self.hits(numbers)
        places: dict[int, set[int]] = {}
        for seed, where in zip(found.tolist(), at.tolist()):
            for k in range(self.first[seed], self.first[seed + 1]):
                item = int(self.owners[k])
                size = len(self.texts[item])
                # Starts in the same stretch of half an item share a window.
                places.setdefault(item, set()).add((where - int(self.places[k])) // max(1, size // 2))
        out = []
        for item in self._likely(list(places), numbers, least):
            words, starts = self.texts[item], places[item]
            half, best = max(1, len(words) // 2), (0.0, 0)
            for s in starts:
                low = max(0, (s - 1) * half)
                window = numbers[low:(s + 2) * half + len(words)]
                if np.isin(words, window).sum() >= least * len(words):
                    score, end = align(words, window)
                    best = max(best, (score / len(words), low + end))
            if best[0] >= least:
                out.append({"item_id": self.ids[item], "score": best[0], "end": best[1]})
        return out


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two number sequences, and where it ends in ``text``.

    A match counts 1; a changed, added or missing word costs 1.
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # gaps along the text
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def compiled(items: DataFrame) -> Iterator[Items]:
    """Blocks of items with their seeds."""
    block, words = [], 0
    for row in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row[0], row[1]))
        words += row[1].count(" ") + 1
        if words >= BLOCK_WORDS:
            yield Items(block)
            block, words = [], 0
    if block:
        yield Items(block)


def leaks_in(text: Column, block: Items, least: float) -> Column:
    """Items of a block that each text holds, as an array of (item_id, score, end)."""
    @F.pandas_udf(f"array<{_LEAK}>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([block.leaks(t or "", least) for t in batch], dtype=object)

    return search(text)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) that it holds.

    ``score`` is the alignment score divided by the item's words, at least
    ``least``; ``end`` counts the document's words up to the end of the copy.
    A copy has at least three words in a row as they stand in the item. Null and
    empty texts, and items of fewer than three words, match nothing.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end long")
    for block in compiled(items):
        found = found.unionByName(docs.select("doc_id", F.explode(leaks_in(F.col("text"), block, least)).alias("leak")).select("doc_id", "leak.*"))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no item, with their columns."""
    columns = docs.columns
    for block in compiled(items):
        docs = docs.where(F.size(leaks_in(F.col("text"), block, least)) == 0)
    return docs.select(*[f"`{c}`" for c in columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
