"""Exact search for the vectors with the greatest inner product.

Vectors are quantised to integers, their impacts. Within a batch of vectors the
postings, single components, are split into segments by size, greatest first,
and scored one segment at a time for many queries together. What the smaller
segments can still add is bounded by the length of the rest of each vector.
Scoring stops once that bound proves which few vectors can be among the best;
these are then scored exactly. Without such a proof all segments are scored, so
no result depends on a guess.

Queries come in blocks that every task holds; each task keeps its best results
for each query, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.session import materialize

#: Queries that tasks hold at a time, and how many of them are scored together.
BLOCK, TOGETHER = 8192, 256
_NONE = np.iinfo(np.int64).min


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def impacts(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of each component; missing ones are 0, those beyond ``width`` are left out."""
    sizes = np.asarray(vectors.value_lengths())
    flat = np.floor(scale * np.asarray(vectors.flatten(), dtype=np.float64))
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ok = column < width
    out[row[ok], column[ok]] = flat[ok]
    return out


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of matching rows, whole numbers; beyond 64 bits the nearest that fits."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**53:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    big = np.iinfo(np.int64)
    return np.array([min(max(sum(int(a) * int(b) for a, b in zip(q, v)), big.min + 1), big.max) for q, v in zip(queries, vectors)], dtype=np.int64)


def possible_members(queries: np.ndarray, segments: list[np.ndarray], rests: list[np.ndarray], floor: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Pairs (query, vector) that may be among the k best, a mask without false negatives.

    ``segments`` are the vectors' postings by descending size, ``rests`` the
    length of what is left of each vector after each; ``floor`` is a score that
    k vectors of earlier batches are known to reach. ``own`` marks the pairs of
    the same id, which are no members and must not raise the bound.
    """
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))[:, None].astype(queries.dtype)
    score = np.zeros((len(queries), len(segments[0])), dtype=queries.dtype)
    floor = floor[:, None]
    for segment, rest in zip(segments, rests):
        score += queries @ segment.T
        slack = lengths * rest * 1.0001 + (rest > 0)
        low = score - slack
        low[own] = -np.inf
        if low.shape[1] > k:
            kth = np.partition(low, low.shape[1] - k - 1, axis=1)[:, low.shape[1] - k - 1:].min(axis=1, keepdims=True)
            floor = np.maximum(floor, kth)
        open_ = (score + slack >= floor) & ~own
        if open_.sum() <= 4 * k * len(queries):
            break
    return open_


class Best:
    """The k best vectors of each query so far: greatest score, then smallest id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        self.floor = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        largest = np.abs(vectors).max(initial=0)
        exact = np.abs(self.queries).max(initial=0) * largest * vectors.shape[1]
        kind = np.float32 if exact < 2**24 else np.float64
        segments, rests, left = [], [], vectors.astype(kind)
        while True:
            largest /= 2
            segment = np.where(np.abs(left) > largest, left, 0) if largest >= 1 and exact < 2**53 else left
            left = left - segment
            segments.append(segment)
            rests.append(np.sqrt((left.astype(np.float64) ** 2).sum(axis=1)).astype(kind))
            if not left.any():
                break
        for at in range(0, len(self.ids), TOGETHER):
            part = slice(at, at + TOGETHER)
            own = self.ids[part][:, None] == ids
            if exact < 2**53:
                query, vector = np.nonzero(possible_members(self.queries[part].astype(kind), segments, rests, self.floor[part].astype(kind), own, self.k))
            else:
                query, vector = np.nonzero(~own)
            scores = np.concatenate([np.empty(0, np.int64), *[exact_scores(self.queries[part][query[i:i + 65536]], vectors[vector[i:i + 65536]]) for i in range(0, len(query), 65536)]])
            ends = np.searchsorted(query, np.arange(len(self.ids[part]) + 1))
            for q in np.flatnonzero(np.diff(ends)):
                of = slice(ends[q], ends[q + 1])
                self._merge(at + q, scores[of], ids[vector[of]])

    def _merge(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.found[q][0], scores]), np.concatenate([self.found[q][1], ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[q] = scores[order], ids[order]
        if len(order) == self.k:
            self.floor[q] = scores[order[-1]]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(s) for s, _ in self.found]
        scores, ids = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*self.found))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, sizes)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])


def _blocks(queries: DataFrame) -> Iterator[list]:
    block = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def search(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 64.0) -> DataFrame:
    """The k best of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``).

    Rows ``query_id, rank, vec_id, score``, ties by smaller ``vec_id``. A query
    doesn't find its own id, and one given twice is answered once. Rows without
    an id, or whose vector is null or holds null or non-finite components, take
    no part; a shorter vector counts as ending in zeros.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))

    vectors = clean(vectors)
    results = []
    for block in _blocks(clean(queries).dropDuplicates(["vec_id"])):
        width = max(1, *(len(r[1]) for r in block))
        asked = impacts(pa.array([r[1] for r in block], pa.list_(pa.float64())), width, scale)
        names = np.array([r[0] for r in block], dtype=np.int64)

        def score(batches: Iterator[pa.RecordBatch], names: np.ndarray = names, asked: np.ndarray = asked) -> Iterator[pa.RecordBatch]:
            best = Best(names, asked, k)
            for batch in batches:
                if batch.num_rows:
                    best.add(batch["vec_id"].to_numpy(), impacts(batch["embedding"], asked.shape[1], scale))
            yield best.rows()

        results.append(materialize(vectors.mapInArrow(score, "query_id long, vec_id long, score long")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for r in results:
        found = found.unionByName(r)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(vectors.where("vec_id % 20 = 0"), vectors, 20)
