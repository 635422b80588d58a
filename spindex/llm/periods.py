"""Find periodic runs in texts: stretches of words that repeat themselves at once.

Periods are searched by octaves, from P up to 2P words. For an octave a text is
cut into tiles with a boundary every P words. A run with a period of the octave
is long enough to reach over a boundary. There, Z-functions in both directions
tell for every period how far the words equal those one period later. Tiles are
solved by themselves, and fragments of longer runs are stitched by text and
period.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindex.llm.words import KEY, hashed_texts, keyed, kept_words, mixed, rolling, with_found
from spindex.session import materialize

#: Words of the shortest run.
LEAST = 12
#: Words of a tile, if its octave doesn't need more.
TILE = 1 << 14
#: The tiles of texts with more characters than this are dealt to all tasks.
LONG = 1_000_000


class Tile(NamedTuple):
    """Words from a place in a text on. Places of the first ``size`` words are compared with those a period later."""

    octave: int
    at: int
    size: int
    words: np.ndarray


def tiles(words: np.ndarray, least_size: int = TILE) -> Iterator[Tile]:
    """The tiles of a text for each octave that can have runs in it.

    A run repeats LEAST / 2 words after one period, so the greatest distance
    between two places of such a piece bounds the periods.
    """
    if len(words) < LEAST:
        return
    pieces = rolling(words, LEAST // 2)
    order = np.argsort(pieces, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(pieces[order]) != 0))
    widest = int((order[np.append(new[1:], len(order)) - 1] - order[new]).max())
    octave = 1
    while octave <= min(widest, len(words) // 2):
        size = max(octave, least_size // octave * octave)
        for at in range(0, len(words) - octave, size):
            yield Tile(octave, at, size, words[at:at + size + 2 * octave])
        octave *= 2


def fragments(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods, starts and ends of stretches whose words equal those one period later.

    Only those are given that are long enough for a run, or reach an end of the tile.
    """
    octave, at, size, words = tile
    size = min(size, -(-len(words) // octave) * octave)
    filler = np.arange(size + 4 * octave + 1 - len(words), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(1)  # equals nothing
    levels = [np.append(words, filler)]
    while 2 ** len(levels) <= octave:
        half = 2 ** (len(levels) - 1)
        levels.append(mixed(levels[-1][:-half], levels[-1][half:]))
    period = np.arange(octave, 2 * octave)[:, None]
    bounds = np.arange(0, size + 1, octave)[None, :]

    def equal(forth: bool) -> np.ndarray:
        """Z-function: equal words from each boundary on, or back from it, up to the next boundary."""
        z = np.zeros((octave, bounds.shape[1]), dtype=np.int64)
        for k in range(len(levels) - 1, -1, -1):
            step = 2 ** k
            start = bounds + z if forth else np.maximum(bounds - z - step, 0)
            z += step * ((z + step <= octave) & (levels[k][start] == levels[k][start + period]))
        return z

    after, before = equal(True), equal(False)
    after[:, -1], before[:, 0] = 0, 0
    whole = after[:, :-1] == octave
    edge = np.zeros((octave, 1), dtype=bool)
    starts = (bounds - before)[~np.hstack([edge, whole])]
    ends = (bounds + after)[~np.hstack([whole, edge])]
    periods = np.repeat(period[:, 0], (~np.hstack([edge, whole])).sum(axis=1))
    keep = (ends > starts) & ((ends - starts >= np.maximum(periods, LEAST - periods)) | (starts == 0) & (at > 0) | (ends == size))
    return periods[keep], starts[keep] + at, ends[keep] + at


_FRAGMENT = f"{KEY} long, period long, low long, high long"


def _fragment_rows(keys: list[int], found: list[tuple]) -> pa.RecordBatch:
    key = np.repeat(np.array(keys, dtype=np.int64), [len(f[0]) for f in found])
    columns = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (key, *columns)], [KEY, "period", "low", "high"])


def _text_tiles(table: pa.Table, sizes: np.ndarray, words: np.ndarray, least_size: int) -> Iterator[tuple[int, Tile]]:
    for key, own in zip(table[KEY].to_pylist(), np.split(words, np.cumsum(sizes)[:-1])):
        for tile in tiles(own, least_size):
            yield key, tile


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        yield _fragment_rows([r[KEY] for r in rows], [fragments(Tile(r["octave"], r["at"], r["size"], np.frombuffer(r["words"], np.uint64))) for r in rows])


def periodic_runs(docs: DataFrame, least_size: int = TILE, long: int = LONG) -> DataFrame:
    """All runs of keyed texts: text key, ``start``, ``length``, ``period``, in words.

    A run is a stretch of at least LEAST words and two periods that keeps its
    smallest period and can't be made longer. Tiles of texts with more than
    ``long`` characters are dealt to all tasks, others are solved where they are.
    """
    def cut_and_solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in hashed_texts(batches):
            found = [(key, fragments(tile)) for key, tile in _text_tiles(*texts, least_size)]
            yield _fragment_rows([k for k, _ in found], [f for _, f in found])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in hashed_texts(batches):
            for key, t in _text_tiles(*texts, least_size):
                yield pa.RecordBatch.from_pylist([{KEY: key, "octave": t.octave, "at": t.at, "size": t.size, "words": t.words.tobytes()}])

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_long = F.coalesce(F.length("text") > long, F.lit(False))
    found = docs.where(~is_long).mapInArrow(cut_and_solve, _FRAGMENT).unionByName(
        docs.where(is_long).mapInArrow(cut, f"{KEY} long, octave long, at long, size long, words binary").repartition(tasks).mapInArrow(_solve, _FRAGMENT))
    order = Window.partitionBy(KEY, "period").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (found.withColumn("new", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int"))
                 .withColumn("nth", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy(KEY, "period", "nth").agg(F.min("low").alias("start"), F.max("high").alias("high")))
    length = F.col("high") - F.col("start")
    runs = stretches.where(length >= F.greatest("period", F.lit(LEAST) - F.col("period"))).select(KEY, "start", (length + F.col("period")).alias("length"), "period")
    return runs.groupBy(KEY, "start", "length").agg(F.min("period").alias("period"))  # multiples of a period are periods too


def collapse_runs(docs: DataFrame, least_size: int = TILE, long: int = LONG) -> DataFrame:
    """Reduce the periodic runs of each document (``doc_id``, ``text``) to their first period.

    Returns ``doc_id``, the number of runs, the longest run (of equal ones the
    first, then that of the smallest period) with its exponent in thousandths,
    and digests of all runs and of the words kept, joined by spaces. Null and
    empty texts have no words and no runs; repeated rows are all returned.
    """
    docs = keyed(docs)
    runs = materialize(periodic_runs(docs, least_size, long))
    listed = runs.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    each = lambda value: F.transform("runs", value)
    longest = F.array_min(each(lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    place = lambda c: c.cast("int")
    kept: Column = kept_words(F.col("text"), each(lambda r: place(r["start"] + r["period"])), each(lambda r: place(r["start"] + r["length"])))
    found = with_found(docs, listed).withColumn("kept", kept).withColumn("longest", longest)
    return found.select("doc_id", F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"), F.col("longest.start"), (-F.col("longest.l")).alias("length"),
                        F.col("longest.period"), F.floor(-1000 * F.col("longest.l") / F.col("longest.period")).alias("exponent_milli"),
                        F.sha2(F.coalesce(F.array_join(each(line), ""), F.lit("")), 256).alias("runs_sha256"), F.col("kept.kept_sha256").alias("collapsed_sha256"))
