"""Cut passages that stand in an earlier document too.

Of any 13 words in a row, seven fill a block whose place in the text is a
multiple of seven. So each document is indexed by such blocks alone, and every
rolling window of seven words probes them. A block that no other window equals
can't be part of a repeated passage. From the blocks that were hit, matches are
extended to all 13-word windows around them, and windows that follow each other
make up the longest repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.words import CHUNK, KEY, Marks, hashed_texts, keyed, kept_words, mixed, rolling, with_found
from spindex.session import materialize

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
#: Bits of the filter for blocks that were hit.
FILTER_BITS = 27


def _cuts(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """Where sorted hashes change from one task to the next."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32), np.arange(tasks + 1))


def _places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of texts that follow each other: its text, its place there, and how many words follow from it on."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    at = np.arange(len(text)) - np.repeat(ends - sizes, sizes)
    return text, at, sizes[text] - at


def _ends_of_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are the first and the last of a run of equal ones."""
    change = sorted_values[1:] != sorted_values[:-1]
    one = np.ones(min(1, len(sorted_values)), dtype=bool)
    return np.append(one, change), np.append(change, one)


def _later(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows, ordered by hash and then ``doc_id``, an earlier document has too."""
    first = np.flatnonzero(_ends_of_runs(windows)[0])
    return ids > np.repeat(ids[first], np.diff(np.append(first, len(ids))))


def _hit_blocks(docs: DataFrame, tasks: int, chunk: int) -> DataFrame:
    """Hashes of blocks that a second window equals: ``block``, with 31 leading bits in use.

    A task sends a hash twice at most, whatever number of texts has it.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sizes, words in hashed_texts(batches, chunk):
            windows = rolling(words, BLOCK)
            _, at, left = (x[:len(windows)] for x in _places(sizes))
            windows = np.sort((windows & ~np.uint64(1) | (at % BLOCK == 0).astype(np.uint64))[left >= BLOCK])  # the last bit tells blocks
            first, last = _ends_of_runs(windows >> np.uint64(1))
            windows = windows[first | last]
            cuts = _cuts(windows, tasks)
            rows = [(k, windows[a:b].astype(np.uint32).tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["task", "windows"])

    def meet(table: pa.Table) -> pa.Table:
        windows = np.sort(np.concatenate([np.frombuffer(w.as_py(), np.uint32) for w in table["windows"]]))
        first, last = _ends_of_runs(windows >> np.uint32(1))
        hit = windows[last & ~first & (windows & np.uint32(1) == 1)]
        return pa.table({"block": (hit.astype(np.uint64) << np.uint64(32)).view(np.int64)})

    return docs.select("text").mapInArrow(probe, "task int, windows binary").groupBy("task").applyInArrow(meet, "block long")


def _repeated_windows(docs: DataFrame, blocks: Marks, tasks: int, chunk: int) -> DataFrame:
    """Words that windows of earlier documents cover: text key, ``low``, ``high``; ranges may touch or overlap.

    A window goes to the task that the smallest hash of its blocks names, so
    windows next to each other mostly meet in one task. Where texts of one task
    share a window, only the earliest text is compared with those of other tasks.
    """
    kinds = {"windows": np.uint64, "at": np.uint32, "doc": np.uint32, "ids": np.int64, "keys": np.int64}

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, sizes, words in hashed_texts(batches, chunk):
            ids, keys, known = table["doc_id"].fill_null(0).to_numpy(), table[KEY].to_numpy(), table["doc_id"].is_valid().to_numpy()
            text, at, left = _places(sizes)
            halves = rolling(words, BLOCK)
            hit = np.flatnonzero((at % BLOCK == 0) & (left >= BLOCK) & known[text])
            hit = hit[blocks.has(halves[hit] >> np.uint64(1) << np.uint64(33))]
            back = np.arange(BLOCK)
            start = (hit[:, None] - back)[(at[hit][:, None] >= back) & (left[hit][:, None] + back >= WINDOW)]
            windows = mixed(halves[start], halves[start + WINDOW - BLOCK])
            least = np.minimum.reduce([halves[start + k] for k in range(BLOCK)])
            to = mixed(least, least)
            order = np.lexsort((ids[text[start]], windows, to))
            start, windows, to = start[order], windows[order], to[order]
            later = _later(windows, ids[text[start]])
            first, windows, cuts = start[~later], windows[~later], _cuts(to[~later], tasks)
            parts = [(k, first[a:b], windows[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if later.any():
                parts.append((int(keys[0]) % tasks, start[later], windows[:0]))
            for task, start, windows in parts:
                docs, doc = np.unique(text[start], return_inverse=True)
                row = {"windows": windows, "at": at[start], "doc": doc, "ids": ids[docs], "keys": keys[docs]}
                yield pa.RecordBatch.from_pylist([{"task": task} | {c: row[c].astype(kind).tobytes() for c, kind in kinds.items()}], schema)

    def compare(table: pa.Table) -> pa.Table:
        found, open_ = [], []
        for row in table.select(list(kinds)).to_pylist():
            windows, at, doc, ids, keys = (np.frombuffer(row[c], kind) for c, kind in kinds.items())
            (open_ if len(windows) else found).append((windows, ids[doc], at, keys[doc]))
        if open_:
            windows, ids, at, keys = map(np.concatenate, zip(*open_))
            order = np.lexsort((ids, windows))
            later = order[_later(windows[order], ids[order])]
            found.append((windows[:0], ids[:0], at[later], keys[later]))
        _, _, at, keys = map(np.concatenate, zip(*found))
        order = np.lexsort((at, keys))
        at, keys = at[order].astype(np.int32), keys[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (np.diff(at) > WINDOW))[:len(at)]
        return pa.table({KEY: keys[new], "low": at[new], "high": at[np.append(new[1:], True)[:len(at)]] + np.int32(WINDOW)})

    schema = pa.schema([("task", pa.int32()), *((c, pa.binary()) for c in kinds)])
    return docs.mapInArrow(extend, "task int, " + ", ".join(f"{c} binary" for c in kinds)).groupBy("task").applyInArrow(compare, f"{KEY} long, low int, high int")


def without_repeats(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Cut from each document (``doc_id``, ``text``) all words that a repeated window covers.

    A window is repeated if its 13 words also stand in a document with a smaller
    ``doc_id``, as the texts were before any cut. Returns ``doc_id``, numbers of
    words and of cut words, and a digest of the words kept, joined by spaces.
    Words count exactly as written. Null texts have no words. Repeated rows are
    all returned and don't count as earlier than each other; rows without a
    ``doc_id`` neither lose words nor make others lose some. ``chunk`` is the
    number of words that a task holds at a time.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = keyed(docs)
    blocks = Marks(_hit_blocks(docs, tasks, chunk), FILTER_BITS)
    covered = materialize(_repeated_windows(docs, blocks, tasks, chunk))
    found = covered.groupBy(KEY).agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    kept = with_found(docs, found).select("doc_id", kept_words(F.col("text"), F.col("lows"), F.col("highs")).alias("kept"))
    return kept.select("doc_id", "kept.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that earlier documents have."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
