"""Pack tokenised documents into training sequences of a fixed size.

Packing works on the histogram of piece lengths, which has at most ``size``
entries however many documents there are. Patterns of up to three lengths that
fill a sequence are enumerated, non-negative least squares finds how often to
repeat each so that together they use up the histogram, and the counts are
rounded down. What is left goes, longest first, where it fits best. The result
is a list of slots, each for a run of pieces of one length; pieces are numbered
within their length and look up their slot, so no task sees more than its own
pieces.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.session import materialize

#: Encoded words that a task remembers.
MEMO_WORDS = 300_000
WORD_END = "</w>"


def _merge_ranks(path: str) -> dict[bytes, int]:
    """Byte strings of the vocabulary and their ids; a final zero byte stands for the end of a word."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {}
    for token, rank in vocabulary.items():
        ends = token.endswith(WORD_END) and token != WORD_END
        if not token.startswith("<|"):
            ranks[bytes(byte[c] for c in token[:len(token) - len(WORD_END) * ends]) + b"\0" * ends] = rank
    return ranks


class WordEncoder:
    """Token ids of words between white space, as little-endian bytes.

    The vocabulary drops white space, so a text's ids are those of its words in
    order, and each word is encoded once. New words of letters, most of all
    words, are merged by tiktoken with the same vocabulary, which gives the
    same ids in a tenth of the time; tokenizers encodes all others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ranks = _merge_ranks(path)
        self.letters = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith(b"\0") and len(token) > 1]] = True
        self.forget()

    def forget(self) -> None:
        """Free the memory of encoded words."""
        self.known = {"": b"", ".": self._ids("."), ",": self._ids(",")}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        known, plain, lower = self.known, [], []
        for word in words:
            stem = word[:-1] if word[-1] in ".," else word
            low = stem.lower()
            # Beyond ASCII, only composed letters whose lower case doesn't depend on their neighbours.
            if stem.isalpha() and (stem.isascii() or low.isalpha() and "\u03a3" not in stem and unicodedata.is_normalized("NFC", stem)):
                plain.append(word)
                lower.append(low)
            else:
                known[word] = self._ids(word)
        if plain:
            ids = np.array(self.letters.encode_ordinary("\0".join(lower) + "\0"), dtype="<u4")
            raw, at = ids.tobytes(), 0
            for word, end in zip(plain, (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()):
                known[word] = raw[at:end] + known[word[-1]] if word[-1] in ".," else raw[at:end]
                at = end

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > MEMO_WORDS:
                self.forget()
                new = set(words).difference(self.known)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int = 1) -> DataFrame:
    """Cut each document's tokens, with ``end_id`` after them, into pieces of at most ``size``.

    ``task`` and ``nth`` number the pieces of one length within a task. Null
    text is an empty document, which has the end token alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # of tasks that this worker ran before
        encoder, task, seen = _encoder(vocabulary), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    n = len(part) // 4
                    rows.append((doc, k, at // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
        encoder.forget()  # the worker goes on to other tasks

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


class Slots(NamedTuple):
    """Places for the pieces number ``first``, ``first + 1`` ... of a length, in sequences that follow each other."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def nnls(a: np.ndarray, b: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """Non-negative x with least |ax - b| (active-set method)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    ata, atb = a.T @ a, a.T @ b
    for _ in range(rounds or 3 * a.shape[0]):
        gain = np.where(used, -np.inf, atb - ata @ x)
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * max(1.0, np.abs(atb).max()):
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            s = np.linalg.lstsq(ata[np.ix_(at, at)], atb[at], rcond=None)[0]
            if s.min() > 0:
                x[:] = 0
                x[at] = s
                break
            low = s <= 0
            step = (x[at][low] / (x[at][low] - s[low] + 1e-300)).min()
            x[at] += step * (s - x[at])
            used[at[x[at] <= 1e-9]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def _patterns(classes: int) -> np.ndarray:
    """All ways to fill ``classes`` units by one, two or three lengths, largest first; 0: unused."""
    return np.array([(a, b, classes - a - b) for a in range(classes, 0, -1) for b in range(min(a, classes - a), -1, -1) if classes - a - b <= b])


def plan(histogram: dict[int, int], size: int, classes: int = 128) -> list[Slots]:
    """Slots for all pieces of a histogram (length: count) in as few sequences as the patterns reach."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    taken, slots, sequences = np.zeros_like(left), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of equal sequences (first, count)

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        slots.append(Slots(length, int(taken[length]), count, sequence, offset))
        taken[length] += count
        left[length] -= count

    def largest(most: int) -> int:
        there = np.flatnonzero(left[1:most + 1])
        return int(there[-1]) + 1 if len(there) else 0

    unit = -(-size // classes)
    full = int(left[size])
    if full:
        place(size, full, 0, 0)
        sequences = full
    of = -(-np.arange(size + 1) // unit)
    pattern = _patterns(-(-size // unit))
    counts = np.bincount(of, left, minlength=of[-1] + 1)[1:]
    matrix = np.zeros((len(counts), len(pattern)))
    for slot in pattern.T:
        np.add.at(matrix, (slot[slot > 0] - 1, np.flatnonzero(slot > 0)), 1)
    for k in np.argsort(-(repeats := np.floor(nnls(matrix, counts)).astype(int)), kind="stable"):
        want = int(repeats[k])
        parts = [int(c) for c in pattern[k] if c]
        while want > 0 and len(parts) > 1:
            chosen, free = [], size
            for i, c in enumerate(parts):
                # The last place takes what fits exactly, if there is such a piece.
                most = free if i == len(parts) - 1 else min(c * unit, free)
                length = largest(most)
                if not length or length <= (c - 2) * unit:
                    break
                chosen.append(length)
                free -= length
            if len(chosen) < len(parts):
                break
            run = min(want, *(int(left[x]) // chosen.count(x) for x in chosen))
            if run == 0:
                break
            offset = 0
            for length in chosen:
                place(length, run, sequences, offset)
                offset += length
            gaps[free].append((sequences, run))
            sequences, want = sequences + run, want - run

    for length in range(size, 0, -1):
        while left[length]:
            fit = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if fit is None:
                each = size // length
                whole, rest = divmod(int(left[length]), each)
                for n, many in ((whole, each), (1, rest)):
                    if n and many:
                        for i in range(many):
                            place(length, n, sequences, i * length)
                        gaps[size - many * length].append((sequences, n))
                        sequences += n
                continue
            first, count = gaps[fit].pop()
            run = min(count, int(left[length]))
            place(length, run, first, size - fit)
            gaps[fit - length].append((first, run))
            if run < count:
                gaps[fit].append((first + run, count - run))
    return slots


def pack(docs: DataFrame, vocabulary: str, size: int = 4096) -> DataFrame:
    """Place all tokens of ``docs`` (``doc_id``, ``text``) in sequences of at most ``size`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Only documents longer than a sequence are cut. Repeated ids and
    null ids are packed like any others; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, vocabulary, size))
    runs = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.withColumn("before", before).drop("n")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = np.array(sorted(plan(histogram, size)), dtype=np.int64).reshape(-1, 5)
    keys = slots[:, 0] << 48 | slots[:, 1]

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nth = b["number"].to_numpy()
            at = np.searchsorted(keys, b["length"].to_numpy() << 48 | nth, side="right") - 1
            sequence, offset = slots[at, 3] + nth - slots[at, 1], slots[at, 4]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(sequence), pa.array(offset)], [*b.schema.names[:-1], "sequence_id", "offset"])

    return (pieces.join(runs, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("number"))
            .mapInArrow(seat, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path())
