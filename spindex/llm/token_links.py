"""Align the tokens that two tokenizers make of the same texts.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) cut a text
differently. Both report where a token lies in the text: A in characters, B in
bytes. These spans are coarse cuts: a character that takes several tokens has
one span for all of them. There the tokens' own bytes tell where each ends.

Neither vocabulary joins a word with the white space after it, so a text falls
into stretches that begin with white space and are aligned by themselves. A
task aligns each distinct stretch once, all new ones of many texts together.

How many documents hold a pair of linked tokens is counted over the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.session import materialize

#: Stretches that a task remembers, and texts that it aligns together.
MEMO, TOGETHER = 400_000, 1000
#: Pair counts up to this number go to all tasks (16 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

#: White space and what follows it, up to the next space or line end after a word.
_STRETCH = re.compile(r"[ \n]\s*\S*(?:(?![ \n])\s+\S*)*")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Tokens(NamedTuple):
    """Token ids and the bytes where the tokens end."""

    ids: np.ndarray
    ends: np.ndarray


class Vocabulary:
    """The bytes of each token, and how to tell where tokens end."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.sizes = tokens, np.array([len(t) for t in tokens])

    def place(self, ids: np.ndarray, coarse: np.ndarray, sure: np.ndarray, data: bytes) -> Tokens | None:
        """Tokens with the ends that spans give where they are sure, else by their own bytes; None if the bytes aren't those of the text."""
        own = np.cumsum(self.sizes[ids])
        ends = np.where(sure, coarse, own)
        return Tokens(ids, ends) if (ends == own).all() and b"".join(map(self.tokens.__getitem__, ids.tolist())) == data else None


def _grow(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.concatenate([a, b.astype(a.dtype)])


class Aligner:
    """Aligns texts under the two vocabularies; remembers stretches it has seen."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=pieces)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {k for k, t in self.a.get_added_tokens_decoder().items() if t.special}
        size = max(self.a.get_vocab().values()) + 1
        self.a_bytes = Vocabulary([b"" if k in special else bytes(map(byte.__getitem__, self.a.id_to_token(k))) for k in range(size)])
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = Vocabulary([bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in names])
        self.is_byte = np.array([bool(_BYTE.fullmatch(p)) for p in names])
        if any(re.search(r"[^▁]▁|\n", p) for p in names):
            raise ValueError(f"{pieces} has pieces that reach over white space")
        self.numbers = [str(k) for k in range(max(size, len(names)))]
        self.digits = np.array([len(n) for n in self.numbers])
        self.forget()

    def forget(self) -> None:
        """Free the memory of stretches."""
        self.known: dict[str, int] = {}  # -1: a vocabulary doesn't give its bytes back
        self.groups: list[str] = []
        self.counts = np.empty((0, 3), np.int64)  # A tokens, B tokens and groups of each stretch
        self.first, self.pairs = np.zeros(1, np.int64), np.empty(0, np.int64)  # linked pairs (a * size of B + b), by stretch

    def _a_tokens(self, text: str, data: bytes) -> Tokens | None:
        """Tokens by their character spans; those that share a character are told apart by their bytes."""
        found = self.a.encode(text, add_special_tokens=False)
        at = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))  # bytes where characters begin
        spans = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
        alone = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        return self.a_bytes.place(np.array(found.ids), at[spans[:, 1]], alone, data)

    def _b_tokens(self, text: str, data: bytes) -> Tokens | None:
        """Tokens by their byte spans; byte tokens, which share the span of a character, are one byte each."""
        if text == " ":
            return Tokens(np.array([self.b.piece_to_id("▁")]), np.array([1]))
        spaced = text[0] == " "  # the vocabulary adds a space in front itself
        pieces = self.b.encode(text[1:] if spaced else text, return_type="proto").pieces
        spans = np.array([(p.id, p.end) for p in pieces], dtype=np.int64).reshape(-1, 2)[0 if spaced else 1:]
        return self.b_bytes.place(spans[:, 0], spans[:, 1] + spaced, ~self.is_byte[spans[:, 0]], data)

    def _learn(self, new: list[str]) -> None:
        """Align stretches as one text."""
        text = "".join(new)
        data = text.encode(errors="replace")
        a, b = self._a_tokens(text, data), self._b_tokens(text, data)
        if a is None or b is None:
            if len(new) == 1:
                self.known[text] = -1
            else:
                self._learn(new[:len(new) // 2])
                self._learn(new[len(new) // 2:])
            return
        ends = np.cumsum([len(s) if s.isascii() else len(s.encode()) for s in new])
        of = lambda places: np.searchsorted(ends, places)
        cuts = np.intersect1d(a.ends, b.ends)
        steps = np.union1d(a.ends, b.ends)  # up to each of these from the one before, one token of A lies over one of B
        links = a.ids[np.searchsorted(a.ends, steps)] * len(self.is_byte) + b.ids[np.searchsorted(b.ends, steps)]
        counts = np.stack([np.bincount(of(x), minlength=len(new)) for x in (a.ends, b.ends, cuts)], axis=1)

        ids, places = np.append(a.ids, b.ids), np.append(a.ends, b.ends)
        side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
        group = np.searchsorted(cuts, places)
        order = np.argsort(2 * group + side, kind="stable")
        mark = np.where(cuts[group] == places, 1 + side, 0)[order]
        written = "".join([self.numbers[i] + ",|;"[m] for i, m in zip(ids[order].tolist(), mark.tolist())])
        last = np.cumsum(self.digits[ids[order]] + 1)[np.flatnonzero(np.append(np.diff(of(places[order])), 1))].tolist()

        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += [written[i:j] for i, j in zip([0, *last], last)]
        self.counts = np.concatenate([self.counts, counts])
        self.first = _grow(self.first, self.first[-1] + np.cumsum(np.bincount(of(steps), minlength=len(new))))
        self.pairs = _grow(self.pairs, links)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of A tokens, B tokens and groups of each text, its groups, and its distinct linked pairs: text, pair, times."""
        parts = [_STRETCH.findall(" " + t) if t else [] for t in texts]
        new = set().union(*parts).difference(self.known)
        if len(self.known) + len(new) > MEMO:
            self.forget()
            new = set().union(*parts)
        words = [s for s in new if not s[-1].isspace()]
        for at in range(0, len(words), 2000):
            self._learn(words[at:at + 2000])
        for space in new.difference(words):  # ends a text, so nothing may follow
            self._learn([space])
        found = [list(map(self.known.__getitem__, p)) for p in parts]
        found = [[] if -1 in f else f for f in found]
        groups = ["".join(map(self.groups.__getitem__, f))[:-1] for f in found]
        text, part = np.repeat(np.arange(len(texts)), list(map(len, found))), np.array([k for f in found for k in f], dtype=np.int64)
        counts = np.stack([np.bincount(text, self.counts[part, k], len(texts)) for k in range(3)], axis=1).astype(np.int64)
        low, n = self.first[part], self.first[part + 1] - self.first[part]
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        codes = len(self.numbers) * len(self.is_byte)
        pairs, times = np.unique(np.repeat(text, n) * codes + self.pairs[at], return_counts=True)
        return counts, groups, pairs // codes, pairs % codes, times


@functools.cache
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's numbers, a digest of its groups, and its distinct linked pairs (``a``, ``b``, ``times``)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for part in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            counts, groups, text, pairs, times = aligner.align(part["text"].to_pylist())
            cuts = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (*np.divmod(pairs, len(aligner.is_byte)), times)]
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, counts.T.copy()), pa.array(digests, pa.string()), *lists],
                                             ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def link_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Link the tokens of each document (``doc_id``, ``text``) and weigh the links by the corpus.

    A links to B where their bytes overlap. A pair of ids counts the documents
    that hold it linked. ``n_best`` are a document's links whose pair has the
    highest count among all pairs of its A id, ``count_sum`` adds the counts of
    all its links. Null and empty texts, and texts that a vocabulary doesn't give
    back byte by byte, have no tokens: their numbers are 0 and their digest is
    empty. Repeated rows count and are returned each.
    """
    texts = materialize(aligned(docs, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()))
    links = texts.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    counts = materialize(counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a"))))
    weights = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    sums = links.join(weights, ["a", "b"]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (texts.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", none("n_links"), none("n_best"), none("count_sum"), "groups_sha256"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of all documents under the byte-level and the sentence-piece vocabulary in TOKENIZER_DIR."""
    vocabulary = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return link_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
