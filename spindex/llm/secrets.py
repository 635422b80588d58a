"""Find and mask secrets in texts.

Three patterns find assigned passwords, access keys and hexadecimal keys.
Secrets of no known form are found by token efficiency: a subword vocabulary
packs ordinary writing into few tokens, so a long string with few characters a
token is random. Known digests and identifiers, which are random but public,
are left out of this test.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hexadecimal digests (MD5, SHA-1, SHA-2), UUIDs and plain numbers.
_PUBLIC = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_=/+-]+)", re.IGNORECASE)

#: How the byte-level vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Span(NamedTuple):
    """A secret in a text, in code points; value: where the part to hide begins."""

    start: int
    order: int
    end: int
    value: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


@functools.cache
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _looks_random(word: str, vocabulary: str, most: float) -> bool:
    """Few characters a token; words of one case without digits are left alone."""
    kinds = any(c.isdigit() for c in word) + any(c.islower() for c in word) + any(c.isupper() for c in word)
    if kinds < 2 or _PUBLIC.fullmatch(word):
        return False
    return len(word) < most * len(_vocabulary(vocabulary).encode_ordinary(word))


def find_secrets(text: str, vocabulary: str, most: float = 1.8) -> list[Span]:
    """All secrets of a text by start, then kind.

    Matches of one kind don't overlap, and too short ones are dropped after
    matching. A random string is reported only where no pattern has matched.
    """
    found = []
    folded = text.lower()
    if any(w in folded for w in _ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    found += [Span(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    found.sort()
    taken = _merged(found)
    at = 0
    for m in _LONG.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and _looks_random(m[0], vocabulary, most):
            found.append(Span(m.start(), 3, m.end(), m.start()))
    return sorted(found)


def _merged(spans: list[Span], values: bool = False) -> list[list[int]]:
    """Disjoint [start, end] pieces that the spans, or only their values, cover."""
    out: list[list[int]] = []
    for a, b in sorted((s.value if values else s.start, s.end) for s in spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def mask(text: str, spans: list[Span]) -> str:
    """The text with each secret value replaced."""
    parts, at = [], 0
    for a, b in _merged(spans, values=True):
        parts += [text[at:a], MASK]
        at = b
    return "".join(parts) + text[at:]


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secret_spans(text: Column, vocabulary: str, most: float = 1.8) -> Column:
    """Spans of a text column as array of (kind, start, end), in code points; none for null."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": KINDS[s.order], "start": s.start, "end": s.end} for s in find_secrets(t or "", vocabulary, most)] for t in batch], dtype=object)

    return spans(text)


def masked(text: Column, vocabulary: str, most: float = 1.8) -> Column:
    """A text column with its secrets masked; null stays null."""
    @F.pandas_udf("string")
    def hide(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pa.default_memory_pool().release_unused()  # of tasks that this worker ran before
        for batch in texts:
            yield pd.Series([t if t is None else mask(t, find_secrets(t, vocabulary, most)) for t in batch], dtype=object)

    return hide(text)


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text"), vocabulary_path()).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text(F.col("found")).alias("spans"))
