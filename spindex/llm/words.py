"""Words of texts as hashes, ranges of words cut out of texts, and joins that leave most texts where they are.

A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "__text_key"
#: Words that a task holds at a time, if no single text has more.
CHUNK = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that only equal rows share."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias(KEY))


def hashed_texts(batches: Iterator[pa.RecordBatch], chunk: int = CHUNK) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Documents without their texts, the number of words of each, and all words one after the other."""
    pa.default_memory_pool().release_unused()  # of tasks that this worker ran before
    known, docs, sizes, words, held = _Hashes(), [], [], [], 0
    whole = lambda: (pa.Table.from_batches(docs), np.array(sizes, dtype=np.int64), np.concatenate(words))
    for part in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, min(chunk, 1000))):
        for text in part["text"]:
            own = (text.as_py() or "").encode(errors="surrogatepass").split()
            words.append(np.fromiter(map(known.__getitem__, own), np.uint64, len(own)))
            sizes.append(len(own))
            held += len(own)
        docs.append(part.drop_columns("text"))
        if held >= chunk:
            yield whole()
            docs, sizes, words, held = [], [], [], 0
    if docs:
        yield whole()


def mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hashes of pairs; the order of a pair counts."""
    out = (x ^ y * _ODD) * _ODD
    return out ^ out >> np.uint64(32)


def rolling(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each position on."""
    out = words[:max(0, len(words) - n + 1)]
    for k in range(1, n):
        out = mixed(out, words[k:k + len(out)])
    return out


class Marks:
    """A bit for each value of the first bits of 64-bit hashes, whatever their number; tells hashes that surely aren't there."""

    def __init__(self, hashes: DataFrame, bits: int):
        def mark(table: pa.Table) -> pa.Table:
            seen = np.zeros(1 << 16, dtype=bool)
            seen[table["bit"].to_numpy()] = True
            return pa.table({"page": table["page"][:1], "bits": pa.array([np.packbits(seen, bitorder="little").tobytes()], pa.binary())})

        place = F.shiftrightunsigned(hashes.columns[0], 64 - bits)
        pages = (hashes.select(F.shiftright(place, 16).alias("page"), place.bitwiseAND(0xFFFF).alias("bit")).distinct()
                 .groupBy("page").applyInArrow(mark, "page long, bits binary").toArrow())
        marks = np.zeros((1 << bits - 16, 1 << 13), dtype=np.uint8)
        for page, row in zip(pages["page"].to_pylist(), pages["bits"]):
            marks[page] = np.frombuffer(row.as_py(), np.uint8)
        self.shift = np.uint64(64 - bits)
        self.marks = hashes.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the unsigned hashes may be there."""
        place = hashes >> self.shift
        return self.marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 != 0


def with_found(docs: DataFrame, found: DataFrame, bits: int = 26) -> DataFrame:
    """Add the columns that ``found`` has for a document's key; null where it has none.

    Only texts that may have some are shuffled.
    """
    marks = Marks(found.select(KEY), bits)

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        return pd.Series(marks.has(keys.to_numpy(np.int64).view(np.uint64)))

    some = docs.where(listed(KEY)).join(found, KEY, "left")
    rest = docs.where(~listed(KEY))
    for column in found.columns:
        if column != KEY:
            rest = rest.withColumn(column, F.lit(None).cast(found.schema[column].dataType))
    return some.unionByName(rest)


def kept_words(text: Column, starts: Column, ends: Column) -> Column:
    """Number of words, number of those inside the ranges, and a digest of the others, joined by single spaces.

    Ranges may overlap; a null list has none.
    """
    @F.arrow_udf("n_words long, n_removed long, kept_sha256 string")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pa.default_memory_pool().release_unused()  # of tasks that this worker ran before
        for texts, starts, ends in batches:
            rows = []
            for text, low, high in zip(texts, starts, ends):
                words = (text.as_py() or "").encode(errors="surrogatepass").split()
                n, low = len(words), low.as_py()
                if low:
                    change = np.bincount(low, minlength=n + 1) - np.bincount(high.as_py(), minlength=n + 1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                rows.append((n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_sha256"])

    return keep(text, starts, ends)
