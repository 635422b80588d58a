"""Count the rows that each request of a log matches, and their facet values.

The index is cut into blocks of rows. Each row is sent to its block alone, and
the requests, which are much shorter, to every block. A block turns what
requests ask for into bitmaps over its rows: one for each value, from the rows
that have it, and one for each range, from the rows in sorted order. A request
combines a few bitmaps, so its cost in a block doesn't depend on how many rows
match. Requests that share a value or a range share its bitmap. Blocks have
a fixed size however common a value is, requests pass by in batches, and the
counts of all blocks are added up. For counts, rows and requests travel in
compressed packs, as every block needs all requests and words repeat a lot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a block, and requests that it answers at a time.
ROWS, REQUESTS = 65_536, 10_000
#: Bitmaps that a block keeps.
MEMO = 5_000

CLAUSE = "struct<op:string,keys:array<string>,field:int,low:bigint,high:bigint>"
PART = "struct<required:array<string>,forbidden:array<string>>"


def key(field: str | Column, value: Column) -> Column:
    """How a row's value of a field is written in its ``keys`` and in clauses."""
    return F.concat(F.lit(field) if isinstance(field, str) else field, F.lit("="), value)


def holds(keys: Column, every: Column | None = None) -> Column:
    """Clause: the row has any of the keys, or all of them where ``every`` is true."""
    op = F.when(F.coalesce(every, F.lit(False)), "all").otherwise("any") if every is not None else F.lit("any")
    none = F.lit(None)
    return F.struct(op.alias("op"), keys.alias("keys"), none.cast("int").alias("field"), none.cast("bigint").alias("low"), none.cast("bigint").alias("high")).cast(CLAUSE)


def within(field: Column, low: Column, high: Column) -> Column:
    """Clause: the row's number at place ``field`` lies between the bounds, ends included; null bounds are open."""
    return F.struct(F.lit("range").alias("op"), F.lit(None).cast("array<string>").alias("keys"), field.cast("int").alias("field"),
                    low.cast("bigint").alias("low"), high.cast("bigint").alias("high")).cast(CLAUSE)


def flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The row of each list element, and all elements; null lists are empty."""
    whole = lists.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(whole), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(whole), dtype=np.int32), sizes), whole.flatten()


class _Block:
    """Bitmaps over the rows of a block."""

    def __init__(self, rows: pa.Table):
        self.n = rows.num_rows
        self.every = self._bits(np.arange(self.n))
        self.none = self.every & 0
        at, keys = flat(rows["keys"])
        valid = keys.is_valid().to_numpy(zero_copy_only=False)
        named = keys.drop_null().dictionary_encode()
        codes = named.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        self.holders = at[valid][order]
        self.starts = np.searchsorted(codes[order], np.arange(len(named.dictionary) + 1))
        self.codes = {k: c for c, k in enumerate(named.dictionary.to_pylist())}
        self.numbers = []
        place, numbers = flat(rows["numbers"])
        width = len(numbers) // self.n if self.n else 0
        for k in range(width):
            column = numbers.take(pa.array(np.arange(k, len(numbers), width)))
            has = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
            values = column.fill_null(0).to_numpy()[has]
            order = np.argsort(values, kind="stable")
            self.numbers.append((values[order], has[order]))
        self.facet_rows, facets = flat(rows["facets"])
        self.facets = facets.dictionary_encode() if len(facets) else None
        self.memo: dict = {}

    def _bits(self, rows: np.ndarray) -> np.ndarray:
        seen = np.zeros(-(-self.n // 64) * 64, dtype=bool)
        seen[rows] = True
        return np.packbits(seen, bitorder="little").view(np.uint64)

    def _kept(self, name: tuple, make: Callable[[], np.ndarray]) -> np.ndarray:
        if name not in self.memo:
            if len(self.memo) >= MEMO:
                self.memo.clear()
            self.memo[name] = make()
        return self.memo[name]

    def having(self, name: str) -> np.ndarray:
        code = self.codes.get(name)
        return self.none if code is None else self._kept((name,), lambda: self._bits(self.holders[self.starts[code]:self.starts[code + 1]]))

    def between(self, field: int, low: int | None, high: int | None) -> np.ndarray:
        if not 0 <= field < len(self.numbers):
            return self.none

        def make() -> np.ndarray:
            values, rows = self.numbers[field]
            return self._bits(rows[0 if low is None else np.searchsorted(values, low):len(rows) if high is None else np.searchsorted(values, high, "right")])

        return self._kept((field, low, high), make)

    def matching(self, request: dict) -> np.ndarray:
        found = self.every
        for c in request["clauses"]:
            if c["op"] == "range":
                found = found & self.between(c["field"], c["low"], c["high"])
            else:
                join, start = (np.bitwise_and, self.every) if c["op"] == "all" else (np.bitwise_or, self.none)
                found = found & join.reduce([start, *(self.having(k) for k in c["keys"])])
        if request["parts"]:
            either = self.none
            for part in request["parts"]:
                own = found
                for k in part["required"]:
                    own = own & self.having(k)
                for k in part["forbidden"]:
                    own = own & ~self.having(k)
                either = either | own
            found = either
        return found

    def facet_counts(self, found: np.ndarray) -> list[tuple[str, int]]:
        """Facet values of the rows found, with their numbers."""
        if self.facets is None:
            return []
        seen = np.unpackbits(found.view(np.uint8), bitorder="little").view(bool)
        counts = np.bincount(self.facets.indices.to_numpy()[seen[self.facet_rows]])
        return [(self.facets.dictionary[k].as_py(), int(counts[k])) for k in np.flatnonzero(counts)]


def _answer(block: _Block, requests: list[dict]) -> pa.RecordBatch:
    out = []
    for r in requests:
        found = block.matching(r)
        if hits := int(np.bitwise_count(found).sum()):
            out.append((r["id"], None, hits))
            if r["facets"]:
                out += [(r["id"], k, n) for k, n in block.facet_counts(found) if k.split("=", 1)[0] in r["facets"]]
    ids, facets, counts = zip(*out) if out else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(facets, pa.string()), pa.array(counts, pa.int64())], ["id", "facet", "count"])


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where the block or the kind of the rows changes."""
    for batch in batches:
        place = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch | pa.Array]]:
    """Block, ``asks``, and rows or requests, as ``_deal`` sends them."""
    for run in runs(batches):
        asks = run["asks"][0].as_py()
        yield run["block"][0].as_py(), asks, run["request"] if asks else run.drop_columns(["request"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Block, ``asks``, and rows or requests, as ``_deal_packs`` sends them."""
    for batch in batches:
        for block, asks, pack in zip(batch["block"].to_pylist(), batch["asks"].to_pylist(), batch["pack"]):
            yield from ((block, asks, held) for held in pa.ipc.open_stream(pack.as_buffer()))


def answers(make: Callable[[pa.Table], object], answer: Callable[[object, list[dict]], pa.RecordBatch], size: int, read: Callable = _single) -> Callable:
    """A function over dealt rows that makes each block from its rows and answers its requests, ``size`` at a time."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, block = None, [], None
        for place, asks, run in read(batches):
            if place != at:
                at, held, block = place, [], None
            if not asks:
                held.append(run)
            elif held or block:
                if held:
                    block, held = make(pa.Table.from_batches(held)), []
                for k in range(0, len(run), size):
                    yield answer(block, run.slice(k, size).to_pylist())

    return over


def _deal(requests: DataFrame, rows: DataFrame, blocks: int, more: tuple[str, ...] = ()) -> DataFrame:
    """Each row with its ``block``, and each request once for every block; ``asks`` is 1 for requests."""
    own = rows.select(F.pmod(F.xxhash64("uid"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), "keys", "numbers", "facets", *more)
    asked = requests.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"),
                            F.struct(*requests.columns).alias("request"))
    return own.unionByName(asked, allowMissingColumns=True)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each ``block`` in a batch, compressed together."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(blocks[order])) + 1).tolist(), len(order)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                sink = pa.BufferOutputStream()
                own = batch.take(pa.array(order[a:b])).drop_columns(["block"])
                with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(own)
                yield pa.RecordBatch.from_arrays([pa.array([blocks[order[a]]], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "pack"])


def _deal_packs(requests: DataFrame, rows: DataFrame, blocks: int) -> DataFrame:
    """Like ``_deal``, with many rows or requests in each ``pack``."""
    pack = lambda df: df.mapInArrow(_packs, "block int, pack binary")
    own = pack(rows.select(F.pmod(F.xxhash64("uid"), F.lit(blocks)).cast("int").alias("block"), "keys", "numbers", "facets"))
    asked = pack(requests.select(F.lit(0).alias("block"), "*")).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"), "pack")
    return own.select("block", F.lit(0).alias("asks"), "pack").unionByName(asked)


def count_matches(requests: DataFrame, rows: DataFrame, block_rows: int = ROWS, block_requests: int = REQUESTS) -> DataFrame:
    """``id``, ``facet``, ``count``: a null facet counts the rows that a request matches; nothing is returned for no rows.

    ``rows`` have a ``uid``, ``keys`` (what clauses can name), ``numbers`` (as many in each
    row) and ``facets`` (written like keys). ``requests`` have an ``id``,
    ``clauses`` that must all hold, ``parts`` of which one must hold if there
    are any, and the names of the ``facets`` to count.
    """
    blocks = max(1, ceil(rows.count() / block_rows))
    dealt = _deal_packs(requests, rows, blocks).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(answers(_Block, _answer, block_requests, _unpacked), "id bigint, facet string, count bigint").groupBy("id", "facet").agg(F.sum("count").alias("count"))


def _leading(found: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` rows of a bitmap, without reading the rest of it."""
    read = 64
    while read < len(found) and np.bitwise_count(found[:read]).sum() < size:
        read *= 4
    return np.flatnonzero(np.unpackbits(found[:read].view(np.uint8), bitorder="little"))[:size]


class _Ordered(_Block):
    """Bitmaps over rows that come in the order in which they are returned."""

    def __init__(self, rows: pa.Table):
        super().__init__(rows)
        self.rows = rows.select(["uid", "at"]).combine_chunks()

    def first(self, requests: list[dict]) -> pa.RecordBatch:
        found = [_leading(self.matching(r), r["size"]) for r in requests]
        ids = np.repeat(np.array([r["id"] for r in requests], dtype=np.int64), [len(f) for f in found])
        rows = self.rows.take(pa.array(np.concatenate(found))).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array(ids), *(pa.concat_arrays(rows[c].chunks) if rows.num_rows else pa.array([], rows[c].type) for c in ("uid", "at"))], ["id", "uid", "at"])


def latest_matches(requests: DataFrame, rows: DataFrame, block_rows: int = ROWS, block_requests: int = 1_000) -> DataFrame:
    """``id``, ``uid``, ``at``: the rows that each request matches, as many from each block as its ``size``, those of the highest ``at``.

    Like ``count_matches``; rows also have ``at`` (long, null for the lowest). Ties go to the smaller uid.
    """
    blocks = max(1, ceil(rows.count() / block_rows))
    dealt = _deal(requests, rows, blocks, ("uid", "at")).repartition(blocks, "block")
    ordered = dealt.sortWithinPartitions("block", "asks", F.col("at").desc_nulls_last(), "uid")
    return ordered.mapInArrow(answers(_Ordered, _Ordered.first, block_requests), "id bigint, uid string, at bigint")
