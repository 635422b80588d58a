"""Join documents whose sets of word n-grams overlap, exactly.

Documents and n-grams form a sparse matrix, and its product with itself counts
what two documents share. Only a small part of that product can reach the
wanted similarity:

* Documents with equal sets are one row of the matrix.
* Two similar sets differ in few n-grams. Where each set is cut by the values of
  its n-grams into more parts than that, at least one part is the same in both.
  Rows that have a part in common are linked into clusters, and only rows of one
  cluster are multiplied.
* A passage that many documents quote chains them into one large cluster. There,
  rows of which too much is in no other row are left out, and the others are
  linked anew.
* A cluster is cut into blocks of rows ordered by size. Block pairs whose sizes
  differ too much are left out, and in the others overlaps are counted n-gram by
  n-gram, and pairs below the bound that their sizes give are discarded.

Each product returns links that connect all its similar rows, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.graph import components
from spindex.llm.words import Marks
from spindex.session import materialize

N, PERCENT = 5, 80
#: Names of parts that a task gathers before it sorts them.
CHUNK = 1_000_000
#: Documents that a task describes at a time.
TOGETHER = 1000
#: Bits of the filter that keeps rows without a cluster out of the shuffle.
FILTER_BITS = 26
#: Bits of the filter for n-grams that several rows have.
SHARED_BITS = 27
#: Rows and n-grams of a block.
BLOCK_ROWS, BLOCK_GRAMS = 4096, 1_000_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def ngram_set(text: str | None, words: _Hashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct n-grams; of all its words, if they are fewer than n."""
    h = np.fromiter(map(words.__getitem__, (text or "").encode(errors="surrogatepass").lower().split()), dtype=np.uint64)
    if not len(h):
        return h
    n = min(N, len(h))
    out = np.full(len(h) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = (out ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def part_names(grams: np.ndarray) -> np.ndarray:
    """Hashes of parts of a set; any similar set has one of them too.

    Sets of up to 2^c n-grams are cut into 2^c / 3 parts, and a set that is
    similar to some of the next class is cut for both. A part of one n-gram
    often has an equal by chance, so these count only if the others may all
    differ. The few small sets of which even every part may differ add their
    first n-grams: similar sets share one of those.
    """
    n, names = len(grams), []
    differ = n * (100 - PERCENT) // PERCENT  # from any similar set, at most
    for c in {n.bit_length(), (n * 100 // PERCENT).bit_length()}:
        part = (grams >> np.uint64(32)) * np.uint64(max(1, 2**c // 3)) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size, name = np.diff(np.append(start, n)), _mix(np.add.reduceat(_mix(grams), start))
        if (size > 1).sum() > differ:
            name = name[size > 1]
        elif len(start) <= differ:
            names.append(grams[:n - -(-n * PERCENT // 100) + 1])
        names.append(name)
    return np.unique(np.concatenate(names))


def _stars(names: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest set of each name, and edges (2 rows) to it from each other set that has the name."""
    order = np.lexsort((sets, names))
    names, sets = names[order], sets[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
    head = np.repeat(sets[first], np.diff(np.append(first, len(names))))
    return names[first], sets[first], np.unique(np.stack([sets, head])[:, sets != head], axis=1)


def _candidates(docs: DataFrame, tasks: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets with a part in common; ``docs`` has one column, ``text`` or ``grams``.

    Each task links its own sets first and passes on one set for each name, so a
    part that many documents have makes as many rows as there are tasks.
    """
    ready = docs.columns == ["grams"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # of tasks that this worker ran before
        words, seen, held, size = _Hashes(), set(), [], 0

        def pack() -> pa.RecordBatch:
            names, sets, edges = _stars(np.concatenate([np.empty(0, np.uint64), *[n for n, _ in held]]),
                                        np.repeat(np.array([s for _, s in held], dtype=np.int64), [len(n) for n, _ in held]))
            cuts = np.searchsorted((names >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32), np.arange(tasks + 1))
            rows = [(k, names[a:b].tobytes(), sets[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if edges.size:
                rows.append((int(edges[0, 0]) % tasks, b"", edges.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["task", "names", "sets"])

        for batch in batches:
            for value in batch[0]:
                grams = np.frombuffer(value.as_py(), np.uint64) if ready else ngram_set(value.as_py(), words)
                name = _set_id(grams)
                if not len(grams) or name in seen:
                    continue
                seen.add(name)
                held.append((part_names(grams), name))
                size += len(held[-1][0])
                if size >= CHUNK:
                    yield pack()
                    held, size, seen = [], 0, set()
        yield pack()

    def meet(table: pa.Table) -> pa.Table:
        names, sets, edges = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty((2, 0), np.int64)]
        for n, s in zip(table["names"], table["sets"]):
            s = np.frombuffer(s.as_py(), np.int64)
            if len(n.as_py()):
                names.append(np.frombuffer(n.as_py(), np.uint64))
                sets.append(s)
            else:
                edges.append(s.reshape(2, -1))
        edges = np.concatenate([*edges, _stars(np.concatenate(names), np.concatenate(sets))[2]], axis=1)
        return pa.table({"a": edges[0], "b": edges[1]})

    return docs.mapInArrow(link, "task int, names binary, sets binary").groupBy("task").applyInArrow(meet, "a long, b long")


class BitFilter:
    """One bit for each value of the first bits of set ids, whatever their number; tells ids that are surely not there."""

    def __init__(self, ids: DataFrame, bits: int = FILTER_BITS):
        def mark(table: pa.Table) -> pa.Table:
            seen = np.zeros(1 << 16, dtype=bool)
            seen[table["bit"].to_numpy()] = True
            return pa.table({"page": table["page"][:1], "bits": pa.array([np.packbits(seen).tobytes()], pa.binary())})

        self.shift = 64 - bits
        place = F.shiftrightunsigned(ids.columns[0], self.shift)
        pages = (ids.select(F.shiftright(place, 16).alias("page"), place.bitwiseAND(0xFFFF).alias("bit")).distinct()
                 .groupBy("page").applyInArrow(mark, "page long, bits binary").toArrow())
        self.pages = dict(zip(pages["page"].to_pylist(), pages["bits"].to_pylist()))

    def __contains__(self, name: int) -> bool:
        place = (name % 2**64) >> self.shift
        page = self.pages.get(place >> 16)
        return page is not None and bool(page[(place & 0xFFFF) >> 3] & 128 >> (place & 7))


def _described(docs: DataFrame, wanted: BitFilter) -> DataFrame:
    """``doc_id``, size and id of each document's set; the set itself where it may be in a cluster, once for each task."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # of tasks that this worker ran before
        words, given = _Hashes(), set()
        for part in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            rows = []
            for text in part["text"]:
                grams = ngram_set(text.as_py(), words)
                name = _set_id(grams) if len(grams) else None
                full = name is not None and name not in given and name in wanted
                if full:
                    given.add(name)
                rows.append((len(grams), name, grams.tobytes() if full else None))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary())))],
                                             ["doc_id", "n", "set_id", "grams"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n long, set_id long, grams binary")


def _maybe_among(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``sets`` whose ``set_id`` may be among the ids, told where they are, so that a join shuffles few others."""
    marks = Marks(ids, FILTER_BITS)

    @F.pandas_udf("boolean")
    def listed(names: pd.Series) -> pd.Series:
        return pd.Series(marks.has(names.to_numpy(np.int64).view(np.uint64)))

    return sets.where(listed("set_id"))


def _blocks_needed() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_GRAMS)).cast("int")


def _shared_grams(sets: DataFrame, tasks: int) -> DataFrame:
    """N-grams that more than one of the sets has: ``gram``. A task sends each n-gram of a batch twice at most."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            grams, n = np.unique(np.frombuffer(b"".join(part["grams"].to_pylist()), np.uint64), return_counts=True)
            grams = np.repeat(grams, np.minimum(n, 2))
            cuts = np.searchsorted((grams >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32), np.arange(tasks + 1))
            rows = [(k, grams[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["task", "grams"])

    def meet(table: pa.Table) -> pa.Table:
        grams, n = np.unique(np.concatenate([np.frombuffer(g.as_py(), np.uint64) for g in table["grams"]]), return_counts=True)
        return pa.table({"gram": grams[n > 1].view(np.int64)})

    return sets.select("grams").mapInArrow(deal, "task int, grams binary").groupBy("task").applyInArrow(meet, "gram long")


def _mostly_shared(sets: DataFrame, tasks: int) -> DataFrame:
    """``grams`` of those distinct sets that other ones can be similar to: enough of their n-grams is in some other set."""
    marks = Marks(_shared_grams(sets, tasks), SHARED_BITS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            own = [np.frombuffer(g.as_py(), np.uint64) for g in part["grams"]]
            alone = [int((~marks.has(g)).sum()) * 100 > len(g) * (100 - PERCENT) for g in own]
            yield part.filter(pa.array([not a for a in alone], pa.bool_()))

    return sets.select("grams").mapInArrow(keep, "grams binary")


def _without_chains(sets: DataFrame, sizes: DataFrame, tasks: int) -> DataFrame:
    """``sizes`` (``set_id``, ``n``, ``label``) with clusters of more than one block linked anew, without sets that have no similar one."""
    sizes = materialize(sizes)
    crowded = materialize(sizes.groupBy("label").agg(_blocks_needed().alias("blocks")).where("blocks > 1").select("label"))
    if crowded.isEmpty():
        return sizes
    inside = materialize(sizes.join(crowded, "label", "left_semi").select("set_id"))
    distinct = materialize(_maybe_among(sets.select("set_id", "grams"), inside).join(inside, "set_id", "left_semi").dropDuplicates(["set_id"]).select("grams"))
    anew = components(_candidates(_mostly_shared(distinct, tasks), tasks)).select(F.col("node").alias("set_id"), "label")
    return sizes.join(crowded, "label", "left_anti").select("set_id", "n", "label").unionByName(sizes.drop("label").join(anew, "set_id"))


def _blocks(sizes: DataFrame) -> DataFrame:
    """Deal the sets of each cluster (``set_id``, ``n``, ``label``) to ``task``s, so that any two that can be similar meet in one.

    Clusters that fit one block are put together to fill tasks. Sets of larger
    ones are classed by size, so that similar ones are in the same class or in
    adjacent ones, and each pair of blocks from such classes is a task.
    """
    members = materialize(sizes.withColumn("class", F.floor(F.log("n") / log(1.01 * 100 / PERCENT))))
    whole = materialize(members.groupBy("label").agg(_blocks_needed().alias("blocks"), F.count("*").alias("rows"), F.sum("n").alias("grams")))
    total = whole.where("blocks = 1").agg(F.sum("rows"), F.sum("grams")).first()
    tasks = int(max((total[0] or 0) / BLOCK_ROWS, (total[1] or 0) / BLOCK_GRAMS)) + 1
    small = (members.join(whole.where("blocks = 1").select("label"), "label")
             .select("set_id", F.concat(F.lit("all "), F.pmod(F.xxhash64("label"), F.lit(tasks))).alias("task"), F.lit(0).alias("side")))

    classes = materialize(members.join(whole.where("blocks > 1").select("label"), "label").groupBy("label", "class").agg(_blocks_needed().alias("blocks")))
    above = classes.select("label", (F.col("class") - 1).alias("class"), F.col("blocks").alias("above"))
    below = classes.select("label", (F.col("class") + 1).alias("class"), F.col("blocks").alias("below"))
    counts = classes.join(above, ["label", "class"], "left").join(below, ["label", "class"], "left").na.fill(0)
    large = (members.join(materialize(counts), ["label", "class"])
             .withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
             .withColumn("pair", F.explode(F.expr("""concat(
                 transform(sequence(0, blocks - 1), j -> struct(class AS low, least(own, j) AS i, class AS high, greatest(own, j) AS j, int(own > j) AS side)),
                 transform(filter(sequence(0, above), j -> j < above), j -> struct(class AS low, own AS i, class + 1 AS high, j AS j, 0 AS side)),
                 transform(filter(sequence(0, below), j -> j < below), j -> struct(class - 1 AS low, j AS i, class AS high, own AS j, 1 AS side)))""")))
             .select("set_id", F.concat_ws(" ", "label", "pair.low", "pair.i", "pair.high", "pair.j").alias("task"), "pair.side"))
    return small.unionByName(large)


def similar_rows(sets: list[np.ndarray], sides: np.ndarray) -> np.ndarray:
    """Label rows so that those connected by similar pairs are equal.

    Sparse product, row by row: overlaps are summed over the row's n-grams, and
    compared with the bound that the two sizes give. If there are two sides,
    only rows of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders, starts = rows[order], np.append(0, np.cumsum(np.bincount(column)))
    begins, label = np.append(0, np.cumsum(sizes)), np.arange(len(sets))
    two = sides.any() and not sides.all()
    for r in range(len(sets)):
        if two and sides[r]:
            continue
        own = column[begins[r]:begins[r + 1]]
        low, n = starts[own], starts[own + 1] - starts[own]
        low, n = low[n > 1], n[n > 1]
        if (len(own) - len(n)) * 100 > len(own) * (100 - PERCENT):
            continue  # too much of it is nowhere else
        at = np.arange(n.sum()) + np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n)
        overlap = np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero(overlap * (100 + PERCENT) >= PERCENT * (sizes + sizes[r]))
        near = near[sides[near] != 0] if two else near
        groups = np.unique(label[np.append(near, r)])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return label


def _multiply(table: pa.Table) -> pa.Table:
    """Links ``a``, ``b`` that connect the similar sets of a task."""
    named = {}
    for name, side, grams in zip(table["set_id"].to_pylist(), table["side"].to_pylist(), table["grams"]):
        named[name] = (side, grams)
    names = np.array(sorted(named), dtype=np.int64)
    label = similar_rows([np.frombuffer(named[n][1].as_py(), np.uint64) for n in names.tolist()], np.array([named[n][0] for n in names.tolist()]))
    other = np.flatnonzero(label != np.arange(len(names)))
    return pa.table({"a": names[other], "b": names[label[other]]})


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's ``doc_id, n, set_id``, and for each set the smallest ``doc_id`` of its component and its documents' number."""
    # A group of part names is sorted in memory, so there are more groups than partitions.
    tasks = 4 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    clusters = components(_candidates(docs.select("text"), tasks)).select(F.col("node").alias("set_id"), "label")
    described = materialize(_described(docs, BitFilter(clusters.select("set_id"))))
    sets = described.where("grams IS NOT NULL")
    sizes = sets.groupBy("set_id").agg(F.first("n").alias("n")).join(clusters, "set_id")
    sizes = materialize(_without_chains(sets, sizes, tasks))
    links = _maybe_among(sets.select("set_id", "grams"), sizes.select("set_id")).join(_blocks(sizes), "set_id").groupBy("task").applyInArrow(_multiply, "a long, b long")
    label = components(links).select(F.col("node").alias("set_id"), "label")
    members = materialize(described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
                          .join(label, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
    whole = members.groupBy("label").agg(F.min("first").alias("component_id"), F.sum("docs").alias("docs"))
    return described.select("doc_id", "n", "set_id"), materialize(members.select("set_id", "label").join(whole, "label").select("set_id", "component_id", "docs"))


def link_copies(docs: DataFrame) -> DataFrame:
    """Component of each document (``doc_id``, ``text``) under links between similar sets.

    Words stand between ASCII white space, A-Z in lower case. ``n_shingles`` is
    the number of distinct 5-word n-grams; a shorter text is one n-gram of all
    its words. Documents link where at least 80 % of their joint n-grams are in
    both. ``component_id`` is the smallest id that links reach. Null and blank
    texts have no n-grams and no links; repeated rows are all returned.
    """
    documents, sets = _groups(docs)
    return (documents.join(sets, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id, with its columns.

    Blank documents are no copies and all stay. Only documents that may have
    copies are shuffled.
    """
    groups = _groups(docs)[1].where("docs > 1").select(F.col("set_id").alias("__set_id"), "component_id")
    suspects = BitFilter(groups.select("__set_id"))

    @F.pandas_udf("long")
    def suspect(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Hashes()
        for batch in texts:
            names = [_set_id(g) if len(g := ngram_set(t, words)) else None for t in batch]
            yield pd.Series([n if n is not None and n in suspects else None for n in names], dtype="Int64")

    def columns(of: DataFrame) -> list[Column]:
        return [of[f"`{c}`"] for c in docs.columns]

    marked = docs.withColumn("__set_id", suspect("text"))
    alone = marked.where("__set_id IS NULL")
    first = (marked.where("__set_id IS NOT NULL").join(groups.withColumnRenamed("component_id", "__component_id"), "__set_id", "left")
             .where("__component_id IS NULL OR doc_id <=> __component_id").dropDuplicates(["__set_id"]))
    return alone.select(*columns(alone)).unionByName(first.select(*columns(first)))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy components of all documents."""
    return link_copies(spark.read.parquet(f"{folder}/documents.parquet"))
