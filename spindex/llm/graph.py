"""Connected components of graphs that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``, long) by component: ``node``, ``label``.

    Each round every node joins the neighbour, or itself, that comes first in an
    order drawn anew, and the joined nodes become one. That leaves a fraction of
    the nodes, so a few rounds suffice for chains and stars alike. Nodes without
    edges get no row.
    """
    edges = materialize(edges.where("a != b").distinct())
    turns: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(turns))), F.col(c).alias("id"))
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        heads = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                            .select(F.col("a").alias("node"), F.least(rank("a"), F.col("near"))["id"].alias("head")))
        of = lambda c: heads.select(F.col("node").alias(c), F.col("head").alias(f"{c}_head"))
        edges = materialize(edges.join(of("a"), "a").join(of("b"), "b")
                            .select(F.col("a_head").alias("a"), F.col("b_head").alias("b")).where("a != b").distinct())
        turns.append(heads)
    if not turns:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = turns.pop()
    while turns:  # from the last turn back to the first, which has all nodes
        labels = labels.select(F.col("node").alias("head"), F.col("head").alias("label"))
        labels = turns.pop().join(labels, "head", "left").select("node", F.coalesce("label", "head").alias("head"))
    return materialize(labels.select("node", F.col("head").alias("label")))
