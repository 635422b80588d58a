"""Best rows in blocks against a plain loop."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from spindex.operators import row_blocks as B


def plain(queries, rows, weights, k, boost=lambda numbers, number: 0.0):
    n, out = len(rows), set()
    for qid, terms, number in queries:
        scored = []
        for uid, numbers, *fields in rows:
            total = boost(numbers, number)
            for t in terms:
                parts = []
                for f, w in enumerate(weights):
                    df, mean = sum(t in r[2 + f] for r in rows), sum(len(r[2 + f]) for r in rows) / n
                    if tf := fields[f].count(t):
                        parts.append(w * math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * len(fields[f]) / mean)))
                total = total + max(parts) if parts and total is not None else None
            if total is not None:
                scored.append((-round(total, 9), uid))
        out |= {(qid, rank, uid, round(-score, 6)) for rank, (score, uid) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_a_block_returns_no_more_rows_than_asked_for(spark):
    rows = spark.createDataFrame([(f"u{k:03}", ["a=1"], [], [], k // 2 if k else None) for k in range(90)],
                                 "uid string, keys array<string>, numbers array<bigint>, facets array<string>, at bigint")
    clause = F.array(B.holds(F.array(F.lit("a=1"))))
    none = F.array().cast("array<string>")
    asked = spark.range(3).select("id", clause.alias("clauses"), F.array().cast(f"array<{B.PART}>").alias("parts"), none.alias("facets"), F.lit(4).alias("size"))
    assert sorted((r["id"], r["uid"]) for r in B.latest_matches(asked, rows).collect()) == [(k, f"u{n:03}") for k in range(3) for n in (86, 87, 88, 89)]
    assert B.latest_matches(asked, rows, block_rows=30).count() == 3 * 3 * 4
