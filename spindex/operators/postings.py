"""Inverted index (postings) and term statistics.

Postings are built by exploding analysed tokens and counting them per
(field, term, uid).  All tokens of one row sit in one task, so the partial
(map-side) aggregation collapses each row to its distinct terms before the
shuffle: only the postings themselves cross the network, never raw tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.sources.words import Analyzer

DEFAULT_FIELDS = ("title", "description", "searchable_text")


def field_tokens(index: DataFrame, analyzer: Analyzer, fields=DEFAULT_FIELDS) -> DataFrame:
    """(uid, field, tokens, dl): one row per index row and field; NULL text gives no tokens."""
    per_field = F.array(*[
        F.struct(F.lit(f).alias("field"), analyzer.tokens(F.col(f)).alias("tokens")) for f in fields
    ])
    return (index.select("uid", F.inline(per_field))
            .withColumn("dl", F.size("tokens").cast("int")))


def postings(index: DataFrame, analyzer: Analyzer, fields=DEFAULT_FIELDS) -> DataFrame:
    """(field, term, uid, tf, dl) for every term occurring in a field of a row."""
    toks = field_tokens(index, analyzer, fields)
    return (toks.select("uid", "field", "dl", F.explode("tokens").alias("term"))
            .groupBy("field", "term", "uid", "dl")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"))
            .select("field", "term", "uid", "tf", "dl"))


def term_bucket(term_col, buckets: int):
    """Stable bucket of a term, the partition key of written postings."""
    return F.pmod(F.xxhash64(term_col), F.lit(buckets)).cast("int")


def document_frequency(post: DataFrame) -> DataFrame:
    """(field, term, df, cf): rows containing the term and its total occurrences."""
    return post.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf"))


def term_positions(index: DataFrame, analyzer: Analyzer, field: str = "searchable_text") -> DataFrame:
    """(uid, term, positions) with 0-based positions after stop-word removal."""
    toks = index.select("uid", analyzer.tokens(F.col(field)).alias("tokens"))
    return (toks.select("uid", F.posexplode("tokens").alias("pos", "term"))
            .groupBy("uid", "term")
            .agg(F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions")))
