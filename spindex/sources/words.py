"""Analysis word lists (stop, elision, synonym) and the analyzer built from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.functions.text import drop_words, raw_tokens

# Upper bound for word lists shipped to every task inside the analysis expression.
MAX_INLINE_WORDS = 100_000


def _bounded_collect(df: DataFrame, what: str, limit: int = MAX_INLINE_WORDS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} entries; too large to inline")
    return rows


@dataclass
class Analyzer:
    """Index- and query-side analysis chain with a fixed set of dropped words."""

    dropped: list[str] = field(default_factory=list)

    def tokens(self, text: Column) -> Column:
        """Analysed tokens of ``text`` in order (stop and elision words removed)."""
        return drop_words(raw_tokens(text), self.dropped)

    def raw(self, text: Column) -> Column:
        return raw_tokens(text)


def dropped_words(word_lists: DataFrame) -> DataFrame:
    """Stop and elision words of every language, analysed like text (one column ``word``)."""
    return (word_lists.where(F.col("list_name").isin("stop", "elision"))
            .select(F.explode(raw_tokens(F.col("word"))).alias("word"))
            .distinct())


def build_analyzer(word_lists: DataFrame) -> Analyzer:
    """Analyzer whose dropped words are the stop and elision lists (size-checked)."""
    rows = _bounded_collect(dropped_words(word_lists), "stop/elision list")
    return Analyzer(sorted(r["word"] for r in rows))


def synonym_pairs(word_lists: DataFrame) -> DataFrame:
    """Undirected synonym pairs (term, alt), folded like query tokens, both directions, distinct."""
    syn = word_lists.where((F.col("list_name") == "synonym") & F.col("mapped").isNotNull())
    a = F.array_join(raw_tokens(F.col("word")), " ")
    b = F.array_join(raw_tokens(F.col("mapped")), " ")
    pairs = syn.select(a.alias("term"), b.alias("alt"))
    both = pairs.unionByName(pairs.select(F.col("alt").alias("term"), F.col("term").alias("alt")))
    return both.where((F.col("term") != "") & (F.col("alt") != "")).distinct()
