"""Identify the language of texts from all evidence at hand.

A text's likelihood under byte-trigram models is fused by Bayes' rule with what
surrounds it: the language that its markup declares, the suffix of its address,
and how often its host uses each language. Host shares are gathered over all
texts and smoothed towards those of the host's domain, which are smoothed
towards the whole corpus, so that a host with few texts borrows from others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.main_text import main_text
from spindex.llm.url_rules import host_of
from spindex.session import materialize

BINS = 1 << 16
#: Texts of each language from which its model is learned, about.
SAMPLE = 1000
#: Trigrams of a text aren't independent: each counts as this part of one.
WEIGHT = 0.2
#: No language: any trigram is as likely as another.
NONE = "und"
#: Languages of address suffixes.
SUFFIXES = {"at": "de", "de": "de", "es": "es", "mx": "es", "fr": "fr", "uk": "en", "us": "en", "au": "en", "ie": "en", "it": "it", "nl": "nl", "pt": "pt", "br": "pt"}


def _bins(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text, with its white space joined."""
    b = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(errors="replace"), dtype=np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


class Model:
    """Log-probabilities of trigrams by language; the last column is NONE."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, NONE]
        smooth = counts + 0.1
        known = np.log(smooth / smooth.sum(axis=0, keepdims=True))
        self.table = np.hstack([known, np.full((BINS, 1), -math.log(BINS))]).astype(np.float32)

    def score(self, text: str | None) -> list[float]:
        """Weighted log-likelihood by language, the best being 0; all 0 for a text without letters."""
        if not text or not any(c.isalpha() for c in text):
            return [0.0] * len(self.languages)
        bins = _bins(text)
        total = sum(self.table[bins[k:k + 65536]].sum(axis=0, dtype=np.float64) for k in range(0, len(bins), 65536)) * WEIGHT
        return (total - total.max()).tolist()


def learn(texts: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the trigram model on about ``sample`` texts of each ``language``, chosen by their hash."""
    labelled = texts.where("language IS NOT NULL AND trim(text) != ''")
    sizes = {r[0]: r[1] for r in labelled.groupBy("language").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0)
    for name, n in sizes.items():
        share = F.when(F.col("language") == name, math.ceil(1e6 * min(1, sample / n))).otherwise(share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BINS), dtype=np.int64)
        for batch in batches:
            for text, name in zip(batch["text"], batch["language"]):
                total[languages.index(name.as_py())] += np.bincount(_bins(text.as_py()), minlength=BINS)
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["language", "bin", "n"])

    counts = np.zeros((BINS, len(languages)))
    found = (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).select("text", "language")
             .mapInArrow(count, "language long, bin long, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas())
    counts[found["bin"], found["language"]] = found["n"]
    return Model(languages, counts)


def _normal(logs: Column) -> Column:
    """Probabilities from logarithms."""
    parts = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def _hint(said: Column, languages: list[str], trust: float) -> Column:
    """Logarithms of the chance that a page of each language says so; none for unknown words."""
    silent = F.array(*[F.lit(0.0)] * len(languages))
    if len(languages) == 1:
        return silent
    other = math.log((1 - trust) / (len(languages) - 1))
    rows = {name: [math.log(trust) if x == name else other for x in languages] for name in languages if name != NONE}
    table = F.create_map(*[x for name, row in rows.items() for x in (F.lit(name), F.array(*map(F.lit, row)))])
    return F.coalesce(table[said], silent)


def _shares(posterior: DataFrame, languages: list[str], strength: float) -> DataFrame:
    """Log share of each language by host, smoothed towards its domain and the whole."""
    n = len(languages)
    sums = [F.sum(F.col("p")[k]).alias(f"n{k}") for k in range(n)]
    hosts = materialize(posterior.groupBy("host", "domain").agg(*sums))
    add = [F.sum(f"n{k}").alias(f"n{k}") for k in range(n)]
    whole = hosts.agg(*add).first()
    total = sum(x or 0 for x in whole)
    top = [((x or 0) + 1) / (total + n) for x in whole]

    def smooth(counts: list[Column], above: list[Column]) -> list[Column]:
        size = sum(counts[1:], counts[0])
        return [(c + strength * a) / (size + strength) for c, a in zip(counts, above)]

    domains = hosts.groupBy("domain").agg(*add)
    domains = domains.select("domain", *[c.alias(f"d{k}") for k, c in enumerate(smooth([F.col(f"n{k}") for k in range(n)], [F.lit(t) for t in top]))])
    mixed = smooth([F.col(f"n{k}") for k in range(n)], [F.col(f"d{k}") for k in range(n)])
    return materialize(hosts.join(domains, "domain").select("host", F.array(*[F.log(c) for c in mixed]).alias("prior")))


def identify(texts: DataFrame, model: Model, trust: float = 0.9, strength: float = 20.0) -> DataFrame:
    """Add ``language_found`` and ``certainty`` to rows with ``text``, ``declared``, ``suffix`` and ``host``.

    The language is null for a text without letters, and ``und`` where no known
    language is likelier than chance. Null or unknown declarations and suffixes
    say nothing; rows without a host share one. ``trust`` is the chance that a
    declaration or suffix is right, ``strength`` how many texts the shares of the
    next level count for.
    """
    @F.pandas_udf("array<double>")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t) for t in batch], dtype=object)

    languages = model.languages
    declared = F.lower(F.substring_index(F.translate("declared", "_", "-"), "-", 1))
    suffix = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])[F.lower("suffix")]
    scored = (texts
              .withColumn("host", F.coalesce("host", F.lit("")))
              .withColumn("logs", F.zip_with(F.zip_with(likelihood("text"), _hint(declared, languages, trust), lambda a, b: a + b),
                                             _hint(suffix, languages, trust), lambda a, b: a + b)))
    domain = F.substring_index("host", ".", -2)
    shares = _shares(scored.where("text RLIKE '\\\\p{L}'").select("host", domain.alias("domain"), _normal(F.col("logs")).alias("p")), languages, strength)
    fused = _normal(F.zip_with("logs", F.coalesce("prior", F.array(*[F.lit(0.0)] * len(languages))), lambda a, b: a + b))
    best = F.array_max("p")
    names = F.array(*map(F.lit, languages))
    return (scored.join(shares, "host", "left").withColumn("p", fused)
            .withColumn("language_found", F.when(F.col("text").rlike(r"\p{L}"), F.element_at(names, F.array_position("p", best).cast("int"))))
            .withColumn("certainty", F.when(F.col("language_found").isNotNull(), best))
            .drop("logs", "prior", "p"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Language of documents with ``text``, ``lang`` and ``source``; learned from their own labels.

    Their label is the declaration, their source the host. All columns but the
    text come back inside ``document``, so none can clash with the evidence.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*own).alias("document"), "text", F.col("lang").alias("declared"),
                        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return identify(texts, learn(docs.select("text", F.col("lang").alias("language"))))


def known_language(docs: DataFrame) -> DataFrame:
    """The documents that are written in one of the corpus's languages, with their columns.

    Null, empty and unreadable texts are in none and go; repeated rows stay.
    """
    found = identify_documents(docs).where(F.col("language_found") != NONE)
    return found.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language found for every document, and whether the corpus keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify_documents(docs).select("document.doc_id", F.col("language_found").alias("language"), "certainty",
                                           F.coalesce(F.col("language_found") != NONE, F.lit(False)).alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page's main text, by its words, markup, address and host; learned from labelled documents."""
    model = learn(spark.read.parquet(f"{folder}/documents.parquet").select("text", F.col("lang").alias("language")))
    host = host_of(F.col("url"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", main_text(F.col("html")).alias("text"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z_-]+)""", 1).alias("declared"))
    return identify(pages, model).select("page_id", F.col("language_found").alias("language"), "certainty")
