"""Languages are found on held-out texts, and evidence beside the text decides where the text can't."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spindex.llm import language

#: Invented sentences.
SENTENCES = {
    "en": ["the house stands near the river and the children play there", "we have seen this before and it was not good", "they would rather wait for the next train"],
    "de": ["das Haus steht am Fluss und die Kinder spielen dort", "wir haben das schon gesehen und es war nicht gut", "sie warten lieber auf den nächsten Zug"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(s, name) for name, texts in SENTENCES.items() for s in texts]
    return language.learn(spark.createDataFrame([*rows, (None, "en"), ("no label", None), ("", "de")], "text string, language string"))


def identify(spark, model, rows):
    texts = spark.createDataFrame([(k, *r, "own") for k, r in enumerate(rows)], "id int, text string, declared string, suffix string, host string, p string")
    return {r["id"]: r["language_found"] for r in language.identify(texts, model).collect()}


def test_text_decides_where_it_can(spark, model):
    rows = [(t, "de-AT" if name == "en" else "EN", None, None) for name, texts in SENTENCES.items() for t in texts]
    assert list(identify(spark, model, rows).values()) == ["en"] * 3 + ["de"] * 3


def test_other_evidence_decides_short_texts(spark, model):
    rows = [("x", "de", None, None), ("x", "en_GB", None, None), ("x", None, "de", None), ("x", None, "uk", None), (None, "de", "de", "h"), ("12 34!", "de", None, "h"), ("", None, None, None)]
    assert list(identify(spark, model, rows).values()) == ["de", "en", "de", "en", None, None, None]


def test_hosts_lend_their_language(spark, model):
    known = [(SENTENCES["de"][k % 3], None, None, "www.example.org") for k in range(60)] + [(SENTENCES["en"][k % 3], None, None, "en.example.net") for k in range(60)]
    found = identify(spark, model, [*known, ("x", None, None, "www.example.org"), ("x", None, None, "en.example.net"), ("x", None, None, "new.example.org")])
    assert [found[k] for k in (120, 121, 122)] == ["de", "en", "de"]


def test_empty_tables(spark, model):
    assert identify(spark, model, []) == {}
    none = spark.createDataFrame([], "text string, language string")
    assert identify(spark, language.learn(none), [("some text", "en", None, None)]) == {0: language.NONE}


def test_held_out_accuracy(spark):
    """Learned on two thirds of the documents, asked for the rest without their labels."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang IS NOT NULL AND length(text) > 200")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = language.learn(docs.where(~held).select("text", F.col("lang").alias("language")))
    none = F.lit(None).cast("string")
    found = language.identify(docs.where(held).withColumns({"declared": none, "suffix": none, "host": none}), model)
    right, known = found.where("language_found != 'und'").agg(F.avg((F.col("lang") == F.col("language_found")).cast("int")), F.count("*")).first()
    assert right > 0.97 and known > 0.8 * found.count()


def test_stage_keeps_columns_whatever_their_names(spark):
    rows = [(k, t, name, "s", "h", 1.5, "l", "q", None) for name, texts in SENTENCES.items() for k, t in enumerate(texts * 4)]
    docs = spark.createDataFrame([*rows, (90, None, "en", "s", "h", 1.5, "l", "q", None)],
                                 "doc_id long, text string, lang string, source string, host string, p double, logs string, prior string, document int")
    kept = language.known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(rows, key=repr)
