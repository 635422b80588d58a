"""Operator laws and brute-force checks on small inputs built here, plus the table-driven laws."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from pyspark.sql import functions as F

from table_rows import data_dir
from spindex.functions.text import  escape_query, fold_accents, quote
from spindex.operators import counting as C
from spindex.plans import  language
from spindex.sources.tables import Tables


def _random_rows(n, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)

    def instant():
        return base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400), microseconds=rnd.choice([0, 0, 5]))

    rows = []
    for i in range(n):
        eff = instant()
        exp = eff + dt.timedelta(seconds=rnd.randint(-3600, 2 * 86400))
        # odd rows: missing dates and effective after expires
        rows.append((f"u{i:04d}", instant(), None if i % 11 == 0 else eff, None if i % 13 == 0 else exp))
    return rows, instant


def test_visible_counts_match_brute_force(spark):
    rows, instant = _random_rows(250)
    idx = spark.createDataFrame(rows, "uid string, created timestamp, effective timestamp, expires timestamp")
    probes = [instant() for _ in range(40)] + [rows[3][2], rows[5][3]]
    pr = spark.createDataFrame([(t,) for t in probes], "as_of timestamp")
    got = {r["as_of"]: r["visible"] for r in C.visible_counts(idx, pr).collect()}
    for t in probes:
        want = sum(1 for (_, _, e, x) in rows if e is not None and x is not None and e <= t <= x)
        assert got[t] == want


def test_created_range_counts_match_brute_force(spark):
    rows, instant = _random_rows(200, seed=3)
    idx = spark.createDataFrame(rows, "uid string, created timestamp, effective timestamp, expires timestamp")
    probes = [(instant(), rows[i][1] if i % 2 else instant()) for i in range(30)]
    pr = spark.createDataFrame(probes, "as_of timestamp, c timestamp")
    for inclusive in (True, False):
        got = {(r["c"], r["as_of"]): r["n"]
               for r in C.visible_created_before(idx, pr, "c", "as_of", inclusive).collect()}
        for t, c in probes:
            want = sum(1 for (_, cr, e, x) in rows if e is not None and x is not None and e <= t <= x
                       and (cr <= c if inclusive else cr < c))
            assert got[(c, t)] == want


def test_accent_folding_is_idempotent_and_keeps_non_latin(spark):
    # made-up strings for the test
    df = spark.createDataFrame([("Città Über ßtraße Æon œuvre ﬁne α–β’ 🌟",)], "s string")
    once = df.select(fold_accents(F.col("s")).alias("f"))
    twice = once.select(fold_accents(F.col("f")).alias("f"))
    assert once.first()["f"] == "Citta Uber sstrasse AEon oeuvre fine α–β’ 🌟"
    assert once.first()["f"] == twice.first()["f"]


def test_query_escape_examples(spark):
    df = spark.createDataFrame([("*:*",), ("* : *",), ("a\\*b",), ("c++ (x) OR NOT y",)], "q string")
    out = df.select(escape_query(F.col("q")).alias("e"), quote(escape_query(F.col("q"))).alias("q")).collect()
    assert out[0]["e"] == "\\*\\:\\*"
    assert out[1]["q"] == '"\\* \\: \\*"'
    assert out[2]["e"] == "a\\*b"
    assert out[3]["e"] == "c\\+\\+ \\(x\\) OR NOT y"


def test_language_identification_held_out_accuracy(spark):
    assert language.held_out_accuracy(spark, data_dir()) >= 0.95


def _catalog_rows(spark, rows):
    schema = ("uid string, portal_type string, allowed_roles array<string>, exclude_from_search boolean, "
              "physical_path array<string>, modified timestamp")
    return spark.createDataFrame(rows, schema)


def test_extractor_and_indexer_hooks(spark):
    from spindex.plans import indexing

    # made-up attachment bodies
    att = spark.createDataFrame(
        [("a", "f.txt", "text/plain", 10, "plain words"), ("b", "g.html", "text/html", 10,
                                                            "<title>T</title><p>x &amp; y</p>")],
        "uid string, file_name string, mime_type string, size_bytes bigint, html string")
    content = spark.createDataFrame([("a", "oa", "A", None, None), ("b", "ob", "B", None, None)],
                                    "uid string, object_id string, title string, description string, "
                                    "body_text string")
    plain = {"text/plain": lambda body: (F.lit(None).cast("string"), F.upper(body))}
    got = {r["uid"]: (r["body_title"], r["body_text"])
           for r in indexing.extracted_attachments(content, att, extractors=plain).collect()}
    assert got == {"a": (None, "PLAIN WORDS"), "b": ("T", "T x & y")}
    t = Tables(spark, data_dir("sf0.001"))
    rows = indexing.index_rows(t.content_objects, t.site_titles, "valmonte",
                               indexers={"first_segment": lambda: F.element_at("physical_path", 2)})
    assert rows.columns[-1] == "first_segment"
    assert rows.where(F.col("first_segment") != "portale").count() == 0


def test_index_date_text_round_trips(spark):
    from spindex.functions.dates import iso_text, parse_index_date, whole_seconds

    c = Tables(spark, data_dir("sf0.01")).content_objects
    back = c.select(whole_seconds(F.col("modified")).alias("want"),
                    parse_index_date(iso_text(F.col("modified"))).alias("got"))
    assert back.where(~F.col("got").eqNullSafe(F.col("want"))).count() == 0
    # short years and fractions of a second, as a server may render them
    samples = spark.createDataFrame([("900-05-01T10:00:00Z",), ("2024-05-01T10:00:00.250Z",),
                                     ("2024-05-01",), ("later",)], "s string")
    got = [r["t"] for r in samples.select(parse_index_date(F.col("s")).alias("t")).collect()]
    assert got[0] == dt.datetime(900, 5, 1, 10, 0, 0)
    assert got[1] == dt.datetime(2024, 5, 1, 10, 0, 0, 250000)
    assert got[2] is None and got[3] is None


def test_range_text_parses_open_and_closed_bounds(spark):
    from spindex.functions.dates import parse_range_text

    df = spark.createDataFrame([("2024-01-01T00:00:00Z TO 2024-02-01T00:00:00Z",), ("* TO 2024-03-05",),
                                ("[2024-03-05 TO *]",), ("2024-03-05",)], "s string")
    got = [r["r"] for r in df.select(parse_range_text(F.col("s")).alias("r")).collect()]
    assert (got[0]["lo"], got[0]["hi"]) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
    assert (got[1]["lo"], got[1]["hi"]) == (None, dt.datetime(2024, 3, 5))
    assert (got[2]["lo"], got[2]["hi"]) == (dt.datetime(2024, 3, 5), None)
    assert got[3] is None


def test_update_chain_keys_blanks_and_names(spark):
    from spindex.functions.updates import update_chain

    # made-up rows: a missing key, a blank key, blank text and an empty list
    rows = [(None, "/a/b", "x", ["s"]), ("  ", "/a/c", "  ", []), ("k1", "/a/d", "y", None)]
    df = spark.createDataFrame(rows, "uid string, path string, `title text` string, `sub/ject` array<string>")
    once = update_chain(df, "uid", ["path"]).collect()
    twice = update_chain(df, "uid", ["path"]).collect()
    assert once == twice
    assert once[0].__fields__ == ["uid", "path", "title_text", "sub_ject"]
    keys = [r["uid"] for r in once]
    assert keys[2] == "k1" and len(keys[0]) == 64 and keys[0] != keys[1]
    assert once[1]["title_text"] is None and once[1]["sub_ject"] is None and once[0]["sub_ject"] == ["s"]


def test_field_registry_read_from_schema_xml(spark):
    from spindex.sources.registry import read_field_registry_xml, registry_schema

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up schema file
    with open(os.path.join(folder, "schema.xml"), "w") as fh:
        fh.write('<?xml version="1.0"?>\n<schema name="t">\n'
                 '<field name="UID" type="string" indexed="true" stored="true" required="true"/>\n'
                 '<field name="Subject" type="string" multiValued="true"/>\n'
                 '<field name="SearchableText" type="text_it" stored="false"/>\n'
                 '<field name="ignored_x" type="string"/>\n'
                 '<dynamicField name="*_i" type="pint"/>\n</schema>\n')
    reg = read_field_registry_xml(spark, os.path.join(folder, "schema.xml"))
    got = {r["name"]: (r["field_type"], r["multi_valued"], r["indexed"], r["stored"]) for r in reg.collect()}
    assert got == {"UID": ("string", False, True, True), "Subject": ("string", True, True, True),
                   "SearchableText": ("text_it", False, True, False), "ignored_x": ("string", False, True, True)}
    schema = {r["name"]: r["spark_type"] for r in registry_schema(reg).collect()}
    assert schema == {"UID": "string", "Subject": "array<string>", "SearchableText": "string"}
