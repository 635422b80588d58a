"""Archives read back as they were written, and the merged index is in order."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import random
import tempfile

from pyspark.sql import functions as F

from spindex.llm import warc

PAGES = "page_id long, url string, html string, captured timestamp, digest string"
#: Invented pages; some payloads look like archive records themselves.
ROWS = [
    (5, "http://b.example.org/x", "<p>same</p>"), (3, "http://A.example.org/x?q=1", "<p>same</p>"), (9, None, "<p>same</p>"),
    (4, "http://b.example.org/y", None), (6, "not an address", ""), (7, "http://b.example.org/\r\nWARC-Type: x", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r\nWARC/1.1"),
    (8, "http://b.example.org/z", "Größe – 長い\r\n\r\n" * 5000), (None, "http://c.example.org/", "<p>no id</p>"), (None, "http://c.example.org/", "<p>same</p>"),
]


def pages(spark, rows=ROWS):
    times = [dt.datetime(2024, 1, 1 + k % 3) if k % 4 else None for k in range(len(rows))]
    return spark.createDataFrame([(*r, t, "own") for r, t in zip(rows, times)], PAGES).repartition(3)


def captures(spark, rows=ROWS, **options):
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archives"
    warc.write_archives(pages(spark, rows), folder, captured=F.col("captured"), **options)
    return folder, warc.read_captures(spark, folder)


def sha(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_sizes_digests_and_revisits(spark):
    found = captures(spark)[1].collect()
    got = sorted((r["page_id"] or 0, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found)
    first = {sha("<p>same</p>"): 3, sha(""): 4}
    want = []
    for page, _, html in ROWS:
        to = first.get(sha(html))
        to = None if to == page else to
        want.append((page or 0, len((html or "").encode()), sha(html), "revisit" if to else "response", to))
    assert got == sorted(want, key=lambda r: r[:3])


def test_short_payloads_are_not_revisited(spark):
    found = captures(spark, least=1)[1]
    assert {r["page_id"] for r in found.where("record_type = 'revisit'").collect()} == {5, 9, None}


def test_payloads_and_positions_of_the_archives(spark):
    folder, found = captures(spark)
    html = {page: text or "" for page, _, text in ROWS if page}
    import glob

    read = {}
    for path in glob.glob(f"{folder}/*.gz"):
        with gzip.open(path) as archive:
            for at, fields, block in warc.read_records(archive):
                read[path.rpartition("/")[2], at] = fields, block
    rows = found.collect()
    assert {(r["archive"], r["position"]) for r in rows} == set(read)
    for r in rows:
        fields, block = read[r["archive"], r["position"]]
        payload = block.partition(b"\r\n\r\n")[2].decode()
        if r["page_id"]:
            assert payload == ("" if r["record_type"] == "revisit" else html[r["page_id"]])
    assert {r["url"] for r in rows} == {u and u.replace("\r\n", "%0D%0A") for _, u, _ in ROWS}


def test_index_is_in_global_order(spark):
    rng = random.Random(1)
    rows = [(k, f"http://{rng.choice(['a', 'b.a', 'www'])}.example.org/{rng.randrange(9)}", str(rng.randrange(99))) for k in rng.sample(range(2000), 600)]
    rows += [(k, "http://hot.example.org/", "x") for k in range(3000, 3400)]
    index = warc.merged_index(captures(spark, rows)[1])
    got = [(r["address_key"], r["captured"], r["page_id"]) for r in index.collect()]
    assert len(got) == 1000 and got == sorted(got)
    assert "run" not in index.columns


def test_empty_table(spark):
    folder, found = captures(spark, [])
    assert warc.merged_index(found).count() == 0


def test_merge_equals_sort():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.choice([0, 1, 5, 40]))) for _ in range(k)]
        merged = [x for run, start, end in warc.merge_runs(runs) for x in runs[run][start:end]]
        assert merged == sorted(x for r in runs for x in r)
