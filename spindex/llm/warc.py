"""Keep web pages in WARC archives, with one index of all captures in order.

Pages with a payload that another page has already are written as revisits,
without it. Each task writes the archive of its own pages. Reading them back
gives the capture index: every task sorts what it has read and writes it as a
run. The runs are then dealt out by ranges of (address key, time, page), and
each range merges its parts of all runs with a loser tree, so the parts in their
order are one history of captures, however many archives there are and however
often a single address was captured.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.url_rules import host_of
from spindex.session import materialize, work_dir

CRLF = "\r\n"
#: Time of pages that come without one.
NO_TIME = "1970-01-01 00:00:00"
_ID = "<urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, captured timestamp, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, position long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(first: Column) -> Column:
    """A whole record but for the blank lines at its end; ``first``: the page that has the payload, null for this one."""
    def line(name: str, *value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF)), F.lit(""))

    revisit = first.isNotNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"), line("Content-Length", size), F.lit(CRLF))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(_ID), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        line("WARC-Refers-To", F.lit(_ID), first.cast("string"), F.lit(">")),
        line("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF), block)


def write_archives(pages: DataFrame, folder: str, captured: Column | None = None, least: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files to ``folder``.

    Of pages with equal payloads of at least ``least`` bytes, that with the
    smallest id is a response and the others revisit it. Null html is an empty
    payload. Rows that repeat both id and payload are all responses. Line breaks
    in addresses are percent-encoded; null addresses are left out.
    """
    at = F.coalesce(captured if captured is not None else F.lit(None), F.lit(NO_TIME)).cast("timestamp")
    rows = pages.select("page_id", "url", at.alias("captured"), F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    # Only payloads that several pages have: a small table in most crawls, which then saves the pages a shuffle.
    shared = materialize(rows.where(F.octet_length("payload") >= least).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    (rows.join(shared, "digest", "left").select(_record(first).alias("value"))
     .write.option("compression", "gzip").option("lineSep", CRLF * 2).text(folder))


def read_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of an uncompressed archive: position, header fields by lower-case name, and block."""
    at = 0
    while start := archive.readline():
        here, at = at, at + len(start)
        if not start.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            at += len(line)
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        at += len(line) + len(block)
        yield here, fields, block


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix(_ID).rstrip(">")
    return int(number) if number else None


def _capture(fields: dict[str, str], block: bytes) -> tuple:
    """Index entry of a record; size and digest are taken from the payload where there is one."""
    head, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        size, digest = int(head.rpartition(b":")[2]), fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-date"], fields["warc-type"],
            _page(fields.get("warc-refers-to")), size, digest)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, without the payloads."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                name = path.rpartition("/")[2]
                with gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as archive:
                    rows = [(*_capture(fields, block), name, at) for at, fields, block in read_records(archive)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = [c.split()[0] for c in _RECORD.split(", ")]
    text, number = pa.string(), pa.int64()
    kinds = [number, text, text, text, number, number, text, text, number]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(parse, _RECORD.replace("timestamp", "string")).withColumn("captured", F.to_timestamp("captured"))


def address_key(url: Column) -> Column:
    """Sort key of an address: host labels from the last to the first, then the rest; '' for null."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest), F.lit(""))


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted lists: pieces (list, from, to) that are in order one after another.

    Each node of the loser tree keeps the list that lost there, so a new winner
    takes one match for each level. The winner gives all items up to the head of
    the best loser at once.
    """
    k = len(runs)
    at, losers, winners = [0] * k, [0] * k, [0] * k + list(range(k))

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        return runs[a][at[a]] <= runs[b][at[b]]

    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node:2 * node + 2]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k else 0
    while k and at[best] < len(runs[best]):
        path, node = [], (best + k) // 2
        while node:
            path.append(node)
            node //= 2
        rival = best
        for node in path:
            if rival == best or beats(losers[node], rival):
                rival = losers[node]
        run, start = runs[best], at[best]
        over = rival == best or at[rival] == len(runs[rival])
        at[best] = len(run) if over else bisect_right(run, runs[rival][at[rival]], start)
        yield best, start, at[best]
        for node in path:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]


def merged_index(captures: DataFrame) -> DataFrame:
    """All ``captures``, with their ``address_key``, in order of key, time and page.

    Rows of one partition are in order, and so are the partitions. Null times
    and ids come first; captures that are equal in all three stay together.
    """
    order = ["address_key", "captured", "page_id"]
    runs = materialize(captures.withColumn("address_key", address_key(F.col("url"))).sortWithinPartitions(*order)
                       .withColumn("run", F.spark_partition_id()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        least = -2**63
        columns = [table["address_key"].to_pylist(), table["captured"].cast(pa.int64()).fill_null(least).to_pylist(), table["page_id"].fill_null(least).to_pylist()]
        parts = defaultdict(list)
        for place, (run, *key) in enumerate(zip(table["run"].to_pylist(), *columns)):
            parts[run].append((*key, place))
        # Parts arrive in order; sorting is a single pass then, and makes good for a shuffle that fetched them otherwise.
        parts = [sorted(p) for p in parts.values()]
        places = [entry[-1] for run, start, end in merge_runs(parts) for entry in parts[run][start:end]]
        yield from table.take(places).drop_columns(["run"]).combine_chunks().to_batches(max_chunksize=10_000)

    schema = runs.drop("run").schema
    return runs.repartitionByRange(*order).mapInArrow(merge, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return the merged capture index."""
    archives = f"{work_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return merged_index(read_captures(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "address_key", "captured", "archive", "position")
