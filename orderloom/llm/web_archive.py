"""Writes web pages as WARC archives and builds an ordered index of all captures.

Pages with equal payloads are stored once; later ones become revisit records that name the
first.  The index comes from reading the archives back: every task sorts the captures of its
archives into a run, and each range of the key space then merges its slices of all runs with
a loser tree.  Read in order, the ranges give the whole capture history by URL and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.stored import stored
from orderloom.session import scratch_dir

RECORDS_A_FILE = 1000
_BREAK = b"\r\n\r\n"
CAPTURES = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
            "payload_digest string, refers_to long, archive string, offset long, length long")


def url_key(url: str) -> str:
    """Sorting key of a URL: host labels from the top down, then path and sorted query.

    ``http://www.Example.org:80/a?y=2&x=1`` gives ``org,example)/a?x=1&y=2``.
    """
    try:
        parts = urlsplit(url.strip().lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:  # e.g. half an IPv6 address
        return url.strip().lower()
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{query}" if query else "")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, html: str, captured_at: str, first: int | None, again: bool) -> str:
    """One archive record, without the blank lines that end it."""
    payload = html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + ("" if again else html)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
            f"WARC-Date: {captured_at}", f"WARC-Target-URI: {re.sub('[\r\n]+', ' ', url or '')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if again:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_name(first)}", f"X-Payload-Length: {len(payload)}"]
    return "\r\n".join([*head, f"Content-Length: {len(body.encode())}"]) + "\r\n\r\n" + body


def write_archives(pages: DataFrame, folder: str, captured_at: str, least_bytes: int = 0) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html) to gzip archives in ``folder``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the smallest page_id
    is a response and the others are revisits.
    """
    numbered = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url",
                            F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = (numbered.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.count("*").alias("copies"), F.min(F.struct(F.col("page_id").isNull(), "page_id", "row")).alias("first"))
             .where("copies > 1").select("digest", F.col("first.page_id").alias("first"), F.col("first.row").alias("first_row")))

    def records(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([
                record(page, url, html, captured_at, first, first_row is not None and first_row != row)
                for row, page, url, html, first, first_row in zip(*(c.to_pylist() for c in batch.columns))])], ["value"])

    (numbered.join(first, "digest", "left").select("row", "page_id", "url", "html", "first", "first_row")
     .mapInArrow(records, "value string").write.option("lineSep", _BREAK.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_A_FILE).text(folder))


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(archive: str, data: bytes) -> Iterator[tuple]:
    """The captures of one unpacked archive; lengths, not blank lines, say where a record ends."""
    at = 0
    while at < len(data):
        split = data.index(_BREAK, at)
        fields = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
        body = split + len(_BREAK)
        end = body + int(fields["Content-Length"])
        payload = data[data.index(_BREAK, body) + len(_BREAK):end]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        again = fields["WARC-Type"] == "revisit"
        if not again and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record at byte {at} of {archive}")
        yield (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _page(fields["WARC-Record-ID"]),
               fields["WARC-Target-URI"], fields["WARC-Type"], int(fields["X-Payload-Length"]) if again else len(payload),
               digest, _page(fields["WARC-Refers-To"]) if again else None, archive, at, end - at)
        at = end + len(_BREAK)


def merge(runs: list[Iterator], key: Callable) -> Iterator:
    """Merges sorted runs with a loser tree.

    Each inner node keeps the loser of its match, so a new value only replays the matches on
    its way up: one comparison a level.
    """
    done = object()
    heads = [next(run, done) for run in runs]
    keys = [None if h is done else key(h) for h in heads]
    n = len(runs)

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if n > 1 else 0
    while n and keys[top] is not None:
        yield heads[top]
        heads[top] = next(runs[top], done)
        keys[top] = None if heads[top] is done else key(heads[top])
        node = (top + n) // 2
        while node:
            if beats(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is None, capture[2] or 0, capture[8], capture[9]


def _batches(rows: Iterator[tuple], names: list[str], size: int = 4096) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in (x.split() for x in names)])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def capture_index(spark, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, in the order of URL key, time and page_id."""
    names = CAPTURES.split(", ")

    def sorted_run(batches):
        found = [c for batch in batches for path, data in zip(batch.column(0).to_pylist(), batch.column(1))
                 for c in parse(path, gzip.decompress(data.as_py()))]
        yield from _batches(iter(sorted(found, key=_order)), names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = stored(archives.mapInArrow(sorted_run, CAPTURES).withColumn("run", F.spark_partition_id()), "runs")

    def merged(batches):
        slices: dict[int, list] = {}
        for batch in batches:
            *columns, run = (c.to_pylist() for c in batch.columns)
            for number, *capture in zip(run, *columns):
                slices.setdefault(number, []).append(tuple(capture))
        # A slice arrives in the order of its run unless a shuffle block was read out of turn.
        yield from _batches(merge([iter(sorted(s, key=_order)) for s in slices.values()], _order), names)

    return runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(merged, CAPTURES)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Writes all ``pages`` to new archives in the shared folder and returns their capture index.

    One row per page: page_id, payload_bytes, payload_digest (base32 SHA-1), record_type,
    refers_to (the response's page_id for revisits) and where the record lies.  A null html is an
    empty payload.  Of equal rows one is the response.  Rows without a page_id come last among
    equal payloads.  Other columns are ignored.
    """
    folder = f"{scratch_dir(pages.sparkSession, 'archives')}/warc"
    write_archives(pages, folder, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), least_bytes)
    return capture_index(pages.sparkSession, folder)
