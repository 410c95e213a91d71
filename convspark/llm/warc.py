"""Web archives: writing pages as WARC records and assembling captures from them.

Every page becomes three records: the request, the response (or a revisit, if
another page holds the same payload) and metadata. Request and metadata name
the response in ``WARC-Concurrent-To``; reading an archive joins the three back
into one nested row for each capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.session import materialize

BREAK = "\r\n"
#: Ends a record, and so separates the lines that Spark's text writer writes.
RECORD_END = BREAK + BREAK
# Digits of Spark's base 32, and of the base 32 that digests are written in.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("content", pa.binary())])
RECORD_DDL = ("record_id string, record_type string, concurrent_to string, refers_to string, "
              "target_uri string, date string, payload_digest string, payload_bytes long, "
              "content binary")
_BATCH_BYTES = 8 << 20


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32: four digits for five of hex."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts]))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: Column, record_id: Column, content_type: str, block: Column, uri: Column,
            date: Column, more: dict[str, Column]) -> Column:
    """One record up to its end; headers that are null are left out."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date,
               "WARC-Target-URI": uri, **more, "Content-Type": F.lit(content_type),
               "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(RECORD_END), block)


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
               html: str = "html", date: str | None = None, least_bytes: int = 0,
               pages_per_file: int = 4000) -> None:
    """Writes gzipped archives to the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` that with the largest
    ``key`` holds the payload and the others are revisits of it; rows that tie
    for the largest key all hold it. Null payloads count as empty, line breaks
    in urls are percent-encoded, and a null url is left out. ``date`` (now, if not
    given) is an ISO 8601 time in UTC.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).cast("string").alias("_key"), F.col(key).alias("_order"),
                        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("_url"),
                        body.alias("_body"), base32_sha1(body).alias("_digest"))
    # An empty payload of a third of all pages is one row here. Written, so that those
    # pages can be split among tasks in the join.
    first = materialize(pages.select(F.col(key).alias("_order"), base32_sha1(body).alias("_digest"))
                        .groupBy("_digest").agg(F.max("_order").alias("_holder")))
    rows = rows.join(first, "_digest")
    full = F.col("_order").eqNullSafe(F.col("_holder")) | (F.octet_length("_body") < least_bytes)
    when = F.lit(date) if date else F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri, name = F.col("_url"), _record_id(F.lit("response"), F.col("_key"), F.col("_digest"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"
                          "Content-Length: "), F.octet_length("_body").cast("string"), F.lit(RECORD_END))
    holder = _record_id(F.lit("response"), F.col("_holder"), F.col("_digest"))
    response = _record(
        F.when(full, "response").otherwise("revisit"), name, "application/http; msgtype=response",
        F.when(full, F.concat(head, "_body")).otherwise(head), uri, when, {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "_digest"),
            "WARC-Profile": F.when(~full, "http://netpreserve.org/warc/1.1/revisit/"
                                          "identical-payload-digest"),
            "WARC-Refers-To": F.when(~full, holder)})
    beside = {"WARC-Concurrent-To": name}
    place = F.coalesce(F.regexp_extract("_url", r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract("_url", r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    request = _record(
        F.lit("request"), _record_id(F.lit("request"), F.col("_key"), F.col("_digest")),
        "application/http; msgtype=request",
        F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)),
                 F.lit(f" HTTP/1.1{BREAK}Host: "), host, F.lit(RECORD_END)), uri, when, beside)
    metadata = _record(
        F.lit("metadata"), _record_id(F.lit("metadata"), F.col("_key"), F.col("_digest")),
        "application/warc-fields",
        F.coalesce(F.concat(F.lit(f"{key}: "), "_key", F.lit(BREAK)), F.lit("")), uri, when, beside)
    (rows.select(F.concat_ws(RECORD_END, request, response, metadata).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_file).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, by its length."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _row(headers: dict[str, str], block: bytes) -> tuple:
    """A record as a row of ``RECORD``; the content is the HTTP payload or the whole block."""
    kind, digest, size, content = headers.get("warc-type"), None, None, block
    if kind in ("response", "revisit"):
        head, _, content = block.partition(RECORD_END.encode())
        digest, size = base64.b32encode(hashlib.sha1(content).digest()).decode(), len(content)
        if kind == "revisit":  # its payload is elsewhere; the headers describe it
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            told = [x.partition(b":")[2] for x in head.split(BREAK.encode())
                    if x.lower().startswith(b"content-length:")]
            size = int(told[0]) if told else None
    return (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"),
            headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"),
            digest, size, content)


def read_records(spark: SparkSession, path: str, *types: str) -> DataFrame:
    """The records of all archives in ``path``, of the given types only if any are given."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for archive in batch.column(0):
                for headers, block in parse_records(archive.as_buffer().to_pybytes()):
                    if not types or headers.get("warc-type") in types:
                        rows.append(_row(headers, block))
                        held += len(block) + 500
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_DDL)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row for each response or revisit: its own fields, ``request`` (the
    block as text) and ``metadata`` (a map), null where the archive has none.

    Records are matched by ``WARC-Concurrent-To``. A record written twice counts
    once as a request or metadata, while repeated responses stay apart.
    """
    text = F.decode("content", "UTF-8")
    beside = read_records(spark, path, "request", "metadata").groupBy("concurrent_to").agg(
        F.max(F.when(F.col("record_type") == "request", text)).alias("request"),
        F.max(F.when(F.col("record_type") == "metadata", text)).alias("_fields"))
    fields = F.str_to_map(F.rtrim("_fields", F.lit(BREAK)), F.lit(BREAK), F.lit(": "))
    captures = read_records(spark, path, "response", "revisit").drop("concurrent_to")
    return (captures.join(beside, captures.record_id == beside.concurrent_to, "left")
            .withColumn("metadata", fields).drop("concurrent_to", "_fields"))
