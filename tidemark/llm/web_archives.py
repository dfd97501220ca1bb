"""Writes web pages as WARC archives and reads archives back, damaged ones included.

Writing takes Spark's text writer only, so archives go to any file system that
Spark writes to, and a lost task is simply run again. A payload that another
page already has is not stored twice: the page becomes a ``revisit`` of the one
with the smallest key.

The reader checks each record: its version line, its headers, the length they
promise, the two line breaks after it and the digest of its payload. When a
check fails, it searches on for the next version line or compressed member that
passes, goes on from there, and logs the bytes between as a gap. Archives may
be plain or compressed member by member.

Writing: a null payload is an empty one; a page with a null key refers to none
and is referred to by none. Rows with equal keys and payloads are all
responses. A table without rows leaves an archive without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import sent_if_small
from tidemark.llm.texts import read_table
from tidemark.session import scratch_dir

RECORD_ID = "urn:page:"
# Pages in one archive file at most. A reading task holds one file, so this bounds its memory.
PAGES_PER_FILE = 2000
LARGEST_MEMBER = 1 << 30

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"WARC/1\.|\x1f\x8b\x08")


def base32_sha1(column: Column) -> Column:
    """The SHA-1 digest of a text's UTF-8 bytes in base 32, as archives write it."""
    digest = F.sha1(column)
    # Five hexadecimal digits are four digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, key: str, url: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``record``, the text of a WARC record per page without the line breaks that end it.

    Payloads of fewer than ``least_bytes`` bytes are always stored.
    """
    body = F.coalesce(pages[payload], F.lit(""))
    stored = pages.select(
        pages[key].alias("key"),
        F.regexp_replace(F.coalesce(pages[url], F.lit("")), r"[\r\n]", "").alias("url"),
        body.alias("body"),
        F.octet_length(body).alias("bytes"),
        base32_sha1(body).alias("digest"),
    )
    # Only payloads that several keys share are joined back; these are counted before they are shuffled.
    shared = (
        stored.where(F.col("bytes") >= least_bytes)
        .groupBy("digest", "bytes")
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .where("first < last")
        .drop("last")
    )
    joined = stored.join(sent_if_small(shared, "shared-payloads"), ["digest", "bytes"], "left")
    revisit = F.col("first") < F.col("key")
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(revisit, "").otherwise(F.col("body")),
    )

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    return joined.withColumn("block", block).select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">"))),
            F.when(F.col("url") != "", header("WARC-Target-URI", F.col("url"))).otherwise(""),
            header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
            F.when(revisit, header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
            header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            header("Content-Length", F.octet_length("block").cast("string")),
            F.lit("\r\n"),
            F.col("block"),
        ).alias("record")
    )


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Writes a page's record per row into new archive files in a new ``folder``."""
    records = archive_records(pages, key, url, payload, least_bytes)
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record that starts at a place and where it ends, or what is wrong with it."""
    version = VERSION.match(data, at)
    if not version:
        return "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return "headers do not end"
    headers = {}
    for line in data[version.end() : head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return "broken header"
        headers[name.decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
    if not headers.get("content-length", "").isdecimal():
        return "no length"
    start = head_end + 4
    end = start + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "length does not hold"
    block = data[start:end]
    http, payload = (block.split(b"\r\n\r\n", 1) if b"\r\n\r\n" in block else (b"", block)) if block.startswith(b"HTTP/") else (b"", block)
    digest = headers.get("warc-payload-digest", "")
    kind = headers.get("warc-type", "")
    if digest.startswith("sha1:") and kind != "revisit" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
        return "payload does not match its digest"
    length = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)", http)
    found = {
        "record_type": kind,
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "payload_digest": digest.removeprefix("sha1:") or None,
        "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
        "payload": None if kind == "revisit" else payload,
    }
    return found, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int] | str:
    """The content of the compressed member that starts at a place and where it ends, or what is wrong with it."""
    unpack = zlib.decompressobj(31)
    try:
        content = unpack.decompress(memoryview(data)[at:], LARGEST_MEMBER)
    except zlib.error:
        return "broken compressed member"
    if not unpack.eof:
        return "compressed member does not end"
    return content, len(data) - len(unpack.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """The records of an archive, and its gaps: rows with a ``reason`` and ``record_type`` "gap".

    Each has the place (``offset``, ``length``) of its bytes in ``data``.
    """
    at = gap = 0
    reason = None
    while at < len(data):
        if data[at : at + 3] == b"\x1f\x8b\x08":
            got = _member(data, at)
            if not isinstance(got, str):
                content, end = got
                got = [r for r in salvage(content)], end
        else:
            got = _record(data, at)
            if not isinstance(got, str):
                got = [got[0]], got[1]
        if isinstance(got, str):
            reason = reason or got
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap < at:
            yield {"record_type": "gap", "offset": gap, "length": at - gap, "reason": reason}
        records, end = got
        for record in records:
            # What a member holds is placed by the member.
            yield record | {"offset": at, "length": end - at}
        at = gap = end
        reason = None
    if gap < len(data):
        yield {"record_type": "gap", "offset": gap, "length": len(data) - gap, "reason": reason}


RECORDS = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("reason", pa.string()),
    ]
)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records and gaps of all archives in a folder, as ``salvage`` gives them.

    Without ``payloads``, these are checked but not returned. A task holds one
    archive file at a time.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for row in salvage(data.as_py()):
                    if not payloads:
                        row["payload"] = None
                    rows.append(row | {"archive": archive})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return files.mapInArrow(
        read,
        "archive string, offset long, length long, record_type string, record_id string, refers_to string, "
        "url string, payload_digest string, payload_bytes long, payload binary, reason string",
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes every page into archives and returns what reading them back finds."""
    folder = scratch_dir(spark, "archives")
    write_archives(read_table(spark, base, "pages", "page_id", "url", "html"), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"^<{RECORD_ID}(-?[0-9]+)>$", 1).try_cast("long")

    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "archive",
        "offset",
        "length",
        "reason",
    )
