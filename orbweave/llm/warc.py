"""Web archives (WARC 1.1): writing pages as captures, and putting captures together again from their records.

A capture is a transaction of several records: the response, or a note that it revisits an earlier one with the same
payload, the request that led to it and metadata. Records name each other by id; they may lie in different archives.
"""

from __future__ import annotations

import base64
import hashlib
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orbweave.llm.frames import join_groups
from orbweave.sinks.work import save

#: Ends the headers of a record and of an HTTP message, and the record itself.
BLANK = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, fields map<string, string>"
)


def _base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in base 32: 8 characters for each 10 hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uri(kind: str, page_id: Column, digest: Column) -> Column:
    """A record id that depends only on the page and its payload, so that other records can name it."""
    found = F.md5(F.concat_ws(" ", F.lit(kind), page_id, digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(found, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """The text of a record without the blank lines at its end. Headers without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit("\r\n\r\n"), block
    )


def write_archives(pages: DataFrame, folder: str, date: str | None = None, least_revisited: int = 0) -> None:
    """Write each page (page_id, url, html) as a request, a response or revisit, and metadata, to new gzip archives.

    Of pages with equal payloads of at least `least_revisited` bytes, the one with the largest page_id is a response and
    the others revisit it; pages without an id are responses. A null html is an empty payload. `date` is the time of
    capture, such as 2020-01-31T00:00:00Z; now, if missing. Repeated rows are written each, with the same record ids.

    Payloads are compared by SHA-1. Only digests are shuffled to find copies; payloads are only when copies are so many
    that they can't be sent to all tasks.
    """
    moment = F.lit(date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), _base32_sha1(payload).alias("digest"))
    known = save(rows.where((F.octet_length("payload") >= least_revisited) & F.col("page_id").isNotNull()).select("page_id", "digest"), "digests")
    groups = save(known.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"), "copied")
    copies = join_groups(known, groups, "digest").where("page_id <> original").select("page_id", "digest", "original").distinct()
    rows = rows.join(save(copies, "copies"), ["page_id", "digest"], "left")

    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20\\x7F]+", "%20")
    host = F.regexp_extract(url, "^[^:/?#]+://([^/?#]*)", 1)
    own = _uri("response", F.col("page_id"), F.col("digest"))
    copy = F.col("original").isNotNull()
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n")
    )
    common = {"WARC-Target-URI": url, "WARC-Date": moment}
    page = {
        "WARC-Type": F.when(copy, "revisit").otherwise("response"),
        "WARC-Record-ID": own,
        **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(copy, SAME_PAYLOAD),
        "WARC-Refers-To": F.when(copy, _uri("response", F.col("original"), F.col("digest"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }

    def beside(kind: str, content: str) -> dict[str, Column]:
        named = {"WARC-Type": F.lit(kind), "WARC-Record-ID": _uri(kind, F.col("page_id"), F.col("digest")), "WARC-Concurrent-To": own}
        return {**named, **common, "Content-Type": F.lit(content)}

    notes = {"page_id": F.col("page_id"), "original_page_id": F.col("original")}
    records = F.array(
        _record(beside("request", "application/http; msgtype=request"), F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))),
        _record(page, F.when(copy, head).otherwise(F.concat(head, "payload"))),
        _record(
            beside("metadata", "application/warc-fields"),
            F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in notes.items())),
        ),
    )
    rows.select(F.explode(records)).write.option("lineSep", BLANK.decode()).option("compression", "gzip").text(folder)


def _headers(lines: bytes) -> list[tuple[str, str]]:
    found = (line.partition(b":") for line in lines.split(b"\r\n"))
    return [(name.decode("utf-8", "replace").strip().lower(), value.decode("utf-8", "replace").strip()) for name, colon, value in found if colon]


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers and block of each record of archives that come in pieces (archive, bytes up to a blank line).

    Blocks may hold blank lines themselves, so their length decides where they end.
    """
    archive, headers, parts, missing = None, None, [], 0
    for name, piece in pieces:
        if name != archive:  # what an archive that breaks off has left is dropped
            archive, headers, parts, missing = name, None, [], 0
        parts += (piece, BLANK)
        missing -= len(piece) + len(BLANK)
        while missing <= 0:
            content = b"".join(parts)
            if headers is not None:
                block, content = content[:size], content[size + len(BLANK) :]
                yield headers, block
                headers = None
            content = content.lstrip(b"\r\n")
            head, blank, content = content.partition(BLANK)
            parts, missing = [head + blank + content], 1
            if not blank:
                break
            headers = _headers(head)
            size = int(dict(headers)["content-length"])
            parts, missing = [content], size + len(BLANK) - len(content)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the gzip archives in a folder, one row each; see `RECORD` for the columns.

    The payload of an HTTP message is what follows its headers, as it was sent; other blocks are payloads as a whole.
    Its length and base 32 SHA-1 are taken from all its bytes. A revisit has no payload: both are those of the payload that
    its headers describe. `fields` has the entries of a block of WARC fields. Without `payloads`, that column is null.
    Each archive is read as a stream by one task, which holds one record at a time.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        pieces = (pair for batch in batches for pair in zip(batch.column("archive").to_pylist(), batch.column("piece").to_pylist()))
        schema = pa.schema(
            [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("concurrent_to", pa.list_(pa.string())),
             ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
             ("fields", pa.map_(pa.string(), pa.string()))]
        )
        for headers, block in _records(pieces):
            one = dict(headers)
            row = {
                "record_id": one.get("warc-record-id"),
                "record_type": one.get("warc-type"),
                "target_uri": one.get("warc-target-uri"),
                "concurrent_to": [value for name, value in headers if name == "warc-concurrent-to"],
                "refers_to": one.get("warc-refers-to"),
            }
            content, payload = one.get("content-type", ""), block
            if content.startswith("application/http"):
                head, _, payload = block.partition(BLANK)
            if row["record_type"] == "revisit":
                size = dict(_headers(head)).get("content-length") if payload is not block else None
                row |= {"payload_bytes": size and int(size), "payload_digest": one.get("warc-payload-digest", "").rpartition(":")[2] or None}
            else:
                row |= {"payload_bytes": len(payload), "payload_digest": _digest(payload), "payload": payload if payloads else None}
            if content.startswith("application/warc-fields"):
                row["fields"] = list(dict(_headers(block)).items())
            rows.append(row)
            held += len(block)
            if len(rows) == 4096 or held > 1 << 22:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", BLANK.decode()).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece")).mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with its `request` and `metadata` records nested; null where missing.

    Records belong together when either names the other as concurrent. Of several requests or metadata records of one
    capture, the one with the smallest id is taken. Repeated captures give repeated rows; those without id have nothing nested.
    """
    records = save(records, "records")
    main = records.where("record_type in ('response', 'revisit')")
    beside = records.where("record_type in ('request', 'metadata')").withColumnRenamed("record_id", "other_id")
    naming = beside.select(F.explode("concurrent_to").alias("record_id"), "other_id")
    named = main.select("record_id", F.explode("concurrent_to").alias("other_id"))
    links = naming.unionByName(named).distinct()
    part = F.struct(F.col("other_id").alias("record_id"), "payload", "payload_bytes", "fields")
    nested = links.join(beside, "other_id").groupBy("record_id").agg(
        *(F.min_by(F.when(F.col("record_type") == kind, part), F.when(F.col("record_type") == kind, F.col("other_id"))).alias(kind) for kind in ("request", "metadata"))
    )
    return main.drop("concurrent_to", "fields").join(nested, "record_id", "left")
