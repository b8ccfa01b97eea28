import base64
import gzip
import hashlib
from pathlib import Path

from orbweave.llm.warc import assemble, read_records, write_archives


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back_from_archives(spark, tmp_dir):
    # made up for the test: payloads that look like records, line ends in odd places, missing values and copies
    texts = ["<p>one</p>", "", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "\r\n", "x\r\n\r", "\r\n\r\n\r\n", "é" * 70_000]
    rows = [(i, f"http://a.example/{i}?q=ü", texts[i % len(texts)], 0) for i in range(60)]
    rows += [(100, None, "alone", 0), (101, "http://b\r\nX-Forged: 1/ c", "forged", 0), (None, "http://c/", "<p>one</p>", 0), (7, rows[7][1], rows[7][2], 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(5)
    write_archives(pages, f"{tmp_dir}/archives")
    got = assemble(read_records(spark, f"{tmp_dir}/archives")).collect()
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, html, _ in rows:
        payload, original = (html or "").encode(), largest[html or ""]
        copy = page_id is not None and page_id != original
        want.append((str(page_id), "revisit" if copy else "response", str(original) if copy else "None", len(payload), digest(payload), None if copy else payload))
    found = [
        (str(r.metadata.fields.get("page_id")), r.record_type, str(r.metadata.fields.get("original_page_id")), r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload is not None else None)
        for r in got
    ]
    assert sorted(found, key=str) == sorted(want, key=str)
    ids = {r.metadata.fields.get("page_id"): r.record_id for r in got}
    assert all(r.refers_to == ids[r.metadata.fields["original_page_id"]] for r in got if r.record_type == "revisit")
    assert all(bytes(r.request.payload) == b"" for r in got)


def test_small_payloads_are_not_revisited(spark, tmp_dir):
    pages = spark.createDataFrame([(1, "http://a/", "ab"), (2, "http://b/", "ab"), (3, "http://c/", "abc"), (4, "http://d/", "abc")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_dir}/archives", date="2020-01-31T00:00:00Z", least_revisited=3)
    got = {r.target_uri: r.record_type for r in assemble(read_records(spark, f"{tmp_dir}/archives", payloads=False)).collect()}
    assert got == {"http://a/": "response", "http://b/": "response", "http://c/": "revisit", "http://d/": "response"}
    write_archives(pages.limit(0), f"{tmp_dir}/none")
    assert assemble(read_records(spark, f"{tmp_dir}/none")).count() == 0


def test_records_of_other_writers(spark, tmp_dir):
    """Made up for the test: one gzip member a record, a response that names its request, and an archive that breaks off."""

    def record(kind, name, block, **more):
        lines = [f"WARC-Type: {kind}", f"warc-record-id: <{name}>", *(f"{k.replace('_', '-')}: {v}" for k, v in more.items()), f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n")

    http = "application/http"
    response = record("response", "r", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody", WARC_Concurrent_To="<q>", Content_Type=http)
    whole = [record("warcinfo", "i", b"software: x"), record("request", "q", b"GET / HTTP/1.1\r\n\r\n", Content_Type=http), response]
    Path(tmp_dir, "one.warc.gz").write_bytes(b"".join(whole))
    broken = gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 900\r\n\r\nno more")
    Path(tmp_dir, "a.warc.gz").write_bytes(broken)
    Path(tmp_dir, "two.warc.gz").write_bytes(record("metadata", "m", b"via: http://z/", WARC_Concurrent_To="<r>", Content_Type="application/warc-fields"))
    (got,) = assemble(read_records(spark, tmp_dir)).collect()
    assert (got.record_id, bytes(got.payload), got.request.record_id, got.metadata.fields) == ("<r>", b"body", "<q>", {"via": "http://z/"})
