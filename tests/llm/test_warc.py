import gzip
import hashlib

from pyspark.sql import functions as F

from tallyhouse.llm.storage import shared_folder
from tallyhouse.llm.warc import archive_pages, read_archived_pages, register_warc

PAGES = "page_id long, url string, html string, payload string"


def test_pages_come_back(spark):
    long, other = "<p>é</p>" * 300, "<b>x</b>" * 300
    pages = [(1, "http://a/1", long, "clash"), (2, "http://a/2", long, None), (3, None, long, None), (3, "http://a/3", long, None),
             (4, "u", "same", None), (5, "u", "same", None), (6, "u", None, None), (7, "u", other, None), (None, "u", other, None)]
    folder = shared_folder(spark, "pages")
    archive_pages(spark.createDataFrame(pages, PAGES), folder)

    def row(page_id, html, full=None):
        raw = (html or "").encode()
        return page_id, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if full else "response", full

    want = [row(1, long, 3), row(2, long, 3), row(3, long), row(3, long), row(4, "same"), row(5, "same"), row(6, None),
            row(7, other), row(None, other, 7)]
    assert sorted(map(tuple, read_archived_pages(spark, folder).collect()), key=repr) == sorted(want, key=repr)


def test_no_pages(spark):
    folder = shared_folder(spark, "pages")
    archive_pages(spark.createDataFrame([], PAGES), folder)
    assert read_archived_pages(spark, folder).count() == 0


def test_foreign_archives_and_header_filters(spark, tmp_path):
    def record(kind, uri, body):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{uri}>\r\nWARC-Target-URI: {uri}\r\n"
                f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"

    records = [record("warcinfo", "info", b"software: x"), record("resource", "a/1", b"z" * 50_000), record("metadata", "a/2", b"")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    register_warc(spark)
    found = spark.read.format("warc").load(str(tmp_path))
    assert found.count() == 6
    one = spark.read.format("warc").load(str(tmp_path)).where(F.col("record_type").isin("resource", "metadata") & F.col("target_uri").startswith("a/"))
    assert sorted((r.target_uri, r.payload_length, len(r.payload)) for r in one.collect()) == [("a/1", 50_000, 50_000)] * 2 + [("a/2", 0, 0)] * 2
    bare = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_type = 'resource'")
    assert [(r.payload_length, r.payload) for r in bare.collect()] == [(50_000, None)] * 2
