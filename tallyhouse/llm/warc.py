"""WARC archives as a Spark data source, and crawled pages kept in them."""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 14
BATCH_BYTES = 1 << 24


def _plain(name: str, value: str | None) -> str | None:
    """A header as the columns show it: ids without brackets, SHA-1 digests in hexadecimal digits."""
    if value is None:
        return None
    if name in ("record_id", "refers_to"):
        return value.strip("<>")
    if name == "payload_digest":
        kind, _, digits = value.rpartition(":")
        if kind == "sha1" and len(digits) == 32:
            return base64.b32decode(digits.upper()).hex()
        return digits
    return value


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class _Member:
    """One record of an archive, inflated only as far as it is read."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data, self.size = file, start, bytearray(), None
        file.seek(start)
        first = file.read(CHUNK)
        self.at_end = not first
        self.inflate = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        if self.inflate and first[3] & 4 and first[12:14] == b"sl":
            # The writer noted how long the compressed record is.
            self.size = struct.unpack("<I", first[16:20])[0]
        self._take(first)

    def _take(self, raw: bytes) -> None:
        self.read = getattr(self, "read", 0) + len(raw)
        self.data += self.inflate.decompress(raw) if self.inflate else raw

    def _more(self) -> bool:
        if self.inflate and self.inflate.eof:
            return False
        raw = self.file.read(CHUNK)
        self._take(raw)
        return bool(raw)

    def until(self, mark: bytes, start: int = 0) -> int:
        """The place behind `mark`, or the end."""
        while (at := self.data.find(mark, start)) < 0:
            if not self._more():
                return len(self.data)
        return at + len(mark)

    def upto(self, end: int) -> bytes:
        while len(self.data) < end and self._more():
            pass
        return bytes(self.data[:end])

    def next_start(self, end: int) -> int:
        """Where the next record begins; the rest of this one is not inflated if its size is noted."""
        if not self.inflate:
            return self.start + end
        if self.size is None:
            while self._more():
                self.data.clear()
            return self.start + self.read - len(self.inflate.unused_data)
        return self.start + self.size


def read_records(file, wanted: Callable[[dict], bool], payloads: bool) -> Iterator[tuple]:
    """Rows of `SCHEMA` for the records whose headers are `wanted`; other records' contents are skipped."""
    at = 0
    while not (member := _Member(file, at)).at_end:
        head = member.until(b"\r\n\r\n")
        fields = _fields(bytes(member.data[:head]))
        length = int(fields.get("content-length", 0))
        row = {name: _plain(name, fields.get(header)) for name, header in HEADERS.items()}
        if wanted(row):
            body, size, start = None, length, head
            if fields.get("content-type", "").startswith("application/http"):
                start = min(member.until(b"\r\n\r\n", head), head + length)
                size = int(_fields(bytes(member.data[head:start])).get("content-length", head + length - start))
            if payloads and row["record_type"] != "revisit":
                body = member.upto(head + length)[start:]
            yield (*row.values(), size, body)
        at = member.next_start(head + length + 4)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """A task for each archive; record headers are tested before contents are decoded."""

    def __init__(self, options):
        self.path, self.payloads = options["path"], options.get("payload", "true").lower() == "true"
        self.tests: list[Filter] = []

    def pushFilters(self, filters):
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)) and test.attribute[0] in HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self):
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True)) if system.get_file_info(path).type \
            == fs.FileType.Directory else [system.get_file_info(path)]
        # Spark needs a partition even where there is no archive.
        return [ArchiveFile(f.path) for f in found
                if f.type == fs.FileType.File and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"] or [ArchiveFile("")]

    def _wanted(self, row: dict) -> bool:
        for test in self.tests:
            value = row[test.attribute[0]]
            if value is None or not (isinstance(test, IsNotNull) or isinstance(test, In) and value in test.value
                                     or isinstance(test, EqualTo) and value == test.value
                                     or isinstance(test, StringStartsWith) and value.startswith(test.value)):
                return False
        return True

    def read(self, partition):
        if not partition.path:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.path) as file:
            yield from read_records(file, self._wanted, self.payloads)


@dataclass
class WrittenArchives(WriterCommitMessage):
    names: list[str]


def record_bytes(row: dict, level: int) -> bytes:
    """A response or revisit record as a gzip member that notes its own length."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = [f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id'] or uuid.uuid4().urn}>",
             f"WARC-Date: {row['date']}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if row["target_uri"]:
        lines.append("WARC-Target-URI: " + "".join(row["target_uri"].split()))
    if row["record_type"] == "revisit":
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{row['refers_to']}>"]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    packed = deflate.compress(record) + deflate.flush()
    size = 10 + 2 + 12 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record))
            + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


class WarcWriter(DataSourceArrowWriter):
    """Archives appear under their names when the job commits, so lost and repeated tasks leave no records twice."""

    def __init__(self, options):
        self.path = options["path"]
        self.level, self.file_bytes = int(options.get("level", 1)), int(options.get("fileBytes", 1 << 30))

    def write(self, iterator):
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path, recursive=True)
        names, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size >= self.file_bytes:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = system.open_output_stream(f"{path}/.{names[-1]}", compression=None), 0
                record = record_bytes(row, self.level)
                file.write(record)
                size += len(record)
        if file:
            file.close()
        return WrittenArchives(names)

    def commit(self, messages):
        system, path = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.names if message else ():
                system.move(f"{path}/.{name}", f"{path}/{name}")

    def abort(self, messages):
        system, path = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.names if message else ():
                system.delete_file(f"{path}/.{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``, with the columns of `SCHEMA`.

    Reading takes a file or a folder (``payload=false`` leaves contents out);
    equality, ``isin``, prefix and not-null tests on the header columns skip
    whole records.  Paths are those that pyarrow's file systems open.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, shared_from: int = 1000) -> None:
    """Write a record for each row of `pages` (``page_id``, ``url``, ``html``) into archives below `path`.

    Payloads are the html in UTF-8 (null: empty).  Among equal payloads of at
    least `shared_from` bytes, rows with the largest ``page_id`` are written
    in full, and the others as revisits of it; rows without an id are
    revisits only if another row has one.  Other columns are ignored.
    """
    register_warc(pages.sparkSession)
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("target_uri"),
                        F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("payload_length", F.octet_length("html").cast("long")) \
        .withColumn("payload_key", F.when(F.col("payload_length") >= shared_from, F.sha2("html", 256)))
    shared = (page.where("payload_key is not null").groupBy("payload_key")
              .agg(F.max("page_id").alias("full_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("full_id").isNotNull() & ~F.col("full_id").eqNullSafe(F.col("page_id"))
    # Small pages have no key; joined, they would all meet in one task.
    large = page.where("payload_key is not null").join(shared, "payload_key", "left")
    (large.unionByName(page.where("payload_key is null").withColumn("full_id", F.lit(None).cast("long"))).select(
        F.format_string("urn:page:%d", "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(revisit, F.format_string("urn:page:%d", "full_id")).alias("refers_to"),
        F.sha1("html").alias("payload_digest"), "payload_length",
        F.when(~revisit, F.encode("html", "UTF-8")).alias("payload"))
     .withColumn("record_id", F.when(F.col("record_id") != "urn:page:null", F.col("record_id")))
     .write.format("warc").mode("append").save(path))


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives below `path` hold of each page.

    Full records are judged by their payloads, revisits by their headers
    alone.  Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.
    """
    register_warc(spark)

    def records(kind):
        # Loaded anew each time: filters stay with what was loaded.
        return spark.read.format("warc").load(path).where(F.col("record_type") == kind)

    full = records("response") \
        .withColumns({"payload_length": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})

    def page(name):
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return full.unionByName(records("revisit")).select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                                             "payload_digest", "record_type", page("refers_to").alias("refers_to"))
