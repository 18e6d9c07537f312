"""WARC archives as a Spark data source.

Writing gives each record its own gzip member, whose header says how long the member
is, and turns repeated payloads into revisit records. Reading plans partitions from
file sizes, reads a record's headers first, tests the pushed-down filters on them, and
steps over the payloads of records that nobody asked for without decoding them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
    StringStartsWith, WriterCommitMessage,
)

from meterline.llm.files import locate
from meterline.session import run_folder
from meterline.tables import read_table_file

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_ARROW = pa.schema({
    "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(),
    "refers_to": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
    "payload": pa.binary(),
})
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20  # a task starts a new archive beyond this
PARTITION_BYTES = 64 << 20  # small archives are read together up to this
BATCH_BYTES = 8 << 20
# gzip member header with one extra field "sl" holding compressed and plain lengths.
_MEMBER = struct.Struct("<2sBBIBBH2sHII")


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves the payload out."""
    payload = row["payload"] or b""
    is_revisit = row["record_type"] == "revisit"
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if is_revisit else http + payload
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id'] or uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {' '.join(value.split())}" for name, value in headers.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member that states its own length."""
    packer = zlib.compressobj(3, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = _MEMBER.size + len(body) + 8
    if size >= 1 << 32:  # longer than the length field can say
        return gzip.compress(record, 3, mtime=0)
    head = _MEMBER.pack(b"\x1f\x8b", 8, 4, 0, 0, 255, 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    """Archives that one successful task wrote."""

    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes archives of its own; a list of the successful ones is committed last."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = locate(self.path)
        store.create_dir(folder, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(gzip_member(record_bytes(row, date)))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = locate(self.path)
        store.create_dir(folder, recursive=True)
        files = [name for message in messages if message for name in message.files]
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}.committed") as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = locate(self.path)
        for message in messages:
            for name in message.files if message else []:
                store.delete_file(f"{folder}/{name}")


@dataclass
class Archives(InputPartition):
    """Archives that one task reads."""

    files: list[str]


class Record:
    """Headers of one record, and the way to its payload."""

    def __init__(self, stream: io.BufferedIOBase):
        self.stream = stream
        self.warc = self._headers()
        self.left = int(self.warc.get("content-length", 0))
        start = self.left
        is_http = self.warc.get("content-type", "").startswith("application/http")
        self.http = self._headers() if is_http and self.left else {}
        self.http_bytes = start - self.left

    def _headers(self) -> dict[str, str]:
        headers, first = {}, True
        while line := self.stream.readline():
            if hasattr(self, "left"):
                self.left -= len(line)
            line = line.strip()
            if first:  # the version or status line
                first = not line
                continue
            if not line:
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        return headers

    def row(self) -> dict:
        kind, length = self.warc.get("warc-type"), self.http.get("content-length", "")
        whole = int(length) if kind == "revisit" and length.isdigit() else self.left
        refers_to = self.warc.get("warc-refers-to")
        return {
            "record_id": self.warc.get("warc-record-id", "").strip("<>") or None,
            "record_type": kind,
            "target_uri": self.warc.get("warc-target-uri"),
            "refers_to": refers_to and refers_to.strip("<>"),
            "payload_digest": self.warc.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": whole,
            "payload": None,
        }

    def payload(self) -> bytes:
        data, self.left = self.stream.read(self.left), 0
        return data


def _members(source: pa.NativeFile, size: int) -> Iterator[Record]:
    """Records of an archive whose gzip members state their length."""
    at = 0
    while at < size:
        source.seek(at)
        length = _MEMBER.unpack(source.read(_MEMBER.size))[9]
        source.seek(at)
        # Inflates only as far as it is read, so an unread payload costs nothing.
        yield Record(io.BufferedReader(gzip.GzipFile(fileobj=source), 1024))
        at += length


def _records(stream: io.BufferedIOBase) -> Iterator[Record]:
    """Records of any other archive, one after the other."""
    while stream.peek(1):
        record = Record(stream)
        if record.warc:
            yield record
            stream.read(record.left) if not stream.seekable() else stream.seek(record.left, 1)


def read_archive(store: fs.FileSystem, path: str) -> Iterator[Record]:
    """Records of a plain or gzipped archive; each must be used before the next is taken."""
    source = store.open_input_file(path)
    head = source.read(_MEMBER.size)
    source.seek(0)
    if head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl":
        yield from _members(source, source.size())
    elif head[:2] == b"\x1f\x8b":
        yield from _records(io.BufferedReader(gzip.GzipFile(fileobj=source)))
    else:
        yield from _records(io.BufferedReader(source))


class WarcReader(DataSourceReader):
    """Reads records whose headers pass the filters."""

    def __init__(self, path: str, payloads: str):
        self.path, self.payloads, self.tests = path, payloads, []

    def pushFilters(self, filters):
        """Take the filters that headers can answer; Spark applies the others."""
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if name in (None, "payload") or not isinstance(f, (EqualTo, In, StringStartsWith)):
                yield f
            elif isinstance(f, StringStartsWith):
                self.tests.append(("prefix", name, f.value))
            else:
                self.tests.append(("in", name, list(f.value) if isinstance(f, In) else [f.value]))

    def wants(self, row: dict) -> bool:
        return all(
            row[name] is not None and (row[name].startswith(value) if kind == "prefix" else row[name] in value)
            for kind, name, value in self.tests
        )

    def partitions(self) -> list[Archives]:
        store, folder = locate(self.path)
        found = {i.base_name: i for i in store.get_file_info(fs.FileSelector(folder))}
        committed = [name for name in found if name.endswith(".committed")]
        names = [n for n in found if n.endswith((".warc", ".warc.gz"))]
        if committed:  # archives of failed tasks are in no list
            names = []
            for name in committed:
                with store.open_input_stream(f"{folder}/{name}") as listed:
                    names += json.loads(listed.read())
        parts, filled = [], PARTITION_BYTES
        for name in sorted(names):
            if filled >= PARTITION_BYTES:
                parts.append(Archives([]))
                filled = 0
            parts[-1].files.append(name)
            filled += found[name].size
        return parts or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, folder = locate(self.path)
        rows, held = [], 0
        for name in partition.files:
            for record in read_archive(store, f"{folder}/{name}"):
                row = record.row()
                if not self.wants(row):
                    continue
                if self.payloads != "skip" and row["record_type"] != "revisit":
                    payload = record.payload()
                    if row["payload_digest"] and digest_of(payload) != row["payload_digest"]:
                        raise ValueError(f"{name}: damaged payload of {row['record_id']}")
                    if self.payloads == "return":
                        row["payload"] = payload
                        held += len(payload)
                rows.append(row)
                if held > BATCH_BYTES or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class WarcSource(DataSource):
    """``format("warc")``. Option ``payloads``: return (default), check, or skip."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "return"))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; choose mode append")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payloads: str = "return") -> DataFrame:
    """Records of the archives in a folder, one row each.

    ``payloads``: ``return`` them, only ``check`` them against their digests, or ``skip``
    them. Revisits have no payload of their own. Equality, IN and prefix filters on the
    header columns are tested before a payload is decoded.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", payloads).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records`` (the columns of ``SCHEMA`` but digest and length) to a folder of archives."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select(
        "record_id", "record_type", "target_uri", "refers_to",
        F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_bytes"), "payload",
    ).write.format("warc").mode("append").save(path)


def page_records(
    pages: DataFrame, least_bytes: int = 0, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Records of crawled pages, repeated payloads as revisits of their first page.

    Among pages whose payloads are equal and have ``least_bytes`` or more, the smallest
    ``key`` is the response and the others revisit it; rows that repeat that key are
    responses too. A NULL page has an empty payload, a NULL key gives a record with a random
    id, and a NULL url none. Other columns are left out; an empty table gives no records.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    held = pages.select(F.col(key).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    held = held.withColumn("sha1", F.sha1("payload"))
    firsts = held.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("sha1", "first")
    is_revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    urn = F.lit("urn:page:")
    return held.join(firsts, "sha1", "left").select(
        F.concat(urn, F.col("id").cast("string")).alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(is_revisit, F.concat(urn, F.col("first").cast("string"))).alias("refers_to"),
        "payload",
    )


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page, read the archives back, and report each record.

    Payloads are checked against their digests while reading but not kept.
    """
    path = run_folder(spark, "warc")
    write_warc(page_records(read_table_file(spark, folder, "pages")), path)
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return read_warc(spark, path, "check").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri",
    )
