"""WARC archives as a Spark data source, and an archiver of web pages.

An archive folder holds ``*.warc.gz`` files with one gzip member for each record. A member's extra
field carries its compressed and full length, so a reader inflates the start of a record, parses
its headers and steps over the rest when a pushed filter turns the record away or nobody asked
for the payload. Members without that field, as other tools write them, are inflated to their end.

    register(spark)
    spark.read.format("warc").schema("record_id string, target_uri string").load(folder)
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import Row, StructType

from cairn.llm.words import annotate

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 64 << 20

_HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
_COLUMNS = {name.lower(): column for column, name in _HEADERS.items()}
_FIXED = struct.Struct("<4sIBB")
_LENGTHS = struct.Struct("<2sHII")
_HEAD_BYTES = 2048


def pack_record(row: Row) -> bytes:
    """One record as a gzip member. A revisit carries the HTTP headers alone."""
    length = row.payload_bytes if row.payload is None else len(row.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length or 0}\r\n\r\n".encode()
    block = http + bytes(row.payload or b"") if row.record_type != "revisit" else http
    lines = ["WARC/1.1", *(f"{name}: {_header_text(row[column])}" for column, name in _HEADERS.items() if row[column] is not None)]
    if row.record_type == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    record = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = _FIXED.size + 2 + _LENGTHS.size + len(body) + 8
    return b"".join((
        _FIXED.pack(b"\x1f\x8b\x08\x04", 0, 0, 255), struct.pack("<H", _LENGTHS.size),
        _LENGTHS.pack(b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF) if size < 1 << 32 else _LENGTHS.pack(b"--", 8, 0, 0),
        body, struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)))


def _header_text(value: str) -> str:
    """Header values are one line; other control characters and line ends are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def _parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines[1:]) if colon}


class _Member:
    """A record under way: headers first, the rest only on demand."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start = file, start
        file.seek(start)
        first = file.read(_HEAD_BYTES)
        self.over = not first
        if self.over:
            return
        self.length = 0
        if first[3] & 4 and first[12:16] == b"sl\x08\x00":
            self.length = struct.unpack_from("<I", first, 16)[0]
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self.taken = len(first)
        self.text = self.inflater.decompress(first)
        while b"\r\n\r\n" not in self.text and self._more():
            pass
        head, _, self.text = self.text.partition(b"\r\n\r\n")
        self.headers = _parse_headers(head)

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        data = self.file.read(1 << 16)
        self.taken += len(data)
        self.text += self.inflater.decompress(data)
        return bool(data)

    def http_length(self) -> int | None:
        """The payload's length as its HTTP headers state it."""
        while b"\r\n\r\n" not in self.text and self._more():
            pass
        found = re.search(rb"(?im)^content-length:\s*(\d+)", self.text.partition(b"\r\n\r\n")[0])
        return int(found[1]) if found else None

    def payload(self) -> bytes:
        parts = [self.text]
        while not self.inflater.eof:
            self.text = b""
            if not self._more() and not self.text:
                break
            parts.append(self.text)
        self.text = b"".join(parts)[: int(self.headers.get("content-length", 0))]
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.text.partition(b"\r\n\r\n")[2]
        return self.text

    def next_start(self) -> int:
        if self.length:
            return self.start + self.length
        while not self.inflater.eof:
            self.text = b""
            if not self._more() and not self.inflater.eof:
                break
        return self.start + self.taken - len(self.inflater.unused_data)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path, self.columns, self.partition_bytes = path, schema.names, partition_bytes
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[_Files]:
        system, root = FileSystem.from_uri(self.path)
        parts, size = [], self.partition_bytes
        for info in sorted(system.get_file_info(FileSelector(root)), key=lambda i: i.path):
            if not info.is_file or not info.base_name.endswith(".warc.gz") or info.base_name.startswith(("_", ".")):
                continue
            if size + info.size > self.partition_bytes:
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(info.path)
            size += info.size
        return parts or [_Files([])]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for f in self.filters:
            value = headers.get(_HEADERS[f.attribute[0]].lower())
            if value is None or (isinstance(f, EqualTo) and value != f.value) or (isinstance(f, In) and value not in f.value) or (
                    isinstance(f, StringStartsWith) and not value.startswith(f.value)):
                return False
        return True

    def read(self, partition: _Files) -> Iterator[tuple]:
        system, _ = FileSystem.from_uri(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                member = _Member(file, 0)
                while not member.over:
                    if self._wanted(member.headers):
                        found = {_COLUMNS[k]: v for k, v in member.headers.items() if k in _COLUMNS}
                        if "payload_bytes" in self.columns:
                            found["payload_bytes"] = member.http_length()
                        if "payload" in self.columns and member.headers.get("warc-type") != "revisit":
                            found["payload"] = member.payload()
                        yield tuple(found.get(c) for c in self.columns)
                    member = _Member(file, member.next_start())


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceWriter):
    """Every task attempt writes its own file under ``_attempts``; the job's end moves the files of
    the attempts that count into the archive folder, so readers never meet half a file."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[Row]) -> _Written:
        system, root = FileSystem.from_uri(self.path)
        name, file = f"part-{uuid.uuid4().hex}.warc.gz", None
        for row in iterator:
            if file is None:
                system.create_dir(f"{root}/_attempts", recursive=True)
                file = system.open_output_stream(f"{root}/_attempts/{name}", compression=None)
            file.write(pack_record(row))
        if file is None:
            return _Written(None)
        file.close()
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        system, root = FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        for message in messages:
            if message and message.name:
                system.move(f"{root}/_attempts/{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[_Written | None]) -> None:
        """Unfinished attempts stay under ``_attempts``, which readers pass over."""


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partitionbytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive is only ever appended to; choose another folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _digests(part: pa.RecordBatch) -> list[pa.Array]:
    return [pa.array([base64.b32encode(hashlib.sha1(p.encode()).digest()).decode() for p in part.column("payload").to_pylist()])]


def archive_pages(pages: DataFrame, path: str, date: dt.datetime, key: str = "page_id", url: str = "url",
                  html: str = "html", least_bytes: int = 0) -> None:
    """Write a WARC record for each page into the folder ``path``, named ``urn:page:<key>``.

    The payload is the page in UTF-8 (null: empty). Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the largest key is a response and the others revisit it
    without their payload; smaller ones are all responses. Rows equal in key and payload are alike
    in this. A row without a key revisits the page with a key that has its payload, if there is one.
    A null URL is left out.
    """
    register(pages.sparkSession)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), F.coalesce(html, F.lit("")).alias("payload"))
    rows = annotate(rows, "payload_digest string", lambda: _digests, "payload").withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    small = rows.select("key", "payload_digest", "payload_bytes").where(F.col("payload_bytes") >= least_bytes)
    latest = small.groupBy("payload_digest").agg(F.max("key").alias("latest")).where(F.col("latest").isNotNull())
    revisits = (small.join(latest, "payload_digest").where(F.coalesce(F.col("key") != F.col("latest"), F.lit(True)))
                .select(F.struct("key", "payload_digest").alias("row"), "latest").distinct())
    records = rows.withColumn("row", F.struct("key", "payload_digest")).join(revisits, "row", "left").select(
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.format_string("<urn:page:%s>", F.col("key").cast("string")).alias("record_id"), "target_uri",
        F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.when(F.col("latest").isNotNull(), F.format_string("<urn:page:%s>", F.col("latest").cast("string"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"), "payload_bytes",
        F.when(F.col("latest").isNull(), F.encode("payload", "UTF-8")).alias("payload"))
    records.write.format("warc").mode("append").save(path)


def page_key(column: str) -> Column:
    """The key in a record name written by ``archive_pages``, null where there was none."""
    return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
