"""Web archives (WARC): a writer with revisit records and a Spark data source that reads them.

:func:`write_archives` writes one record per page. Of pages with equal payloads, that with the largest
id is written in full as ``response``; the others are ``revisit`` records that name it and keep only the
HTTP header. Payloads smaller than ``least_revisit_bytes`` are always written in full.

:class:`WarcDataSource` (format ``warc``) plans partitions of whole files. It parses the header of a record
first, applies pushed-down filters on header columns, and jumps over the payload of records that a filter
rejects or when no payload column is asked for. Payloads that are read are checked against their digest.
Compressed records state their length in the gzip header (field ``sl``), so the jump skips the compressed
bytes; in archives without it, payloads are passed over by decompressing them.

A null page counts as empty. Rows with a null id get a record without a number, which reads back as null,
and sort below all others. Rows that repeat id and payload get equal records. An empty table gives no files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.types import StructType

from skein.llm.files import located, new_shared_folder
from skein.sources.lines import read_table

FILE_BYTES = 256 << 20
PARTITION_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 0
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Columns of the data source and the record header each one holds.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def _record(page: dict, written_at: str) -> bytes:
    """One WARC record, header and block."""
    html = page["html"].encode("utf-8", "surrogatepass")
    kind = "response" if page["response_id"] is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    block = http.encode() + (html if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": _page_urn(page["page_id"]),
        "WARC-Date": written_at,
        "WARC-Target-URI": quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~") if page["url"] else None,
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(html).digest()).decode(),
        "WARC-Refers-To": _page_urn(page["response_id"]) if kind == "revisit" else None,
        "WARC-Profile": _PROFILE if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _compressed(record: bytes) -> bytes:
    """The record as one gzip member that states its compressed and its original length."""
    member = gzip.compress(record)
    lengths = struct.pack("<H2sHII", 12, b"sl", 8, len(member) + 14, len(record) & 0xFFFFFFFF)
    return member[:3] + bytes([member[3] | 4]) + member[4:10] + lengths + member[10:]


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> list[str]:
    """Write ``pages`` (``page_id, url, html``) below ``folder`` and return the archive files.

    Every record is compressed by itself, as is usual for archives. ``file_bytes`` counts compressed bytes.

    Files of tasks that were run again under another name are not in the list.
    """
    hashed = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    repeated = (
        hashed.filter(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("last_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "last_id")
    )
    records = hashed.join(repeated, "digest", "left").select(
        "page_id",
        "url",
        "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id")).alias("response_id"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = located(folder)
        written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, file, size = [], None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if file is None or size >= file_bytes:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    # The records are compressed already; by default the name would compress them again.
                    file, size = system.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
                record = _compressed(_record(page, written_at))
                file.write(record)
                size += len(record)
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    return [f"{folder}/{row['name']}" for row in records.mapInArrow(write, "name string").collect()]


class _Inflated(io.RawIOBase):
    """Original bytes of a gzip member, decompressed as far as they are read."""

    def __init__(self, file: io.BufferedIOBase) -> None:
        self.file, self.inflate, self.at = file, zlib.decompressobj(31), 0

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        data = b""
        while not data and not self.inflate.eof:
            more = self.inflate.unconsumed_tail or self.file.read(4096)
            if not more:
                raise EOFError("the archive ends inside a record")
            data = self.inflate.decompress(more, len(into))
        into[: len(data)] = data
        self.at += len(data)
        return len(data)

    def tell(self) -> int:
        return self.at


class _Member(io.BufferedReader):
    """A gzip member that holds one record. A jump forward ends it."""

    jumped = False

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.jumped = True
        return 0

    def readline(self, size: int = -1) -> bytes:
        return b"" if self.jumped else super().readline(size)


def _members(file: io.BufferedIOBase) -> Iterator[io.BufferedIOBase]:
    """Streams of the records of a compressed archive: one each, or one for all if lengths are missing."""
    at = 0
    while len(head := file.read(24)) == 24:
        file.seek(at)
        if not head[3] & 4 or head[12:14] != b"sl":
            yield gzip.open(file)
            return
        yield _Member(_Inflated(file), 4096)
        at += struct.unpack_from("<I", head, 16)[0]
        file.seek(at)


@dataclass
class ArchiveFiles(InputPartition):
    """Whole archive files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict) -> None:
        self.columns = schema.names
        self.paths = json.loads(options["paths"]) if "paths" in options else [options["path"]]
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keep equality filters on header columns; Spark applies all others."""
        for pushed in filters:
            values = {EqualTo: lambda f: {f.value}, In: lambda f: set(f.value)}.get(type(pushed))
            name = pushed.attribute[0] if values else None
            if name in HEADER_COLUMNS:
                found = values(pushed)
                self.wanted[name] = self.wanted.get(name, found) & found
            else:
                yield pushed

    def partitions(self) -> list[ArchiveFiles]:
        """Files in groups of up to ``PARTITION_BYTES``; folders stand for the archives in them."""
        groups, size = [], PARTITION_BYTES
        for uri in self.paths:
            for path, length in _archives(uri):
                if size + length > PARTITION_BYTES:
                    groups.append(ArchiveFiles([]))
                    size = 0
                groups[-1].paths.append(path)
                size += length
        return groups or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        for uri in partition.paths:
            system, path = located(uri)
            with system.open_input_file(path) as raw:
                file = io.BufferedReader(raw, 1 << 16)
                for stream in _members(file) if path.endswith(".gz") else [file]:
                    yield from self._records(stream)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[tuple]:
        while first := stream.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"no record starts with {first[:40]!r}")
            header = _header(stream)
            left = int(header.get("content-length", 0))
            row = {name: header.get(field) for name, field in HEADER_COLUMNS.items()}
            if any(row[name] not in values for name, values in self.wanted.items()):
                stream.seek(left, io.SEEK_CUR)
                continue
            if "http" in header.get("content-type", "") and left:
                start = stream.tell()
                http = _header(stream)
                left -= stream.tell() - start
                row["payload_bytes"] = int(http.get("content-length", left))
            else:
                row["payload_bytes"] = left
            if "payload" in self.columns and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
                _check(row)
            else:
                stream.seek(left, io.SEEK_CUR)
            yield tuple(row.get(name) for name in self.columns)


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Fields up to the next empty line; names in lower case."""
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _check(row: dict) -> None:
    found = "sha1:" + b32encode(hashlib.sha1(row["payload"]).digest()).decode()
    if (row["payload_digest"] or "").startswith("sha1:") and row["payload_digest"] != found:
        raise ValueError(f"the payload of {row['record_id']} does not match its digest")


def _archives(uri: str) -> list[tuple[str, int]]:
    """Archive files at a path, with their sizes."""
    system, path = located(uri)
    info = system.get_file_info(path)
    if info.is_file:
        return [(uri, info.size)]
    found = system.get_file_info(fs.FileSelector(path))
    return [
        (f"{uri.rstrip('/')}/{f.base_name}", f.size)
        for f in found
        if re.search(r"\.warc(\.gz)?$", f.base_name)
    ]


class WarcDataSource(DataSource):
    """Spark data source ``warc``; ask for fewer columns with ``schema`` to skip payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        header = ", ".join(f"{name} string" for name in HEADER_COLUMNS)
        return f"{header}, payload_bytes long, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


def read_archives(spark: SparkSession, paths: list[str], schema: str | None = None) -> DataFrame:
    """Records of the given archive files or folders, with filters on headers pushed down."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").option("paths", json.dumps(paths))
    return (reader.schema(schema) if schema else reader).load()


def run_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and list its records as they read back.

    Responses are read with their payload, whose length and digest are taken from the bytes; revisits
    are read by their headers alone.
    """
    paths = write_archives(read_table(spark, root, "pages"), new_shared_folder(spark, "archives"))
    responses = read_archives(spark, paths).filter("record_type = 'response'")
    headers = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    revisits = read_archives(spark, paths, headers).filter("record_type = 'revisit'")
    number = lambda urn: F.nullif(F.regexp_extract(urn, "^<urn:page:(-?[0-9]*)>$", 1), F.lit(""))
    return (
        responses.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .drop("payload", "target_uri", "date")
        .unionByName(revisits)
        .select(
            number(F.col("record_id")).cast("long").alias("page_id"),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            number(F.col("refers_to")).cast("long").alias("refers_to"),
        )
    )
