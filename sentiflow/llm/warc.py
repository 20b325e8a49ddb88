"""WARC archives as a Spark data source, ``warc``.

Reading plans partitions of whole files. Equality filters on the header
columns are applied while a record's headers are parsed; the payload of a
record that they reject is skipped by its length and never decoded. Spark
passes filters on only if ``spark.sql.python.filterPushdown.enabled`` is set,
which ``read_warc`` does.

Writing makes one file for each task and, at the end, a list of the files that
belong to the result, so files of failed or repeated tasks are never read.
Payloads of responses are stored with gzip content encoding. Digests and
lengths in the headers are those of the decoded payload. Paths may be on any
file system that pyarrow knows.

Archives of other programs are read too: HTTP headers are taken off, chunked and
compressed bodies are decoded, and SHA-1 digests in base 32 are given in hex.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_COLUMNS = [x.split()[0] for x in SCHEMA.split(", ")]
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
}
_TYPES = pa.schema([(name, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(name, pa.string())) for name in _COLUMNS])
_LISTED = "_files-"
_PARTITION_BYTES = 64 << 20
_ROWS = 256


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


_IDS = ("record_id", "refers_to")

#: What would end a header line early, or be lost at its ends.
_UNSAFE = re.compile(r"[\x00-\x1f\x7f]|^ +| +$")


def _record(row: dict) -> bytes:
    """The bytes of one record: a response as an HTTP message, a revisit without payload, others as they are."""
    body, http, kind = row["payload"] or b"", b"", "application/octet-stream"
    if row["record_type"] in ("response", "revisit"):
        kind, http = "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        body = gzip.compress(body, 6, mtime=0) if row["record_type"] == "response" else b""
        if row["record_type"] == "response":
            http += b"Content-Encoding: gzip\r\nContent-Length: %d\r\n" % len(body)
        http += b"\r\n"
    values = row | {name: f"<{row[name]}>" for name in _IDS} | {"payload_digest": f"sha1:{row['payload_digest']}"}
    lines = ["WARC/1.1", *(f"{header}: {_UNSAFE.sub(lambda m: quote(m[0]), str(values[name]))}" for name, header in _HEADERS.items() if row[name] is not None)]
    lines += [f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"Content-Type: {kind}", f"Content-Length: {len(http) + len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def _header_value(name: str, headers: dict[str, str]) -> str | None:
    """A column's value from the headers of a record."""
    value = headers.get(_HEADERS[name].lower())
    if value and name in (*_IDS, "target_uri") and value[0] + value[-1] == "<>":
        return value[1:-1]
    if value and name == "payload_digest" and value.lower().startswith("sha1:"):
        digest = value[5:]
        return base64.b32decode(digest.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", digest) else digest
    return value


def _joined_chunks(body: bytes) -> bytes:
    """The body of a chunked HTTP message; as it is if it holds no chunks, since some programs join them before."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return body


def _decoded(body: bytes, headers: dict[str, str]) -> bytes:
    """The content of an HTTP message; what cannot be decoded stays as it is stored."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    encoding = headers.get("content-encoding", "").lower()
    try:
        if encoding in ("gzip", "x-gzip"):
            return gzip.decompress(body)
        if encoding == "deflate":
            return zlib.decompress(body, zlib.MAX_WBITS if body[:1] == b"\x78" else -zlib.MAX_WBITS)
    except (OSError, EOFError, zlib.error):
        pass
    return body


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    for line in iter(stream.readline, b""):
        line = line.strip()
        if not line:
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip(" \t")
    return found


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self._path = path
        self._wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for item in filters:
            values = [item.value] if isinstance(item, EqualTo) else item.value if isinstance(item, In) else None
            name = item.attribute[0] if values is not None else ""
            if name in _HEADERS and name != "payload_bytes":
                self._wanted[name] = self._wanted.get(name, set(values)) & set(values)
            else:
                yield item

    def partitions(self) -> list[Files]:
        system, top = _located(self._path)
        files = {x.path: x.size for x in system.get_file_info(fs.FileSelector(top, recursive=True)) if x.is_file}
        lists = [x for x in files if x.rpartition("/")[2].startswith(_LISTED)]
        if lists:
            names = {name for x in lists for name in system.open_input_stream(x).read().decode().split()}
            files = {x: size for x, size in files.items() if x.rpartition("/")[2] in names}
        packed, room = [], 0
        for path in sorted(x for x in files if x.endswith((".warc", ".warc.gz"))):
            if not packed or files[path] > room:
                packed.append(Files([]))
                room = _PARTITION_BYTES
            packed[-1].paths.append(path)
            room -= files[path]
        return packed or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _located(self._path)
        rows = []
        for path in partition.paths:
            with system.open_input_file(path) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
                for row in self._records(stream):
                    rows.append(row)
                    if len(rows) == _ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _TYPES)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, _TYPES)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = _headers(stream)
            row = {name: _header_value(name, headers) for name in _HEADERS}
            end = stream.tell() + int(headers["content-length"])
            if all(row[name] in values for name, values in self._wanted.items()):
                payload = None
                if row["record_type"] != "revisit":
                    http = _headers(stream) if "application/http" in headers.get("content-type", "") else {}
                    payload = _decoded(stream.read(end - stream.tell()), http)
                size = row["payload_bytes"] or (None if payload is None else len(payload))
                yield row | {"payload": payload, "payload_bytes": None if size is None else int(size)}
            stream.seek(end)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self._path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, top = _located(self._path)
        system.create_dir(top, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        with system.open_output_stream(f"{top}/{name}") as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(_record(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, top = _located(self._path)
        system.create_dir(top, recursive=True)
        with system.open_output_stream(f"{top}/{_LISTED}{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records``, with the columns of ``SCHEMA``, to the archives in a folder.

    All rows but those of type ``revisit`` are stored with their payload, a null
    one as empty. Control characters and outer spaces in header values are
    percent-encoded, and come back so.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select(*_COLUMNS).write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; an empty or new archive has no rows.

    A revisit has no payload, and no length if its archive does not tell it.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").load(path)
