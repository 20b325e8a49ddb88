"""Token ids of a collection as flat binary files, which training jobs can map into memory.

A file holds the ids of its documents one after the other, as little-endian
numbers of two or four bytes, then the documents' ends and their document ids as
Elias-Fano lists, then a fixed footer. The end of any document is found from the
compressed list, so no table of 64-bit offsets is needed. The files of a folder
follow each other: ``_index`` lists them in order with their numbers of documents
and ids. It is written last, so files of failed or repeated tasks are never read.
Paths may be on any file system that pyarrow knows.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from sentiflow.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, start long, token_ids array<int>"
_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.list_(pa.int32()))])
_INDEX = "_index"

#: Bytes of an id, documents without a document id, bytes of the two lists, and the format's mark.
_FOOTER = struct.Struct("<qqqq8s")
_MARK = b"TOKENS01"

#: Ids that are read together; a longer document is read alone.
_READ_IDS = 1 << 20
_READ_DOCUMENTS = 4096


class TokenFile:
    """One file, opened for reading documents at any place."""

    def __init__(self, system: fs.FileSystem, path: str) -> None:
        self._file = system.open_input_file(path)
        size = self._file.size()
        width, self._without_id, ends, names, mark = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if mark != _MARK:
            raise ValueError(f"{path} is not a file of token ids")
        self._type = np.dtype(f"<u{width}")
        self.ends = EliasFano(self._read(size - _FOOTER.size - names - ends, ends))
        self._names = EliasFano(self._read(size - _FOOTER.size - names, names))

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def __len__(self) -> int:
        return len(self.ends)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at places ``first`` up to ``last`` of the file."""
        return np.frombuffer(self._read(first * self._type.itemsize, (last - first) * self._type.itemsize), dtype=self._type)

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        return self.ids(self.ends[k - 1] if k else 0, self.ends[k])

    def names(self, first: int, last: int) -> list[int | None]:
        """The document ids at places ``first`` up to ``last``."""
        unnamed = max(0, min(last, self._without_id) - first)
        return [None] * unnamed + self._names.between(max(first, self._without_id) - self._without_id, last - self._without_id).tolist()

    def close(self) -> None:
        self._file.close()


@dataclass
class Part(InputPartition, WriterCommitMessage):
    """A written file: its task's place in the order, its name, and its numbers of documents and ids."""

    place: int
    name: str
    documents: int
    ids: int


@dataclass
class Run(InputPartition):
    name: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self._path = path

    def partitions(self) -> list[Run]:
        system, top = fs.FileSystem.from_uri(self._path)
        runs, start = [], 0
        for part in json.loads(system.open_input_stream(f"{top}/{_INDEX}").read()):
            runs.append(Run(part["name"], start))
            start += part["ids"]
        return runs or [Run("", 0)]

    def read(self, partition: Run) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        system, top = fs.FileSystem.from_uri(self._path)
        file, first, begin = TokenFile(system, f"{top}/{partition.name}"), 0, 0
        while first < len(file):
            ends = file.ends.between(first, min(first + _READ_DOCUMENTS, len(file)))
            ends = ends[: max(1, int(np.searchsorted(ends, begin + _READ_IDS, side="right")))]
            offsets = np.concatenate([[begin], ends])
            ids = pa.ListArray.from_arrays((offsets - begin).astype(np.int32), file.ids(begin, int(ends[-1])).astype(np.int32))
            names = pa.array(file.names(first, first + len(ends)), pa.int64())
            yield pa.RecordBatch.from_arrays([names, pa.array(partition.start + offsets[:-1]), ids], schema=_TYPES)
            first, begin = first + len(ends), int(ends[-1])
        file.close()


class TokenWriter(DataSourceArrowWriter):
    def __init__(self, path: str, id_bytes: int) -> None:
        self._path, self._id_bytes = path, id_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        system, top = fs.FileSystem.from_uri(self._path)
        system.create_dir(top, recursive=True)
        name, lengths, names, without_id = f"part-{uuid.uuid4().hex}.ids", [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        with system.open_output_stream(f"{top}/{name}") as out:
            for batch in iterator:
                lists = batch.column(1)
                ids = lists.flatten().to_numpy()
                if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << (8 * self._id_bytes):
                    raise ValueError(f"a token id doesn't fit in {self._id_bytes} bytes")
                out.write(ids.astype(f"<u{self._id_bytes}").tobytes())
                lengths.append(lists.value_lengths().fill_null(0).to_numpy().astype(np.int64))
                without_id += batch.column(0).null_count
                names.append(batch.column(0).drop_null().to_numpy())
            ends = np.cumsum(np.concatenate(lengths))
            lists = [EliasFano.encode(ends), EliasFano.encode(np.concatenate(names))]
            out.write(b"".join(lists) + _FOOTER.pack(self._id_bytes, without_id, *map(len, lists), _MARK))
        return Part(TaskContext.get().partitionId(), name, len(ends), int(ends[-1]) if len(ends) else 0)

    def commit(self, messages: list[Part | None]) -> None:
        system, top = fs.FileSystem.from_uri(self._path)
        system.create_dir(top, recursive=True)
        parts = sorted((part for part in messages if part and part.documents), key=lambda part: part.place)
        with system.open_output_stream(f"{top}/{_INDEX}") as out:
            out.write(json.dumps([asdict(part) for part in parts]).encode())


class TokenIds(DataSource):
    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options["path"], int(self.options["id_bytes"]))


def write_token_ids(documents: DataFrame, path: str, id_bytes: int = 4) -> None:
    """Write ``doc_id`` and ``token_ids`` to a new folder, one file for each partition.

    Document ids must be whole numbers that ascend from row to row, as after
    ``orderBy("doc_id")``; they may repeat, and null ones come first. A null list
    of token ids is written as an empty one. Other columns are ignored. Ids that
    need more than ``id_bytes`` bytes are an error.
    """
    documents.sparkSession.dataSource.register(TokenIds)
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "token_ids")
    rows.write.format("token_ids").option("id_bytes", id_bytes).mode("append").save(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder, with ``start``, the number of token ids before it."""
    spark.dataSource.register(TokenIds)
    return spark.read.format("token_ids").load(path)
