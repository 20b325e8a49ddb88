"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces by the vocabulary's pattern. Each distinct piece
starts as its single bytes; the adjacent pair whose union has the lowest rank is
joined until no union is in the vocabulary. Pieces repeat a great deal, so a
worker encodes each one once and looks it up afterwards. Decoding concatenates
the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts were split: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 1 << 19


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte string to rank, which is also the id, from a file of ``base64 rank`` lines.

    By default the 50k vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    after, before = list(range(1, end + 1)), list(range(-1, end))
    waiting = [(ranks[piece[i : i + 2]], i) for i in range(end - 1) if piece[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        rank, i = heappop(waiting)
        second = after[i]
        if not second or second >= end or ranks.get(piece[i : after[second]]) != rank:
            continue  # one of the two parts has been joined to another since
        after[i], after[second] = after[second], 0
        if after[i] < end:
            before[after[i]] = i
        for first in (before[i], i):
            if first >= 0 and after[first] < end:
                union = ranks.get(piece[first : after[after[first]]])
                if union is not None:
                    heappush(waiting, (union, first))
    ids, i = [], 0
    while i < end:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Codec:
    """Encodes and decodes Arrow columns inside a task.

    Encoded pieces are kept from task to task, as a worker holds on to the
    codec it was sent.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self._ranks = ranks
        self._pieces_of = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return Codec, (self._ranks, self._pieces_of.__self__.pattern)

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for an empty or null one."""
        known, encoded = self._known, []
        for text in texts:
            pieces = self._pieces_of(text.as_py() or "")
            for piece in set(pieces).difference(known):
                known[piece] = np.array(merge(piece.encode(), self._ranks), dtype=np.int32).tobytes()
            encoded.append(b"".join([known[piece] for piece in pieces]))
            if len(known) > REMEMBERED:
                known.clear()
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in encoded])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), dtype=np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; none for a null list."""
        values, lengths = ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        return pa.array([b"".join(map(self._tokens.__getitem__, values[end - n : end].tolist())) for end, n in zip(ends, lengths, strict=True)], pa.binary())


class ByteBpe:
    """Encoding and decoding columns with one vocabulary, which is sent to every executor once."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int] | None = None, pattern: str = PATTERN) -> None:
        #: For functions that use the codec inside their own tasks.
        self.codec = spark.sparkContext.broadcast(Codec(read_ranks() if ranks is None else ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """The ids of a text as ``array<int>``; none for an empty or null text."""
        codec = self.codec

        @F.arrow_udf("array<int>")
        def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(codec.value.encode, columns)

        return ids_of(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that an array of ids stands for, as ``binary``; none for a null array."""
        codec = self.codec

        @F.arrow_udf("binary")
        def bytes_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(codec.value.decode, columns)

        return bytes_of(ids)
