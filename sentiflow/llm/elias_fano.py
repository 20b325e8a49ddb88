"""Ascending whole numbers in close to the least possible space.

Each number is cut into low bits, which are packed as they are, and a high part,
which is stored as the position of a one in a bit string: the k-th number has its
one at ``high part + k``. With n numbers below u this takes about 2 + log2(u / n)
bits for each. A directory of the ones before every block of the bit string finds
the k-th number without reading the others.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK_BYTES = 64
_HEADER = struct.Struct("<qqQ")


def _cut(offsets: np.ndarray, count: int) -> int:
    """Low bits for each of ``count`` numbers up to the last of ``offsets``."""
    return max(0, (int(offsets[-1]) // count).bit_length() - 1) if count else 0


class EliasFano:
    """An ascending list of 64-bit numbers; equal neighbours are allowed."""

    def __init__(self, raw: bytes) -> None:
        self._count, self._least, self._low_bits = _HEADER.unpack_from(raw)
        low_bytes = (self._count * self._low_bits + 7) // 8
        data = np.frombuffer(raw, dtype=np.uint8, offset=_HEADER.size)
        self._low, self._high = data[:low_bytes], data[low_bytes:]
        ones = np.add.reduceat(np.bitwise_count(self._high).astype(np.uint32), np.arange(0, len(self._high), _BLOCK_BYTES)) if len(self._high) else np.zeros(0, np.uint32)
        self._before = np.concatenate([[0], np.cumsum(ones)])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """The bytes of a list, for a file; the constructor takes them back."""
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            return _HEADER.pack(0, 0, 0)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must ascend")
        offsets = values.astype(np.uint64) - np.uint64(values[0].astype(np.uint64))
        low_bits = _cut(offsets, len(values))
        low = np.zeros((len(values), low_bits), dtype=np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (offsets >> np.uint64(bit)) & np.uint64(1)
        ones = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        return _HEADER.pack(len(values), int(values[0]), low_bits) + np.packbits(low, bitorder="little").tobytes() + np.packbits(high, bitorder="little").tobytes()

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, k: int) -> int:
        return int(self.between(k, k + 1)[0])

    def between(self, first: int, last: int) -> np.ndarray:
        """The numbers at places ``first`` up to ``last``, exclusive."""
        if not 0 <= first < last <= self._count:
            return np.zeros(0, dtype=np.int64)
        begin = int(np.searchsorted(self._before, first, side="right")) - 1
        end = int(np.searchsorted(self._before, last, side="left"))
        bits = np.unpackbits(self._high[begin * _BLOCK_BYTES : end * _BLOCK_BYTES], bitorder="little")
        skipped = first - int(self._before[begin])
        ones = np.flatnonzero(bits)[skipped : skipped + last - first] + begin * _BLOCK_BYTES * 8
        found = (ones - np.arange(first, last)).astype(np.uint64) << np.uint64(self._low_bits)
        if self._low_bits:
            start = first * self._low_bits
            packed = np.unpackbits(self._low[start // 8 : (last * self._low_bits + 7) // 8], bitorder="little")[start % 8 :]
            low = packed[: (last - first) * self._low_bits].reshape(last - first, self._low_bits)
            for bit in range(self._low_bits):
                found |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return (found + np.int64(self._least).astype(np.uint64)).astype(np.int64)
