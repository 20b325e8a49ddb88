"""Whole-text hashing in Arrow batches: words, word shingles and character n-grams.

All functions work on plain numpy arrays, so that a task spends its time in
vectorised code. Texts are cut into slices of whole documents to keep the
working arrays of a task small; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; larger documents make their own slice.
SLICE_BYTES = 1 << 19

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_POWER = np.cumprod(np.full(_POWERS, 0x5851F42D4C957F2D, dtype=np.uint64), dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def is_space(raw: np.ndarray) -> np.ndarray:
    return _IS_SPACE[raw]


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch, null texts as empty ones."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()).fill_null("")


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets into the bytes) for runs of whole texts."""
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the white-space separated words, and each text's offsets into them."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(raw)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    place = np.arange(len(raw))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(raw))))
    value = _BYTE[raw] * _POWER[place & (_POWERS - 1)]
    value[~inside] = 0
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's offsets into them.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(offsets), dtype=np.int64)
    count = np.diff(offsets)
    end = np.repeat(offsets[1:], count)
    start = np.repeat(offsets[:-1], count)
    index = np.arange(n)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        term = np.zeros(n, dtype=np.uint64)
        term[: n - k] = hashes[k:] * _POWER[k]
        term[index + k >= end] = 0
        total += term
    keep = (index + size <= end) | ((index == start) & (end - start < size))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[offsets]


def characters(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, and each text's offsets into them."""
    points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    leads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return points, leads[offsets]


def char_ngrams(points: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each code point but the last ``size - 1``."""
    n = max(0, len(points) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x100000001B3) + points[k : k + n].astype(np.uint64)
    return (mix(total) >> np.uint64(64 - bits)).astype(np.int64)


def char_ngrams_by_size(points: np.ndarray, sizes: range, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each size with the buckets of its n-grams in text order; a size is built from the one before."""
    codes = points.astype(np.uint64)
    total = np.zeros(len(codes), dtype=np.uint64)
    for size in range(1, min(sizes.stop, len(codes) + 1)):
        total = total[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        if size in sizes:
            yield size, (mix(total) >> np.uint64(64 - bits)).astype(np.int64)
