"""Vectorised hashing of words and byte strings in batches of texts."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20210)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(0, 2**63)) * 2 + 1
_BACK = pow(_BASE, -1, 2**64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = []
    for base in (_BASE, _BACK):
        step = np.full(size, base, np.uint64)
        step[0] = 1
        steps.append(np.multiply.accumulate(step))
    return steps[0], steps[1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`string_hash` takes the hash of any stretch of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(1 << max(16, (len(values) + 1).bit_length()))[0][: len(values)], out=sums[1:])
    return sums


def string_hash(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the stretches [start, end); equal stretches have equal hashes wherever they lie."""
    back = _powers(1 << max(16, len(sums).bit_length()))[1][: len(sums)]
    return mix((sums[ends] - sums[starts]) * back[starts])


def release_memory() -> None:
    """Hand freed memory back to the system, as idle Python workers live beside busy ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def document_slices(offsets: np.ndarray, size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Runs of documents of about ``size`` bytes, so that arrays over their bytes stay small."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def joined(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, a line feed after each, and where each begins (one more at the end); null is empty."""
    parts = [b"" if text is None else text.encode("utf-8", "surrogatepass") for text in texts.to_pylist()]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) + 1 for part in parts], out=offsets[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), offsets


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """One random 64-bit value per byte."""
    return _BYTE[data]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than ASCII white space: starts, ends, hashes, and the first word of each text (one more at the end).

    ``lower`` folds A-Z before hashing.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for first, last in document_slices(offsets):
        part = data[offsets[first] : offsets[last]]
        inside = np.zeros(len(part) + 1, np.int8)
        inside[:-1] = ~_IS_SPACE[part]
        turns = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
        sums = prefix_sums(byte_hashes(_LOWER[part] if lower else part))
        found.append((turns[::2] + offsets[first], turns[1::2] + offsets[first], string_hash(sums, turns[::2], turns[1::2])))
    starts, ends, hashes = map(np.concatenate, zip(*found))
    return starts, ends, hashes, np.searchsorted(starts, offsets)
