"""Whole texts as numpy arrays: bytes, words and window hashes without a Python loop per word.

An Arrow string column already holds all its texts in one buffer. The helpers
here work on that buffer in slices of whole documents, so the cost of numpy
calls is shared by many short texts and memory stays bounded by ``SLICE_BYTES``
(or by one document, if a single text is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: An odd multiplier; it has an inverse modulo 2**64, so a prefix sum can be shifted to any start.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any part of them may serve as a bucket or an order."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: One random-looking 64-bit number per byte value.
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class _Powers:
    """Powers of a base, extended when a longer slice needs them."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = np.uint64(pow(self.base, len(self.table), 1 << 64))
            self.table = np.concatenate([self.table, self.table * step])
        return self.table[:n]


_UP, _DOWN = _Powers(BASE), _Powers(INVERSE)


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of ``codes[i] * BASE**i`` before every position; one longer than the input."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _UP.upto(len(codes)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of the sequence; equal ranges get equal hashes wherever they stand."""
    down = _DOWN.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class TextSlice:
    """Bytes of consecutive documents; document ``first + i`` fills ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def byte_sums(self) -> np.ndarray:
        return prefix_sums(_BYTE_CODES[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run without white space, and the index of the first word of each document."""
        inside = ~_SPACES[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]  # a word never runs on into the next document
        opens[edges] = inside[edges]
        closes[edges[1:] - 1] = inside[edges[1:] - 1]
        starts = np.flatnonzero(opens)
        return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.bounds)

    def lowered(self) -> TextSlice:
        """The same texts with A-Z in lower case."""
        return TextSlice(self.first, _LOWER[self.data], self.bounds)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string or binary column into slices of whole documents; a null text counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, body[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def windows(counts_from: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``size`` items that stay inside one document, and the document of each.

    ``counts_from`` holds the index of each document's first item, and the total as its last entry.
    """
    lengths = np.maximum(np.diff(counts_from) - size + 1, 0)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    skipped = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else lengths
    return np.arange(len(owner)) - skipped[owner] + counts_from[:-1][owner], owner
