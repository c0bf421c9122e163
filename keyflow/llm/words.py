"""Splitting Arrow columns of text into hashed words, whole texts at a time.

Works on the UTF-8 bytes of many texts at once with numpy, so no Python code runs per word. A
batch is cut into slices of a few megabytes (a longer text is a slice of its own), which bounds
the memory of a task whatever the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
BLANK_SEPARATED = ~_SPACES
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit numbers, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, m & _MASK, np.uint64)]))
                for m in (_MULTIPLIER, inverse))
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Words:
    """The words of the texts ``first`` to ``first + count - 1`` of a column.

    ``row``, ``start``, ``end`` and ``key`` have one entry per word: its text (from 0 within the
    slice), its first byte and the byte after its last one within ``data``, and its 64-bit hash.
    ``bounds[i]`` to ``bounds[i + 1]`` are the words of text i, ``offsets`` likewise its bytes.
    """

    first: int
    count: int
    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            yield raw[a:b]

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; the last n - 1 entries of the slice are missing.

        An entry whose words reach into the next text has no meaning; ``whole`` tells them apart.
        """
        size = max(0, len(self.key) - n + 1)
        out = np.full(size, n, np.uint64)
        for i in range(n):
            out = mix(out * np.uint64(_MULTIPLIER) + self.key[i:i + size])
        return out

    def whole(self, n: int) -> np.ndarray:
        """Whether the n words from each word on lie in one text."""
        size = max(0, len(self.row) - n + 1)
        return self.row[:size] == self.row[n - 1:n - 1 + size]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds (0 for an empty range)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def split_words(column: pa.Array, *, lower: bool, letters: np.ndarray = BLANK_SEPARATED) -> Iterator[Words]:
    """The words of a string column, slice by slice; a null text has none.

    ``letters`` tells which bytes belong to words. With ``lower``, A-Z hash like a-z.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _split(first, offsets[first:last + 1] - offsets[first],
                     data[offsets[first]:offsets[last]], values, letters)
        first = last


def _split(first: int, offsets: np.ndarray, data: np.ndarray, values: np.ndarray, letters: np.ndarray) -> Words:
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if len(start):
        up, down = _powers.get(len(data))
        terms = values[data] * up
        terms[~inside] = 0
        key = mix(np.add.reduceat(terms, start) * down[start])
    else:
        key = np.zeros(0, np.uint64)
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(first, len(offsets) - 1, data, offsets, row, start, end, key, bounds)
