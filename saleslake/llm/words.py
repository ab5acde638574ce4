"""Vectorised splitting and hashing of words over Arrow text columns.

Texts stay in the Arrow buffer: words are byte ranges in it and 64-bit hashes,
so a task handles millions of words without a Python object for each of them.
Work goes on in chunks of about a megabyte of text, which bounds a task's
memory; only a single longer text makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII digits and letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of some consecutive rows."""

    row: int  # number of the first row in the column
    data: np.ndarray  # the rows' bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray  # uint64
    first: np.ndarray  # first[i]:first[i + 1] are the words of row i
    offsets: np.ndarray  # data[offsets[i]:offsets[i + 1]] are the bytes of row i


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = int(MULTIPLIER)
    out = []
    for value in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, value, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(21, int(length).bit_length()))


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets in them) of consecutive rows; null counts as empty."""
    column = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(texts: pa.Array, kept: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Words]:
    """The words (longest runs of ``kept`` bytes) of every row, a chunk of rows at a time."""
    for row, data, offsets in text_chunks(texts):
        folded = LOWER[data] if lower else data
        inside = kept[data]
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        edges = offsets[offsets < len(data)]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        up, down = powers(len(data))
        if len(starts):
            sums = np.add.reduceat(BYTE_VALUES[folded] * up[: len(data)] * inside, starts)
            hashes = mix(sums * down[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(row, data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = powers(n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:n], dtype=np.uint64)])
    return mix((total[size:] - total[:-size]) * down[: n - size + 1])


def window_rows(first: np.ndarray, size: int, count: int) -> np.ndarray:
    """The row of each window start, or -1 where the window leaves its row."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    return np.where(np.arange(count) + size <= first[rows + 1], rows, -1) if count else rows
