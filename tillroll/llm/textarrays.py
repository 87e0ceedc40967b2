"""UTF-8 text columns as numpy arrays: bytes, words and five-word shingles.

The functions work on one Arrow batch inside a Spark task.  ``blocks`` cuts a batch into
runs of rows of bounded size, so memory follows the block and not the batch; a longer
text forms a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20250303)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_PLACE_CODES = _rng.integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of a block: first and end byte, row within the block, and a 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive runs of rows; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words between ASCII white space, each with a hash that ignores the case of A-Z."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts = inside[1:-1] & ~inside[:-2]
    starts[filled] = inside[1:-1][filled]
    ends = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[1:-1][last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _powers_to(len(data) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[: len(data)], dtype=np.uint64)))
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, row, mix((total[end] - total[start]) * down[start]))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of five words.

    A text of one to four words has one shingle, the whole sequence; a text without words
    has none.
    """
    found = words(data, offsets)
    bounds = np.searchsorted(found.row, np.arange(len(offsets)))
    n = len(found.hash)
    full = np.zeros(max(n - SHINGLE_WORDS + 1, 0), np.uint64)
    for place in range(SHINGLE_WORDS):
        full += found.hash[place : place + len(full)] * _PLACE_CODES[place]
    full = mix(full)
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - first >= SHINGLE_WORDS:
            yield np.unique(full[first : end - SHINGLE_WORDS + 1])
        elif end > first:
            few = found.hash[first:end] * _PLACE_CODES[: end - first]
            yield mix(few.sum(keepdims=True) + _PLACE_CODES[-1] * np.uint64(end - first))
        else:
            yield np.zeros(0, np.uint64)
