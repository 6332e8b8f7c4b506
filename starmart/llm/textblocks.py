"""Vectorised views of text columns inside a task: words, lines and their hashes.

Operators that look at every word of every document take Arrow string columns
and work on their UTF-8 bytes with numpy, a few megabytes at a time, so a
task's memory does not depend on the size of its partition. A word is a run of
bytes other than space and ``\\t\\n\\v\\f\\r``; those bytes never occur inside a
multi-byte character, so spans are always whole characters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text handled at once; a longer single text makes a block of its own

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII signs other than letters and digits, white space and control characters included
ASCII_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Block(NamedTuple):
    """Rows ``first`` .. ``first + len(offsets) - 2`` of a batch: their bytes, end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte spans in a block's data, with the row (counted from the block's first) of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        stop = min(stop, n)
        lo = offsets[row]
        yield Block(row, data[lo:offsets[stop]], offsets[row:stop + 1] - lo)
        row = stop


def lower(block: Block) -> Block:
    """The block with A-Z in lower case; other letters stay as they are."""
    return block._replace(data=_LOWER[block.data])


def _runs(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    if not len(inside):
        none = np.empty(0, np.int64)
        return Spans(none, none, none)
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, side="right") - 1)


def words(block: Block, separators: np.ndarray = _IS_SPACE) -> Spans:
    """Runs of bytes that ``separators``, a table of the 256 byte values, doesn't mark."""
    return _runs(~separators[block.data], block.offsets)


def lines(block: Block) -> Spans:
    """Non-empty runs between line feeds."""
    return _runs(block.data != 10, block.offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]))
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class SpanHasher:
    """64-bit hashes of byte spans, in constant time a span after one pass over the data
    (Karp-Rabin prefix sums modulo 2**64, scaled back to the start of the span)."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def shingles(word_hash: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, the row and the first word of each."""
    count = len(word_hash) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + word_hash[k:k + count]
    first = np.flatnonzero(row[:count] == row[size - 1:])
    return mix(out[first]), row[first], first
