"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of bytes outside ASCII white space (space and 0x09 to 0x0D).  A
word's hash is a polynomial over its bytes modulo 2**64, read off running sums, so a
block of texts is hashed without a loop over words.  Sequences of words are hashed the
same way over the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are hashed in blocks of about this many bytes (a longer text is one block), so
the working arrays stay small whatever the size of an Arrow batch."""

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, kept for the next block."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, BLOCK_BYTES + 1)
        for base, name in ((_BASE, "_powers"), (_BASE_INVERSE, "_inverses")):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, in one pass over the values."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverses[starts] + lengths)


@dataclass
class Block:
    """Words of consecutive texts: text ``i`` (row ``first + i``) has the words
    ``bounds[i]`` to ``bounds[i + 1]``; ``starts`` and ``ends`` are byte positions."""

    first: int
    data: np.ndarray
    text_bounds: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The text (0 for the block's first) that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.words))
        first = np.flatnonzero(room >= size)
        return first, span_hashes(self.words, first, first + size)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds if len(column) else np.zeros(1, np.int64)


def blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split and hash the words of a text column, block by block.

    ``lower`` treats A to Z as a to z.  Null texts have no words."""
    data, bounds = text_bytes(column)
    table = _BYTE_LOWER if lower else _BYTE
    at = 0
    while at < len(bounds) - 1:
        to = int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), len(bounds) - 1)
        low, high = int(bounds[at]), int(bounds[to])
        raw = data[low:high]
        cuts = bounds[at : to + 1] - low
        word = np.zeros(len(raw) + 2, bool)
        word[1:-1] = ~_SPACE[raw]
        inner = np.zeros(len(raw) + 1, bool)
        inner[cuts] = True
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | inner[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | inner[1:])) + 1
        yield Block(at, raw, cuts, span_hashes(table[raw], starts, ends), starts, ends, np.searchsorted(starts, cuts))
        at = to


def byte_hashes(block: Block, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each of the given positions of a block."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return span_hashes(_BYTE[block.data], starts, starts + size)
