"""Simple-8b: several small integers in each 64-bit word.

The top four bits of a word select how many values share its other 60 bits.  Values are
coded in blocks of 128; a table of block offsets lets all blocks be packed and unpacked
at once with array operations, and lets a reader start at any block.  A value of 2**60 or
more is escaped: its word holds only the escape selector, and the next word the value."""

from __future__ import annotations

import numpy as np

BLOCK = 128
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
"""Selector s packs PACKINGS[s][0] values of PACKINGS[s][1] bits."""
ESCAPE = 15

_COUNTS = np.array([*(n for n, _ in PACKINGS), 0, 1])


def _all_of_next(fits: np.ndarray, count: int) -> np.ndarray:
    """Whether the ``count`` values from each place of a block on all fit."""
    known = 1
    while known < count:
        step = min(known, count - known)
        fits = fits[:, :-step] & fits[:, step:]
        known += step
    return fits[:, :BLOCK]


def _selectors(values: np.ndarray, n_blocks: int) -> np.ndarray:
    """For every place of every block, the selector of a word that starts there."""
    least = np.zeros(len(values), np.uint8)
    for _, bits in PACKINGS:
        too_large = values >= np.uint64(1 << bits) if values.itemsize * 8 > bits else np.zeros(0, bool)
        if not too_large.any():
            break
        least += too_large
    grid = np.zeros((n_blocks, BLOCK + 60), np.uint8)
    flat = np.zeros(n_blocks * BLOCK, np.uint8)
    flat[: len(values)] = least
    grid[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    # Where a packing fits, those of fewer and larger values fit too: the first is wanted.
    choice = np.full((n_blocks, BLOCK), len(PACKINGS), np.uint8)
    for selector, (count, _) in enumerate(PACKINGS):
        choice -= _all_of_next(grid <= selector, count)
    choice[choice == len(PACKINGS)] = ESCAPE
    return choice


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and the first word of every block for unsigned integers."""
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32)
    n_blocks = -(-len(values) // BLOCK)
    choice = _selectors(values, n_blocks).reshape(-1)
    starts = np.zeros(n_blocks * BLOCK, bool)
    live = np.arange(n_blocks) * BLOCK
    ends = live + BLOCK
    while len(live):
        starts[live] = True
        live = live + _COUNTS[choice[live]]
        inside = live < ends
        live, ends = live[inside], ends[inside]
    at = np.flatnonzero(starts)
    selector = choice[at]
    # An escaped value takes a second word.
    after = np.cumsum(1 + (selector == ESCAPE))
    words = np.zeros(after[-1], np.uint64)
    flat = np.zeros(n_blocks * BLOCK, np.uint64)
    flat[: len(values)] = values
    padded = np.pad(flat.reshape(n_blocks, BLOCK), ((0, 0), (0, 60))).reshape(-1)
    place = at + at // BLOCK * 60
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            words[after[mine] - 2] = np.uint64(ESCAPE << 60)
            words[after[mine] - 1] = padded[place[mine]]
            continue
        count, bits = PACKINGS[s]
        packed, first = np.full(len(mine), int(s) << 60, np.uint64), place[mine]
        for k in range(count):
            packed |= padded[first + k] << np.uint64(k * bits)
        words[after[mine] - 1] = packed
    return words, np.append(0, after[np.searchsorted(at, np.arange(1, n_blocks + 1) * BLOCK) - 1]).astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE):
        # A word after an escape is a plain value, whatever its top bits say.
        raw[i + 1 : i + 2] = not raw[i]
    counts = np.where(raw, 0, _COUNTS[selector])
    ends = np.cumsum(counts)
    starts = ends - counts
    first = np.concatenate([starts, ends[-1:]])[offsets[:-1].astype(np.int64)] if len(words) else starts
    blocks = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets.astype(np.int64)))
    inside = starts - first[blocks]
    out = np.zeros((len(offsets) - 1, BLOCK + 60), np.uint64)
    for s in np.unique(selector[~raw]):
        mine = np.flatnonzero((selector == s) & ~raw)
        if s == ESCAPE:
            out[blocks[mine], inside[mine]] = words[mine + 1]
            continue
        count, bits = PACKINGS[s]
        for k in range(count):
            out[blocks[mine], inside[mine] + k] = (words[mine] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out[:, :BLOCK].reshape(-1)[:n]
