"""Packing whole numbers into 64-bit words (Simple-8b), with numpy.

The upper 4 bits of a word select how many numbers it holds and how wide they are; the
other 60 bits hold them, the first in the lowest bits.  Numbers come in blocks of
:data:`BLOCK`, each of which starts a word of its own, so blocks are packed and unpacked
side by side and any of them can be read alone.  Selector 0 is the escape: its word
stands for one number of more than 60 bits, which is kept in a list beside the words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
#: How many numbers a word holds, by selector from 1 on; each has 60 // that many bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_HELD = np.array([1, *COUNTS], dtype=np.int64)


@dataclass(frozen=True)
class Packed:
    """``starts[k]`` is the place in ``words`` where block k starts."""

    words: np.ndarray
    starts: np.ndarray
    escapes: np.ndarray
    size: int


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """The bits that each number needs; 61 for more than 60."""
    return np.searchsorted(np.uint64(1) << np.arange(61, dtype=np.uint64), values, "right").astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For a word that starts at each place: the selector that holds most numbers."""
    best = np.zeros(len(bits), dtype=np.uint8)
    widest, held = bits.copy(), 1  # the most bits among the next ``held`` numbers
    for selector in range(len(COUNTS), 0, -1):
        count = COUNTS[selector - 1]
        if count > held:
            widest[:held - count] = np.maximum(widest[:held - count], widest[count - held:])
            held = count
        np.copyto(best, np.uint8(selector), where=widest <= 60 // count)
    return best


def pack(values: np.ndarray) -> Packed:
    """Pack unsigned numbers of up to 64 bits."""
    if not len(values):
        return Packed(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), 0)
    blocks, row = -(-len(values) // BLOCK), BLOCK + COUNTS[0]  # zeros follow each block: a word may hold more than is left
    padded = np.zeros((blocks, row), dtype=np.uint64)
    whole = len(values) // BLOCK
    padded[:whole, :BLOCK] = values[:whole * BLOCK].reshape(whole, BLOCK)
    padded[whole:, :len(values) - whole * BLOCK] = values[whole * BLOCK:]
    flat = padded.reshape(-1)
    best = _selectors(_bit_lengths(flat))
    ends = np.arange(blocks) * row + np.minimum(BLOCK, len(values) - np.arange(blocks) * BLOCK)
    at, turns = np.arange(blocks) * row, []
    while (open_ := at < ends).any():
        turns.append(np.where(open_, at, -1))
        at = np.where(open_, at + _HELD[best[at]], at)
    places = np.array(turns, dtype=np.int64).reshape(-1, blocks).T  # by block, then by word
    lengths = (places >= 0).sum(axis=1)
    places = places[places >= 0]
    chosen = best[places]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen > 0]):
        count, those = COUNTS[selector - 1], np.flatnonzero(chosen == selector)
        for k in range(count):
            words[those] |= flat[places[those] + k] << np.uint64(k * (60 // count))
    return Packed(words, np.cumsum(lengths) - lengths, flat[places[chosen == 0]], len(values))


def unpack(packed: Packed) -> np.ndarray:
    """The numbers again, all words at once."""
    blocks, row = len(packed.starts), BLOCK + COUNTS[0]
    chosen = (packed.words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(_HELD[chosen]) - _HELD[chosen]
    lengths = np.diff(np.append(packed.starts, len(packed.words)))
    places = before + np.repeat(np.arange(blocks) * row - before[packed.starts], lengths)
    flat = np.zeros(blocks * row, dtype=np.uint64)
    flat[places[chosen == 0]] = packed.escapes
    for selector in np.unique(chosen[chosen > 0]):
        count, those = COUNTS[selector - 1], np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << 60 // count) - 1)
        for k in range(count):
            flat[places[those] + k] = packed.words[those] >> np.uint64(k * (60 // count)) & mask
    return flat.reshape(blocks, row)[:, :BLOCK].reshape(-1)[:packed.size]
