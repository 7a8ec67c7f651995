"""Splitting Arrow columns of text into words with numpy, many texts at a time.

Words are bounded by single bytes below 128, which never occur inside a longer UTF-8
character, so the bytes of a whole batch are split at once.  Texts come in slices of a
few megabytes, which bounds the memory however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 3 << 20


def byte_classes(*groups: Iterable[int], others: int = 1) -> np.ndarray:
    """A class for each of the 256 bytes: the number of its group, or ``others``.
    Group 0 separates words."""
    classes = np.full(256, others, dtype=np.uint8)
    for number, group in enumerate(groups):
        classes[list(group)] = number
    return classes


@dataclass(frozen=True)
class Words:
    """The words of some texts: ``starts`` and ``ends`` are their places among the bytes,
    ``letters`` the bytes of all words without those between them, and the words of text i
    are those from ``bounds[i]`` to ``bounds[i + 1]``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word in the list of distinct words, and that list."""
        offsets = np.zeros(len(self.starts) + 1, dtype=np.int32)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        column = pa.Array.from_buffers(pa.string(), len(self.starts),
                                       [None, pa.py_buffer(offsets), pa.py_buffer(self.letters)])
        found = column.dictionary_encode()
        return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (number of the first text, their bytes, the offset of each
    text and the end).  NULL counts as empty.  A run is longer than ``most`` bytes only
    if it is a single text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
                cuts: Iterable[tuple[int, int]] = ()) -> Words:
    """The words between bytes of class 0.  A word also ends where a byte of one class is
    followed by one of another, for each such pair of classes in ``cuts``."""
    kinds = classes[data]
    inside = kinds > 0
    starts_here = np.ones(len(data) + 1, dtype=bool)  # where no word goes on from the byte before
    if len(data):
        np.logical_not(inside[:-1], out=starts_here[1:-1])
        for before, after in cuts:
            starts_here[1:-1] |= (kinds[:-1] == before) & (kinds[1:] == after)
        starts_here[offsets] = True
    starts = np.flatnonzero(inside & starts_here[:-1])
    ends_here = starts_here[1:].copy()
    if len(data):
        ends_here[:-1] |= ~inside[1:]
    return Words(data[inside], starts, np.flatnonzero(inside & ends_here) + 1, np.searchsorted(starts, offsets))
