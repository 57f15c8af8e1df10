"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A batch of texts is one long byte array. Words are found by comparing each
byte with its neighbour, and hashed with one running sum over the bytes, so
no Python code runs per word. A word's hash depends on its letters alone,
with A-Z read as a-z. Words are cut by byte classes, which suits UTF-8: all
bytes of a character above U+007F are 128 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; several arrays of eight times the size are needed.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_class(separators: bytes) -> np.ndarray:
    """A table that tells for each byte whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words between ASCII white space.
SPACE_SEPARATED = byte_class(b"\t\n\v\f\r ")
# Runs of ASCII letters and digits and of all characters above U+007F.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def _letter_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _letter_codes()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """Words of a run of texts; those of text i are first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def spelled(self, start: int, end: int) -> bytes:
        """Words start:end in lower case (A-Z only), joined by spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in
                         zip(self.starts[start:end], self.ends[start:end], strict=True)).lower()


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]."""
    size = len(data)
    if not size:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    inside = in_word[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    left = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    right = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~left)
    ends = np.flatnonzero(inside & ~right) + 1
    up, down = _powers(max(1 << (size - 1).bit_length(), SLICE_BYTES))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:size], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about SLICE_BYTES: (first row, bytes, offsets).

    A null text counts as empty; a text is never cut.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` neighbouring words."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.full(count, length, np.uint64)
    for place in range(length):
        grams = grams * np.uint64(_BASE) + hashes[place:place + count]
    return mix(grams)


def fingerprints(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (position, hash): the smallest gram hash of every window."""
    length = (window + 1) // 2
    grams = gram_hashes(hashes, length)
    span = window - length + 1
    if len(grams) < span:
        return np.empty(0, np.int64), grams[:0]
    least = np.lib.stride_tricks.sliding_window_view(grams, span).min(1)
    # A gram is kept if some window around it has it as the smallest.
    padded = np.concatenate((np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)))
    kept = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, span).max(1) == grams)
    return kept, grams[kept]
