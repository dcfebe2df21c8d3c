"""Whole texts as numpy arrays of bytes, words and word hashes.

Python workers get texts as Arrow string columns. These helpers look at the
column's byte buffer directly, so splitting and hashing words costs a few
vector operations per slice instead of a Python object per word. Slices hold
about ``SLICE_BYTES`` of text, which bounds memory whatever the batch size; a
longer text is a slice of its own.

A word is a longest run of bytes other than space and the control characters
tab to carriage return; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
SPACE = 0x20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[SPACE, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20260101)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def word_count(text: str) -> Column:
    """How many words a text column has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of consecutive texts.

    ``data``: lower-cased bytes of all texts; ``start``, ``end``: byte range of
    each word; ``first``: for each text the number of its first word, and the
    number of words at the end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_SEPARATOR[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every text and run."""
        n = len(self.data)
        if len(self.start) == 0:
            return np.zeros(0, dtype=np.uint64)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _powers(_BASE, n)[:n], out=total[1:])
        return mix((total[self.end] - total[self.start]) * _powers(_BASE_INVERSE, n)[self.start])


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Split an Arrow string column into (first row, last row + 1, words); null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        yield row, stop, Words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


class Letters:
    """The distinct words of some texts, letter by letter, each between two spaces.

    ``word``: for each word of the texts, the number of its distinct word.
    ``grams``: for each letter after the leading space, the last ``LETTERS``
    bytes up to it as one integer (fewer near the start of the word), so a
    shorter run of letters is its lower bytes. ``length``: how many bytes that
    is. ``start``: the first entry of each distinct word.
    """

    LETTERS = 6

    def __init__(self, words: Words, hashes: np.ndarray):
        _, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        size = words.end[first] - words.start[first] + 1
        self.start = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(self.start, size)
        at = np.repeat(words.start[first], size) + place
        letter = np.append(words.data, np.uint8(SPACE))[at]
        letter[self.start + size - 1] = SPACE
        self.grams = letter.astype(np.uint64)
        for k in range(1, self.LETTERS):
            before = np.zeros(len(letter), np.uint64)
            before[k:] = letter[:-k]
            before[place < k] = 0
            before[place == k - 1] = SPACE
            self.grams |= before << np.uint64(8 * k)
        self.length = np.minimum(place + 2, self.LETTERS)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums of per-letter values for each distinct word."""
        return np.add.reduceat(values, self.start) if len(values) else np.zeros(0)


def text_sums(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums of per-word values for each text; 0 for a text without words."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]
