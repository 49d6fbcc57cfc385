"""Hashing the words of UTF-8 texts in Arrow batches, without a Python object
per word.

A word's hash is a polynomial of its bytes modulo 2**64. With running sums
over the bytes of a slice, the hash of any byte range costs one subtraction
and one multiplication, so words, prefixes and spans all come from one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
ASCII_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_FOLDED_VALUES = _BYTE_VALUES[ASCII_LOWER]

# Two neighbouring bytes belong to one word if their kinds share a bit.
#: Everything but the six ASCII blanks belongs to a word.
BLANK_SEPARATED = (~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))).astype(np.uint8)
#: Runs of letters, digits and non-ASCII bytes, and runs of punctuation.
LETTERS_AND_MARKS = np.where(
    _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128),
    1, 2 * BLANK_SEPARATED).astype(np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the offset of each text
    with the end of the last. NULL counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes at a time: (first row, end
    row, bytes, offsets). A longer text makes a slice of its own."""
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of a slice: byte ranges, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    _sums: np.ndarray
    _inverse: np.ndarray

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    def texts(self) -> np.ndarray:
        """For each word, the row of its text within the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None,
               fold_case: bool = True) -> Words:
    """Split texts into words by the ``kinds`` of their bytes, of which 0
    separates words; without kinds, at ASCII blanks. ``fold_case`` hashes A-Z
    as a-z."""
    n = len(data)
    kind = np.zeros(n + 1, np.uint8)
    kind[:n] = BLANK_SEPARATED[data] if kinds is None else kinds
    edge = np.ones(n + 1, bool)
    edge[1:] = (kind[1:] & kind[:-1]) == 0
    edge[offsets] = True
    at = np.flatnonzero(edge)
    used = kind[at[:-1]] != 0
    starts, ends = at[:-1][used], at[1:][used]
    powers, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * powers[:n], out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, offsets), sums, inverse)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per word) over each text's words."""
    totals = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return totals[first[1:]] - totals[first[:-1]]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of ``values``, which depends on their order."""
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of bytes."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def join_words(data: np.ndarray, words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of a slice (all by default) with one blank after each,
    and where each of them starts, with the end of the last."""
    starts, ends = (words.starts, words.ends) if keep is None else (words.starts[keep], words.ends[keep])
    lengths = ends - starts
    places = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths + 1)])
    text = np.full(places[-1], 32, np.uint8)
    into = np.ones(len(text), bool)
    into[places[1:] - 1] = False
    text[into] = take_ranges(data, starts, lengths)
    return text, places


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]
