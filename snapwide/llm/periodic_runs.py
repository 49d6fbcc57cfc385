"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period q which no neighbouring word
extends. Every run contains the Lyndon word that starts its repetition, and that
word is the longest Lyndon word at its place, either by the order of the words
or by the reverse order. The first phase of Baier's suffix sorter finds all of
these: it groups places by the longest Lyndon word that starts there. Each such
word that stands twice in a row is then extended in both directions to its run.

Words are sorted by a 64-bit hash, since any order will do. Longest common
extensions are found by comparing hashes of ranges. Before the sorter runs, the
places where no run of the wanted exponent can lie are left out: inside a run,
each short sequence of words comes again within one period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwide.llm.words import find_words, join_words, mix, slices

RUNS = "array<struct<start:long,length:long,period:long>>"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def longest_lyndon_words(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest Lyndon word that starts there.

    Places are grouped by a prefix they share, at first one symbol. Groups are
    taken from the highest down. Each place of a group passes its prefix on to
    the nearest place before it of a lower group, which may receive it several
    times. Receivers leave their group for a new one right above it, the higher
    the more they received."""
    values, group = np.unique(symbols, return_inverse=True)
    order = np.argsort(group, kind="stable")
    members = [x.tolist() for x in np.split(order, np.cumsum(np.bincount(group))[:-1])]
    group, n = group.tolist(), len(group)
    length = [1] * len(values)
    below = list(range(-1, len(values) - 1))
    above = [*range(1, len(values)), -1]
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    found = [0] * n
    current = len(values) - 1
    while current >= 0:
        size = length[current]
        places = [i for i in members[current] if group[i] == current]
        members[current] = None
        places.sort()
        received: dict[int, int] = {}
        for i in places:
            found[i] = size
            # Places of this group further left are unlinked already.
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                received[left] = received.get(left, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in received.items():
            moves.setdefault((-times, group[place]), []).append(place)
        for (times, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            new, higher = len(length), above[old]
            length.append(length[old] - times * size)
            members.append(moved)
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
            for place in moved:
                group[place] = new
        current = below[current]
    return np.array(found, np.int64)


class _Ranges:
    """Hashes of ranges of a sequence, and how far two places agree."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full((2, len(symbols) + 1), _BASE, np.uint64)
        powers[1] = _INVERSE
        powers[:, 0] = 1
        powers, self.inverse = np.cumprod(powers, axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers[:-1], dtype=np.uint64)])
        self.n = len(symbols)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts]

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` > ``a`` on are equal,
        going right (``step`` 1), or left from the symbols before them (-1)."""
        room = self.n - b if step > 0 else a
        same = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            more = same + (1 << bit)
            at = np.flatnonzero(more <= room)
            shift, size = (same[at], 1 << bit) if step > 0 else (-more[at], 1 << bit)
            same[at] += (self.hashes(a[at] + shift, size) == self.hashes(b[at] + shift, size)) * (1 << bit)
        return same


def _window(min_length: int, min_exponent: int) -> int:
    """The longest sequence of at most four words that every run repeats."""
    return min(4, min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 1)))


def _likely_places(symbols: np.ndarray, texts: np.ndarray, window: int, min_exponent: int) -> np.ndarray:
    """The places that runs may cover, with at least one more after each run."""
    n = len(symbols) - window + 1
    if n < 2:
        return np.empty(0, np.int64)
    key = mix(texts[:n].astype(np.uint64))
    for k in range(window):
        key = mix(key * np.uint64(_BASE) + symbols[k:n + k])
    order = np.argsort(key, kind="stable")
    again = np.full(n, len(symbols))
    equal = key[order[1:]] == key[order[:-1]]
    again[order[:-1][equal]] = np.diff(order)[equal]
    alive = again < len(symbols)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        # The stretch lacks a run's last period and the rest of its last window.
        period = (ends - starts + window - 1) // (min_exponent - 1)
        limit = np.zeros(n, np.int64)
        limit[alive] = np.repeat(period, ends - starts)
        fewer = alive & (again <= limit)
        if fewer.sum() == alive.sum():
            break
        alive = fewer
    cover = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, np.minimum(ends + period + window, len(symbols)), -1)
    return np.flatnonzero(np.cumsum(cover[:-1]))


def find_runs(symbols: np.ndarray, texts: np.ndarray, min_length: int = 6,
              min_exponent: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs with at least ``min_length``
    symbols and ``min_exponent`` periods, by start, then period. ``texts``
    names the text of each symbol; between two texts stands a symbol that
    occurs nowhere else."""
    places = _likely_places(symbols, texts, _window(min_length, min_exponent), min_exponent)
    if not len(places):
        return (np.empty(0, np.int64),) * 3
    ranges, part = _Ranges(symbols), symbols[places]
    found = []
    for order in (part, ~part):
        period = longest_lyndon_words(order)
        fits = places + 2 * period <= len(symbols)
        at, q = places[fits], period[fits]
        twice = ranges.hashes(at, q) == ranges.hashes(at + q, q)
        found.append(np.stack([at[twice], q[twice]]))
    at, q = np.unique(np.concatenate(found, axis=1), axis=1)
    start = at - ranges.agree(at, at + q, -1)
    length = at + q + ranges.agree(at, at + q, 1) - start
    long = (length >= min_length) & (length >= min_exponent * q)
    runs = np.unique(np.stack([start[long], q[long], length[long]]), axis=1)
    return runs[0], runs[2], runs[1]


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its periodic runs, and its text with each of them cut
    to one period.

    Returns the id, ``n_words``, ``runs`` (start, length and period in words,
    by start, then period) and ``collapsed``: the words that are left, joined
    by one blank. Words are separated by ASCII blanks and compared exactly.
    A run has at least ``min_length`` words and ``min_exponent`` (3 or more)
    periods, so that its Lyndon word stands twice in a row. NULL and empty texts have no words; repeated rows and NULL ids
    are kept."""
    if min_exponent < 3 or min_length < 2:
        raise ValueError("runs of fewer than three periods or two words can't be searched for")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                words = find_words(data, offsets, fold_case=False)
                rows = np.arange(end - first)
                # One more symbol after each text.
                text_ends = words.first[1:] + rows
                text_of = np.repeat(rows, np.diff(words.first) + 1)
                symbols = np.empty(len(text_of), np.uint64)
                is_word = np.ones(len(text_of), bool)
                is_word[text_ends] = False
                symbols[is_word] = words.hashes()
                symbols[text_ends] = mix(rows.astype(np.uint64) + np.uint64(1))
                starts, lengths, periods = find_runs(symbols, text_of, min_length, min_exponent)
                cuts = np.zeros(len(symbols) + 1, np.int64)
                np.add.at(cuts, starts + periods, 1)
                np.add.at(cuts, starts + lengths, -1)
                kept = (np.cumsum(cuts[:-1]) == 0)[is_word]
                text, places = join_words(data, words, kept)
                yield _result(batch.column("id").slice(first, end - first), words.first, starts - (words.first[:-1] + rows)[text_of[starts]],
                              lengths, periods, text_of[starts], text, places[np.concatenate([[0], np.cumsum(kept)])[words.first]])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(search, f"id {docs.select(id_col).schema[0].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")
            .withColumnRenamed("id", id_col))


def _result(ids: pa.Array, first: np.ndarray, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray,
            rows: np.ndarray, text: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    fields = [pa.array(x.astype(np.int64)) for x in (starts, lengths, periods)]
    runs = pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(ids) + 1)).astype(np.int32),
                                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    # No blank after the last word of a text.
    used = np.diff(ends) > 0
    text = np.delete(text, ends[1:][used] - 1)
    ends = ends - np.concatenate([[0], np.cumsum(used)])
    collapsed = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text))
    return pa.record_batch([ids, pa.array(np.diff(first)), runs, collapsed.cast(pa.string())],
                           ["id", "n_words", "runs", "collapsed"])


def strongest_run(runs: str) -> Column:
    """Of the column ``runs`` the one with most periods, exactly compared; of
    equal ones the first. NULL where there is none."""
    def better(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
