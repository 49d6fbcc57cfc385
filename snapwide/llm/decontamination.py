"""Benchmark items that occur in a corpus, also with changed parameters.

Texts are read in two ways: as their words without regard to case, and as
templates, in which numbers, names and units are typed placeholders. Windows of
both are looked up among the benchmark's windows. The first way finds copies word
for word, however short or written, the second those with changed parameters.

Hits on one alignment of an item and a text count together if their slots are
consistent, that is, if equal values in the item stand for equal values in the
text. An added or dropped word shifts the alignment, so the windows found on
neighbouring alignments are added up.

The benchmark's windows are a stored table, joined by hash with those of the texts.
Each text is then compared in full with the items that share a window with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwide.llm import words as W
from snapwide.llm.staging import join_counted, stage

#: Units of measure that follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg lb lbs oz ml l s sec min h hr hrs hours minutes seconds days weeks months years "
         "meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters litres dollars "
         "cents euros percent degrees").split()
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_THOUSANDS, _DECIMAL = re.compile(rb"\d{1,3}(,\d{3})+(\.\d+)?"), re.compile(rb"\d+\.\d+")
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:\n")).astype(np.int64)
LEAKS = "array<struct<item_id:bigint,share:double>>"


@dataclass(frozen=True)
class LeakSettings:
    """``window`` words make a window; in a template, ``literal`` of them at
    least are not placeholders. ``share`` of an item's windows make a leak."""

    window: int = 8
    literal: int = 4
    share: float = 0.5


def _kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Letters and digits make words; so do points and commas between digits."""
    kinds = W.LETTERS_AND_MARKS[data] & 1
    if len(data) > 2:
        digit = (data >= 48) & (data <= 57)
        inside = np.zeros(len(data) + 1, bool)
        inside[1:-2] = digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
        inside[offsets] = inside[offsets - 1] = False
        kinds[inside[:-1]] = 1
    return kinds


@dataclass
class Reading:
    """The words of some texts, read in one way. ``codes`` are compared;
    ``at`` is the place of each among the plain words, with their number at the
    end; ``first`` is each text's first."""

    codes: np.ndarray
    at: np.ndarray
    first: np.ndarray

    def windows(self, size: int, literal: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every window that lies in one text and has
        ``literal`` words that are no placeholders."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        plain = np.concatenate([[0], np.cumsum(self.codes > _UNIT)])
        start = np.arange(max(0, len(self.codes) - size + 1))
        start = start[(text[start] == text[start + size - 1]) & (plain[start + size] - plain[start] >= literal)]
        return start, W.range_hashes(self.codes, start, start + size)


class Texts:
    """Some texts as plain words and as templates. A capitalised word is a name
    unless it starts a sentence. Adjoining numbers, and adjoining names, are one
    placeholder."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.words = data, W.find_words(data, offsets, _kinds(data, offsets))
        found, own = self.words, self.words.hashes()
        n = len(own)
        lead = data[found.starts]
        number = (lead >= 48) & (lead <= 57)
        ended = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
        starts_sentence = np.ones(n, bool)
        starts_sentence[1:] = ended[found.starts[1:]] > ended[found.ends[:-1]]
        text_starts = found.first[:-1][np.diff(found.first) > 0]
        starts_sentence[text_starts] = True
        second = data[np.minimum(found.starts + 1, found.ends - 1)]
        name = (lead >= 65) & (lead <= 90) & ~((second >= 65) & (second <= 90)) & ~starts_sentence
        unit = np.zeros(n, bool)
        unit[1:] = number[:-1] & np.isin(own[1:], _unit_hashes())
        self.codes = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], own)
        opens = np.ones(n, bool)
        opens[1:] = (self.codes[1:] != self.codes[:-1]) | (self.codes[1:] > _NAME)
        opens[text_starts] = True
        at = np.flatnonzero(opens)
        self.plain = Reading(own, np.arange(n + 1), found.first)
        self.template = Reading(self.codes[at], np.append(at, n), np.searchsorted(at, found.first))

    def value(self, start: int, end: int) -> tuple[bytes, ...]:
        """What some words stand for: case, thousands marks and closing zeros
        of decimals make no difference."""
        out = []
        for k in range(start, end):
            word = self.data[self.words.starts[k]:self.words.ends[k]].tobytes().lower()
            if _THOUSANDS.fullmatch(word):
                word = word.replace(b",", b"")
            out.append(word.rstrip(b"0").rstrip(b".") if _DECIMAL.fullmatch(word) else word)
        return tuple(out)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return W.find_words(data, np.array([0, len(data)])).hashes()


class _Lookup:
    """The windows of all items, read in one way and sorted by hash. An item of
    fewer words than a window is one window of its own length."""

    def __init__(self, items: Reading, window: int, literal: int) -> None:
        self.items, self.literal, counts = items, literal, np.diff(items.first)
        self.item = np.repeat(np.arange(len(counts)), counts)
        self.length = np.minimum(counts, window)
        self.sizes = [int(n) for n in np.unique(self.length) if n >= max(1, literal)]
        at, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for size in self.sizes:
            a, k = items.windows(size, literal)
            right = self.length[self.item[a]] == size
            at.append(a[right])
            keys.append(k[right])
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.at, self.keys = np.concatenate(at)[order], np.concatenate(keys)[order]
        self.total = np.bincount(self.item[self.at], minlength=len(counts))

    def hits(self, texts: Reading) -> Iterator[tuple[int, int, int]]:
        """(item, window's place in the items, its place in the texts)."""
        for size in self.sizes:
            at, keys = texts.windows(size, self.literal)
            low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
            for a, lo, hi in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                for b in self.at[lo:hi].tolist():
                    if self.length[self.item[b]] == size:
                        yield int(self.item[b]), b, a


class ItemIndex:
    """The windows of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], s: LeakSettings) -> None:
        texts = [t.encode() for _, t in items]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        self.ids, self.settings = [i for i, _ in items], s
        self.items = Texts(np.frombuffer(b"".join(texts), np.uint8), offsets)
        self.lookups = _Lookup(self.items.plain, s.window, 0), _Lookup(self.items.template, s.window, s.literal)

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, float]]:
        """For each text, the leaked items and the share of their windows."""
        out: list[dict[int, float]] = [{} for _ in offsets[1:]]
        texts = Texts(data, offsets)
        text_of = texts.words.texts()
        # By text and item, then by shift: for each way of reading, where in the text the item's windows stand.
        found: dict[tuple[int, int], dict[int, tuple[dict[int, int], dict[int, int]]]] = {}
        for way, (lookup, read) in enumerate(zip(self.lookups, (texts.plain, texts.template))):
            for item, b, a in lookup.hits(read):
                word = int(read.at[a])
                shifts = found.setdefault((int(text_of[word]), item), {})
                shifts.setdefault(word - int(lookup.items.at[b]), ({}, {}))[way][b] = a
        for (text, item), shifts in found.items():
            share = self._share(item, shifts, texts)
            if share >= self.settings.share:
                key = self.ids[item]
                out[text][key] = max(share, out[text].get(key, 0.0))
        return out

    def _share(self, item: int, shifts: dict[int, tuple[dict[int, int], dict[int, int]]], texts: Texts) -> float:
        """The largest share of an item's windows in one stretch of a text.
        Alignments that differ by up to half the item's length are added to the
        one with most hits, the nearest first, where their slots agree."""
        reach = int(self.items.words.first[item + 1] - self.items.words.first[item]) // 2
        order, best = sorted(shifts), 0.0
        slots: dict[int, dict | None] = {}
        totals = [max(1, int(lookup.total[item])) for lookup in self.lookups]
        for seed in sorted(shifts, key=lambda k: -sum(map(len, shifts[k]))):
            near = order[bisect_left(order, seed - reach):bisect_right(order, seed + reach)]
            most = max(sum(len(shifts[k][way]) for k in near) / totals[way] for way in (0, 1))
            if best == 1 or most <= best or most < self.settings.share:
                continue
            values: dict = {}
            seen: tuple[set[int], set[int]] = (set(), set())
            for k in sorted(near, key=lambda k: abs(k - seed)):
                if k not in slots:
                    slots[k] = self._slots(shifts[k], texts)
                more = slots[k]
                if more is not None and all(values.get(a, b) == b for a, b in more.items()):
                    values |= more
                    for way in (0, 1):
                        seen[way].update(shifts[k][way])
                elif k == seed:
                    break
            best = max(best, *(len(seen[way]) / totals[way] for way in (0, 1)))
        return best

    def _slots(self, hits: tuple[dict[int, int], dict[int, int]], texts: Texts) -> dict | None:
        """The values in the text by those in the item, or None if one value
        of the item stands for several."""
        out: dict = {}
        for lookup, read, places in zip(self.lookups, (texts.plain, texts.template), hits):
            pairs = {(b + n, a + n) for b, a in places.items() for n in range(int(lookup.length[lookup.item[b]]))}
            for b, a in pairs:
                start, end = int(lookup.items.at[b]), int(lookup.items.at[b + 1])
                if self.items.codes[start] <= _UNIT:
                    value = texts.value(int(read.at[a]), int(read.at[a + 1]))
                    if out.setdefault(self.items.value(start, end), value) != value:
                        return None
        return out


def mark_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings(), text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items each text holds,
    with the share of their windows found there.

    Items without an id or without words are passed over. NULL and empty texts
    hold nothing. A column named ``leaks`` is replaced."""
    items = (benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
             .select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("item"))
             .withColumn("item_key", F.xxhash64("item_id", "item")))
    windows = stage(items.select("item_key", "item").mapInArrow(
        _item_windows(settings), "item_key long, way int, size int, span long"), "items")
    key = F.xxhash64(id_col, text_col)
    found = stage(docs.select(key.alias("row_key"), F.col(text_col).alias("text")).mapInArrow(
        _text_windows(windows, settings), "row_key long, span long"), "windows")
    spans = stage(found.groupBy("span").agg(F.count(F.lit(1)).alias("copies"))
                  .join(windows.groupBy("span").agg(F.collect_set("item_key").alias("item_keys")), "span"), "spans")
    pairs = join_counted(found, spans, ["span"]).select("row_key", F.explode("item_keys").alias("item_key")).distinct()
    shared = (pairs.join(items, "item_key").groupBy(F.col("row_key").alias("_row_key"))
              .agg(F.collect_set(F.struct("item_id", "item")).alias("_items")))

    @F.arrow_udf(LEAKS)
    def compare(texts: pa.Array, items: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for k in np.flatnonzero(items.is_valid().to_numpy(zero_copy_only=False)).tolist():
            index = ItemIndex([(x["item_id"], x["item"]) for x in items[k].as_py()], settings)
            leaks = index.leaks(*W.utf8(texts.slice(k, 1)))[0]
            out[k] = [{"item_id": i, "share": x} for i, x in sorted(leaks.items())]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))

    return (docs.withColumn("_row_key", key).join(shared, "_row_key", "left")
            .withColumn("leaks", compare(F.col(text_col), F.col("_items"))).drop("_row_key", "_items"))


def _item_windows(s: LeakSettings):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in W.slices(batch.column(1)):
                items = Texts(data, offsets)
                for way, (read, literal) in enumerate(((items.plain, 0), (items.template, s.literal))):
                    lookup = _Lookup(read, s.window, literal)
                    item = lookup.item[lookup.at]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(item + lo)), pa.array(np.full(len(item), way, np.int32)),
                         pa.array(lookup.length[item].astype(np.int32)), pa.array(lookup.keys.view(np.int64))],
                        ["item_key", "way", "size", "span"])

    return find


def _text_windows(windows: DataFrame, s: LeakSettings):
    """Finds the windows of texts whose hash may be among ``windows``. What is
    sent to the tasks is a table of 2**24 bits, whatever the benchmark's size."""
    sizes = [(r.way, r.size) for r in windows.select("way", "size").distinct().collect()]
    slot = F.shiftrightunsigned("span", 40)
    bits = (windows.groupBy(F.shiftright(slot, 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(span, 40) & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << 18, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = windows.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            for lo, _, data, offsets in W.slices(batch.column(1)):
                texts = Texts(data, offsets)
                for way, size in sizes:
                    read, literal = ((texts.plain, 0), (texts.template, s.literal))[way]
                    at, keys = read.windows(size, literal)
                    slots = keys >> np.uint64(40)
                    near = (marked[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) != 0
                    text = np.searchsorted(read.first, at[near], "right") - 1
                    rows = np.unique(np.stack([text, keys[near].view(np.int64)]), axis=1)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[0] + lo)), pa.array(rows[1])],
                                                     ["row_key", "span"])

    return find
