"""Long byte strings that stand in more than one place, found by merging
Burrows-Wheeler transforms.

Repeats of ``length`` bytes are sought. Each window of that length belongs to
the bin of its smallest 32-byte hash, so equal windows share a bin. Neighbouring
windows of one bin form a piece of text. Bins that occur only once are dropped
before any text moves, and equal pieces are joined into one. A bin that holds
nothing but copies of one piece needs no further comparison.

The rest is sorted in packs of whole bins. A symbol is a block of ``length`` / 8
bytes, and a suffix goes on in steps of a block, so eight symbols cover a
window. The pieces of a pack are split into shards, each with its own transform.
Two transforms are merged without sorting their suffixes again: an interleave of
the two is refined by one symbol per round, by the symbols that precede the
suffixes. Either side's order by these symbols never changes, so a round only
merges two ordered lists. The rounds also yield the intervals of suffixes with a
common prefix; after eight rounds an interval of two or more is a repeat.

A bin larger than a pack, such as that of a passage with very many different
surroundings, would not fit into one task. Its windows are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwide.llm import words as W
from snapwide.llm.staging import join_counted, only_marked, stage

_ANCHOR, _SYMBOLS = 32, 8
_PACK_BYTES, _SHARD_BYTES = 1 << 20, 1 << 19


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(h) - width + 1
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(h)] = h
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start in the text, number of windows, bin, whether the bin's
    hash occurs more than once in it) of every piece."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, bool))
    at = np.arange(len(data) - _ANCHOR + 1)
    h = W.byte_range_hashes(data, at, at + _ANCHOR)
    low = _sliding_min(h, length - _ANCHOR + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(low)] == text[length - 1:]
    start = np.flatnonzero(whole)
    new = np.ones(len(start), bool)
    new[1:] = (low[start[1:]] != low[start[:-1]]) | (text[start[1:]] != text[start[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    start = start[first]
    again = np.array([np.count_nonzero(h[a:b] == v) > 1 for a, b, v in zip(
        start.tolist(), (start + count + length - _ANCHOR).tolist(), low[start])], bool)
    return text[start], start - offsets[text[start]], count, low[start], again


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Places of the symbols in ascending order, equal ones as they stand.
    Sorting symbol and place as one number is much faster than an argsort."""
    both = (symbols << 32) | np.arange(len(symbols))
    both.sort()
    return both & 0xFFFFFFFF


@dataclass
class Transform:
    """The suffixes of a shard in order, the symbol before each (-1: none),
    and the last symbol of every chain of blocks."""

    order: np.ndarray
    before: np.ndarray
    last: np.ndarray


def transform(symbols: np.ndarray, following: np.ndarray, preceding: np.ndarray, lo: int, hi: int) -> Transform:
    """Sort the suffixes that start in ``lo:hi`` by their first symbols. No
    chain of blocks leaves that range."""
    size = hi - lo
    rank = np.append(symbols[lo:hi] + 1, 0)
    ahead = np.append(np.where(following[lo:hi] < 0, size, following[lo:hi] - lo), size)
    order = np.arange(size)
    for _ in range(_SYMBOLS.bit_length() - 1):  # each turn doubles the symbols compared
        both = (rank[:size] << 32) | rank[ahead[:size]]
        order = np.argsort(both)
        both = both[order]
        rank[order] = np.cumsum(np.concatenate([[1], both[1:] != both[:-1]])[:size])
        ahead = ahead[ahead]
    order = order + lo
    previous = preceding[order]
    return Transform(order, np.where(previous >= 0, symbols[previous], -1), symbols[lo:hi][following[lo:hi] < 0])


def merge(a: Transform, b: Transform) -> tuple[Transform, np.ndarray]:
    """The transform of both shards, and the interval that each suffix belongs
    to: equal for suffixes that agree in their first eight symbols.

    Either shard's suffixes, ordered by the symbol before them, stay in that
    order in every round; only the interleave of the two changes."""
    keys, sources, intervals = [], [], []
    for side, t in enumerate((a, b)):
        inner = np.flatnonzero(t.before >= 0)
        symbol = np.concatenate([t.last, t.before[inner]])
        place = _stable_order(symbol)
        keys.append((symbol[place] << 32) | side)
        sources.append(np.concatenate([np.full(len(t.last), len(t.order)), inner])[place])
        intervals.append(np.zeros(len(t.order) + 1, np.int64))  # the last one: the end of a chain
    for _ in range(_SYMBOLS):
        both = np.concatenate([k | (i[s] << 1) for k, s, i in zip(keys, sources, intervals)])
        both.sort(kind="stable")  # two ascending runs
        side, both = (both & 1).astype(bool), both >> 1
        interval = np.cumsum(np.concatenate([[1], both[1:] != both[:-1]])[:len(both)])
        intervals[0][:-1], intervals[1][:-1] = interval[~side], interval[side]
    order, before = np.empty(len(side), np.int64), np.empty(len(side), np.int64)
    order[~side], order[side] = a.order, b.order
    before[~side], before[side] = a.before, b.before
    return Transform(order, before, np.concatenate([a.last, b.last])), interval


def _candidates(again: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of windows all of whose blocks occur again, and the starts of
    those blocks. ``ends``: for each byte, the end of its piece."""
    block, size = length // _SYMBOLS, len(again)
    window = np.arange(size) + length <= ends
    for k in range(_SYMBOLS):
        window[:size - k * block] &= again[k * block:]
    blocks = window.copy()
    for k in range(1, _SYMBOLS):
        blocks[k * block:] |= window[:size - k * block]
    return window, blocks


def repeated_starts(texts: list[bytes], length: int, shard_bytes: int = _SHARD_BYTES) -> list[np.ndarray]:
    """For each piece, whether the window at each of its starts also stands
    elsewhere in the pieces.

    A window with a block that occurs once cannot repeat, so only blocks of
    other windows enter the transforms."""
    block = length // _SYMBOLS
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    end = np.repeat(ends, sizes)
    full = np.flatnonzero(np.arange(len(data)) + block <= end)
    _, symbol, count = np.unique(W.byte_range_hashes(data, full, full + block), return_inverse=True, return_counts=True)
    again = np.zeros(len(data), bool)
    again[full] = count[symbol] > 1
    window, blocks = _candidates(again, end, length)
    repeated = np.zeros(len(data), bool)
    at = np.flatnonzero(blocks)
    if len(at):
        symbols = symbol[blocks[full]]
        number = np.full(len(data) + block, -1)
        number[at] = np.arange(len(at))
        following = np.where(at + block < end[at], number[at + block], -1)
        preceding = np.full(len(at), -1)
        preceding[following[following >= 0]] = np.flatnonzero(following >= 0)
        edges = np.searchsorted(at, ends)
        cuts = [0]
        for edge in edges.tolist():
            if edge - cuts[-1] >= shard_bytes or edge == len(at) > cuts[-1]:
                cuts.append(edge)
        if len(cuts) == 2:
            cuts.insert(1, int(edges[np.searchsorted(edges, len(at) // 2)]))
        shards = [transform(symbols, following, preceding, lo, hi) for lo, hi in zip(cuts[:-1], cuts[1:])]
        merged, interval = merge(shards.pop(), shards.pop())
        while shards:
            merged, interval = merge(merged, shards.pop())
        whole = window[at[merged.order]]
        repeated[at[merged.order[whole]]] = np.bincount(interval)[interval[whole]] > 1
    return [repeated[a:b - length + 1] for a, b in zip(starts, ends)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """(bin, piece, low, high): the runs of windows of each piece that also
    stand elsewhere in ``texts`` (bin, piece, bytes)."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                some = batch.slice(lo, 256)
                found = some.column(2).to_pylist()
                sizes = np.array([len(t) for t in found])
                counts = sizes - length + 1
                row = np.repeat(np.arange(len(found)), counts)
                low = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
                at = low + (np.cumsum(sizes) - sizes)[row]
                window = W.byte_range_hashes(np.frombuffer(b"".join(found), np.uint8), at, at + length)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row)), some.column(1).take(pa.array(row)), pa.array(low),
                     pa.array(window.view(np.int64))], ["bin", "piece", "low", "window"])

    windows = stage(texts.mapInArrow(hashes, "bin long, piece long, low long, window long"), "windows")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    place = F.row_number().over(Window.partitionBy("bin", "piece").orderBy("low"))
    return (join_counted(windows, repeated, ["window"], how="left_semi").withColumn("run", F.col("low") - place)
            .groupBy("bin", "piece", "run").agg(F.min("low").alias("low"), (F.max("low") + 1).alias("high")).drop("run"))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                          text_col: str = "text", pack_bytes: int = _PACK_BYTES) -> DataFrame:
    """Per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``,
    the UTF-8 bytes that are left.

    Every byte is removed that lies in a string of ``length`` bytes (a multiple
    of eight) which also starts elsewhere, in the same text or another; all
    copies go. Strings never reach over the end of a text. A NULL text counts
    as empty. The cut may split a character, so ``kept`` is binary."""
    key = F.xxhash64(id_col, text_col)
    rows = docs.select(key.alias("row_key"), F.col(text_col).alias("text"))

    def cut(with_text: bool):
        def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo, _, data, offsets in W.slices(batch.column(1)):
                    text, start, count, bins, again = pieces(data, offsets, length)
                    columns = [pa.array(bins.view(np.int64)), pa.array(again)]
                    if with_text:
                        a = offsets[text] + start
                        b = a + count + length - 1
                        columns[2:] = [batch.column(0).take(pa.array(text + lo)), pa.array(start),
                                    pa.array(W.byte_range_hashes(data, a, b).view(np.int64)), pa.array(b - a),
                                    pa.array([data[i:j].tobytes() for i, j in zip(a, b)], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names if with_text else ["bin", "again"])
        return cut_batches

    names = ["bin", "again", "row_key", "start", "piece", "size", "bytes"]
    shared = (rows.mapInArrow(cut(False), "bin long, again boolean").groupBy("bin")
              .agg(F.count(F.lit(1)).alias("pieces"), F.max("again").alias("again")).where("pieces > 1 or again"))
    found = stage(only_marked(rows.mapInArrow(
        cut(True), "bin long, again boolean, row_key long, start long, piece long, size long, bytes binary"),
        shared, "bin"), "pieces")

    distinct = stage(found.groupBy("bin", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.max("again").alias("again"), F.max("size").alias("size"),
        F.min(F.struct("row_key", "start")).alias("at")), "distinct")
    mixed = (distinct.groupBy("bin").agg(F.count(F.lit(1)).alias("copies"), F.max("again").alias("again"),
                                         (F.sum("size") > pack_bytes).alias("large"))
             .where("copies > 1 or again").drop("again"))
    compared = stage(join_counted(distinct.select("bin", "piece", "size", "at"), mixed, ["bin"]), "compared")
    size = compared.where("not large").agg(F.sum("size")).first()[0] or 0

    def texts(chosen: DataFrame) -> DataFrame:
        """(bin, piece, bytes) of the chosen pieces, from one copy of each."""
        return (only_marked(found.drop("size").withColumn("place", F.xxhash64("row_key", "start")),
                            chosen.select(F.xxhash64("at.row_key", "at.start").alias("place")), "place")
                .join(chosen, ["bin", "piece"])
                .where(F.struct("row_key", "start") == F.col("at")).dropDuplicates(["bin", "piece"])
                .select("bin", "piece", "bytes"))

    single = (texts(compared.where("not large"))
              .select(F.pmod(F.xxhash64("bin"), F.lit(1 + size // pack_bytes)).alias("pack"), "bin", "piece", "bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        flags = repeated_starts(table.column("bytes").to_pylist(), length)
        spans = [_runs(f) for f in flags]
        row = pa.array(np.repeat(np.arange(len(spans)), [len(a) for a, _ in spans]))
        yield pa.RecordBatch.from_arrays(
            [table.column("bin").take(row).combine_chunks(), table.column("piece").take(row).combine_chunks(),
             pa.array(np.concatenate([a for a, _ in spans])), pa.array(np.concatenate([b for _, b in spans]))],
            ["bin", "piece", "low", "high"])

    merged = single.groupBy("pack").applyInArrow(compare, "bin long, piece long, low long, high long")
    merged = merged.unionByName(_repeated_windows(texts(compared.where("large")), length))
    part = F.struct("low", (F.col("high") + length - 1).alias("high"))
    repeats = stage(distinct.select("bin", "piece", "copies", "size").join(
        merged.groupBy("bin", "piece").agg(F.collect_list(part).alias("parts")), ["bin", "piece"], "left")
        .withColumn("parts", F.when(F.col("copies") > 1, F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))))
                    .otherwise(F.col("parts"))).where("parts is not null").drop("size"), "repeats")
    spans = (join_counted(found.select("bin", "piece", "row_key", "start"), repeats, ["bin", "piece"])
             .select("row_key", "start", F.explode("parts").alias("part"))
             .select("row_key", (F.col("start") + F.col("part.low")).alias("low"), (F.col("start") + F.col("part.high")).alias("high"))
             .groupBy("row_key").agg(F.collect_set(F.struct("low", "high")).alias("spans")))

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, spans):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            removed = np.zeros(len(data), bool)
            for span in gone.as_py() or ():
                removed[span["low"]:span["high"]] = True
            out.append((int(removed.sum()), len(_runs(removed)[0]), data[~removed].tobytes()))
        return pa.StructArray.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(
            (pa.int64(), pa.int64(), pa.binary()))], ["n_removed", "n_spans", "kept"])

    return (docs.select(F.col(id_col), F.col(text_col).alias("text"), key.alias("row_key")).join(spans, "row_key", "left")
            .withColumn("cut", remove("text", "spans"))
            .select(id_col, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.*"))
