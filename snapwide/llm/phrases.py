"""Collocations: phrases whose words stand together more often than apart.

Counting every sequence of up to four words of a large corpus exactly would
keep mostly sequences that occur once. The documents are therefore dealt over
a few shards, and each shard is mined completely first, at a support lowered
in proportion: what occurs ``min_count`` times in all documents occurs
``min_count / shards`` times in one shard at least. Within a shard, longer
sequences are counted only where all their word pairs are frequent there. The
union of what is frequent in some shard is then counted exactly, as text, over
all documents.

The mining passes know sequences by 64-bit hashes, gathered in a bitmap of
bounded size. Two sequences that share a bit cost some work: both are counted,
and the count decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwide.llm.staging import stage
from snapwide.llm.words import ASCII_LOWER, find_words, join_words, mix, slices, take_ranges

#: Phrases never reach over these characters.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS.encode()))
_IN_WORD = (~_ENDS & ~np.isin(np.arange(256), [9, 32])).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Hashes that a task gathers before it counts them.
BATCH_HASHES = 1 << 21
MAX_FILTER_BITS = 1 << 27
#: Text whose sequences are added up in one group.
BYTES_PER_RANGE = 1 << 23


@dataclass
class _Slice:
    """The sequences of some texts: ``hashes[n - 1]`` has one for each word
    that starts a sequence of n words, and ``whole[n - 1]`` says which of
    these lie within one piece of text."""

    text: np.ndarray
    places: np.ndarray
    rows: np.ndarray
    hashes: list[np.ndarray]
    whole: list[np.ndarray]


def _sequences(batch: pa.RecordBatch, max_words: int) -> Iterator[_Slice]:
    """Slices of a batch with the columns lang, text and shard."""
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()] + [0], np.uint64)
    salt = mix(salts)[langs.indices.to_numpy(zero_copy_only=False)]
    for first, _, data, offsets in slices(batch.column("text")):
        data = ASCII_LOWER[data]
        words = find_words(data, offsets, _IN_WORD[data], fold_case=False)
        rows = words.texts() + first
        piece = np.cumsum(_ENDS[data], dtype=np.int32)[words.starts]
        joined = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
        single = words.hashes()
        hashes, whole = [mix(single ^ salt[rows])], [np.ones(len(rows), bool)]
        for n in range(2, max_words + 1):
            hashes.append(mix(hashes[-1][:-1] * _STEP + single[n - 1:]))
            whole.append(whole[-1][:-1] & joined[n - 2:])
        yield _Slice(*join_words(data, words), rows, hashes, whole)


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(len(bits) * 64 - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _bitmap(keys: DataFrame) -> Broadcast:
    """A bitmap of the column ``key``, of about 64 bits a key and at most
    ``MAX_FILTER_BITS`` bits, for every executor."""
    size = min(MAX_FILTER_BITS, max(1 << 16, 1 << (64 * keys.count()).bit_length()))
    slot = F.col("key").bitwiseAND(F.lit(size - 1))
    found = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def _locally_frequent(texts: DataFrame, support: int, chosen: Callable[[_Slice, np.ndarray], list[np.ndarray]],
                      max_words: int, ranges: int) -> DataFrame:
    """The sequences with at least ``support`` occurrences in a shard, as
    ``key``: a hash whose last bits name the shard. ``chosen`` lists the keys
    of a slice that are worth counting. Counts travel as arrays, one for each
    of ``ranges`` ranges of keys (a power of two), and are added up there."""
    range_bits = ranges.bit_length() - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            own = (keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            offsets = np.append(starts, len(keys)).astype(np.int32)
            return pa.record_batch([pa.array(own[starts]), pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
                                    pa.ListArray.from_arrays(offsets, n.astype(np.int32))], ["range", "keys", "n"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            shards = batch.column("shard").to_numpy().astype(np.uint64)
            for part in _sequences(batch, max_words):
                waiting += chosen(part, shards[part.rows])
                if sum(map(len, waiting)) >= BATCH_HASHES:
                    yield counted()
        if waiting:
            yield counted()

    def add_up(table: pa.Table) -> pa.Table:
        keys = table.column("keys").combine_chunks().flatten().to_numpy()
        order = np.argsort(keys)
        keys, n = keys[order], table.column("n").combine_chunks().flatten().to_numpy()[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return pa.table({"key": keys[starts][np.add.reduceat(n, starts, dtype=np.int64) >= support]})

    return (texts.mapInArrow(count, "range long, keys array<long>, n array<int>")
            .groupBy("range").applyInArrow(add_up, "key long"))


def _keys(part: _Slice, shards: np.ndarray, n: int, shard_bits: int) -> np.ndarray:
    hashes = part.hashes[n - 1]
    return hashes >> np.uint64(shard_bits) << np.uint64(shard_bits) | shards[:len(hashes)]


def count_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, shards: int = 4,
                  text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Exact counts of the frequent word sequences of each language.

    Returns two stored tables: (lang, phrase, f) of all sequences of one to
    ``max_words`` words with f >= ``min_count``, and (lang, n) with the number
    of words. Words are lower-cased (A-Z) and joined by one blank. A NULL text
    counts as empty, a NULL language as ``und``. ``shards`` is a power of two;
    more of them take less room at once and prune less."""
    if shards & (shards - 1) or shards < 1:
        raise ValueError(f"shards must be a power of two, not {shards}")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.pmod(F.xxhash64(text_col), F.lit(shards)).cast("int").alias("shard"))
    shard_bits, support = shards.bit_length() - 1, -(-min_count // shards)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << (size // BYTES_PER_RANGE).bit_length()

    def short(part: _Slice, own: np.ndarray) -> list[np.ndarray]:
        return [_keys(part, own, n, shard_bits)[part.whole[n - 1]] for n in range(1, min(2, max_words) + 1)]

    frequent = stage(_locally_frequent(texts, support, short, min(2, max_words), ranges), "phrase-pairs")
    if max_words > 2:
        pairs = _bitmap(frequent)

        def long(part: _Slice, own: np.ndarray) -> list[np.ndarray]:
            pair, found = _is_set(pairs.value, _keys(part, own, 2, shard_bits)), []
            likely = pair
            for n in range(3, max_words + 1):
                likely = likely[:-1] & pair[n - 2:]
                found.append(_keys(part, own, n, shard_bits)[part.whole[n - 1] & likely])
            return found

        frequent = frequent.unionByName(stage(_locally_frequent(texts, support, long, max_words, ranges), "phrase-longer"))
    wanted = _bitmap(frequent.select(F.shiftright("key", shard_bits).alias("key")).distinct())

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[_Found] = []
        for batch in batches:
            langs = batch.column("lang")
            for part in _sequences(batch, max_words):
                rows, copies = np.unique(part.rows, return_counts=True)
                yield _counts(langs, rows, pa.nulls(len(rows), pa.string()), copies)
                for n, (hashes, whole) in enumerate(zip(part.hashes, part.whole, strict=True), 1):
                    at = np.flatnonzero(whole)
                    key = (hashes[at].view(np.int64) >> shard_bits).view(np.uint64)
                    at = at[_is_set(wanted.value, key)]
                    waiting.append(_Found(langs, part.rows, part.text, part.places, n, at, hashes[at]))
                if sum(len(found.at) for found in waiting) >= BATCH_HASHES:
                    yield from _spelled(waiting)
                    waiting.clear()
        yield from _spelled(waiting)

    counts = (texts.mapInArrow(spell, "lang string, phrase string, n long")
              .groupBy("lang", "phrase").agg(F.sum("n").alias("f")))
    counts = stage(counts.where((F.col("f") >= min_count) | F.col("phrase").isNull()), "phrases")
    return (counts.where("phrase is not null"),
            counts.where("phrase is null").select("lang", F.col("f").alias("n")))


def _counts(langs: pa.Array, rows: np.ndarray, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([langs.take(pa.array(rows)), phrases, pa.array(n)], ["lang", "phrase", "n"])


@dataclass
class _Found:
    """Where sequences of ``n_words`` words start in a slice, with their hashes."""

    langs: pa.Array
    rows: np.ndarray
    text: np.ndarray
    places: np.ndarray
    n_words: int
    at: np.ndarray
    hashes: np.ndarray


def _spelled(waiting: list[_Found]) -> Iterator[pa.RecordBatch]:
    """Each different sequence of some slices once, as text, with its count."""
    if not waiting:
        return
    _, first, copies = np.unique(np.concatenate([x.hashes for x in waiting]), return_index=True, return_counts=True)
    order = np.argsort(first)
    first, copies = first[order], copies[order]
    begin = 0
    for x in waiting:
        low, high = np.searchsorted(first, [begin, begin + len(x.at)])
        at = x.at[first[low:high] - begin]
        begin += len(x.at)
        starts, lengths = x.places[at], x.places[at + x.n_words] - 1 - x.places[at]
        offsets = np.concatenate([np.zeros(1, np.int32), np.cumsum(lengths, dtype=np.int32)])
        text = take_ranges(x.text, starts, lengths)
        yield _counts(x.langs, x.rows[at], pa.Array.from_buffers(
            pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(text)]), copies[low:high])


def _exact(column: Column) -> Column:
    return column.cast("decimal(20,0)")


def _part(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000,
                 overlap_percent: int = 80, shards: int = 4,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language.

    A phrase with ``a`` occurrences is cut in two at the place where the parts
    explain it best: ``score`` is the smallest floor(2,000,000 a / (l + r))
    over all cuts, with ``l`` and ``r`` the occurrences of the parts. A phrase
    that stands inside a longer frequent one in ``overlap_percent`` of its
    occurrences is left out. Ranked by score, then a, then the phrase itself.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    A table without frequent phrases gives no rows; other columns of ``docs``
    are not read."""
    counts, totals = count_phrases(docs, min_count, max_words, shards, text_col, lang_col)
    phrases = (counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
               .where("size > 1").withColumnRenamed("f", "a"))
    part = counts.withColumnRenamed("f", "part_f").withColumnRenamed("phrase", "part")
    cuts = phrases.select("lang", "phrase", "a", "words", "size",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    halves = cuts.select("lang", "phrase", "a", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), _part("words", F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("left"), _part("words", F.col("cut") + 1, F.col("size")).alias("part")))).alias("half"))
    scored = (halves.select("lang", "phrase", "a", "cut", "half.*").join(part, ["lang", "part"])
              .groupBy("lang", "phrase", "a", "cut")
              .agg(F.sum(F.when(F.col("left"), F.col("part_f"))).alias("l"),
                   F.sum(F.when(~F.col("left"), F.col("part_f"))).alias("r"))
              .withColumns({"top": _exact(F.col("a")) * 2_000_000, "bottom": _exact(F.col("l")) + _exact(F.col("r"))})
              .withColumn("score", F.expr("top div bottom"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    inner = (phrases.where("size > 2")
             .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("lang", "a", "words", "length",
                     F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", _part("words", F.col("start"), F.col("length")).alias("phrase"))
             .agg(F.max("a").alias("longer")))
    mostly_inside = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * overlap_percent
    kept = (scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(mostly_inside, F.lit(False)))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of each language, so that the last ranking sees few rows.
    piece = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    short = (kept.withColumn("piece", piece)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "piece").orderBy(*order)))
             .where(F.col("rank") <= top))
    return (short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
