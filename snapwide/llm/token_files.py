"""Token ids in seekable Zstandard files.

A file holds the ids of whole documents, in ascending id order, as independent
Zstandard frames of little-endian unsigned integers. After the frames come

* a skippable frame with the document index: id, number of tokens and frame of
  each document;
* the seek table of the public seekable Zstandard format: compressed size,
  decompressed size and XXH64 checksum of every frame.

A reader takes the end of a file first and then decompresses only the frames
that hold the documents asked for. Any Zstandard tool can decompress the file.

Files are written by Spark's own file writer, so they can go to any storage
that Spark reaches, and a lost executor leaves no partial file. That writer
ends each record with a separator byte. It is the last byte of the seek table's
magic number; each frame is followed by a skippable frame that consists of
that byte.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapwide.llm import words as W
from snapwide.llm.staging import stage

_SKIP, _INDEX, _SEEK = 0x184D2A50, 0x184D2A51, 0x184D2A5E
_SEEK_END = struct.pack("<I", 0x8F92EAB1)
_LAST = _SEEK_END[-1:]
_PAD = struct.pack("<II", _SKIP, 1) + _LAST
_INDEX_ROW = np.dtype([("known", "u1"), ("id", "<i8"), ("tokens", "<u4"), ("frame", "<u4")])
_CACHE_BITS, _CACHED_IDS = 21, 8

# ASCII letters and digits, ASCII punctuation, and what may join either: the
# apostrophe, which starts contractions, and all other characters.
_PIECES = np.where(W.BLANK_SEPARATED, W.LETTERS_AND_MARKS, 0).astype(np.uint8)
_PIECES[[ord("'"), *range(32), *range(127, 256)]] = 3
_PIECES[W.BLANK_SEPARATED == 0] = 0


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary that ignores case and
    splits at white space and between letters and punctuation.

    Such a vocabulary gives a piece of text the same ids everywhere, so each
    distinct piece is encoded once and then looked up by its 64-bit hash. The
    cache has a fixed size; a piece may push out another one. A text that
    holds one of the vocabulary's special tokens is encoded as one piece."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._keys = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._sizes = np.zeros(1 << _CACHE_BITS, np.uint8)
        self._ids = np.zeros((1 << _CACHE_BITS, _CACHED_IDS), self.dtype)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> W.Words:
        kinds = _PIECES[data]
        if any(token in data.tobytes() for token in self._special):
            for lo, hi in zip(offsets[:-1], offsets[1:]):
                if any(token in data[lo:hi].tobytes() for token in self._special):
                    kinds[lo:hi] = 3
        return W.find_words(data, offsets, kinds)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, each closed by ``end_id``; and the
        number of ids of each text."""
        found = self._pieces(data, offsets)
        h = found.hashes()
        slot = (h >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        new = np.flatnonzero(self._keys[slot] != h)
        keys, first, which = np.unique(h[new], return_index=True, return_inverse=True)
        words = [data[found.starts[k]:found.ends[k]].tobytes().decode() for k in new[first]]
        coded = [np.array(e.ids, self.dtype) for e in self._tokenizer.encode_batch(words, add_special_tokens=False)]
        sizes = np.array([len(c) for c in coded], np.int64)

        lengths = self._sizes[slot].astype(np.int64)
        lengths[new] = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(ends[found.first]) + 1
        starts = ends[:-1] + found.texts()
        out = np.full(ends[-1] + len(counts), end_id, self.dtype)
        known = np.ones(len(h), bool)
        known[new] = False
        known = np.flatnonzero(known)
        for k in range(_CACHED_IDS):
            known = known[lengths[known] > k]
            out[starts[known] + k] = self._ids[slot[known], k]
        flat = np.concatenate([*coded, np.empty(0, self.dtype)])
        at = np.repeat((np.cumsum(sizes) - sizes)[which] - np.cumsum(lengths[new]) + lengths[new], lengths[new])
        step = np.arange(len(at))
        inside = step - np.repeat(np.cumsum(lengths[new]) - lengths[new], lengths[new])
        out[np.repeat(starts[new], lengths[new]) + inside] = flat[at + step]

        row = np.repeat(np.arange(len(coded)), sizes)
        column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        table = np.zeros((len(coded), _CACHED_IDS), self.dtype)
        short = sizes <= _CACHED_IDS
        table[row[short[row]], column[short[row]]] = flat[short[row]]
        place = (keys[short] >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        self._keys[place], self._sizes[place], self._ids[place] = keys[short], sizes[short], table[short]
        return out, counts


@functools.lru_cache(maxsize=1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of a Python worker, which keeps it from task to task."""
    return PieceEncoder(tokenizer)


def _frame(ids: list[np.ndarray]) -> tuple[bytes, bytes]:
    """A frame with its pad, and their two entries of the seek table."""
    data = b"".join(a.tobytes() for a in ids)
    packed = zstandard.ZstdCompressor(level=3).compress(data)
    entry = struct.pack("<III", len(packed), len(data), xxhash.xxh64(data).intdigest() & 0xFFFFFFFF)
    return packed + _PAD, entry + _skipped(len(_PAD))


def _skipped(size: int) -> bytes:
    return struct.pack("<III", size, 0, xxhash.xxh64(b"").intdigest() & 0xFFFFFFFF)


def pack_file(documents: Iterable[tuple[int | None, np.ndarray]], frame_tokens: int) -> Iterator[bytes]:
    """The records of one file: frames, index, seek table. Only the open
    frame and the index are held."""
    pending: list[np.ndarray] = []
    entries, index, held, frames = [], [], 0, 0
    for doc_id, ids in documents:
        index.append((doc_id is not None, doc_id or 0, len(ids), frames))
        pending.append(ids)
        held += len(ids)
        if held >= frame_tokens:
            record, entry = _frame(pending)
            yield record
            entries.append(entry)
            pending, held, frames = [], 0, frames + 1
    if not index:
        return
    if pending:
        record, entry = _frame(pending)
        yield record
        entries.append(entry)
    rows = bytes([pending[0].itemsize if pending else ids.itemsize]) + np.array(index, _INDEX_ROW).tobytes()
    record = struct.pack("<II", _INDEX, len(rows) + 1) + rows + _LAST
    yield record
    table = b"".join(entries) + _skipped(len(record))
    yield (struct.pack("<II", _SEEK, len(table) + 9) + table
           + struct.pack("<IB", len(table) // 12, 0x80) + _SEEK_END)


def read_file(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int | None, int, np.ndarray]]:
    """(position, id, start, ids) of the documents of a file, or of the wanted
    ones; other frames are not decompressed. ``start`` counts the tokens
    before the document. Raises ``ValueError`` on damaged data."""
    if content[-4:] != _SEEK_END:
        raise ValueError("no seek table at the end of the file")
    count, = struct.unpack_from("<I", content, len(content) - 9)
    table = np.frombuffer(content, "<u4", 3 * count, len(content) - 9 - 12 * count).reshape(count, 3).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(table[:, 0])])
    index = content[starts[count - 1] + 8:starts[count] - 1]
    width, rows = index[0], np.frombuffer(index, _INDEX_ROW, offset=1)
    before = np.cumsum(rows["tokens"], dtype=np.int64) - rows["tokens"]
    take = np.ones(len(rows), bool) if wanted is None else (rows["known"] == 1) & np.isin(rows["id"], list(wanted))
    for frame in np.unique(rows["frame"][take]):
        at, (size, length, check) = int(starts[2 * frame]), table[2 * frame]
        data = zstandard.ZstdDecompressor().decompress(content[at:at + int(size)], max_output_size=int(length))
        if xxhash.xxh64(data).intdigest() & 0xFFFFFFFF != check:
            raise ValueError(f"frame {frame} is damaged")
        ids = np.frombuffer(data, f"<u{width}")
        first, end = np.searchsorted(rows["frame"], [frame, frame + 1])
        for k in range(first, end):
            if take[k]:
                at = int(before[k] - before[first])
                yield (k, int(rows["id"][k]) if rows["known"][k] else None, int(before[k]),
                       ids[at:at + int(rows["tokens"][k])])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int,
                      id_col: str = "doc_id", text_col: str = "text", frame_tokens: int = 1 << 16) -> None:
    """Encode every text and write the ids to ``path``, at most ``files``
    files, in ascending order of id over the files and inside them.

    ``tokenizer`` is the JSON text of a vocabulary, as :class:`PieceEncoder`
    takes it. A NULL text counts as
    empty and holds only the end id. NULL ids come first; equal ids are
    ordered by a hash of their texts."""
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                           F.xxhash64(text_col).alias("tie"))
               .repartitionByRange(files, "id", "tie").sortWithinPartitions("id", "tie").select("id", "text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for lo, hi, data, offsets in W.slices(batch.column(1)):
                    ids, counts = encoder.encode(data, offsets, end_id)
                    yield from zip(batch.column(0)[lo:hi].to_pylist(), np.split(ids, np.cumsum(counts)[:-1]))

        for record in pack_file(documents(), frame_tokens):
            yield pa.RecordBatch.from_arrays([pa.array([record[:-1]], pa.binary())], ["record"])

    (ordered.mapInArrow(pack, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", _LAST.decode("latin-1")).option("encoding", "ISO-8859-1").text(path))


def _read(spark: SparkSession, path: str, schema: str, wanted: set[int] | None,
          row: Callable[[np.ndarray], tuple]) -> DataFrame:
    """One row per document: file, position, id, start, number of tokens and
    what ``row`` makes of the ids."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                if not len(data := content.as_py()):
                    continue
                found = ((file.as_py(), k, i, start, len(ids), *row(ids)) for k, i, start, ids in read_file(data, wanted))
                while rows := [x for _, x in zip(range(1000), found)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(unpack, schema)


_PLACE = "file string, position long, doc_id long, start long, n_tokens long"


def read_tokens(spark: SparkSession, path: str, doc_ids: set[int] | None = None) -> DataFrame:
    """The token ids of all documents, or of the given ones. ``start`` counts
    from the beginning of the file."""
    return _read(spark, path, f"{_PLACE}, ids array<long>", doc_ids, lambda ids: (ids.astype(np.int64).tolist(),))


def part_number(file: str = "file") -> Column:
    """The number of a written file, by which files are ordered. As text,
    ``part-100000`` would stand before ``part-99999``."""
    return F.regexp_extract(file, r"part-(\d+)[^/]*$", 1).cast("long")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its start among the ids of all files, its number of
    tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    read = stage(_read(spark, path, f"{_PLACE}, ids_crc32 long", None,
                       lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),)), "checksums")
    before = Window.orderBy(part_number()).rowsBetween(Window.unboundedPreceding, -1)
    files = (read.groupBy("file").agg(F.sum("n_tokens").alias("size"))
             .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return read.join(files, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"),
                                           "n_tokens", "ids_crc32")
