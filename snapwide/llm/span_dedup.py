"""Passages that repeat across documents, found as runs of sentences.

For each sentence, the shortest runs of several sentences with enough words that
start there and that end there are hashed. In a repeated passage the runs of the
first kind reach from its start to where the last of them begins, and the run
that ends with the passage covers the rest. All runs are joined by hash; of equal
runs the first one stays, in order of document id and place, and the sentences of
all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwide.llm import words as W
from snapwide.llm.staging import join_counted, stage

_ENDS = np.isin(np.arange(256), list(b".!?\n")).astype(np.int64)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of a slice; the first word of each sentence, with the number
    of words at the end; and each text's first sentence."""
    found = W.find_words(data, offsets, W.LETTERS_AND_MARKS[data] & 1)
    n = len(found.starts)
    ended = np.concatenate([[0], np.cumsum(_ENDS[data])])
    opens = np.ones(n, bool)
    opens[1:] = ended[found.starts[1:]] > ended[found.ends[:-1]]
    opens[found.first[:-1][np.diff(found.first) > 0]] = True
    begins = np.append(np.flatnonzero(opens), n)
    return found, begins, np.searchsorted(begins, found.first)


def runs(data: np.ndarray, offsets: np.ndarray, min_sentences: int,
         min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first sentence in the text, number of sentences, hash)."""
    found, begins, first = sentences(data, offsets)
    count = len(begins) - 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    start, last = np.arange(count), np.arange(1, count + 1)
    end = np.maximum(start + min_sentences, np.searchsorted(begins, begins[:-1] + min_words))
    back = np.minimum(last - min_sentences, np.searchsorted(begins, begins[1:] - min_words, "right") - 1)
    ahead, behind = end <= first[text + 1], back >= first[text]
    behind[behind] = end[back[behind]] != last[behind]  # the others are runs of the first kind too
    start, end = np.concatenate([start[ahead], back[behind]]), np.concatenate([end[ahead], last[behind]])
    text = np.concatenate([text[ahead], text[behind]])
    spans = W.range_hashes(found.hashes(), begins[start], begins[end])
    return text, start - first[text], end - start, spans


def repeated_runs(docs: DataFrame, min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """(row_key, runs) for each text with runs that stand earlier elsewhere or
    in the same text. ``docs`` has ``id``, ``row_key`` and ``text``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in W.slices(batch.column(2)):
                text, start, size, spans = runs(data, offsets, min_sentences, min_words)
                rows = pa.array(text + lo)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start), pa.array(size),
                     pa.array(spans.view(np.int64))], ["id", "row_key", "start", "size", "span"])

    kind = docs.schema["id"].dataType.simpleString()
    found = stage(docs.select("id", "row_key", "text").mapInArrow(
        find, f"id {kind}, row_key long, start long, size long, span long"), "runs")
    place = F.struct("id", "row_key", "start")
    repeated = stage(found.groupBy("span").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"),
                                               F.max(place).alias("last"))
                     .where("first != last").select("span", "copies", "first"), "repeated")
    return (join_counted(found, repeated, ["span"]).where(place != F.col("first"))
            .groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).alias("runs")))


def remove_repeated_runs(docs: DataFrame, min_sentences: int = 2, min_words: int = 20, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` without the sentences of repeated runs, and with a column
    ``n_removed``, the number of sentences taken out.

    Words are compared without regard to ASCII case, punctuation and spacing.
    Rows that agree in id and text count as one document. A NULL text stays
    NULL. A column named ``n_removed`` is replaced."""
    key = F.xxhash64(id_col, text_col)
    found = repeated_runs(docs.select(F.col(id_col).alias("id"), key.alias("row_key"), F.col(text_col).alias("text")),
                          min_sentences, min_words)
    found = found.select(F.col("row_key").alias("_row_key"), F.col("runs").alias("_runs"))

    @F.arrow_udf("struct<text:string,removed:int>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = texts.to_pylist(), np.zeros(len(texts), np.int32)
        for k in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)).tolist():
            data = np.frombuffer(kept[k].encode(), np.uint8)
            words, begins, _ = sentences(data, np.array([0, len(data)]))
            gone = np.zeros(len(begins) - 1, bool)
            for run in found[k].as_py():
                gone[run["start"]:run["start"] + run["size"]] = True
            edges = np.append(words.starts[begins[:-1]], len(data))
            edges[0] = 0
            kept[k] = b"".join(data[a:b].tobytes() for a, b, g in zip(edges[:-1], edges[1:], gone) if not g).decode()
            removed[k] = gone.sum()
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed)], ["text", "removed"])

    out = (docs.drop("n_removed").withColumn("_row_key", key).join(found, "_row_key", "left")
           .withColumn("_cut", cut(F.col(text_col), F.col("_runs"))))
    return (out.withColumns({text_col: F.col("_cut.text"), "n_removed": F.col("_cut.removed")})
            .drop("_cut", "_runs", "_row_key"))
