"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder holding ``documents``, ``labels``
and ``benchmark`` as Parquet, and returns one row per document.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwide.llm import exact_dedup, mixing, quality, sharding, toxicity
from snapwide.llm.decontamination import mark_leaks
from snapwide.llm.jaccard_join import near_duplicate_groups
from snapwide.llm.phrases import collocations
from snapwide.llm.repeated_bytes import remove_repeated_bytes
from snapwide.llm.span_dedup import remove_repeated_runs
from snapwide.llm.staging import stage_path
from snapwide.llm.token_files import token_checksums, write_token_files

TEXT_BYTES_PER_FILE = 16 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone; 0 for a missing id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids lends no labels
    and serves to measure the scores."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, _table(spark, folder, "labels"), _fold(5) != 0)
    return _predictions(scored, _fold(5) == 0, 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids lends no labels
    and serves to measure the scores."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _table(spark, folder, "labels"), _fold(3) != 1)
    return _predictions(scored, _fold(3) == 1, 0.7)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and the row that stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24, its slot there, and the shard it would
    have were one more added."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    grown = sharding.shard_of(F.col("doc_id"), sharding.shard_tree(added=1))
    return (sharding.assign_shards(docs, sharding.shard_tree())
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to seekable token files and read them back: each
    document's place, length and checksum. The vocabulary is read from the
    folder that ``TOKENIZER_DIR`` names."""
    docs = _table(spark, folder, "documents")
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = stage_path(spark, "tokens")
    write_token_files(docs, path, vocabulary, end_id=1, files=1 + size // TEXT_BYTES_PER_FILE)
    return token_checksums(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word
    sequences, directly or through others."""
    return (near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (mark_leaks(docs, _table(spark, folder, "benchmark"))
            .select("doc_id", (F.size("leaks") > 0).alias("leaked"), F.col("leaks.item_id").alias("item_ids"), "leaks"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without sentences of passages that repeat."""
    return remove_repeated_runs(_table(spark, folder, "documents").select("doc_id", "text"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domains, sampling rate and number of copies in a mix
    of clean, low-quality and toxic text at target shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (mixing.mix_documents(docs, _table(spark, folder, "labels"), F.lit(True))
            .select("doc_id", "n_tokens", "posteriors", "rate", mixing.copies(F.col("rate"), "doc_id", "text").alias("copies")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that stand elsewhere too:
    what was removed, and a checksum of what is left."""
    return (remove_repeated_bytes(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most
    often for how frequent their parts are."""
    return collocations(_table(spark, folder, "documents"), min_count=30, max_words=4, top=2000)
