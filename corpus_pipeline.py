"""From raw documents to training shards.

The stages, in order: drop documents of low quality, keep one of each group of
near duplicates, drop documents that hold benchmark items, thin out toxic and
poor text to target shares, and deal the rest over shards.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
folder holds the tables ``labels`` and ``benchmark``. Run all stages with
:func:`run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwide.llm.decontamination import mark_leaks
from snapwide.llm.jaccard_join import near_duplicate_groups
from snapwide.llm.mixing import copies, mix_documents
from snapwide.llm.quality import score_quality
from snapwide.llm.sharding import assign_shards, shard_tree
from snapwide.llm.staging import stage

MIN_QUALITY = 0.3


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text and all other columns in one, so that none of their names can
    clash with a column that a stage works with."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("_others")] if others else []))


def _unpacked(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``kept`` with the columns of ``docs``."""
    return kept.select(*(F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is below ``MIN_QUALITY``. A NULL text
    is scored as an empty one; repeated rows share their score."""
    scored = score_quality(_packed(docs), _table(spark, folder, "labels"), F.lit(True))
    return _unpacked(scored.where(F.col("score") >= MIN_QUALITY), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word sequences, keep the one
    with the smallest id. Documents without words, NULL texts among them, are
    all kept; of repeated rows with words one is."""
    groups = stage(near_duplicate_groups(docs, words=5, percent=80).where("n_shingles > 0"), "groups")
    dropped = groups.where("row_key != first_key").select("row_key").distinct()
    kept = _packed(docs).withColumn("_row_key", F.xxhash64("doc_id", "text")).join(
        dropped.withColumnRenamed("row_key", "_row_key"), "_row_key", "left_anti")
    if groups.groupBy("row_key").count().where("count > 1").limit(1).count():
        has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        kept = kept.where(~has_words).unionByName(kept.where(has_words).dropDuplicates(["_row_key"]))
    return _unpacked(kept, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. A NULL text holds none;
    repeated rows go or stay together."""
    marked = mark_leaks(_packed(docs), _table(spark, folder, "benchmark"))
    return _unpacked(marked.where(F.size("leaks") == 0), docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out toxic and low-quality text to its share of the mix. A document
    is kept once or not at all, so text below its share is not raised. A NULL
    text counts as an empty one; repeated rows go or stay together."""
    mixed = mix_documents(_packed(docs), _table(spark, folder, "labels"), F.lit(True), grow=False)
    return _unpacked(mixed.where(copies(F.col("rate"), "doc_id", "text") > 0), docs)


def deal_over_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its slot there."""
    return assign_shards(docs, shard_tree())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_targets),
    ("sharding", deal_over_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = _table(spark, folder, "documents")
    for k, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, folder), f"stage{k}")
    return docs
