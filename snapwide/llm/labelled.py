"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, usable: Column,
                    max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``max_rows`` labelled texts as (label, text), in one partition
    and in an order that depends on the ids alone.

    ``usable`` says which ids labels may be taken from. Rows without an id or
    label are left out; an id labelled twice counts once, with its larger
    label. The ids are chosen first, so only the chosen texts move; their
    number bounds the broadcast."""
    chosen = (labels.where(usable & F.col(id_col).isNotNull() & label.isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    return (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "_id")
            .orderBy(F.xxhash64("_id"), "_id", F.xxhash64("text")).limit(max_rows)
            .select("label", "text"))
