"""Exact duplicates, with frequent texts resolved where they are read.

A Misra-Gries pass over the digests of all texts names the few that may be
very frequent. Their exact counts and winning rows are broadcast, so their
copies are resolved on the map side and never meet in one task. All other
digests are shuffled as usual, and each of their groups is small against the
table.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwide.llm.staging import stage


def text_digest(text_col: str = "text") -> Column:
    """SHA-256 of a text with A-Z in lower case; NULL counts as empty."""
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


def misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """Shrink a summary to ``counters`` entries by taking the next largest
    count off each."""
    if len(counts) <= counters:
        return counts
    counts = counts.sort_values(ascending=False)
    counts = counts.iloc[:counters] - counts.iloc[counters]
    return counts[counts > 0]


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them each that holds more than
    1/``counters`` of the rows plus one row per partition."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = misra_gries(summary.add(batch["digest"].value_counts(), fill_value=0), counters)
        summary = summary[summary > 1]
        yield pd.DataFrame({"digest": summary.index, "n": summary.to_numpy("int64")})

    return (rows.select("digest").mapInPandas(summarise, "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "digest").limit(counters).select("digest"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = 2000) -> DataFrame:
    """One row per document, with its group of equal texts.

    Columns: the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Exactly one row of a group is kept, also
    where ids repeat or are NULL; a NULL id loses against any other.
    ``counters`` bounds the broadcast table of frequent texts."""
    rows = stage(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"),
                             F.monotonically_increasing_id().alias("row")), "digests")
    size, winner = F.count(F.lit(1)), F.max(F.struct("id", "row"))
    frequent = stage(rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")
                     .groupBy("digest").agg(size.alias("group_size"), winner.alias("winner")), "frequent")
    same = Window.partitionBy("digest")
    rest = (rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
            .withColumns({"group_size": size.over(same), "winner": winner.over(same)}))
    return (rows.join(F.broadcast(frequent), "digest").unionByName(rest)
            .select(F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
                    (F.col("winner.row") == F.col("row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
