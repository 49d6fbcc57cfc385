"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwide.llm.staging import join_counted, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``,
    long). A component is named by its smallest node; self-loops are ignored.

    Alternates large-star and small-star steps: each hangs a node's larger,
    then its smaller neighbours on the smallest one, until only stars are
    left. The number of rounds grows with the logarithm of the size, and the
    edges never exceed their first number. Each round reads the stored result
    of the last."""
    links = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while (state := tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.count_if(F.col("b") > F.col("a")).alias("copies"),
                                       F.least(F.min("b"), F.first("a")).alias("low"))
        large = join_counted(both.where("b > a"), lowest, ["a"]).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        links = stage(small, "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
