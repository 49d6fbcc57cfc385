"""Intermediate tables on shared storage, which cut the lineage of a plan."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_path(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, or under the warehouse
    where that is unset; every executor can reach both."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the stored table. A lost executor then
    costs a re-read, not a recomputation, and all readers see the same rows."""
    path = stage_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], max_hot: int = 10_000,
                 how: str = "inner") -> DataFrame:
    """``rows`` joined with a stored ``table`` that has one row per key, and in
    ``copies`` how many of the rows carry it. With ``how`` "left_semi" the table
    only says which rows stay.

    Keys of more than 1 / ``max_hot`` of all rows, of which there are fewer
    than ``max_hot``, are joined by broadcast, so their rows stay where they
    are. Only rows of other keys are shuffled."""
    is_hot = F.col("copies") * max_hot > rows.count()
    hot = table.where(is_hot)
    rest = rows.join(F.broadcast(hot.select(keys)), keys, "left_anti").join(table.where(~is_hot), keys, how)
    return rows.join(F.broadcast(hot), keys, how).unionByName(rest).drop("copies")


def only_marked(rows: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` (long) is among ``marks``, and a few others.

    The marks are hashed into at most 2**20 words of 64 bits, which bounds the
    broadcast. It thins out rows before a shuffle; where there are too many
    marks for that, it passes more of the others."""
    slot = F.pmod(F.xxhash64(key), F.lit(1 << 26))
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    table = (marks.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word"))
             .agg(F.bit_or(bit).alias("_bits")))
    return (rows.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6))
            .join(F.broadcast(table), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
            .drop("_slot", "_word", "_bits"))
