"""Equi-joins that stay balanced when a few keys carry most of the rows.

A hash-partitioned join sends every row of one key to one task. When one
client, branch or security holds a large share of a table, that task does
the share's work alone. :func:`hot_keys` finds such keys with one
map-side-combined count, and :func:`equi_join` spreads their rows over
several salted sub-keys while the other side's rows for those keys are
copied once per sub-key. Keys that are not hot take the plain path, so the
result is exactly that of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY = "_hot_key"
HOT_SPLITS = "_hot_splits"
SALT = "_salt"


@dataclass(frozen=True)
class SkewSettings:
    """When a key counts as hot and how far its rows are spread.

    ``min_rows``: a key with at least this many rows on the counted table is
    hot. ``rows_per_split``: target rows of a hot key per salted sub-key, so
    a key holding a third of a 100-billion-row table still lands in pieces
    of this size. ``max_keys``: at most this many hot keys are handled (the
    heaviest); the hot-key table is broadcast, so this bounds its size.
    """

    min_rows: int = 500_000
    rows_per_split: int = 500_000
    max_keys: int = 10_000


def hot_keys(df: DataFrame, key: str, settings: SkewSettings, weight: str | None = None) -> DataFrame:
    """The hot keys of ``df`` by ``settings``, with the
    number of sub-keys each is split into. At most ``settings.max_keys``
    rows, so the result is safe to broadcast. The column ``weight`` says how
    many rows each row of ``df`` stands for (by default one)."""
    size = F.lit(1) if weight is None else F.col(weight)
    rows = df.select(F.col(key).alias(HOT_KEY), size.alias("_size")).where(F.col(HOT_KEY).isNotNull())
    counts = rows.groupBy(HOT_KEY).agg(F.sum("_size").alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total")).scalar()
    least = F.greatest(F.lit(settings.min_rows), total / F.lit(settings.max_keys))
    splits = F.ceil(F.col("_rows") / F.lit(settings.rows_per_split)).cast("int")
    return counts.where(F.col("_rows") >= least).select(HOT_KEY, splits.alias(HOT_SPLITS))


def _hot_split_count(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    return df.join(F.broadcast(hot), F.col(key) == F.col(HOT_KEY), "left")


def salt_rows(df: DataFrame, key: str, hot: DataFrame, salt: str = SALT) -> DataFrame:
    """Add ``salt``: 0 for ordinary keys, a row hash modulo the key's split
    count for hot keys. Exact repeats share a salt, which is harmless."""
    cols = [F.col(c) for c in df.columns]
    spread = F.pmod(F.xxhash64(*cols), F.col(HOT_SPLITS))
    value = F.when(F.col(HOT_SPLITS) > 1, spread).otherwise(F.lit(0)).cast("int")
    return _hot_split_count(df, key, hot).select(*cols, value.alias(salt))


def copy_rows(df: DataFrame, key: str, hot: DataFrame, salt: str = SALT) -> DataFrame:
    """Add ``salt``, copying each row of a hot key once per sub-key."""
    last = F.coalesce(F.col(HOT_SPLITS), F.lit(1)) - F.lit(1)
    return _hot_split_count(df, key, hot).select(
        *[F.col(c) for c in df.columns], F.explode(F.sequence(F.lit(0), last)).alias(salt))


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              how: str = "inner", hot: DataFrame | None = None,
              spread: str = "left") -> DataFrame:
    """``left JOIN right ON left_key = right_key``; NULL keys never match.

    Returns every left column followed by the right columns; when both keys
    have the same name the right one is dropped. With ``hot`` (from
    :func:`hot_keys`), rows of hot keys on the ``spread`` side are dealt over
    sub-keys by a hash of the whole row, and the other side's rows of those
    keys are copied to every sub-key. A left join must spread its left side,
    so that each left row still meets every right row of its key once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if spread not in ("left", "right"):
        raise ValueError(f"spread must be 'left' or 'right', not {spread!r}")
    if how == "left" and hot is not None and spread != "left":
        raise ValueError("a left join can only spread its left side")
    rkey = right_key
    if right_key in left.columns:
        rkey = "_right_key"
        right = right.withColumnRenamed(right_key, rkey)
    right_cols = [c for c in right.columns if c != rkey or rkey == right_key]
    out = [F.col(c) for c in left.columns + right_cols]
    if hot is None:
        return left.join(right, F.col(left_key) == F.col(rkey), how).select(*out)
    if spread == "left":
        lhs, rhs = salt_rows(left, left_key, hot), copy_rows(right, rkey, hot, "_salt_right")
    else:
        lhs, rhs = copy_rows(left, left_key, hot), salt_rows(right, rkey, hot, "_salt_right")
    cond = (F.col(left_key) == F.col(rkey)) & (F.col(SALT) == F.col("_salt_right"))
    return lhs.join(rhs, cond, how).select(*out)


PLACE = "_place"


def deal_by_key(df: DataFrame, key: str, hot: DataFrame | None, apart: Sequence[str]) -> DataFrame:
    """Deal rows over tasks by ``key`` and add PLACE: the key and a number, which
    is 0 but for hot keys. These have several places, by a hash of ``apart``, so
    rows that agree in ``key`` and ``apart`` always share a place and a task.

    Windows by PLACE and more, and joins on PLACE alone, then need no shuffle of
    their own. Neighbouring rows of a key stay neighbours, so what they repeat is
    compressed away in the shuffle."""
    if hot is None:
        return _dealt(df, key, F.lit(0))
    piece = F.coalesce(F.pmod(F.xxhash64(*apart), F.col(HOT_SPLITS)), F.lit(0))
    return _dealt(_hot_split_count(df, key, hot).select(*df.columns, piece.alias(SALT)), key, F.col(SALT)).drop(SALT)


def deal_lookup(df: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Deal the rows of a lookup table as :func:`deal_by_key` deals those that look
    them up: rows of hot keys are copied to every PLACE that their key has."""
    return (_dealt(df, key, F.lit(0)) if hot is None else
            _dealt(copy_rows(df, key, hot), key, F.col(SALT)).drop(SALT))


def _dealt(df: DataFrame, key: str, piece: Column) -> DataFrame:
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct(F.col(key).alias("key"), piece.cast("bigint").alias("piece"))
    return df.withColumn(PLACE, place).repartition(tasks, PLACE)
