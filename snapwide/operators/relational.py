"""Projections, filters, lookup joins, one-row-per-key and ordered string
aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwide.operators.skew import equi_join


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``{output: input}`` columns in mapping order; one input may
    feed several outputs."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def project_extend(joined: DataFrame, keep: Sequence[str],
                   extra: Mapping[str, str]) -> DataFrame:
    """Keep the ``keep`` columns and append ``{output: input}`` columns."""
    return joined.select(*[F.col(c) for c in keep],
                         *[F.col(src).alias(out) for out, src in extra.items()])


def filter_codes(df: DataFrame, codes: Mapping[str, str]) -> DataFrame:
    """Keep rows whose columns equal the given codes exactly (ANDed).
    NULL never equals a code; padded codes differ."""
    cond: Column | None = None
    for col, code in codes.items():
        test = F.col(col) == F.lit(code)
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def enrich(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           columns: Mapping[str, str], how: str = "inner",
           hot: DataFrame | None = None, spread: str = "left") -> DataFrame:
    """Join ``right`` to ``left`` on one key and append ``{output: input}``
    columns of ``right`` after all of ``left``'s columns.

    Inner by default: rows without a match, and NULL keys, drop out, and a
    key matched by several right rows multiplies the left row. Only the key
    and the listed columns of ``right`` are read.
    """
    rkey = "_lookup_key"
    picked = right.select(F.col(right_key).alias(rkey),
                          *[F.col(src).alias(out) for out, src in columns.items()])
    joined = equi_join(left, picked, left_key, rkey, how=how, hot=hot,
                       spread=spread)
    return joined.select(*left.columns, *columns.keys())


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by``.

    Planned as a window rank filtered to 1; Spark applies the limit inside
    each map task before the shuffle, so a hot key sends one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def group_listagg(df: DataFrame, keys: Sequence[str],
                  values: Mapping[str, Column], sep: str,
                  order_by: Sequence[str], wrap: str | None = None,
                  repeat_col: str | None = None) -> DataFrame:
    """One row per ``keys`` with each ``{output: value}`` joined by ``sep``.

    NULL values are skipped and repeats kept. Elements are ordered by
    ``order_by`` and then by the value itself. With ``wrap`` the result is
    ``wrap + list + wrap``, and a group whose values are all NULL gives
    ``wrap + wrap``. With ``repeat_col``, each input row stands for that many
    identical rows, which lets a caller pre-aggregate repeats before the
    shuffle.
    """
    staged = df.select(*keys, *order_by,
                       *[v.cast("string").alias(out) for out, v in values.items()],
                       *([repeat_col] if repeat_col else []))
    aggs = []
    for out in values:
        elem = F.col(out)
        if repeat_col:
            repeated = F.array_join(F.array_repeat(elem, F.col(repeat_col).cast("int")), sep)
            elem = F.when(elem.isNotNull(), repeated)
        staged = staged.withColumn(out, elem)
        order = ", ".join([_sql_name(c) for c in order_by] + [_sql_name(out)])
        agg = F.expr(f"listagg({_sql_name(out)}, '{sep}') WITHIN GROUP (ORDER BY {order})")
        if wrap is not None:
            agg = F.concat(F.lit(wrap), F.coalesce(agg, F.lit("")), F.lit(wrap))
        aggs.append(agg.alias(out))
    return staged.groupBy(*keys).agg(*aggs)
