"""Operators against brute-force results on small made-up tables."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F
from snapwide.operators.relational import (enrich, filter_codes, first_per_key,
                                           group_listagg, project_rename)
from snapwide.operators.skew import SkewSettings, equi_join, hot_keys


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _skewed(spark, seed=7):
    rnd = random.Random(seed)
    left = [(rnd.choice([1, 1, 1, 1, 2, 3, None]), rnd.randint(0, 5)) for _ in range(300)]
    right = [(k, f"r{k}-{j}") for k in [1, 2, 4, None] for j in range(rnd.randint(1, 3))]
    right += [(1, f"hot-{j % 7}") for j in range(40)]
    return (spark.createDataFrame(left, "k long, v long"),
            spark.createDataFrame(right, "rk long, w string"))


@pytest.mark.parametrize("how, spread", [("inner", "left"), ("inner", "right"),
                                         ("left", "left")])
def test_salted_join_equals_plain_join(spark, how, spread):
    left, right = _skewed(spark)
    settings = SkewSettings(min_rows=20, rows_per_split=10, max_keys=5)
    side = left if spread == "left" else right
    key = "k" if spread == "left" else "rk"
    hot = hot_keys(side, key, settings)
    assert hot.count() >= 1
    plain = equi_join(left, right, "k", "rk", how=how)
    salted = equi_join(left, right, "k", "rk", how=how, hot=hot, spread=spread)
    assert salted.columns == plain.columns
    assert _rows(salted) == _rows(plain)


def test_hot_keys_hold_a_share_and_ignore_null(spark):
    df = spark.createDataFrame([(None,)] * 50 + [(1,)] * 30 + [(2,)] * 25 + [(3,)] * 2, "k long")
    hot = hot_keys(df, "k", SkewSettings(min_rows=20, rows_per_split=10, max_keys=2))
    assert [tuple(r) for r in hot.collect()] == [(1, 3)]
    hot = hot_keys(df, "k", SkewSettings(min_rows=2, rows_per_split=1))
    assert {tuple(r) for r in hot.collect()} == {(1, 30), (2, 25), (3, 2)}


def test_left_join_cannot_spread_right(spark):
    left, right = _skewed(spark)
    hot = hot_keys(right, "rk", SkewSettings(min_rows=1))
    with pytest.raises(ValueError):
        equi_join(left, right, "k", "rk", how="left", hot=hot, spread="right")


def test_enrich_inner_drops_nulls_and_multiplies(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, x string")
    right = spark.createDataFrame([(1, "p"), (1, "q"), (None, "z")], "key long, y string")
    out = enrich(left, right, "id", "key", {"why": "y"})
    assert out.columns == ["id", "x", "why"]
    assert _rows(out) == collections.Counter([(1, "a", "p"), (1, "a", "q")])


def test_project_and_filter_codes(spark):
    df = spark.createDataFrame([("2", "1"), ("2 ", "1"), (None, "1"), ("2", "0")],
                               "t string, s string")
    assert filter_codes(df, {"t": "2", "s": "1"}).count() == 1
    out = project_rename(df, {"a": "t", "b": "t"})
    assert out.columns == ["a", "b"]


def test_first_per_key_keeps_whole_rows(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 3, "y"), (2, 9, "z"), (2, 9, "z")],
                               "k long, o long, v string")
    out = sorted(tuple(r) for r in first_per_key(df, "k", ["o"]).collect())
    assert out == [(1, 3, "y"), (2, 9, "z")]


def test_group_listagg_skips_nulls_keeps_repeats(spark):
    df = spark.createDataFrame([(1, 10, "b"), (1, 2, "a"), (1, 2, "a"), (1, 5, None),
                                (2, 7, None)], "k long, o long, v string")
    out = group_listagg(df, ["k"], {"s": F.col("v"), "ids": F.col("o")}, "|", ["o"],
                        wrap="|")
    got = {r.k: (r.s, r.ids) for r in out.collect()}
    # Order is numeric (2 before 10), not textual.
    assert got == {1: ("|a|a|b|", "|2|2|5|10|"), 2: ("||", "|7|")}


def test_group_listagg_with_repeat_counts(spark):
    df = spark.createDataFrame([(1, 2, "a", 2), (1, 10, None, 3), (1, 5, "c", 1)],
                               "k long, o long, v string, n long")
    out = group_listagg(df, ["k"], {"s": F.col("v")}, "|", ["o"], wrap="|", repeat_col="n")
    assert out.first().s == "|a|a|c|"
