"""Property tests on random small tables: the salted join always equals the
plain join, and team strings always equal a brute-force build."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapwide.operators.relational import group_listagg
from snapwide.operators.skew import SkewSettings, equi_join, hot_keys

KEYS = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(left=st.lists(st.tuples(KEYS, st.integers(0, 3)), max_size=60),
       right=st.lists(st.tuples(KEYS, st.text(alphabet="ab|中", max_size=3)), max_size=30),
       spread=st.sampled_from(["left", "right"]))
def test_salted_join_is_exact(spark, left, right, spread):
    lhs = spark.createDataFrame(left, "k long, v long")
    rhs = spark.createDataFrame(right, "rk long, w string")
    side, key = (lhs, "k") if spread == "left" else (rhs, "rk")
    hot = hot_keys(side, key, SkewSettings(min_rows=3, rows_per_split=2, max_keys=2))
    got = equi_join(lhs, rhs, "k", "rk", hot=hot, spread=spread).collect()
    expected = collections.Counter((a, b, c, d) for a, b in left for c, d in right
                                   if a is not None and a == c)
    assert collections.Counter(tuple(r) for r in got) == expected


@SLOW
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20),
                               st.one_of(st.none(), st.text(alphabet="xy中 ", max_size=3))),
                     min_size=1, max_size=40))
def test_listagg_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = {r.k: r.s for r in group_listagg(df, ["k"], {"s": F.col("v")}, "|", ["o"],
                                            wrap="|").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        members = sorted(((o, v.encode()) for kk, o, v in rows if kk == k and v is not None))
        expected[k] = "|" + "|".join(v.decode() for _, v in members) + "|"
    assert got == expected
