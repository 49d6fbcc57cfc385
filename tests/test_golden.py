"""The hand-sized case, worked out by hand from the build's rules."""

from __future__ import annotations

import datetime as dt

import pytest

from snapwide.operators.skew import SkewSettings
from snapwide.plans import positions as P
from snapwide.plans import reports as R
from tests.fixtures import golden_rows, make_sources

RUN = dt.datetime(2024, 2, 1, 4, 12)
EXPECTED = [
    (1, 1, 101, "A", 1, 2, "|2|2|10|", "|hr2|hr2|", "|Ann|Ann|Bo|"),
    (2, 1, 101, "B", 1, 2, "|2|2|10|", "|hr2|hr2|", "|Ann|Ann|Bo|"),
    (3, 1, 102, "A", 2, 1, "|2|2|10|", "|hr2|hr2|", "|Ann|Ann|Bo|"),
    (4, 1, 102, "B", 2, 1, "|2|2|10|", "|hr2|hr2|", "|Ann|Ann|Bo|"),
    (5, 2, 201, "A", 3, 2, "|10|", "||", "|Bo|"),
    (6, 3, 301, "B", 3, 2, None, None, None),
]
COLS = ["elasticsearch_id", "client_id", "fund_account", "product_code", "batch_sub_id",
        "batch_id", "user_id_str", "login_id_str", "user_name_str"]


def _run(spark, mode="derived", skew=None):
    src = make_sources(spark, golden_rows())
    settings = P.BuildSettings(chunk_size=2, lanes=2, skew=skew)
    snap = P.client_position_snapshot(src, RUN, settings, batch_mode=mode)
    return snap


@pytest.mark.parametrize("skew", [None, SkewSettings(min_rows=1, rows_per_split=1)])
def test_golden_snapshot(spark, skew):
    snap = _run(spark, skew=skew)
    rows = sorted(tuple(r) for r in snap.select(*COLS).collect())
    assert rows == EXPECTED
    assert len(snap.columns) == 60
    other = snap.select("operate_type", "create_time", "update_time").distinct().collect()
    assert [tuple(r) for r in other] == [("1", RUN, RUN)]


def test_golden_as_written_lanes_are_null(spark):
    snap = _run(spark, mode="as_written")
    rows = sorted(tuple(r) for r in snap.select(*COLS).collect())
    assert rows == [r[:5] + (None,) + r[6:] for r in EXPECTED]


def test_golden_reports(spark):
    src = make_sources(spark, golden_rows())
    funnel = [tuple(r) for r in R.position_join_funnel(src).orderBy("stage").collect()]
    assert [r[2] for r in funnel] == [7, 7, 6, 6, 5, 5, 7, 6]
    assert [r[1] for r in funnel] == R.STAGES
    dropped = dict(tuple(r) for r in R.dropped_clients(src).collect())
    assert dropped == {4: "branch", 5: "advisor", 6: "securities", 7: "accounts"}
