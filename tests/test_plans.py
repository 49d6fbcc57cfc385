"""Physical plans: no Python in the hot path, no Cartesian products,
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from snapwide.plans import positions as P
from snapwide.plans import reports as R
from snapwide.sources.tables import load_sources

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, data_root):
    return load_sources(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("build", [P.position_base_join, P.guarded_positions,
                                   P.service_team_rollup, R.position_join_funnel,
                                   R.branch_position_summary, R.security_holder_counts,
                                   R.dropped_clients, R.orphan_references])
def test_no_python_or_cartesian(src, build):
    plan = _plan(build(src))
    for op in FORBIDDEN:
        assert op not in plan


def test_code_filters_reach_the_scan(src):
    plan = _plan(P.active_team_relations(src))
    assert "EqualTo(user_relatype,2)" in plan
    assert "EqualTo(rec_status,1)" in plan


def test_holdings_scan_reads_two_columns(src):
    plan = _plan(P.position_base_join(src))
    schemas = [line for line in plan.splitlines()
               if "holdings" in line and "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "market_value" not in read and "stock_account" not in read


def test_summaries_do_not_expand_holdings_per_account(src):
    # The reports weight client-level rows instead of joining holdings to
    # every account: holdings are aggregated before any join with accounts.
    plan = _plan(R.branch_position_summary(src))
    assert "holdings" in plan
    assert plan.count("HashAggregate") >= 2


def test_width_check_builds_no_strings(src):
    assert "listagg" in _plan(P.service_team_rollup(src)).lower()
    assert "listagg" not in _plan(R.team_string_width_check(src)).lower()


def test_positions_are_neither_sorted_nor_shuffled(src):
    import datetime as dt
    lines = _plan(P.client_position_snapshot(src, dt.datetime(2027, 1, 9, 4, 12))).splitlines()
    # What stands above the join that makes the rows works on each row alone.
    fan_out = next(k for k, line in enumerate(lines) if "Join" in line)
    above = "\n".join(lines[:fan_out])
    assert "_place" in lines[fan_out] and "Generate" in above
    assert "Exchange" not in above and "Sort" not in above and "Window" not in above
