"""Failure rules and edge cases of the build on the hand-sized tables."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.errors import PySparkException

from snapwide.operators.schema import POSITION_SCHEMA
from snapwide.plans import positions as P
from snapwide.plans import reports as R
from tests.fixtures import TS, golden_rows, make_sources

RUN = dt.datetime(2024, 2, 1, 4, 12)
SETTINGS = P.BuildSettings(chunk_size=2, lanes=2, skew=None)


def _snapshot(spark, rows):
    return P.client_position_snapshot(make_sources(spark, rows), RUN, SETTINGS)


def _with(extra: dict[str, list[dict]]):
    rows = copy.deepcopy(golden_rows())
    for table, more in extra.items():
        rows[table] = rows[table] + more
    return rows


@pytest.mark.parametrize("table, row", [
    ("client_info", {"client_id": 1, "client_name": "c1", "phonecode": "tel1",
                     "email": "c1@example.com", "modify_time": TS}),
    ("client_status", {"client_id": 1, "valid_client": "1", "index_date": TS}),
])
def test_repeated_lookup_of_positioned_client_fails(spark, table, row):
    with pytest.raises(PySparkException, match="more than one row"):
        _snapshot(spark, _with({table: [row]}))


def test_repeated_lookup_of_dropped_client_passes(spark):
    extra = {"client_info": [{"client_id": 7, "client_name": "other", "modify_time": TS}]}
    assert _snapshot(spark, _with(extra)).count() == 6
    report = R.duplicate_lookup_keys(make_sources(spark, _with(extra))).collect()
    assert [tuple(r) for r in report] == [("client_info", 7, 2, False)]


def test_repeated_holding_multiplies_rows(spark):
    extra = {"holdings": [{"client_id": 2, "fund_account": 201, "exchange_type": "1",
                           "stock_account": "A000000002", "stock_code": "A",
                           "init_date": TS}]}
    snap = _snapshot(spark, _with(extra))
    assert sorted(r[0] for r in snap.select("elasticsearch_id").collect()) == list(range(1, 8))


def test_empty_login_is_skipped(spark):
    rows = golden_rows()
    rows["staff"][0]["login_id"] = ""
    snap = _snapshot(spark, rows)
    logins = {r.client_id: r.login_id_str for r in
              snap.select("client_id", "login_id_str").distinct().collect()}
    assert logins[1] == "||"


def test_team_string_over_width_fails_only_for_positioned_clients(spark):
    rows = golden_rows()
    # Staff 10 is then on client 2's team only; client 9 has no position.
    rows["service_relations"] = [r for r in rows["service_relations"]
                                 if (r["client_id"], r["user_id"]) != (1, 10)]
    rows["service_relations"].append({"client_id": 9, "user_id": 10,
                                      "user_relatype": "2", "begin_date": TS})
    rows["staff"][2]["user_name"] = "n" * 998          # '|' + 998 + '|' = 1000 bytes
    assert _snapshot(spark, rows).count() == 6
    rows["staff"][2]["user_name"] = "n" * 999          # 1001 bytes
    with pytest.raises(PySparkException, match="wider than 1000 bytes"):
        _snapshot(spark, rows)
    width = R.team_string_width_check(make_sources(spark, rows)).collect()
    assert {(r.client_id, r.user_name_bytes, r.in_result) for r in width} == {
        (2, 1001, True), (9, 1001, False)}


def test_empty_holdings_gives_empty_table(spark):
    rows = golden_rows()
    rows["holdings"] = []
    snap = _snapshot(spark, rows)
    assert snap.count() == 0
    assert [(f.name, f.dataType) for f in snap.schema.fields] == [
        (f.name, f.dataType) for f in POSITION_SCHEMA.fields]
