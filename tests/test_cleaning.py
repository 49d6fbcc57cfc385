"""Cleaning the source tables: each row stays or is set aside for one reason,
and the position build finds the same positions in what stays."""

from __future__ import annotations

import collections
import datetime as dt

from snapwide.plans.cleaning import clean_sources
from snapwide.plans.positions import position_base_join
from snapwide.sources.tables import SOURCE_SCHEMAS, load_sources
from tests.fixtures import TS, golden_rows, make_sources


def _counts(df):
    return {(r.source_table, r.reason, r.row_key): r.row_count for r in df.collect()}


def test_reasons(spark, scratch_dir):
    rows = golden_rows()
    before = _counts(clean_sources(make_sources(spark, rows), f"{scratch_dir}/a"))
    assert before == {("fund_accounts", "unmatched", "4"): 1, ("client_advisor", "unmatched", "5"): 1,
                      ("holdings", "unmatched", "6"): 1, ("service_relations", "repeat", "1"): 1}
    later = TS + dt.timedelta(days=1)
    rows["client_info"] += [dict(rows["client_info"][0], modify_time=later), dict(rows["client_info"][1], email=None)]
    rows["client_advisor"].append({"client_id": 1, "main_servuserid": 77, "update_time": later})
    rows["holdings"] += [rows["holdings"][7]] * 2 + [dict(rows["holdings"][0], stock_code=c) for c in ("A ", None)]
    rows["client_status"].append({"client_id": 99, "valid_client": "1", "index_date": TS})
    after = _counts(clean_sources(make_sources(spark, rows), f"{scratch_dir}/b"))
    assert after == before | {
        ("client_info", "superseded", "1"): 1, ("client_info", "superseded", "2"): 1,
        ("client_advisor", "unmatched", "1"): 1, ("holdings", "repeat", "7"): 2, ("holdings", "unmatched", "1"): 2,
        ("client_status", "unmatched", "99"): 1}


def test_nothing_is_lost_and_positions_stay(spark, data_root, scratch_dir):
    src = load_sources(spark, f"{data_root}/odd")
    clean_sources(src, scratch_dir)
    clean, aside = load_sources(spark, f"{scratch_dir}/clean"), load_sources(spark, f"{scratch_dir}/aside")
    for name in SOURCE_SCHEMAS:
        rows = [collections.Counter(map(tuple, t.stored(name).collect())) for t in (src, clean, aside)]
        assert rows[0] == rows[1] + rows[2]
    positions = [set(map(tuple, position_base_join(t).select("client_id", "fund_account", "product_code").collect()))
                 for t in (src, clean)]
    assert positions[0] == positions[1]
    assert clean_sources(clean, f"{scratch_dir}/again").count() == 0
