"""Small hand-written source tables for golden and edge-case tests. All
names, phones and e-mails are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from snapwide.sources.tables import SOURCE_SCHEMAS, SourceTables, _normalise

OPEN = dt.datetime(2020, 1, 1)
TS = dt.datetime(2027, 1, 8, 9, 0, 0)


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return _normalise(spark.createDataFrame(tuples, schema), schema)


def golden_rows() -> dict[str, list[dict]]:
    """The hand-sized case: seven clients, of which four drop out."""
    n = range(1, 8)
    return {
        "client_roster": [{"client_id": i, "client_kind": "0", "register_time": TS} for i in n],
        "fund_accounts": [
            {"client_id": c, "fund_account": a, "branch_no": b, "open_date": OPEN,
             "main_flag": "1", "account_status": "0"}
            for c, a, b in [(1, 101, 10), (1, 102, 20), (2, 201, 10), (3, 301, 10),
                            (4, 401, 99), (5, 501, 10), (6, 601, 10)]],
        "client_info": [{"client_id": i, "client_name": f"c{i}", "phonecode": f"tel{i}",
                         "email": f"c{i}@example.com", "modify_time": TS} for i in n],
        "organizations": [{"organization_id": 10, "organization_name": "North",
                           "org_level": "2"},
                          {"organization_id": 20, "organization_name": "South",
                           "org_level": "2"}],
        "client_advisor": [{"client_id": c, "main_servuserid": u, "update_time": TS}
                           for c, u in [(1, 2), (2, 3), (3, 10), (4, 2), (5, None),
                                        (6, 2), (7, 2)]],
        "staff": [{"user_id": u, "login_id": lg, "user_name": nm, "phonecode": ph,
                   "rec_status": st, "branch_no": 10}
                  for u, lg, nm, ph, st in [(2, "hr2", "Ann", "t2", "1"),
                                            (3, "hr3", "Cy", "t3", "0"),
                                            (10, None, "Bo", "t10", "1")]],
        "client_status": [{"client_id": c, "valid_client": v, "index_date": TS}
                          for c, v in [(1, "1"), (2, "1"), (3, "0"), (4, "1"), (5, "1"),
                                       (6, "1"), (7, "1")]],
        "holdings": [{"client_id": c, "fund_account": c * 100 + 1, "exchange_type": "1",
                      "stock_account": f"A{c:09d}", "stock_code": s,
                      "current_amount": None, "init_date": TS}
                     for c, s in [(1, "A"), (1, "B"), (2, "A"), (3, "B"), (4, "A"),
                                  (5, "A"), (6, "Z"), (7, "A")]],
        "securities": [{"stock_code": "A", "exchange_type": "1", "stock_name": "Alpha",
                        "stock_type": "1", "list_date": OPEN},
                       {"stock_code": "B", "exchange_type": "1", "stock_name": "Beta",
                        "stock_type": "1", "list_date": OPEN}],
        "service_relations": [{"client_id": c, "user_id": u, "user_relatype": t,
                               "begin_date": TS}
                              for c, u, t in [(1, 10, "2"), (1, 2, "2"), (1, 2, "2"),
                                              (1, 3, "2"), (2, 10, "2"), (3, 2, "1")]],
    }


def make_sources(spark: SparkSession, rows: dict[str, list[dict]]) -> SourceTables:
    return SourceTables(**{name: _frame(spark, name, rows.get(name, []))
                           for name in SOURCE_SCHEMAS})
