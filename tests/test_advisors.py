"""New advisors: who needs one, even work within a branch, and the updated table."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from snapwide.plans import advisors as A
from snapwide.sources.tables import load_sources
from tests.fixtures import TS, make_sources

RUN = dt.datetime(2027, 1, 9, 4, 12)


def _check(src) -> dict[int, tuple]:
    """Compare a run with the rules in plain Python; return its rows by client."""
    rows = A.assign_advisors(src).collect()
    found = {r.client_id: (r.branch_no, r.main_serv_id) for r in rows}
    assert len(found) == len(rows)
    staff = {r.user_id: r.branch_no for r in src.staff.collect() if r.rec_status == "1"}
    given = {(r.client_id, r.main_servuserid) for r in src.client_advisor.collect()}
    served = {c for c, u in given if u in staff}
    assert set(found) == {r.client_id for r in src.client_roster.collect()} - served
    main: dict = {}
    for r in sorted(src.fund_accounts.where("main_flag = '1'").collect(), key=lambda r: r.fund_account):
        main.setdefault(r.client_id, r.branch_no)
    load = collections.Counter(u for _, u in given)
    load.update(u for _, u in found.values() if u is not None)
    for client, (branch, user) in found.items():
        assert branch == main.get(client)
        colleagues = [u for u, b in staff.items() if b == branch and b is not None]
        assert (user in colleagues) if colleagues else user is None
        assert user is None or load[user] <= 1 + min(load[u] for u in colleagues)
    return found


def _small(clients: int, loads: list[int]) -> dict[str, list[dict]]:
    """One branch whose staff serve ``loads`` clients already, and ``clients`` that wait."""
    served = [(1000 * u + k, u) for u, n in enumerate(loads, 1) for k in range(n)]
    ids = [c for c, _ in served] + list(range(1, clients + 1))
    return {"client_roster": [{"client_id": c, "client_kind": "0", "register_time": TS} for c in ids],
            "fund_accounts": [{"client_id": c, "fund_account": c, "branch_no": 7, "main_flag": "1"} for c in ids],
            "staff": [{"user_id": u, "rec_status": "1", "branch_no": 7} for u in range(1, len(loads) + 1)],
            "client_advisor": [{"client_id": c, "main_servuserid": u, "update_time": TS} for c, u in served]}


@pytest.mark.parametrize("clients,loads", [(5, [0, 3, 9]), (12, [4, 4, 1]), (3, [2]), (2, [])])
def test_work_is_levelled(spark, clients, loads):
    assert len(_check(make_sources(spark, _small(clients, loads)))) == clients


def test_large_shares_are_made_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(A, "_BLOCK", 4)
    assert len(_check(make_sources(spark, _small(21, [0, 2])))) == 21


def test_no_rows(spark):
    assert A.assign_advisors(make_sources(spark, {})).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_second_run_finds_only_clients_without_staff(spark, data_root, table):
    src = load_sources(spark, f"{data_root}/{table}")
    found = _check(src)
    assert any(user for _, user in found.values())
    updated = A.updated_advisors(src, A.assign_advisors(src), RUN)
    again = A.assign_advisors(src.replace(client_advisor=updated)).collect()
    assert {r.client_id: (r.branch_no, r.main_serv_id) for r in again} == {
        c: v for c, v in found.items() if v[1] is None}
    new = {c for c, (_, user) in found.items() if user is not None}
    before = collections.Counter(tuple(r) for r in src.stored("client_advisor").collect() if r.client_id not in new)
    after = collections.Counter(tuple(r) for r in updated.collect())
    assert before <= after and sorted(r[0] for r in (after - before).elements()) == sorted(new)
