"""Pairs of securities held together, on a few hand-made clients."""

from __future__ import annotations

import itertools

from snapwide.plans.co_holdings import security_co_holdings
from snapwide.sources.tables import SOURCE_SCHEMAS, load_sources


def _sources(spark, folder, held, codes):
    def table(name, columns, rows):
        schema = SOURCE_SCHEMAS[name]
        return spark.createDataFrame([tuple(dict(zip(columns, r)).get(f) for f in schema.fieldNames()) for r in rows], schema)

    return load_sources(spark, folder).replace(
        holdings=table("holdings", ("client_id", "stock_code"), held),
        securities=table("securities", ("stock_code",), [(c,) for c in codes]))


def test_counts_and_lift(spark, data_root):
    held = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "B"), (3, "A"), (4, "C"), (4, None), (4, "unknown"), (None, "A"), (None, "B")]
    found = security_co_holdings(_sources(spark, f"{data_root}/sf0.001", held, ["A", "B", "B", "C", None])).collect()
    assert [tuple(r) for r in found] == [("A", "B", 3, 2, 2, 2 * 4 / (3 * 2))]


def test_large_portfolio_is_paired_in_parts(spark, data_root):
    codes = [f"{k:03}" for k in range(23)]
    src = _sources(spark, f"{data_root}/sf0.001", [(1, c) for c in codes] + [(2, codes[0]), (2, codes[-1])], codes)
    for size in (1, 5, 23, 64):
        found = {(r.code_a, r.code_b): r.joint_clients for r in security_co_holdings(src, codes_per_task=size).collect()}
        assert found == {p: 1 + (p == (codes[0], codes[-1])) for p in itertools.combinations(codes, 2)}


def test_no_holdings(spark, data_root):
    assert security_co_holdings(_sources(spark, f"{data_root}/sf0.001", [], ["A"])).count() == 0
