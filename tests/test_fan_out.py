"""Clients who hold one security very often: counted pieces of bounded size,
and ids that follow from counts. All rows are made up for the tests."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapwide import jobs
from snapwide.operators.schema import BASE_COLUMNS
from snapwide.operators.skew import SkewSettings
from snapwide.plans import positions as P
from tests.fixtures import golden_rows, make_sources


@pytest.fixture(scope="module")
def crowded(spark):
    """Client 1 holds code A 1,001 times and B twice, and is registered twice;
    code B is listed on two markets under one name, code A under two."""
    rows = golden_rows()
    rows["holdings"] += [rows["holdings"][0]] * 1000 + [rows["holdings"][1]]
    rows["client_roster"].append(rows["client_roster"][0])
    rows["securities"] += [{**rows["securities"][1], "exchange_type": "2"}, {**rows["securities"][0], "stock_name": "Alpha B"}]
    return make_sources(spark, rows)


def test_no_piece_of_a_dominant_pair_is_large(crowded):
    held = P.listed_holdings(crowded)
    pieces = P.cut_copies(held, 50)
    assert pieces.agg(F.max(P.COPIES), F.sum(P.COPIES)).first()[:] == (50, held.agg(F.sum(P.COPIES)).first()[0])
    earlier = Window.partitionBy("client_id").orderBy("product_code", "product_name").rowsBetween(Window.unboundedPreceding, -1)
    cut = P.cut_holdings(held.withColumn("_before", F.coalesce(F.sum(P.COPIES).over(earlier), F.lit(0))), 50)
    sizes = [r[2] for r in cut.groupBy("client_id", "_piece").agg(F.sum(F.col("_to") - F.col("_from") + 1)).collect()]
    assert max(sizes) == 50 and sum(sizes) == held.agg(F.sum(P.COPIES)).first()[0]


@pytest.mark.parametrize("settings", [P.BuildSettings(), P.BuildSettings(piece_rows=7, skew=SkewSettings(min_rows=5, rows_per_split=100))])
def test_ids_follow_the_order_of_the_rows(crowded, settings):
    rows = P.numbered_positions(crowded, settings).orderBy("elasticsearch_id").collect()
    assert [r.elasticsearch_id for r in rows] == list(range(1, len(rows) + 1))
    content = [tuple(r[c] for c in BASE_COLUMNS) for r in rows]
    assert content == sorted(content, key=lambda r: [(v is not None, v) for v in r])
    assert collections.Counter(content) == collections.Counter(map(tuple, P.position_base_join(crowded, settings).collect()))
    assert len({(*(r[c] for c in P.IDENTITY), r[P.COPY_NO]) for r in rows}) == len(rows)


def test_holdings_ids_have_no_gaps(spark, data_root):
    for folder in ("sf0.001", "odd"):
        found = jobs.holdings_row_ids(spark, f"{data_root}/{folder}")
        rows = found.select("row_id", "batch_sub_id", "batch_id").collect()
        assert sorted(r.row_id for r in rows) == list(range(1, len(rows) + 1))
        assert all(r.batch_sub_id == -(-r.row_id // 10_000) and r.batch_id == r.batch_sub_id % 8 + 1 for r in rows)
        stored = jobs.load_sources(spark, f"{data_root}/{folder}").holdings
        assert found.select(stored.columns).exceptAll(stored).count() == 0 and stored.count() == len(rows)
