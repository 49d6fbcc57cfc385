"""An index kept up to date by differences equals a full load, whatever it held
before. All rows are made up for the tests."""

from __future__ import annotations

import collections
import copy

import pytest
from pyspark.errors import PySparkException

from snapwide.operators.schema import BASE_COLUMNS
from snapwide.plans import positions as P
from snapwide.plans.index_sync import indexed_documents, sync_index
from tests.fixtures import golden_rows, make_sources


def _earlier() -> list[dict]:
    """Different earlier states: renamed, regrouped, more and fewer rows."""
    renamed, fewer, more = (copy.deepcopy(golden_rows()) for _ in range(3))
    renamed["client_info"][0].update(client_name="old name", email=None, phonecode="c1@example.com")
    renamed["organizations"][0]["organization_name"] = "old branch"
    renamed["service_relations"] = []
    fewer["holdings"] = fewer["holdings"][3:]
    more["holdings"] += [more["holdings"][0]] * 3
    more["fund_accounts"].append({**more["fund_accounts"][0], "fund_account": 103})
    return [renamed, fewer, more, {**golden_rows(), "holdings": []}]


def test_any_earlier_state_gives_the_full_load(spark, scratch_dir):
    today = golden_rows()
    today["holdings"].append(today["holdings"][0])
    src = make_sources(spark, today)
    full = f"{scratch_dir}/full"
    sync_index(spark, src, full)
    want = sorted(map(tuple, indexed_documents(spark, full).collect()), key=repr)
    assert len({r[0] for r in want}) == len(want) == 8
    assert collections.Counter(r[1:18] for r in want) == collections.Counter(
        map(tuple, P.position_base_join(src).select(BASE_COLUMNS).collect()))
    chained = f"{scratch_dir}/chained"
    for k, rows in enumerate(_earlier()):
        root = f"{scratch_dir}/{k}"
        sync_index(spark, make_sources(spark, rows), root)
        sync_index(spark, make_sources(spark, rows), chained)
        changes = spark.read.parquet(sync_index(spark, src, root))
        assert sorted(map(tuple, indexed_documents(spark, root).collect()), key=repr) == want
        kinds = collections.Counter(r.change for r in changes.collect())
        assert kinds == [{"update": 6, "insert": 2}, {"insert": 7}, {"delete": 9}, {"insert": 8}][k]
    sync_index(spark, src, chained)
    assert sorted(map(tuple, indexed_documents(spark, chained).collect()), key=repr) == want
    assert spark.read.parquet(sync_index(spark, src, chained)).count() == 0


def test_failed_build_leaves_the_index(spark, scratch_dir):
    rows = golden_rows()
    sync_index(spark, make_sources(spark, rows), scratch_dir)
    before = sorted(map(tuple, indexed_documents(spark, scratch_dir).collect()), key=repr)
    rows["client_info"].append(rows["client_info"][0])
    rows["holdings"] = rows["holdings"][:2]
    with pytest.raises(PySparkException, match="more than one row"):
        sync_index(spark, make_sources(spark, rows), scratch_dir)
    assert sorted(map(tuple, indexed_documents(spark, scratch_dir).collect()), key=repr) == before
