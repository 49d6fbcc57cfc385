"""Late changes of positions: any order of arrival, any batches and a restart
give the same rows. The changes are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from snapwide.sources.tables import CHANGE_SCHEMA
from snapwide.streaming import changes as C
from tests.fixtures import golden_rows, make_sources

DAY = dt.datetime(2027, 1, 8)


def _changes(rng: random.Random) -> list[tuple]:
    rows = []
    for k in range(160):
        client, code = rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["A", "B", "B ", "Z", None, ""])
        rows.append((k, rng.choice("001"), client, 7, rng.choice("12"), f"S{client}", code, None, None, DAY,
                     DAY + dt.timedelta(seconds=rng.randint(0, 40))))
    return rows + rows[:12]


def _current(rows: list[tuple]) -> collections.Counter:
    """(client, product, market, time) of the rows that must result."""
    last = {}
    for r in rows:
        key = (r[2], r[4], r[5], r[6])
        last[key] = max(last.get(key, r), r, key=lambda x: (x[10], x[0]))
    accounts = {1: 2, 2: 1, 3: 1}
    return collections.Counter({(r[2], r[6], r[4], r[10]): accounts[r[2]] for r in last.values()
                                if r[1] != "1" and r[2] in accounts and r[6] in ("A", "B")})


@pytest.mark.parametrize("seed,batches", [(1, 1), (2, 5)])
def test_any_order_and_batches_give_the_same_rows(spark, scratch_dir, seed, batches):
    rng = random.Random(seed)
    rows, src = _changes(random.Random(0)), make_sources(spark, golden_rows())
    rng.shuffle(rows)
    folder, root, ck = f"{scratch_dir}/tables", f"{scratch_dir}/positions", f"{scratch_dir}/ck"
    found = lambda: collections.Counter(
        (r.client_id, r.product_code, r.exchange_type, r.update_time) for r in C.changed_positions(spark, root).collect())
    for k in range(batches):
        part = spark.createDataFrame(rows[k::batches], CHANGE_SCHEMA).coalesce(1)
        part.write.parquet(f"{folder}/holding_changes-{k}.parquet")
        if k != 1:  # two batches wait for one start
            C.start_position_changes(spark, src, folder, root, ck, buckets=3, max_files_per_trigger=1)
    assert found() == _current(rows)
    # A stream that lost its progress reads everything again.
    C.start_position_changes(spark, src, folder, root, f"{scratch_dir}/ck2", buckets=3)
    assert found() == _current(rows)


def test_removal_outlives_older_changes(spark, scratch_dir):
    src, folder, root = make_sources(spark, golden_rows()), f"{scratch_dir}/tables", f"{scratch_dir}/positions"
    row = lambda k, removed, second: (k, removed, 2, 7, "1", "S", "A", None, None, DAY, DAY + dt.timedelta(seconds=second))
    for k, (removed, second, left) in enumerate([("0", 5, 1), ("1", 9, 0), ("0", 7, 0), ("0", 9, 1)]):
        spark.createDataFrame([row(k, removed, second)], CHANGE_SCHEMA).write.parquet(f"{folder}/holding_changes-{k}.parquet")
        C.start_position_changes(spark, src, folder, root, f"{scratch_dir}/ck", buckets=2)
        assert C.changed_positions(spark, root).count() == left
