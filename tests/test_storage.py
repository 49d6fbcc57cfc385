"""Versioned tables: a refresh publishes only complete versions, a failed
run keeps the previous one, and reruns need no cleanup."""

from __future__ import annotations

import collections
import copy
import datetime as dt

import pytest
from pyspark.errors import PySparkException

from snapwide.plans import positions as P
from snapwide.plans import tables as T
from snapwide.sources.storage import (cluster_by_key, current_version, read_current,
                                      write_version)
from tests.fixtures import TS, golden_rows, make_sources

RUN = dt.datetime(2024, 2, 1, 4, 12)


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_write_version_and_read_current(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    assert current_version(spark, root) is None
    write_version(spark.range(3), root)
    second = write_version(spark.range(5), root)
    assert current_version(spark, root) == second
    assert read_current(spark, root).count() == 5


def test_refresh_is_repeatable_and_failure_keeps_previous(spark, scratch_dir):
    root = f"{scratch_dir}/positions"
    src = make_sources(spark, golden_rows())
    first = T.refresh_snapshot(spark, src, root, RUN)
    rows_first = _rows(T.current_snapshot(spark, root))
    second = T.refresh_snapshot(spark, src, root, RUN)
    assert second != first
    assert _rows(T.current_snapshot(spark, root)) == rows_first
    broken = copy.deepcopy(golden_rows())
    broken["client_status"].append({"client_id": 1, "valid_client": "1", "index_date": TS})
    with pytest.raises(PySparkException):
        T.refresh_snapshot(spark, make_sources(spark, broken), root, RUN)
    assert current_version(spark, root) == second
    assert _rows(T.current_snapshot(spark, root)) == rows_first


def test_clustered_tables_join_without_shuffle(spark, scratch_dir):
    src = make_sources(spark, golden_rows())
    positions, teams = T.cluster_positions(spark, src, f"{scratch_dir}/c", RUN, buckets=4)
    expected = P.client_position_snapshot(src, RUN, P.BuildSettings(skew=None))
    assert _rows(positions) == _rows(expected)
    joined = positions.join(teams.withColumnRenamed("user_id_str", "u"), "client_id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_cluster_by_key_refuses_existing_table(spark, scratch_dir):
    cluster_by_key(spark.range(3).withColumnRenamed("id", "k"), "t_once", "k", 2,
                   f"{scratch_dir}/once")
    with pytest.raises(Exception):
        cluster_by_key(spark.range(3).withColumnRenamed("id", "k"), "t_once", "k", 2,
                       f"{scratch_dir}/once")


def test_lane_export_and_team_update(spark, scratch_dir):
    src = make_sources(spark, golden_rows())
    settings = P.BuildSettings(chunk_size=2, lanes=2, skew=None)
    snap = P.client_position_snapshot(src, RUN, settings)
    path = T.export_lanes(snap, f"{scratch_dir}/lanes", RUN)
    report = {tuple(r) for r in T.lane_report(spark.read.parquet(path)).collect()}
    assert report == {(2, 4, 2), (1, 2, 1)}
    lane1 = spark.read.parquet(f"{path}/lane=1")
    assert len(lane1.columns) == 60 and {r.batch_id for r in lane1.collect()} == {1}
    stale = snap.withColumn("user_id_str", snap.client_id.cast("string"))
    updated = T.refresh_team_strings(stale, src, settings)
    assert _rows(updated) == _rows(snap)


def test_create_copy_and_drop(spark, scratch_dir):
    from snapwide.sources.storage import copy_table, create_table_as, drop_staging
    first = create_table_as(spark.range(4), f"{scratch_dir}/a")
    assert first.count() == 4
    with pytest.raises(Exception):
        create_table_as(spark.range(4), f"{scratch_dir}/a")
    assert copy_table(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").count() == 4
    first.createOrReplaceTempView("stage_a")
    drop_staging(spark, "stage_a")
    first.write.saveAsTable("stage_b")
    drop_staging(spark, "stage_b")
    drop_staging(spark, "never_there")
    assert not {"stage_a", "stage_b"} & {t.name for t in spark.catalog.listTables()}


def _changed(rows, change):
    rows = copy.deepcopy(rows)
    change(rows)
    return rows


def test_refresh_changed_clients(spark, scratch_dir):
    def change(rows):
        rows["holdings"].pop(0)
        rows["organizations"][1].update(organization_name="West")
        rows["staff"][2].update(rec_status="0")

    root, rows = f"{scratch_dir}/positions", golden_rows()
    T.refresh_snapshot(spark, make_sources(spark, rows), root, RUN)
    src = make_sources(spark, _changed(rows, change))
    T.refresh_changed_clients(spark, src, root, run_ts=RUN)
    assert _rows(T.current_snapshot(spark, root)) == _rows(P.client_position_snapshot(src, RUN))


def test_bucketed_table_rewrites_only_touched_buckets(spark, scratch_dir):
    from pyspark.sql import functions as F
    from snapwide.sources.storage import (bucket_epoch_published, current_buckets,
                                          read_bucketed, write_bucketed)
    root = f"{scratch_dir}/bucketed"
    base = spark.range(100).select(F.col("id").alias("client_id"),
                                   F.lit("old").alias("v"))
    write_bucketed(base, root, "client_id", 8)
    before = current_buckets(spark, root)
    assert len(before) == 8
    schema = base.schema
    touched = read_bucketed(spark, root, schema).where("client_id = 7")
    bucket = touched.select(F.pmod(F.xxhash64("client_id"), F.lit(8))).first()[0]
    current = read_bucketed(spark, root, schema, only=[bucket])
    updated = current.withColumn("v", F.when(F.col("client_id") == 7, "new").otherwise(F.col("v")))
    write_bucketed(updated, root, "client_id", 8, replace=[bucket], batch_epoch=3)
    after = current_buckets(spark, root)
    assert {b for b in after if after[b] != before[b]} == {bucket}
    rows = {r.client_id: r.v for r in read_bucketed(spark, root, schema).collect()}
    assert len(rows) == 100 and rows[7] == "new" and rows[8] == "old"
    assert bucket_epoch_published(spark, root, 3)
    assert not bucket_epoch_published(spark, root, 4)


def test_delta_since_previous_version(spark, scratch_dir):
    root = f"{scratch_dir}/positions"
    rows = golden_rows()
    T.refresh_snapshot(spark, make_sources(spark, rows), root, RUN)
    first = T.delta_since_previous(spark, root).collect()
    assert {r.change_type for r in first} == {"insert"} and len(first) == 6
    changed = copy.deepcopy(rows)
    changed["client_info"][1]["client_name"] = "renamed"       # client 2
    changed["holdings"] = [h for h in changed["holdings"] if (h["client_id"], h["stock_code"]) != (1, "B")]
    T.refresh_snapshot(spark, make_sources(spark, changed), root, RUN)
    delta = sorted((r.change_type, r.client_id, r.fund_account, r.product_code)
                   for r in T.delta_since_previous(spark, root).collect())
    assert delta == [("delete", 1, 101, "B"), ("delete", 1, 102, "B"), ("update", 2, 201, "A")]


def test_export_documents_as_json_lines(spark, scratch_dir):
    import glob
    import json
    settings = P.BuildSettings(chunk_size=2, lanes=2, skew=None)
    snap = P.client_position_snapshot(make_sources(spark, golden_rows()), RUN, settings)
    path = T.export_documents(snap, f"{scratch_dir}/docs", RUN)
    by_lane = {}
    for f in glob.glob(f"{path}/lane=*/part-*"):
        lane = int(f.split("lane=")[1].split("/")[0])
        by_lane.setdefault(lane, []).extend(json.loads(x) for x in open(f))
    assert {k: sorted(d["id"] for d in v) for k, v in by_lane.items()} == {2: [1, 2, 5, 6], 1: [3, 4]}
    first = next(d for d in by_lane[2] if d["id"] == 1)
    assert first["chunk"] == 1 and first["doc"]["user_id_str"] == "|2|2|10|"
    assert first["doc"]["create_time"] == "2024-02-01T04:12:00"
    assert "user_id_str" not in next(d for d in by_lane[2] if d["id"] == 6)["doc"]


def test_bucketed_table_of_no_rows(spark, scratch_dir):
    from snapwide.sources.storage import current_buckets, read_bucketed, write_bucketed
    empty = spark.createDataFrame([], "client_id long, v string")
    write_bucketed(empty, f"{scratch_dir}/empty", "client_id", 4)
    assert current_buckets(spark, f"{scratch_dir}/empty") == {0: None, 1: None, 2: None, 3: None}
    assert read_bucketed(spark, f"{scratch_dir}/empty", empty.schema).count() == 0
