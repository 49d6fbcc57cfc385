"""Tables laid out by client: updates move no position rows, whatever a
client's share, and a session that has not seen the table finds its layout."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapwide.operators.schema import TEAM_COLUMNS
from snapwide.operators.skew import SkewSettings
from snapwide.plans import positions as P
from snapwide.plans import tables as T
from snapwide.sources.storage import SPREAD, create_table_as, current_version, read_laid_out, write_laid_out, write_version
from snapwide.sources.tables import load_sources

RUN = dt.datetime(2027, 1, 9, 4, 12)
SETTINGS = P.BuildSettings(skew=SkewSettings(min_rows=60, rows_per_split=30))


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    """(sources, snapshot, root of the laid-out table with stale strings)"""
    folder = str(tmp_path_factory.mktemp("layout"))
    src = load_sources(spark, f"{data_root}/sf0.001")
    snap = create_table_as(P.client_position_snapshot(src, RUN), f"{folder}/snapshot")
    stale = snap.withColumns({c: F.lit("|stale|") for c in TEAM_COLUMNS})
    T.store_positions_by_client(stale, f"{folder}/positions", RUN, clusters=4, settings=SETTINGS)
    return src, snap, f"{folder}/positions"


def test_each_client_lies_in_one_place(spark, stored):
    _, snap, root = stored
    layout = read_laid_out(spark, root, "client_id")
    places = layout.clustered.select("client_id", F.input_file_name().alias("file")).distinct()
    assert places.count() == places.select("client_id").distinct().count()
    heavy = {r.client_id for r in snap.groupBy("client_id").count().where("count >= 60").collect()}
    assert heavy and {r.client_id for r in layout.spread.select("client_id").distinct().collect()} == heavy
    assert layout.clustered.count() + layout.spread.count() == snap.count()


def test_update_shuffles_no_position_rows(spark, stored):
    src, _, root = stored
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        update = T.laid_out_team_update(read_laid_out(spark, root, "client_id"), src, SETTINGS)
        plan = update._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    todo, moved = [plan], []
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.inputPlan())
        if node.nodeName() == "Exchange":
            moved.append(node.output().mkString(","))
        todo += [node.children().apply(k) for k in range(node.children().size())]
    assert moved and not [columns for columns in moved if "fund_account" in columns]


def test_update_in_a_session_without_the_table(spark, stored):
    src, snap, root = stored
    for table in spark.catalog.listTables():
        if table.name.startswith("laid_out_"):
            spark.sql(f"DROP TABLE {table.name}")
    for _ in range(2):  # the second update reads what the first one stored
        T.update_stored_teams(spark, src, root, RUN, SETTINGS)
        assert _rows(spark.read.parquet(current_version(spark, root)).drop(SPREAD)) == _rows(snap)


def test_heavy_clients_are_known_before_their_rows_are_made(spark, stored, scratch_dir):
    src, snap, _ = stored
    rows, sizes = P.sized_position_snapshot(src, RUN)
    counted = {r.client_id: r["count"] for r in snap.groupBy("client_id").count().collect()}
    assert {r.client_id: r["_rows"] for r in sizes.collect()} == counted
    T.store_positions_by_client(rows, scratch_dir, RUN, clusters=4, settings=SETTINGS, sizes=sizes)
    layout = read_laid_out(spark, scratch_dir, "client_id")
    heavy = {c for c, n in counted.items() if n >= 60}
    assert heavy and {r.client_id for r in layout.spread.select("client_id").distinct().collect()} == heavy
    assert _rows(layout.clustered.unionByName(layout.spread).drop(SPREAD)) == _rows(snap)


def test_storing_leaves_the_session_as_it_was(spark, scratch_dir):
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    try:
        # One task with rows for more files than it may keep open.
        rows = spark.range(1000).withColumn(SPREAD, (F.col("id") % 2).cast("int")).coalesce(1)
        path = write_laid_out(rows, scratch_dir, "id", 8)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "2"
    finally:
        spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(1000))


def test_table_without_layout_is_refused(spark, stored, scratch_dir):
    write_version(spark.range(2), f"{scratch_dir}/plain")
    assert read_laid_out(spark, f"{scratch_dir}/plain", "id") is None
    with pytest.raises(FileNotFoundError):
        T.update_stored_teams(spark, stored[0], f"{scratch_dir}/plain")
