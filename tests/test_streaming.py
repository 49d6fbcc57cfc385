"""Streams: result equals the batch job, new files are taken up, and a
rerun resumes without repeating rows."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from snapwide.plans import positions as P
from snapwide.operators.schema import POSITION_SCHEMA, TEAM_COLUMNS, TEAM_SCHEMA
from snapwide.sources.storage import current_buckets, read_bucketed
from snapwide.sources.tables import SOURCE_SCHEMAS, load_sources, table_path
from snapwide.streaming import jobs as S


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _split_copy(src_folder: str, dst_folder: str, table: str) -> str:
    """Copy the tables, writing only the first half of ``table``; returns the
    path where the second half can be added as a new file."""
    os.makedirs(dst_folder, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        data = pq.read_table(table_path(src_folder, name))
        if name == table:
            half = data.num_rows // 2
            pq.write_table(data.slice(0, half), table_path(dst_folder, name))
            rest = data.slice(half)
        else:
            pq.write_table(data, table_path(dst_folder, name))
    later = f"{dst_folder}/{table}-0002.parquet"
    return later, rest


def test_position_stream_resumes_and_takes_new_files(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/tables"
    later, rest = _split_copy(f"{data_root}/sf0.001", folder, "holdings")
    src = load_sources(spark, folder)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.start_position_rows(spark, src, folder, out, ck)
    first = spark.read.parquet(out).count()
    S.start_position_rows(spark, src, folder, out, ck)
    assert spark.read.parquet(out).count() == first
    pq.write_table(rest, later)
    S.start_position_rows(spark, src, folder, out, ck)
    full = load_sources(spark, folder)
    assert full.holdings.count() == load_sources(spark, f"{data_root}/sf0.001").holdings.count()
    assert _rows(spark.read.parquet(out)) == _rows(P.position_base_join(full))


def test_team_stream_upserts(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/tables"
    later, rest = _split_copy(f"{data_root}/sf0.001", folder, "service_relations")
    src = load_sources(spark, folder)
    root, ck = f"{scratch_dir}/teams", f"{scratch_dir}/ck"
    S.start_service_teams(spark, src, folder, root, ck)
    pq.write_table(rest, later)
    S.start_service_teams(spark, src, folder, root, ck)
    S.start_service_teams(spark, src, folder, root, ck)
    full = load_sources(spark, folder)
    assert _rows(read_bucketed(spark, root, TEAM_SCHEMA)) == _rows(P.service_team_rollup(full))


def test_team_updates_over_several_micro_batches(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/tables"
    later, rest = _split_copy(f"{data_root}/sf0.001", folder, "service_relations")
    pq.write_table(rest, later)
    src = load_sources(spark, folder)
    run = dt.datetime(2027, 1, 9, 4, 12)
    snap = P.client_position_snapshot(src, run)
    root, ck = f"{scratch_dir}/positions", f"{scratch_dir}/ck"
    blank = {c: F.lit(None).cast("string") for c in TEAM_COLUMNS}
    S.store_positions_bucketed(snap.withColumns(blank), root, buckets=8)
    query = S.start_team_updates(spark, src, folder, root, ck, max_files_per_trigger=1)
    assert len(query.recentProgress) >= 2
    assert _rows(read_bucketed(spark, root, POSITION_SCHEMA)) == _rows(snap)


def test_position_stream_splits_hot_keys(spark, data_root, scratch_dir):
    from snapwide.operators.skew import SkewSettings

    folder = f"{data_root}/sf0.001"
    src = load_sources(spark, folder)
    settings = P.BuildSettings(skew=SkewSettings(min_rows=20, rows_per_split=10))
    assert P.hot_table(src.holdings, "client_id", settings).count() > 0
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.start_position_rows(spark, src, folder, out, ck, settings=settings)
    assert _rows(spark.read.parquet(out)) == _rows(P.position_base_join(src))


def test_team_stream_splits_hot_staff(spark, data_root, scratch_dir):
    from snapwide.operators.skew import SkewSettings

    folder = f"{data_root}/sf0.001"
    src = load_sources(spark, folder)
    settings = P.BuildSettings(skew=SkewSettings(min_rows=20, rows_per_split=10))
    assert P.hot_table(src.service_relations, "user_id", settings).count() > 0
    root, ck = f"{scratch_dir}/teams", f"{scratch_dir}/ck"
    S.start_service_teams(spark, src, folder, root, ck, settings=settings)
    assert _rows(read_bucketed(spark, root, TEAM_SCHEMA)) == _rows(P.service_team_rollup(src))


def test_position_stream_reads_folder_tables(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/tables"
    later, rest = _split_copy(f"{data_root}/sf0.001", f"{scratch_dir}/files", "holdings")
    for name in SOURCE_SCHEMAS:
        spark.read.parquet(table_path(f"{scratch_dir}/files", name)).repartition(2).write.parquet(
            table_path(folder, name))
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.start_position_rows(spark, load_sources(spark, folder), folder, out, ck)
    pq.write_table(rest, f"{table_path(folder, 'holdings')}/part-later.parquet")
    src = load_sources(spark, folder)
    S.start_position_rows(spark, src, folder, out, ck)
    assert _rows(spark.read.parquet(out)) == _rows(P.position_base_join(src))


def test_team_table_gets_more_buckets_as_it_grows(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/tables"
    later, rest = _split_copy(f"{data_root}/sf0.001", folder, "service_relations")
    src = load_sources(spark, folder)
    root, ck = f"{scratch_dir}/teams", f"{scratch_dir}/ck"

    def run():
        S.start_service_teams(spark, src, folder, root, ck, buckets=2, bucket_rows=10)
        return current_buckets(spark, root)

    assert len(run()) == 2
    few = rest.slice(0, 1)
    pq.write_table(few, later)
    grown = run()
    rows = read_bucketed(spark, root, TEAM_SCHEMA).count()
    assert len(grown) > 2 and rows <= 10 * len(grown)
    pq.write_table(few, f"{folder}/service_relations-0003.parquet")
    after = run()
    assert len({b for b in grown if after[b] != grown[b]}) == 1, "one client's change rewrites one bucket"
    pq.write_table(rest.slice(1), f"{folder}/service_relations-0004.parquet")
    run()
    assert _rows(read_bucketed(spark, root, TEAM_SCHEMA)) == _rows(P.service_team_rollup(load_sources(spark, folder)))
