"""Work on stored position rows keeps a client's rows together, moves them once
and spreads heavy clients. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapwide.operators.schema import POSITION_SCHEMA, TEAM_COLUMNS
from snapwide.operators.skew import HOT_KEY, HOT_SPLITS
from snapwide.plans.index_sync import indexed_documents, sync_index
from snapwide.streaming.jobs import apply_team_changes
from tests.fixtures import golden_rows, make_sources

RUN_TS = dt.datetime(2027, 1, 9)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_of_an_account_share_the_start_of_their_id(spark, scratch_dir):
    sync_index(spark, make_sources(spark, golden_rows()), scratch_dir)
    accounts = indexed_documents(spark, scratch_dir).groupBy("client_id", "fund_account", "client_org_id", "open_date", "main_serv_id")
    found = accounts.agg(F.countDistinct(F.substring("doc_id", 1, 24)).alias("starts")).collect()
    assert {r.starts for r in found} == {1}


def test_team_changes_reach_a_heavy_client_in_several_tasks(spark):
    rows = spark.range(400).select(F.lit(1).cast("bigint").alias("client_id"), F.col("id").alias("elasticsearch_id"))
    positions = spark.createDataFrame([], POSITION_SCHEMA).unionByName(rows, allowMissingColumns=True)
    changes = spark.createDataFrame([(1, "|7|", "|g|", "|G|")], ["client_id", *TEAM_COLUMNS])
    hot = spark.createDataFrame([(1, 4)], f"{HOT_KEY} bigint, {HOT_SPLITS} int")
    found = apply_team_changes(positions, changes, hot=hot).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.elasticsearch_id for r in found) == list(range(400))
    assert {r.user_id_str for r in found} == {"|7|"} and len({r.task for r in found}) > 1
