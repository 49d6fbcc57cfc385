"""New main advisors for clients that have none who is active.

A client gets an active staff member of the branch that keeps its main account.
Work is levelled: within a branch, those with the fewest clients are filled up
first, so nobody who gets a client ends more than one above a colleague.

How many clients each staff member gets follows from counts alone. Each of these
places and each waiting client then has a number, and the two are joined by it,
so neither a large branch nor a lone advisor there becomes one task's work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwide.functions.expressions import timestamp_literal
from snapwide.operators.numbering import assign_row_ids
from snapwide.operators.skew import equi_join
from snapwide.plans.positions import DEFAULT_SETTINGS, BuildSettings, hot_table
from snapwide.session import new_stage_path
from snapwide.sources.storage import create_table_as
from snapwide.sources.tables import SourceTables

# Places of one staff member that are made in one step.
_BLOCK = 10_000


def clients_without_advisor(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Registered clients whose advisor rows name no active staff, with the
    branch of their main account (of several, the lowest account number)."""
    active = src.coded("staff", {"rec_status": settings.active_code}).select("user_id")
    served = equi_join(src.client_advisor.select("client_id", "main_servuserid"), active, "main_servuserid", "user_id",
                       hot=hot_table(src.client_advisor, "main_servuserid", settings))
    branches = (src.coded("fund_accounts", {"main_flag": "1"}).groupBy("client_id")
                .agg(F.min_by("branch_no", "fund_account").alias("branch_no")))
    return (src.client_roster.select("client_id").distinct().join(served, "client_id", "left_anti")
            .join(branches, "client_id", "left"))


def _places(src: SourceTables, waiting: DataFrame, settings: BuildSettings) -> DataFrame:
    """``number`` and ``main_serv_id``: who takes the waiting client of that number."""
    loads = src.client_advisor.groupBy(F.col("main_servuserid").alias("user_id")).agg(
        F.countDistinct("client_id").alias("load"))
    branches = waiting.groupBy("branch_no").agg(F.count(F.lit(1)).alias("clients"), F.min("number").alias("first"))
    staff = (src.coded("staff", {"rec_status": settings.active_code}).select("user_id", "branch_no").distinct()
             .join(loads, "user_id", "left").fillna(0, ["load"]).join(branches, "branch_no"))
    branch = Window.partitionBy("branch_no")
    before = branch.orderBy("load", "user_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = staff.withColumns({"rank": F.row_number().over(branch.orderBy("load", "user_id")),
                                "below": F.coalesce(F.sum("load").over(before), F.lit(0))})
    # Someone takes part if the clients do not run out before all with less work are up to the same level.
    taking = ranked.where((F.col("rank") - 1) * F.col("load") - F.col("below") < F.col("clients"))
    total, people = F.col("clients") + F.sum("load").over(branch), F.count(F.lit(1)).over(branch)
    shares = taking.withColumns({"total": total, "people": people}).withColumn(
        "gets", F.expr("total div people + if(rank <= total % people, 1, 0) - load"))
    starts = shares.withColumn("start", F.col("first") + F.coalesce(F.sum("gets").over(before), F.lit(0))).where("gets > 0")
    blocks = starts.select("user_id", (F.col("start") + F.col("gets")).alias("end"),
                           F.explode(F.expr(f"sequence(start, start + gets - 1, {_BLOCK}L)")).alias("low"))
    return blocks.select(F.explode(F.expr(f"sequence(low, least(low + {_BLOCK}, end) - 1)")).alias("number"),
                         F.col("user_id").alias("main_serv_id"))


def assign_advisors(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``client_id``, ``branch_no`` and ``main_serv_id``, the new advisor, of
    every client without an active one. The advisor is NULL where the client has
    no branch or the branch no active staff. Repeated rows change nothing."""
    waiting = assign_row_ids(clients_without_advisor(src, settings), ["branch_no", "client_id"], "number")
    assigned = waiting.join(_places(src, waiting, settings), "number", "left").select("client_id", "branch_no", "main_serv_id")
    return create_table_as(assigned, new_stage_path(assigned.sparkSession, "new-advisors"))


def updated_advisors(src: SourceTables, assigned: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The advisor table in which one row stands for each client that got an
    advisor. All other rows stay as stored."""
    new = assigned.where("main_serv_id is not null")
    return (src.stored("client_advisor").join(new, "client_id", "left_anti")
            .unionByName(new.select("client_id", F.col("main_serv_id").alias("main_servuserid"),
                                    timestamp_literal(run_ts).alias("update_time"))))
