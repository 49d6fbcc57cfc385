"""Runnable jobs: each takes a session and the folder holding the source
tables, and returns its result as a DataFrame.

Jobs that store a table write it as a new published version under the
session's warehouse folder (see :mod:`snapwide.sources.storage`) and
return the stored rows. Builds use the scheduled run instant
:data:`RUN_TS` so that reruns give identical rows.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwide.functions.expressions import day_start_plus
from snapwide.operators.numbering import assign_chunks, assign_lanes, number_as_stored
from snapwide.plans import advisors as A
from snapwide.plans import cleaning as K
from snapwide.plans import co_holdings as B
from snapwide.plans import history as H
from snapwide.plans import incremental as I
from snapwide.plans import masking as M
from snapwide.plans import organizations as O
from snapwide.plans import positions as P
from snapwide.plans import reports as R
from snapwide.plans import tables as T
from snapwide.streaming import changes as C
from snapwide.streaming import jobs as S
from snapwide.plans.sql import SCHEDULED_RUN_TS
from snapwide.operators.schema import BASE_SCHEMA, POSITION_SCHEMA, TEAM_SCHEMA
from snapwide.session import default_table_path
from snapwide.sources.storage import new_version_path, read_bucketed, store_result, write_version
from snapwide.sources.tables import load_sources, read_history

RUN_TS = dt.datetime.fromisoformat(SCHEDULED_RUN_TS)


def position_base_join(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the 17-column joined position rows."""
    rows = P.position_base_join(load_sources(spark, folder))
    return store_result(rows, default_table_path(spark, "position_base_join", folder))


def client_account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Client x fund account enrichment before the holdings fan-out."""
    return P.client_account_profile(load_sources(spark, folder))


def active_team_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Team-member relations with their active staff records."""
    return P.active_team_relations(load_sources(spark, folder))


def service_team_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the per-client team strings."""
    teams = P.service_team_rollup(load_sources(spark, folder))
    return store_result(teams, default_table_path(spark, "service_team_rollup", folder))


def client_position_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the 60-column client-position table."""
    snap = P.client_position_snapshot(load_sources(spark, folder), RUN_TS)
    return store_result(snap, default_table_path(spark, "client_position_snapshot", folder),
                        RUN_TS)


def client_position_snapshot_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The build with every load lane left NULL (``batch_mode="as_written"``)."""
    snap = P.client_position_snapshot(load_sources(spark, folder), RUN_TS,
                                      batch_mode="as_written")
    return store_result(
        snap, default_table_path(spark, "client_position_snapshot_as_written", folder),
        RUN_TS)


# ------------------------------------------------------------- reports

def branch_position_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: clients, fund accounts and position rows."""
    return R.branch_position_summary(load_sources(spark, folder))


def advisor_book_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per main advisor: clients, fund accounts and position rows."""
    return R.advisor_book_summary(load_sources(spark, folder))


def staff_team_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per active staff member: clients whose teams include them."""
    return R.staff_team_load(load_sources(spark, folder))


def security_holder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per held security code: holding clients and position rows."""
    return R.security_holder_counts(load_sources(spark, folder))


def security_holder_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per held security code: estimated holding clients."""
    return R.security_holder_counts_approx(load_sources(spark, folder))


def top_position_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 clients with the most position rows."""
    return R.top_position_clients(load_sources(spark, folder))


def teams_without_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose team has no usable login."""
    return R.teams_without_logins(load_sources(spark, folder))


def repeated_team_members(spark: SparkSession, folder: str) -> DataFrame:
    """Team members listed more than once for a client."""
    return R.repeated_team_members(load_sources(spark, folder))


def position_join_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each join stage of the position build."""
    return R.position_join_funnel(load_sources(spark, folder))


def dropped_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Registered clients without position rows, with the stage that drops them."""
    return R.dropped_clients(load_sources(spark, folder))


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated contact or status rows that would fail the build."""
    return R.duplicate_lookup_keys(load_sources(spark, folder))


def team_string_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Team strings wider than their column."""
    return R.team_string_width_check(load_sources(spark, folder))


def inactive_main_advisors(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned clients whose main advisor has left."""
    return R.inactive_main_advisors(load_sources(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Reference values without a target row."""
    return R.orphan_references(load_sources(spark, folder))


def stale_holding_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned clients with positions from holdings rows of earlier days."""
    return R.stale_holding_positions(load_sources(spark, folder))


def branch_client_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: registered clients and those that get positions."""
    return R.branch_client_coverage(load_sources(spark, folder))


def one_contact_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """One whole contact row per client."""
    return R.one_contact_per_client(load_sources(spark, folder))


def account_index_due_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's opening day start plus the job's 1.175-day interval."""
    accounts = load_sources(spark, folder).fund_accounts
    return accounts.select("fund_account", "open_date",
                           day_start_plus("open_date", 1.175).alias("due_time"))


def holdings_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids, chunks and lanes over the whole holdings table, in the
    order in which its files are read."""
    numbered = number_as_stored(load_sources(spark, folder).holdings, "row_id")
    return assign_lanes(assign_chunks(numbered, "row_id", 10_000, "batch_sub_id"),
                        "batch_sub_id", 8, "batch_id")


def batch_chunk_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per load chunk of the snapshot, with each chunk's lane."""
    snap = P.client_position_snapshot(load_sources(spark, folder), RUN_TS)
    return snap.groupBy("batch_sub_id", "batch_id").agg(
        F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------- table jobs

def refresh_client_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily full rebuild as a new version; returns what readers now see."""
    root = default_table_path(spark, "client_positions", folder)
    T.refresh_snapshot(spark, load_sources(spark, folder), root, RUN_TS)
    return T.current_snapshot(spark, root)


def cluster_positions_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Store positions and teams bucketed by client; return the positions."""
    root = default_table_path(spark, "client_positions_clustered", folder)
    positions, _ = T.cluster_positions(spark, load_sources(spark, folder), root, RUN_TS)
    return positions


def export_position_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Export the snapshot one folder per lane; report rows and chunks per lane."""
    root = default_table_path(spark, "position_lanes", folder)
    snap = P.client_position_snapshot(load_sources(spark, folder), RUN_TS)
    path = T.export_lanes(snap, root, RUN_TS)
    return T.lane_report(spark.read.parquet(path))


def update_team_strings(spark: SparkSession, positions_root: str, folder: str) -> DataFrame:
    """Reset the team strings of the position table at ``positions_root``,
    stored by client; publish the result as its next version and return it."""
    path = T.update_stored_teams(spark, load_sources(spark, folder), positions_root)
    return spark.read.parquet(path).select(*POSITION_SCHEMA.names)


# ------------------------------------------------------------- streams

def stream_paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """Output root of a stream and its checkpoint, kept side by side so a
    stream only ever resumes against its own output."""
    root = default_table_path(spark, name, folder)
    return root, f"{root}/{S.STREAM_CHECKPOINT}"


def stream_position_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream holdings into position rows; return the appended table."""
    root, ck = stream_paths(spark, "stream_position_rows", folder)
    out = f"{root}/rows"
    S.start_position_rows(spark, load_sources(spark, folder), folder, out, ck)
    return spark.read.schema(BASE_SCHEMA).parquet(out)


def stream_service_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Stream relations into per-client team strings; return the team table."""
    root, ck = stream_paths(spark, "stream_service_teams", folder)
    S.start_service_teams(spark, load_sources(spark, folder), folder, root, ck)
    return read_bucketed(spark, root, TEAM_SCHEMA)


def stream_position_rows_late(spark: SparkSession, folder: str) -> DataFrame:
    """Stream changes of positions, late ones included, into current position
    rows; return those rows."""
    root, ck = stream_paths(spark, "stream_position_rows_late", folder)
    C.start_position_changes(spark, load_sources(spark, folder), folder, root, ck)
    return C.changed_positions(spark, root)


def search_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON search document per snapshot row, with its id and lane."""
    snap = P.client_position_snapshot(load_sources(spark, folder), RUN_TS)
    return I.search_documents(snap)


def client_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and market value per client and day over published versions."""
    return H.client_position_history(*read_history(spark, folder))


def client_holding_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the periods in which each client held each security."""
    periods = H.client_holding_periods(*read_history(spark, folder))
    return store_result(periods, default_table_path(spark, "client_holding_periods", folder))


def organization_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Assets under each organisation and all those below it."""
    return O.organization_assets(load_sources(spark, folder))


def security_co_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Which securities clients tend to hold together, and how much more often
    than by chance."""
    return B.security_co_holdings(load_sources(spark, folder))


def clean_position_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean copies of the source tables and the rows set aside; return
    how many rows were set aside, by table, reason and key."""
    root = default_table_path(spark, "clean_sources", folder)
    return K.clean_sources(load_sources(spark, folder), new_version_path(root))


def assign_client_advisors(spark: SparkSession, folder: str) -> DataFrame:
    """Give clients without an active main advisor a new one; store the updated
    advisor table and return the new assignments."""
    src = load_sources(spark, folder)
    assigned = A.assign_advisors(src)
    write_version(A.updated_advisors(src, assigned, RUN_TS), default_table_path(spark, "client_advisor", folder), RUN_TS)
    return assigned


def mask_client_data(spark: SparkSession, folder: str) -> DataFrame:
    """Write masked copies of all tables and return the position rows that they
    give. The session's setting ``spark.snapwide.mask.secret`` makes later runs
    agree with earlier ones; without it each run has a secret of its own."""
    secret = spark.conf.get("spark.snapwide.mask.secret", None) or secrets.token_hex(32)
    target = new_version_path(default_table_path(spark, "masked_sources", folder))
    return P.position_base_join(load_sources(spark, M.write_masked_tables(spark, folder, target, secret)))
