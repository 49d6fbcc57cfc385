"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the
tests to check the Spark plans. Views carry the source tables' names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Instant used by the reproducible runs of the build.
SCHEDULED_RUN_TS = "2027-01-09 04:12:00"


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def snapshot_sql(run_ts: str = SCHEDULED_RUN_TS, chunk_size: int = 10_000,
                 lanes: int = 8, batch_mode: str = "derived") -> str:
    """The 60-column snapshot for one run instant and batching."""
    lane = (f"CAST(ceil(n.elasticsearch_id / {chunk_size}) AS BIGINT) % {lanes} + 1"
            if batch_mode == "derived" else "CAST(NULL AS BIGINT)")
    return load("client_position_snapshot").format(
        position_base_join=load("position_base_join"),
        service_team_rollup=load("service_team_rollup"),
        run_ts=run_ts, chunk_size=chunk_size, lanes=lanes, lane_expr=lane)


def render(name: str) -> str:
    """``<name>.sql`` with the shared building blocks substituted."""
    return load(name).format(position_base_join=load("position_base_join"),
                             service_team_rollup=load("service_team_rollup"),
                             client_account_profile=load("client_account_profile"))
