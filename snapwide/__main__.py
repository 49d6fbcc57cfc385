"""Command line for scheduled runs.

    python -m snapwide refresh SOURCES TARGET [--run-ts 2027-01-09T04:12:00]
    python -m snapwide refresh-changed SOURCES TARGET --since 2027-01-08T00:00:00
    python -m snapwide delta TARGET OUTPUT
    python -m snapwide export-lanes SOURCES TARGET
    python -m snapwide export-documents SOURCES TARGET
    python -m snapwide report NAME SOURCES OUTPUT
    python -m snapwide next-run [--after 2027-01-09T04:12:00]

SOURCES is a folder of source tables; TARGET a versioned table root;
OUTPUT a new Parquet folder. Spark settings come from spark-submit or the
environment; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

REPORTS = ["branch_position_summary", "advisor_book_summary", "staff_team_load",
           "security_holder_counts", "security_holder_counts_approx", "top_position_clients",
           "teams_without_logins", "repeated_team_members", "position_join_funnel",
           "dropped_clients", "duplicate_lookup_keys", "team_string_width_check",
           "inactive_main_advisors", "orphan_references", "one_contact_per_client"]


def _ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snapwide")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the snapshot as a new version")
    refresh.add_argument("sources")
    refresh.add_argument("target")
    refresh.add_argument("--run-ts")
    changed = sub.add_parser("refresh-changed", help="rebuild only changed clients")
    changed.add_argument("sources")
    changed.add_argument("target")
    changed.add_argument("--run-ts")
    delta = sub.add_parser("delta", help="write the change set of the two newest versions")
    delta.add_argument("target")
    delta.add_argument("output")
    export = sub.add_parser("export-lanes", help="write the snapshot one folder per lane")
    export.add_argument("sources")
    export.add_argument("target")
    export.add_argument("--run-ts")
    documents = sub.add_parser("export-documents",
                               help="write search documents as JSON lines per lane")
    documents.add_argument("sources")
    documents.add_argument("target")
    documents.add_argument("--run-ts")
    report = sub.add_parser("report", help="write one report")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("sources")
    report.add_argument("output")
    nxt = sub.add_parser("next-run", help="print when the next daily run is due")
    nxt.add_argument("--after")
    args = parser.parse_args(argv)

    from snapwide.plans import tables as T

    if args.command == "next-run":
        print(T.next_run_time(_ts(args.after) or dt.datetime.now()).isoformat())
        return 0

    from snapwide.plans import positions as P
    from snapwide.plans import reports as R
    from snapwide.session import build_session
    from snapwide.sources.tables import load_sources

    spark = build_session()
    if args.command == "delta":
        T.delta_since_previous(spark, args.target).write.mode("errorifexists").parquet(
            args.output)
        return 0
    src = load_sources(spark, args.sources)
    if args.command == "refresh":
        print(T.refresh_snapshot(spark, src, args.target, _ts(args.run_ts)))
    elif args.command == "refresh-changed":
        print(T.refresh_changed_clients(spark, src, args.target, _ts(args.run_ts)))
    elif args.command == "export-lanes":
        run_ts = _ts(args.run_ts) or T.run_instant(spark)
        path = T.export_lanes(P.client_position_snapshot(src, run_ts), args.target, run_ts)
        T.lane_report(spark.read.parquet(path)).show(truncate=False)
        print(path)
    elif args.command == "export-documents":
        run_ts = _ts(args.run_ts) or T.run_instant(spark)
        print(T.export_documents(P.client_position_snapshot(src, run_ts), args.target, run_ts))
    elif args.command == "report":
        getattr(R, args.name)(src).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
