"""Table-level jobs around the snapshot: the repeatable daily refresh and
its schedule, refreshing only changed clients, the change set between
published versions, the client-clustered layout, the per-lane exports (Parquet
rows and JSON documents) and the team-string update of a stored table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwide.functions.expressions import enforce_width
from snapwide.operators.schema import TEAM_COLUMNS
from snapwide.operators.skew import hot_keys
from snapwide.operators.updates import update_tuple_lookup
from snapwide.plans.incremental import (DOCUMENT_COLUMNS, changed_clients, client_fingerprints,
                                        incremental_snapshot, snapshot_delta)
from snapwide.plans.positions import (DEFAULT_SETTINGS, BuildSettings,
                                      client_position_snapshot, service_team_rollup)
from snapwide.session import new_stage_path
from snapwide.sources.storage import (LaidOut, cluster_by_key, create_table_as, current_version,
                                      new_version_path, place_by_key, publish_version,
                                      read_current, read_laid_out, recent_versions,
                                      write_laid_out, write_version)
from snapwide.sources.tables import SourceTables

# The daily job's interval: the start of the run's day plus 1.175 days.
SCHEDULE_DAYS = 1.175


def next_run_time(last_run: dt.datetime, days: float = SCHEDULE_DAYS) -> dt.datetime:
    """When the next run is due after a run at ``last_run``: 04:12:00 on the
    following day for the default interval."""
    start = dt.datetime.combine(last_run.date(), dt.time())
    return start + dt.timedelta(seconds=round(days * 86400))


def run_instant(spark: SparkSession) -> dt.datetime:
    """The current time in the session's zone, to whole seconds."""
    return spark.sql("SELECT CAST(date_trunc('second', localtimestamp()) AS TIMESTAMP_NTZ)"
                     ).first()[0]


def _fingerprint_path(root: str, version_path: str) -> str:
    return f"{root.rstrip('/')}/_fingerprints/{version_path.rsplit('/', 1)[-1]}"


def _store_fingerprints(src: SourceTables, root: str, version_path: str,
                        settings: BuildSettings) -> DataFrame:
    """Store what a version's clients are made from. This comes before the
    version's rows are made: should the sources change in between, the next
    refresh rebuilds some clients once more, and misses none."""
    return create_table_as(client_fingerprints(src, settings), _fingerprint_path(root, version_path))


def refresh_snapshot(spark: SparkSession, src: SourceTables, root: str,
                     run_ts: dt.datetime | None = None,
                     settings: BuildSettings = DEFAULT_SETTINGS,
                     view_name: str | None = "client_positions") -> str:
    """Rebuild the snapshot as a new version of the table at ``root`` and
    switch readers to it once it is completely written.

    A failed or stopped run publishes nothing, so readers keep the previous
    version, and the next run starts in a fresh folder without cleanup.
    Equal inputs and ``run_ts`` give equal rows. Returns the new version's
    path; ``view_name`` (if set) is pointed at it for this session."""
    ts = run_ts or run_instant(spark)
    path = new_version_path(root, ts)
    _store_fingerprints(src, root, path, settings)
    write_version(client_position_snapshot(src, ts, settings), root, ts, path=path)
    if view_name:
        spark.read.parquet(path).createOrReplaceTempView(view_name)
    return path


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """What readers of the refreshed table see: its newest published version."""
    return read_current(spark, root)


def cluster_positions(spark: SparkSession, src: SourceTables, root: str,
                      run_ts: dt.datetime, buckets: int | None = None,
                      settings: BuildSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """Store the snapshot and the team table bucketed by ``client_id`` into
    the same number of buckets (same hash, same assignment), so keyed joins
    and updates between them need no shuffle. Returns both stored tables."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = new_version_path(root, run_ts)
    suffix = uuid.uuid4().hex[:8]
    positions = cluster_by_key(client_position_snapshot(src, run_ts, settings),
                               f"client_positions_clustered_{suffix}", "client_id", n,
                               f"{version}/positions")
    teams = cluster_by_key(service_team_rollup(src, settings),
                           f"client_teams_clustered_{suffix}", "client_id", n,
                           f"{version}/teams")
    return positions, teams


def export_lanes(snapshot: DataFrame, root: str, run_ts: dt.datetime | None = None,
                 lane_col: str = "batch_id", id_col: str = "elasticsearch_id") -> str:
    """Write every snapshot row once under the folder of its lane
    (``lane=<batch_id>``), as a new published export version.

    The rows keep all their columns, the lane included, so a loader can take
    one folder on its own. Inside each file rows follow their id, so a
    chunk's rows sit together. A rerun publishes a new version that replaces
    the previous export for readers. Returns the export's path."""
    staged = (snapshot.withColumn("lane", F.col(lane_col))
              .sortWithinPartitions("lane", id_col))
    return write_version(staged, root, run_ts, partition_by=["lane"])


def export_documents(snapshot: DataFrame, root: str,
                     run_ts: dt.datetime | None = None) -> str:
    """Write one JSON document per snapshot row as newline-delimited JSON
    text, one folder per load lane (``lane=<batch_id>``) and in id order
    inside each file, as a new published version for a bulk indexer.
    Each line is ``{"id": <elasticsearch_id>, "chunk": <batch_sub_id>,
    "doc": {...}}``. Returns the export's path."""
    doc = F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS])
    line = F.to_json(F.struct(F.col("elasticsearch_id").alias("id"),
                              F.col("batch_sub_id").alias("chunk"), doc.alias("doc")),
                     {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"})
    lines = (snapshot.select(F.col("batch_id").alias("lane"), "elasticsearch_id",
                             line.alias("value"))
             .sortWithinPartitions("lane", "elasticsearch_id")
             .select("lane", "value"))
    path = new_version_path(root, run_ts)
    lines.write.mode("errorifexists").partitionBy("lane").text(path)
    publish_version(snapshot.sparkSession, root, path, run_ts)
    return path


def lane_report(export: DataFrame, lane_col: str = "batch_id",
                chunk_col: str = "batch_sub_id") -> DataFrame:
    """Rows and distinct chunks per lane of an export."""
    return export.groupBy(F.col(lane_col).cast("bigint").alias(lane_col)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(chunk_col).alias("chunk_count"))


def refresh_team_strings(positions: DataFrame, src: SourceTables,
                         settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Reset the three team strings of stored position rows from the
    current service teams. Row count and every other column are kept; a row
    whose client has no team gets NULL in all three; a string wider than
    the column fails the query.

    The omnibus client owns a large share of position rows, so its rows are
    spread over sub-keys found from the positions table itself."""
    hot = hot_keys(positions, "client_id", settings.skew) if settings.skew else None
    return _with_teams(positions, service_team_rollup(src, settings), settings, hot)


def _with_teams(positions: DataFrame, teams: DataFrame, settings: BuildSettings,
                hot: DataFrame | None = None) -> DataFrame:
    updated = update_tuple_lookup(positions, teams, "client_id", TEAM_COLUMNS, hot=hot)
    width = settings.team_string_bytes
    return updated.withColumns({c: enforce_width(c, width, c) for c in TEAM_COLUMNS})


def store_positions_by_client(positions: DataFrame, root: str, run_ts: dt.datetime | None = None,
                              clusters: int | None = None,
                              settings: BuildSettings = DEFAULT_SETTINGS,
                              sizes: DataFrame | None = None) -> str:
    """Store position rows as a new version of ``root``, laid out by client for
    :func:`update_stored_teams`. Heavy clients are found from ``sizes``, the
    number of rows per client (``client_id, _rows``). Without it they are counted
    in ``positions``, which should then be a stored table. ``clusters`` (by default
    the number of shuffle partitions) should make one cluster a few hundred MB."""
    n = clusters or int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = None
    if settings.skew:
        hot = (hot_keys(positions, "client_id", settings.skew) if sizes is None else
               hot_keys(sizes, "client_id", settings.skew, weight="_rows"))
    return write_laid_out(place_by_key(positions, "client_id", n, hot), root, "client_id", n, run_ts)


def laid_out_team_update(stored: LaidOut, src: SourceTables,
                         settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """As :func:`refresh_team_strings`, for a table laid out by client. No
    position row is shuffled: the teams are dealt to the clusters, and those of
    the few clients whose rows are spread go to every task."""
    teams = service_team_rollup(src, settings)
    clustered = _with_teams(stored.clustered, teams.repartition(stored.clusters, "client_id"), settings)
    heavy = teams.join(F.broadcast(stored.spread.select("client_id").distinct()), "client_id", "left_semi")
    return clustered.unionByName(_with_teams(stored.spread, F.broadcast(heavy), settings))


def update_stored_teams(spark: SparkSession, src: SourceTables, root: str, run_ts: dt.datetime | None = None,
                        settings: BuildSettings = DEFAULT_SETTINGS) -> str:
    """Reset the team strings of the position table at ``root``, stored by
    :func:`store_positions_by_client`, and publish the result as its next
    version in the same layout. Returns the version's path."""
    stored = read_laid_out(spark, root, "client_id")
    if stored is None:
        raise FileNotFoundError(f"no table laid out by client under {root}")
    return write_laid_out(laid_out_team_update(stored, src, settings), root, "client_id", stored.clusters, run_ts)


def refresh_changed_clients(spark: SparkSession, src: SourceTables, root: str,
                            run_ts: dt.datetime | None = None,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> str:
    """Publish a new version of the refreshed table at ``root`` in which only
    clients are rebuilt whose source rows, or the branches, staff and
    securities they refer to, differ from those of the current version.

    ``root`` must hold a version published by :func:`refresh_snapshot` or by
    this function, with the same ``settings``."""
    ts = run_ts or run_instant(spark)
    current = current_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no published version under {root}")
    path = new_version_path(root, ts)
    now = _store_fingerprints(src, root, path, settings)
    before = spark.read.parquet(_fingerprint_path(root, current))
    clients = create_table_as(changed_clients(before, now), new_stage_path(spark, "changed-clients"))
    merged = incremental_snapshot(spark.read.parquet(current), src, clients, ts, settings)
    return write_version(merged, root, ts, path=path)


def delta_since_previous(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, changed or removed between the two newest published
    versions of the refreshed table at ``root``, for an incremental index
    load (see :func:`snapwide.plans.incremental.snapshot_delta`). With a
    single version, every row is an insert."""
    paths = recent_versions(spark, root, 2)
    if not paths:
        raise FileNotFoundError(f"no published version under {root}")
    current = spark.read.parquet(paths[0])
    previous = (spark.read.parquet(paths[1]) if len(paths) > 1
                else spark.createDataFrame([], current.schema))
    return snapshot_delta(previous, current)
