"""Streaming jobs.

Every stream reads new source files with the file source, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes to a
sink that commits each micro-batch exactly once, so a stopped or failed
stream resumes where it left off without losing or repeating rows. A
stream's checkpoint and its output belong together: keep them side by side
and reset both or neither.
Hot keys cannot be counted on a stream, so the position stream takes the hot
clients and codes of the holdings present when it starts, and the team
streams the hot staff members of the relations present then; micro-batches
bound the work per trigger as well. Tables that streams
update in place are bucketed by client, so a micro-batch rewrites only the
buckets of the clients it changes.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapwide.functions.expressions import enforce_width
from snapwide.operators.schema import (BASE_SCHEMA, POSITION_SCHEMA, TEAM_COLUMNS,
                                       TEAM_SCHEMA, conform)
from snapwide.operators.relational import enrich, filter_codes
from snapwide.operators.skew import PLACE, SkewSettings, deal_by_key, deal_lookup, hot_keys
from snapwide.plans.positions import (DEFAULT_SETTINGS, BuildSettings,
                                      client_level_stages, hot_table, position_rows,
                                      team_strings)
from snapwide.session import new_stage_path
from snapwide.sources.storage import (BUCKET, BUCKET_ROWS, bucket_epoch_published, bucket_of,
                                      buckets_needed, read_bucketed, write_bucketed)
from snapwide.sources.tables import SourceTables, read_source_stream

# Name of a stream's checkpoint folder inside its output root.
STREAM_CHECKPOINT = "_stream_checkpoint"


def _streaming(settings: BuildSettings) -> BuildSettings:
    return dataclasses.replace(settings, skew=None)


def _stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_stage_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def start_position_rows(spark: SparkSession, src: SourceTables, folder: str,
                        output_path: str, checkpoint_path: str,
                        settings: BuildSettings = DEFAULT_SETTINGS,
                        once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the position rows of every arriving holdings row to the
    Parquet table at ``output_path``.

    The client-level rows (stages 1-6) and securities are static. When the
    stream starts, the client-level rows are computed once, and the hot
    clients and codes of the holdings present then are counted once; all
    are staged under ``spark.checkpoint.dir``, so a micro-batch reads them
    instead of re-running their joins and counts. Each micro-batch of
    holdings is joined to them under the build's rules, with hot keys split
    as in the batch build. With ``once`` the stream processes what is
    available and stops."""
    holdings = read_source_stream(spark, folder, "holdings", max_files_per_trigger)
    profile = _stage(spark, client_level_stages(src, settings), "stream-profile")
    hot_clients = hot_codes = None
    if settings.skew is not None:
        hot_clients = _stage(spark, hot_table(src.holdings, "client_id", settings),
                             "stream-hot-clients")
        hot_codes = _stage(spark, hot_table(src.holdings, "stock_code", settings),
                           "stream-hot-codes")
    streamed = src.replace(holdings=holdings)
    rows = conform(position_rows(profile, streamed, _streaming(settings),
                                 hot_clients=hot_clients, hot_codes=hot_codes, counted=False),
                   BASE_SCHEMA)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def _stream_pairs(spark: SparkSession, src: SourceTables, folder: str,
                  settings: BuildSettings, max_files: int | None) -> DataFrame:
    relations = filter_codes(read_source_stream(spark, folder, "service_relations", max_files)
                             .select("client_id", "user_id", "user_relatype"),
                             {"user_relatype": settings.member_code})
    staff = src.coded("staff", {"rec_status": settings.active_code}).select(
        "user_id", "login_id", "user_name")
    # Staff members on many teams (a shared service desk) are counted once
    # from the relations present when the stream starts.
    hot = None
    if settings.skew is not None:
        hot = _stage(spark, hot_table(src.service_relations, "user_id", settings),
                     "stream-hot-staff")
    return enrich(relations.select("client_id", "user_id"), staff, "user_id", "user_id",
                  {"login_id": "login_id", "user_name": "user_name"}, hot=hot)


def _stream_teams(spark: SparkSession, src: SourceTables, folder: str,
                  settings: BuildSettings, max_files: int | None = None) -> DataFrame:
    """Per-client team strings, kept current in the stream's state."""
    return team_strings(_stream_pairs(spark, src, folder, settings, max_files), settings,
                        precount=False)


def upsert_by_key(current: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus ``changes``."""
    if current is None:
        return changes
    kept = current.join(changes.select(key).distinct(), key, "left_anti")
    return kept.unionByName(changes)


def _upsert_buckets(spark: SparkSession, root: str, schema, changes: DataFrame,
                    apply, epoch: int, buckets: int, bucket_rows: int) -> None:
    """Rewrite only the buckets of the keys in ``changes`` and publish them
    under ``epoch``; a replayed epoch is skipped. A new table starts with
    ``buckets`` buckets. One that has outgrown them is written anew with more.

    The changes are staged first, so the stream's joins and state run once."""
    if bucket_epoch_published(spark, root, epoch):
        return
    changes = _stage(spark, changes, "team-changes")
    present, count = buckets_needed(spark, root, buckets, bucket_rows)
    affected = [r[0] for r in changes.select(bucket_of("client_id", count).alias(BUCKET)).distinct().collect()]
    if not affected:
        return
    replace = affected if present == count else None
    current = read_bucketed(spark, root, schema, only=replace)
    hot = hot_keys(current, "client_id", SkewSettings())
    write_bucketed(apply(current, changes, hot), root, "client_id", count,
                   replace=replace, batch_epoch=epoch, hot=hot)


def start_service_teams(spark: SparkSession, src: SourceTables, folder: str,
                        table_root: str, checkpoint_path: str,
                        settings: BuildSettings = DEFAULT_SETTINGS,
                        once: bool = True, buckets: int = 64,
                        max_files_per_trigger: int | None = None,
                        bucket_rows: int = BUCKET_ROWS) -> StreamingQuery:
    """Keep one row of team strings per client in the bucketed versioned
    table at ``table_root``, upserting the clients each micro-batch changes.

    The aggregation emits a client's complete current strings whenever it
    changes (update mode). Each micro-batch rewrites only the buckets of
    those clients and publishes them together; a replayed micro-batch finds
    its buckets already published and skips. A new table gets ``buckets``
    buckets, and more as they come to hold over ``bucket_rows`` rows each."""
    teams = _stream_teams(spark, src, folder, settings, max_files_per_trigger)

    def upsert(batch: DataFrame, epoch: int) -> None:
        changes = conform(batch, TEAM_SCHEMA)
        _upsert_buckets(spark, table_root, TEAM_SCHEMA, changes,
                        lambda current, ch, _: upsert_by_key(current, ch, "client_id"),
                        epoch, buckets, bucket_rows)

    writer = (teams.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def apply_team_changes(positions: DataFrame, changes: DataFrame,
                       settings: BuildSettings = DEFAULT_SETTINGS,
                       hot: DataFrame | None = None) -> DataFrame:
    """Position rows whose client is in ``changes`` take its new team
    strings (width-checked); all other rows are unchanged. Rows of clients in
    ``hot`` are dealt over several tasks."""
    width = settings.team_string_bytes
    new = changes.select(F.col("client_id").alias("_changed_client"),
                         *[F.col(c).alias(f"_new_{c}") for c in TEAM_COLUMNS])
    dealt = deal_by_key(positions, "client_id", hot, ["fund_account", "product_code", "elasticsearch_id"])
    joined = dealt.join(deal_lookup(new, "_changed_client", hot), PLACE, "left")
    hit = F.col("_changed_client").isNotNull()
    values = {c: F.when(hit, enforce_width(f"_new_{c}", width, c)).otherwise(F.col(c))
              for c in TEAM_COLUMNS}
    return joined.withColumns(values).select(*positions.columns)


def store_positions_bucketed(positions: DataFrame, root: str, buckets: int = 64) -> str:
    """Store a position table as a bucketed versioned table by client, the
    layout :func:`start_team_updates` updates. Should the rows need more
    buckets, the first update makes them."""
    return write_bucketed(positions, root, "client_id", buckets)


def start_team_updates(spark: SparkSession, src: SourceTables, folder: str,
                       positions_root: str, checkpoint_path: str,
                       settings: BuildSettings = DEFAULT_SETTINGS,
                       once: bool = True, max_files_per_trigger: int | None = None,
                       bucket_rows: int = BUCKET_ROWS) -> StreamingQuery:
    """Apply team changes from the relations stream to the stored position
    table at ``positions_root`` (bucketed by client, see
    :func:`store_positions_bucketed`): each micro-batch rewrites only the
    buckets holding affected clients and publishes them together. The number
    of buckets is the table's own; it doubles when they hold over
    ``bucket_rows`` rows each."""
    teams = _stream_teams(spark, src, folder, settings, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        changes = conform(batch, TEAM_SCHEMA)
        _upsert_buckets(spark, positions_root, POSITION_SCHEMA, changes,
                        lambda current, ch, hot: apply_team_changes(current, ch, settings, hot),
                        epoch, 1, bucket_rows)

    writer = (teams.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)
