"""Position rows kept current from a feed of changes that may arrive late.

A position is one client, market, stock account and code. Its state is its
latest change by the time of the change, then by change number, whatever came
in last. The stored table holds for each position a marker with that change
and, unless the position was removed or is not listed, the rows it gives. The
marker stays after a removal, so an older change that arrives afterwards does
not bring the position back.

Applying a change twice, or changes in another order or other batches, gives
the same table. A stopped stream can therefore repeat its last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapwide.operators.relational import enrich
from snapwide.operators.schema import BASE_SCHEMA, conform
from snapwide.operators.skew import equi_join
from snapwide.plans.positions import DEFAULT_SETTINGS, BuildSettings, client_level_stages, hot_table
from snapwide.session import new_stage_path
from snapwide.sources.storage import BUCKET, bucket_of, read_bucketed, write_bucketed
from snapwide.sources.tables import CHANGE_SCHEMA, SourceTables, read_changes_stream

_HELD = ["exchange_type", "stock_account", "current_amount", "market_value", "update_time"]
KEY = ["client_id", "exchange_type", "stock_account", "stock_code"]


def _fields(schema: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType([schema[name] for name in names])


#: The 17 position columns and what the current change says of the position.
ROW_SCHEMA = T.StructType(BASE_SCHEMA.fields + _fields(CHANGE_SCHEMA, _HELD).fields)
#: ``row`` is NULL in a position's marker. ``spread`` deals positions over
#: buckets, so that one client's many positions do not share one.
TABLE_SCHEMA = T.StructType([
    T.StructField("spread", T.LongType()), T.StructField("position", _fields(CHANGE_SCHEMA, KEY)),
    T.StructField("changed", _fields(CHANGE_SCHEMA, ["update_time", "change_id"])), T.StructField("row", ROW_SCHEMA)])


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per position: ``position``, ``changed`` and ``state``."""
    return (changes.select(F.struct(*KEY).alias("position"), F.struct("update_time", "change_id").alias("changed"),
                           F.struct("removed", "current_amount", "market_value").alias("state"))
            .groupBy("position").agg(F.max(F.struct("changed", "state")).alias("last"))
            .select("position", "last.changed", "last.state"))


def _rows_of(changes: DataFrame, profile: DataFrame, src: SourceTables, settings: BuildSettings) -> DataFrame:
    """The position rows that current changes give, as ``row``."""
    held = changes.where("state.removed <> '1'").select(
        "position", "changed", "state", F.col("position.client_id").alias("holder"),
        F.nullif("position.stock_code", F.lit("")).alias("product_code"))
    listed = enrich(held, src.securities, "product_code", "stock_code", {"product_name": "stock_name"},
                    hot=hot_table(held, "product_code", settings))
    rows = equi_join(profile, listed, "client_id", "holder", hot=hot_table(held, "holder", settings), spread="right")
    values = {**{c: F.col(c) for c in BASE_SCHEMA.names},
              "exchange_type": F.col("position.exchange_type"), "stock_account": F.col("position.stock_account"),
              "current_amount": F.col("state.current_amount"), "market_value": F.col("state.market_value"),
              "update_time": F.col("changed.update_time")}
    return rows.select("position", "changed", F.struct(*[v.alias(k) for k, v in values.items()]).alias("row"))


def apply_changes(spark: SparkSession, changes: DataFrame, root: str, profile: DataFrame, src: SourceTables,
                  buckets: int, settings: BuildSettings = DEFAULT_SETTINGS) -> None:
    """Bring the table at ``root`` up to date with ``changes`` and publish the
    buckets that this alters in one step."""
    def staged(df: DataFrame, label: str) -> DataFrame:
        path = new_stage_path(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    incoming = staged(latest_changes(changes).withColumn("spread", F.xxhash64("position"))
                      .withColumn(BUCKET, bucket_of("spread", buckets)), "changes")
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = read_bucketed(spark, root, TABLE_SCHEMA, only=touched)
    known = stored.where("row is null").select("position", F.col("changed").alias("known"))
    newer = staged(incoming.join(known, "position", "left")
                   .where(F.col("known").isNull() | (F.col("changed") > F.col("known")))
                   .select("spread", "position", "changed", "state", BUCKET), "newer-changes")
    altered = [r[0] for r in newer.select(BUCKET).distinct().collect()]
    if not altered:
        return
    kept = read_bucketed(spark, root, TABLE_SCHEMA, only=altered).join(newer.select("position"), "position", "left_anti")
    markers = newer.select("spread", "position", "changed", F.lit(None).cast(ROW_SCHEMA).alias("row"))
    rows = _rows_of(newer, profile, src, settings).withColumn("spread", F.xxhash64("position"))
    merged = conform(kept, TABLE_SCHEMA).unionByName(markers).unionByName(conform(rows, TABLE_SCHEMA))
    write_bucketed(merged, root, "spread", buckets, replace=altered)


def start_position_changes(spark: SparkSession, src: SourceTables, folder: str, root: str, checkpoint_path: str,
                           settings: BuildSettings = DEFAULT_SETTINGS, once: bool = True, buckets: int = 64,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream ``holding_changes`` into the table at ``root``; read it with
    :func:`changed_positions`. The other tables are read once, when the stream
    starts. ``buckets`` must stay the same for a table."""
    path = new_stage_path(spark, "changes-profile")
    client_level_stages(src, settings).write.parquet(path)
    profile = spark.read.parquet(path)

    def apply(batch: DataFrame, _: int) -> None:
        apply_changes(spark, batch, root, profile, src, buckets, settings)

    writer = (read_changes_stream(spark, folder, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_path).foreachBatch(apply))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def changed_positions(spark: SparkSession, root: str) -> DataFrame:
    """The current position rows of the table at ``root``."""
    return read_bucketed(spark, root, TABLE_SCHEMA).where("row is not null").select("row.*")
