"""Reports over the log of snapshot versions and the positions in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_versions(versions: DataFrame) -> DataFrame:
    """(day, version_id): of each day's published versions the one published
    last, on a tie the one with the greatest id."""
    return (versions.where(F.col("published_at").isNotNull())
            .groupBy(F.to_date("run_ts").alias("day"))
            .agg(F.max(F.struct("published_at", "version_id"))["version_id"].alias("version_id")))


def client_position_history(versions: DataFrame, positions: DataFrame) -> DataFrame:
    """Per client and day, the number of positions and their market value in
    that day's version. Days without a published version give no rows."""
    return (positions.join(daily_versions(versions), "version_id").groupBy("client_id", "day")
            .agg(F.count(F.lit(1)).alias("position_count"),
                 F.sum("market_value").cast("decimal(29,2)").alias("market_value")))


def client_holding_periods(versions: DataFrame, positions: DataFrame) -> DataFrame:
    """Per client and security, the longest runs of published days on which the
    client holds it. Days without a published version do not break a run.

    The days are numbered in one task, which sees one row per day; the runs
    are found within (client, security), which has at most one row per day."""
    days = daily_versions(versions).withColumns({
        "_number": F.row_number().over(Window.orderBy("day")),
        "_latest": F.col("day") == F.max("day").over(Window.partitionBy())})
    held = (positions.select("version_id", "client_id", "product_code").join(days, "version_id")
            .select("client_id", "product_code", "day", "_number", "_latest").distinct())
    place = F.row_number().over(Window.partitionBy("client_id", "product_code").orderBy("_number"))
    return (held.withColumn("_run", F.col("_number") - place)
            .groupBy("client_id", "product_code", "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("published_days"), F.max("_latest").alias("is_current"))
            .drop("_run"))
