"""Securities that clients tend to hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwide.session import new_stage_path
from snapwide.sources.tables import SourceTables


def portfolios(src: SourceTables) -> DataFrame:
    """(codes, clients): each set of known security codes that clients hold,
    in order, and how many clients hold exactly that set.

    Repeated holdings are dropped before rows of a client meet, so a set is
    never larger than the list of securities, however many rows a client has."""
    known = src.securities.select("stock_code").distinct()
    held = (src.holdings.select("client_id", "stock_code").distinct()
            .join(known, "stock_code").where(F.col("client_id").isNotNull()))
    return (held.groupBy("client_id").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
            .groupBy("codes").agg(F.count(F.lit(1)).alias("clients")))


def security_co_holdings(src: SourceTables, codes_per_task: int = 64) -> DataFrame:
    """For each pair of codes that some client holds together: the holders of
    either, the holders of both, and the lift, that is, how many times as many
    hold both as would if the two were held independently.

    Clients with equal portfolios are counted once with their number. A large
    portfolio is cut into parts of ``codes_per_task`` codes, each paired with
    the codes that follow, so the pairs of one client with thousands of
    securities are made in many tasks. They are added up before the shuffle."""
    spark = src.holdings.sparkSession
    path = new_stage_path(spark, "portfolios")
    found = portfolios(src)
    found.write.parquet(path)
    stored = spark.read.schema(found.schema).parquet(path)

    holders = stored.select(F.explode("codes").alias("code"), "clients").groupBy("code").agg(F.sum("clients").alias("holders"))
    everyone = stored.agg(F.sum("clients").alias("everyone"))
    parts = (stored.where(F.size("codes") > 1)
             .select("codes", "clients", F.explode(F.sequence(F.lit(1), F.size("codes"), F.lit(codes_per_task))).alias("start"))
             .select("clients", F.slice("codes", F.col("start"), codes_per_task).alias("part"),
                     F.expr("slice(codes, start, size(codes))").alias("rest"))
             .repartition(F.xxhash64("part", "rest")))
    pairs = (parts.select("clients", "rest", F.explode("part").alias("code_a"))
             .select("clients", "code_a", F.explode("rest").alias("code_b")).where("code_a < code_b")
             .groupBy("code_a", "code_b").agg(F.sum("clients").alias("joint_clients")))

    def of(side: str) -> DataFrame:
        return holders.select(F.col("code").alias(f"code_{side}"), F.col("holders").alias(f"clients_{side}"))

    expected = F.col("clients_a").cast("double") * F.col("clients_b")
    return (pairs.join(of("a"), "code_a").join(of("b"), "code_b")
            .select("code_a", "code_b", "clients_a", "clients_b", "joint_clients",
                    (F.col("joint_clients").cast("double") * everyone.scalar() / expected).alias("lift")))
