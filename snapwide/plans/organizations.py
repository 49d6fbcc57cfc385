"""Reports over the tree of organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwide.session import new_stage_path
from snapwide.sources.tables import SourceTables


def _stored(members: DataFrame) -> DataFrame:
    path = new_stage_path(members.sparkSession, "units")
    members.write.parquet(path)
    return members.sparkSession.read.schema(members.schema).parquet(path)


def unit_members(organizations: DataFrame) -> DataFrame:
    """(organization_id, member): every organisation with itself and all those
    below it. Parents may be missing, unknown or part of a loop.

    Each turn doubles the number of levels covered, so few turns are needed.
    A turn reads the stored result of the last."""
    own = organizations.select("organization_id", F.col("organization_id").alias("member"))
    below = organizations.select(F.col("parent_id").alias("organization_id"), F.col("organization_id").alias("member"))
    reach = _stored(own.unionByName(below.join(own.select("organization_id"), "organization_id")).distinct())
    found, known = reach.count(), 0
    while found != known:
        further = reach.withColumnRenamed("member", "_via").join(
            reach.select(F.col("organization_id").alias("_via"), "member"), "_via")
        reach = _stored(further.select("organization_id", "member").distinct())
        found, known = reach.count(), found
    return reach


def organization_assets(src: SourceTables) -> DataFrame:
    """Accounts, clients, holdings and market value of each organisation with
    all those below it.

    Holdings are added up per account and branch first, so only branch totals
    and the distinct clients of a branch are repeated for the levels above."""
    members = unit_members(src.organizations)
    accounts = (src.fund_accounts.where(F.col("branch_no").isNotNull())
                .select("fund_account", "client_id", F.col("branch_no").alias("member")).dropDuplicates(["fund_account"]))
    held = src.holdings.groupBy("fund_account").agg(F.count(F.lit(1)).alias("rows"), F.sum("market_value").alias("value"))
    branches = (accounts.join(held, "fund_account", "left").groupBy("member")
                .agg(F.count(F.lit(1)).alias("accounts"), F.sum("rows").alias("rows"), F.sum("value").alias("value")))
    totals = (members.join(branches, "member", "left").groupBy("organization_id")
              .agg(F.count(F.lit(1)).alias("unit_size"), *(F.sum(c).alias(c) for c in ("accounts", "rows", "value"))))
    clients = (accounts.select("member", "client_id").distinct().join(members, "member")
               .groupBy("organization_id").agg(F.countDistinct("client_id").alias("clients")))

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return (src.stored("organizations").select("organization_id", "organization_name")
            .join(totals, "organization_id").join(clients, "organization_id", "left")
            .select("organization_id", "organization_name", "unit_size", count("accounts").alias("account_count"),
                    count("clients").alias("client_count"), count("rows").alias("holding_count"),
                    F.coalesce(F.col("value"), F.lit(0)).cast("decimal(29,2)").alias("market_value")))
