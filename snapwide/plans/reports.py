"""Reports and validations over the position build.

Most reports count position rows without producing them. A position row is
a client-level row (client x account x contact x advisor x status, stages
1-6) combined with one listed holding of the client, so a client-level row
stands for exactly ``listed_holdings(client)`` position rows, where that
number is the client's holdings rows weighted by how many securities rows
their code matches. Weighting client-level rows by it gives every count
the full join would give, while the data stays the size of the account
table instead of the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwide.functions.expressions import timestamp_literal
from snapwide.operators.relational import enrich, first_per_key
from snapwide.operators.skew import equi_join
from snapwide.plans.positions import (DEFAULT_SETTINGS, BuildSettings, hot_table,
                                      active_team_relations, client_accounts,
                                      client_level_stages, service_team_rollup, team_string_widths)
from snapwide.sources.tables import SourceTables

STAGES = ["accounts", "contact", "branch", "advisor_id", "advisor", "status",
          "holdings", "securities"]


def _key_counts(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def holding_weights(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per client and held code: ``holding_rows`` (holdings rows) and
    ``listed_rows`` (those rows times the securities rows of the code)."""
    per_code = src.holdings.groupBy("client_id", "stock_code").agg(
        F.count(F.lit(1)).alias("holding_rows"))
    sec = _key_counts(src.securities, "stock_code", "_sec_rows").withColumnRenamed(
        "stock_code", "_sec_code")
    joined = equi_join(per_code, sec, "stock_code", "_sec_code", how="left",
                       hot=hot_table(src.holdings, "stock_code", settings), spread="left")
    listed = F.col("holding_rows") * F.coalesce(F.col("_sec_rows"), F.lit(0))
    return joined.select("client_id", "stock_code", "holding_rows",
                         listed.alias("listed_rows"))


def client_holding_weights(src: SourceTables,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per client: ``holding_rows`` and ``listed_rows`` (position rows each of
    its client-level rows expands into)."""
    return holding_weights(src, settings).groupBy("client_id").agg(
        F.sum("holding_rows").alias("holding_rows"),
        F.sum("listed_rows").alias("listed_rows"))


def weighted_profile(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS,
                     extra_staff: dict[str, str] | None = None) -> DataFrame:
    """Client-level rows (stages 1-6) that yield position rows, with
    ``position_rows``, the number each yields. ``extra_staff`` appends more
    columns of the main advisor's staff row, as stored."""
    profile = client_level_stages(src, settings)
    if extra_staff:
        profile = enrich(profile, src.stored("staff"), "main_serv_id", "user_id", extra_staff,
                         hot=hot_table(src.client_advisor, "main_servuserid", settings))
    weights = client_holding_weights(src, settings).where(F.col("listed_rows") > 0)
    weights = weights.select(F.col("client_id").alias("_w_client"),
                             F.col("listed_rows").alias("position_rows"))
    return equi_join(profile, weights, "client_id", "_w_client").drop("_w_client")


def clients_with_positions(src: SourceTables,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct client ids having at least one position row."""
    return weighted_profile(src, settings).select("client_id").distinct()


def _summary(rows: DataFrame, keys: list[str]) -> DataFrame:
    # Collapse to one row per (key, client, account) first: repeats of the
    # hot client or branch are combined before the distinct counts shuffle.
    per_account = rows.groupBy(*keys, "client_id", "fund_account").agg(
        F.sum("position_rows").alias("position_rows"))
    return per_account.groupBy(*keys).agg(
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("fund_account").alias("accounts"),
        F.sum("position_rows").cast("bigint").alias("position_rows"))


def branch_position_summary(src: SourceTables,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per branch: clients, fund accounts and position rows."""
    return _summary(weighted_profile(src, settings), ["client_org_id", "client_org_name"])


def advisor_book_summary(src: SourceTables,
                         settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per main advisor: clients, fund accounts and position rows."""
    return _summary(weighted_profile(src, settings), ["main_serv_id", "main_serv_name"])


def top_position_clients(src: SourceTables, k: int = 100,
                         settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``k`` clients with the most position rows (ties: smaller id)."""
    per_client = weighted_profile(src, settings).groupBy("client_id").agg(
        F.sum("position_rows").cast("bigint").alias("position_rows"),
        F.countDistinct("fund_account").alias("accounts"))
    order = [F.col("position_rows").desc(), F.col("client_id").asc()]
    top = per_client.orderBy(*order).limit(k)
    # The ranking window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "client_id", "position_rows", "accounts")


def _positioned_holdings(src: SourceTables, settings: BuildSettings) -> DataFrame:
    """Per client and code: the position rows it yields, for clients with
    client-level rows and codes found in securities."""
    profile_rows = client_level_stages(src, settings).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_profile_rows"))
    weights = holding_weights(src, settings).where(F.col("listed_rows") > 0)
    joined = equi_join(weights, profile_rows.withColumnRenamed("client_id", "_p_client"),
                       "client_id", "_p_client",
                       hot=hot_table(src.holdings, "client_id", settings), spread="left")
    return joined.select(F.col("stock_code").alias("product_code"), "client_id",
                         (F.col("listed_rows") * F.col("_profile_rows")).alias("position_rows"))


def security_holder_counts(src: SourceTables,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per held code: distinct holding clients and position rows."""
    # Rows are already distinct per (code, client), so counting rows counts
    # clients; partial aggregation absorbs popular codes.
    return _positioned_holdings(src, settings).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("holder_clients"),
        F.sum("position_rows").cast("bigint").alias("position_rows"))


def security_holder_counts_approx(src: SourceTables, relative_sd: float = 0.01,
                                  settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per held code: estimated distinct holding clients.

    HyperLogLog++ sketches are merged map-side, so no (code, client) pairs
    are shuffled: holdings are semi-joined to positioned clients and listed
    codes and each task sends one sketch per code."""
    positioned = weighted_profile(src, settings).select(
        F.col("client_id").alias("_c")).distinct()
    listed = src.securities.select(F.col("stock_code").alias("_s")).where(
        F.col("_s").isNotNull()).distinct()
    held = src.holdings.select("client_id", "stock_code")
    held = held.join(positioned, held.client_id == positioned._c, "left_semi")
    held = held.join(listed, held.stock_code == listed._s, "left_semi")
    return held.groupBy(F.col("stock_code").alias("product_code")).agg(
        F.approx_count_distinct("client_id", relative_sd).cast("double")
        .alias("holder_clients_est"))


def position_join_funnel(src: SourceTables,
                         settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Row counts after each of the eight cumulative joins, in one pass.

    Each account row of stage 1 carries the number of rows it turns into at
    every later stage (products of per-key match counts), so all eight
    counts come from one aggregation and no stage is materialised."""
    factors = stage_factors(src, settings)
    sums = [F.sum(F.col(f"_s{k}")).cast("bigint").alias(f"s{k}") for k in range(1, 9)]
    totals = factors.agg(*sums)
    stack = ", ".join(f"{k}, '{name}', coalesce(s{k}, 0L)"
                      for k, name in enumerate(STAGES, start=1))
    return totals.select(F.expr(f"stack(8, {stack}) AS (stage, stage_name, row_count)")
                         ).select(F.col("stage").cast("int"), "stage_name",
                                  F.col("row_count").cast("bigint"))


def stage_factors(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stage-1 rows (client x account) with ``_s1`` .. ``_s8``: how many
    rows each becomes after stages 1..8."""
    accounts = client_accounts(src).select("client_id", "client_org_id")
    info = _key_counts(src.client_info, "client_id", "_info")
    status = _key_counts(src.client_status, "client_id", "_status")
    orgs = _key_counts(src.organizations, "organization_id", "_org")
    staff = _key_counts(src.staff, "user_id", "_staff")
    advisors = equi_join(src.client_advisor.select("client_id", "main_servuserid"),
                         staff, "main_servuserid", "user_id", how="left",
                         hot=hot_table(src.client_advisor, "main_servuserid", settings))
    adv = advisors.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_adv"),
        F.sum(F.coalesce(F.col("_staff"), F.lit(0))).alias("_adv_staff"))
    hold = client_holding_weights(src, settings)
    per_client = (info.join(adv, "client_id", "full").join(status, "client_id", "full")
                  .join(hold, "client_id", "full"))
    rows = equi_join(accounts, per_client.withColumnRenamed("client_id", "_pc"),
                     "client_id", "_pc", how="left").drop("_pc")
    rows = equi_join(rows, orgs, "client_org_id", "organization_id", how="left",
                     hot=hot_table(src.fund_accounts, "branch_no", settings))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    s2 = z("_info")
    s3 = s2 * z("_org")
    s4 = s3 * z("_adv")
    s5 = s3 * z("_adv_staff")
    s6 = s5 * z("_status")
    s7 = s6 * z("holding_rows")
    s8 = s6 * z("listed_rows")
    return rows.select("client_id", F.lit(1).cast("bigint").alias("_s1"),
                       s2.alias("_s2"), s3.alias("_s3"), s4.alias("_s4"),
                       s5.alias("_s5"), s6.alias("_s6"), s7.alias("_s7"),
                       s8.alias("_s8"))


def dropped_clients(src: SourceTables,
                    settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Registered clients without position rows and the first stage after
    which they have none."""
    per_client = stage_factors(src, settings).groupBy("client_id").agg(
        *[F.sum(f"_s{k}").alias(f"c{k}") for k in range(1, 9)])
    roster = src.client_roster.select("client_id").distinct()
    joined = roster.join(per_client, "client_id", "left")
    stage = F.lit(None).cast("string")
    for k in range(8, 0, -1):
        stage = F.when(F.coalesce(F.col(f"c{k}"), F.lit(0)) == 0,
                       F.lit(STAGES[k - 1])).otherwise(stage)
    return (joined.select("client_id", stage.alias("dropped_at"))
            .where(F.col("dropped_at").isNotNull()))


def duplicate_lookup_keys(src: SourceTables,
                          settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients with two or more contact or status rows, and whether the
    snapshot build would fail on them."""
    positioned = clients_with_positions(src, settings).select(
        F.col("client_id").alias("_pc"), F.lit(True).alias("_in"))
    parts = []
    for name, table in (("client_info", src.client_info),
                        ("client_status", src.client_status)):
        dups = (_key_counts(table, "client_id", "row_count")
                .where(F.col("row_count") >= 2)
                .select(F.lit(name).alias("lookup"), "client_id", "row_count"))
        parts.append(dups)
    dups = parts[0].unionByName(parts[1])
    joined = equi_join(dups, positioned, "client_id", "_pc", how="left")
    return joined.select("lookup", "client_id", F.col("row_count").cast("bigint"),
                         F.coalesce(F.col("_in"), F.lit(False)).alias("in_result"))


def team_string_width_check(src: SourceTables, max_bytes: int | None = None,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients whose team strings exceed the column width in UTF-8 bytes,
    and whether the snapshot build would fail on them."""
    limit = settings.team_string_bytes if max_bytes is None else max_bytes
    wide = team_string_widths(src, settings).where((F.col("user_id_bytes") > limit) | (F.col("login_id_bytes") > limit)
        | (F.col("user_name_bytes") > limit))
    positioned = clients_with_positions(src, settings).select(
        F.col("client_id").alias("_pc"), F.lit(True).alias("_in"))
    joined = equi_join(wide, positioned, "client_id", "_pc", how="left")
    return joined.select("client_id", "user_id_bytes", "login_id_bytes", "user_name_bytes",
                         F.coalesce(F.col("_in"), F.lit(False)).alias("in_result"))


def inactive_main_advisors(src: SourceTables,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Positioned clients whose main advisor's record is not active."""
    rows = weighted_profile(src, settings, extra_staff={"_rec_status": "rec_status"})
    inactive = rows.where(~F.coalesce(F.col("_rec_status") == F.lit(settings.active_code),
                                      F.lit(False)))
    return inactive.groupBy("client_id", "main_serv_id",
                            F.col("_rec_status").alias("rec_status")).agg(
        F.sum("position_rows").cast("bigint").alias("position_rows"))


def orphan_references(src: SourceTables) -> DataFrame:
    """Referencing values that match no row of the referenced table, with
    the number of rows carrying each. Values are counted per value first,
    so a value held by a third of a table is one row in the anti-join."""
    holdings = src.stored("holdings")
    checks = [
        ("fund_accounts.client_id", src.fund_accounts, "client_id",
         src.client_roster, "client_id"),
        ("fund_accounts.branch_no", src.fund_accounts, "branch_no",
         src.organizations, "organization_id"),
        ("client_advisor.main_servuserid", src.client_advisor, "main_servuserid",
         src.staff, "user_id"),
        ("service_relations.user_id", src.service_relations, "user_id",
         src.staff, "user_id"),
        ("holdings.fund_account", holdings, "fund_account",
         src.fund_accounts, "fund_account"),
        ("holdings.stock_code", holdings, "stock_code",
         src.stored("securities"), "stock_code"),
    ]
    parts = []
    for name, table, col, target, tcol in checks:
        values = _key_counts(table, col, "row_count")
        known = target.select(F.col(tcol).alias("_t")).where(F.col("_t").isNotNull()).distinct()
        missing = values.join(known, values[col] == known["_t"], "left_anti")
        parts.append(missing.select(F.lit(name).alias("source"),
                                    F.col(col).cast("string").alias("value"),
                                    F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------- team reports

def staff_team_load(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per active staff member: clients served and relation rows."""
    per_pair = active_team_relations(src, settings).groupBy(
        "user_id", "user_name", "client_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_pair.groupBy("user_id", "user_name").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("_rows").cast("bigint").alias("relation_rows"))


def repeated_team_members(src: SourceTables,
                          settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(client, staff member) pairs listed two or more times."""
    return (active_team_relations(src, settings).groupBy("client_id", "user_id")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def teams_without_logins(src: SourceTables,
                         settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients whose team has no usable login at all."""
    sep = settings.separator
    pairs = active_team_relations(src, settings)
    per_client = pairs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("member_rows"),
        F.count("login_id").alias("_logins"))
    empty = per_client.where(F.col("_logins") == 0)
    teams = service_team_rollup(src, settings).where(F.col("login_id_str") == sep + sep)
    joined = empty.join(teams, "client_id")
    return joined.select("client_id", F.col("member_rows").cast("bigint"), "user_id_str")


# ------------------------------------------------------ single-table jobs

def one_contact_per_client(src: SourceTables) -> DataFrame:
    """One whole client_info row per client: the most recently modified,
    ties broken by the remaining columns so the choice is repeatable."""
    order = [F.col("modify_time").desc_nulls_last(), F.col("client_name").asc_nulls_last(),
             F.col("phonecode").asc_nulls_last(), F.col("email").asc_nulls_last()]
    return first_per_key(src.client_info, "client_id", order).select(
        "client_id", "client_name", "phonecode", "email", "modify_time")


# ----------------------------------------------------- data-quality reports

def stale_holding_positions(src: SourceTables,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Positioned clients whose position rows come partly from holdings rows
    dated before the table's latest position date (stale rows that still
    count in the build). Per client: the stale listed holdings rows, the
    position rows they yield, and the oldest stale date."""
    latest = src.holdings.agg(F.max("init_date")).first()[0]
    if latest is None:
        return src.holdings.sparkSession.createDataFrame(
            [], "client_id bigint, stale_rows bigint, stale_position_rows bigint, "
                "oldest_init_date timestamp_ntz")
    day = timestamp_literal(latest).cast("date").cast("timestamp_ntz")
    stale = src.holdings.where(F.col("init_date") < day).select(
        "client_id", F.col("stock_code").alias("_code"), "init_date")
    sec = _key_counts(src.securities, "stock_code", "_sec_rows")
    listed = equi_join(stale, sec, "_code", "stock_code",
                       hot=hot_table(src.holdings, "stock_code", settings))
    per_client = listed.groupBy("client_id").agg(
        F.sum("_sec_rows").alias("stale_rows"),
        F.min("init_date").alias("oldest_init_date"))
    profile_rows = client_level_stages(src, settings).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_profile_rows"))
    joined = per_client.join(profile_rows, "client_id")
    return joined.select("client_id", F.col("stale_rows").cast("bigint"),
                         (F.col("stale_rows") * F.col("_profile_rows")).cast("bigint")
                         .alias("stale_position_rows"), "oldest_init_date")


def branch_client_coverage(src: SourceTables,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per known branch: registered clients with an account there, and how
    many of them get position rows through an account there."""
    accounts = client_accounts(src).select("client_id", "client_org_id").where(
        F.col("client_org_id").isNotNull())
    orgs = src.organizations.select(F.col("organization_id").alias("client_org_id"),
                                    F.col("organization_name").alias("client_org_name"))
    registered = (accounts.join(orgs, "client_org_id").groupBy("client_org_id", "client_org_name")
                  .agg(F.countDistinct("client_id").alias("registered_clients")))
    positioned = (weighted_profile(src, settings).groupBy("client_org_id")
                  .agg(F.countDistinct("client_id").alias("positioned_clients")))
    out = registered.join(positioned, "client_org_id", "left")
    return out.select("client_org_id", "client_org_name", "registered_clients",
                      F.coalesce(F.col("positioned_clients"), F.lit(0)).cast("bigint")
                      .alias("positioned_clients"))
