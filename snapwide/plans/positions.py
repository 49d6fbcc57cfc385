"""The client-position build.

Ten source tables go in; one row per client x fund account x held security
comes out, enriched with contact, branch, main advisor, status and security
name, then widened to 60 columns, numbered, batched, stamped and given the
client's service team.

Plan shape. Every lookup keyed by client (accounts, contact, advisor,
status, team) is joined first, so these joins share one hash partitioning on
``client_id`` and only the lookup sides are shuffled. Branch and advisor
names follow. Security names are joined to the narrow holdings rows, and the
fan-out of holdings over a client's accounts, which multiplies rows, comes
last, so the wide rows are never shuffled before numbering. All joins are
inner equi-joins (inner joins commute, so the order does not change the
result); NULL keys never match and nothing is de-duplicated. Keys that
carry a large share of rows (the omnibus client, the shared service desk, a
big branch, popular securities) are split by :mod:`snapwide.operators.skew`,
so no task receives one key's whole share. Small dimension tables are
broadcast by Spark's size-checked join selection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwide.functions.expressions import enforce_width, guard_single
from snapwide.operators.numbering import assign_chunks, assign_lanes, running_totals
from snapwide.operators.relational import enrich, group_listagg
from snapwide.operators.schema import (BASE_COLUMNS, BASE_SCHEMA, POSITION_SCHEMA,
                                       TEAM_COLUMNS, TEAM_SCHEMA, TEAM_STRING_BYTES,
                                       conform)
from snapwide.operators.skew import SkewSettings, equi_join, hot_keys
from snapwide.operators.updates import stamp_audit
from snapwide.session import new_stage_path
from snapwide.sources.tables import SourceTables

PROFILE_SCHEMA = T.StructType(BASE_SCHEMA.fields[:15])
PROFILE_COLUMNS = PROFILE_SCHEMA.fieldNames()


@dataclass(frozen=True)
class BuildSettings:
    """Parameters of the build; the defaults are those of the daily job.

    ``member_code`` and ``active_code`` select team members (relation type)
    and active staff (record status). ``skew`` controls hot-key splitting;
    ``None`` leaves skew to adaptive execution alone. ``piece_rows`` bounds
    how many holdings of one client meet its accounts in one place.
    """

    chunk_size: int = 10_000
    lanes: int = 8
    member_code: str = "2"
    active_code: str = "1"
    separator: str = "|"
    team_string_bytes: int = TEAM_STRING_BYTES
    operate_type: str = "1"
    piece_rows: int = 100_000
    skew: SkewSettings | None = field(default_factory=SkewSettings)


DEFAULT_SETTINGS = BuildSettings()


def hot_table(df: DataFrame, key: str, settings: BuildSettings) -> DataFrame | None:
    """Hot keys of ``df[key]`` under ``settings.skew``; ``None`` when off."""
    return hot_keys(df, key, settings.skew) if settings.skew else None


# ---------------------------------------------------------------- teams

def active_team_relations(src: SourceTables,
                          settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Team-member relations paired with their active staff record:
    ``client_id, user_id, login_id, user_name``. Repeated relation rows
    repeat; unknown staff, other codes and padded codes drop out."""
    relations = src.coded("service_relations", {"user_relatype": settings.member_code})
    staff = src.coded("staff", {"rec_status": settings.active_code}).select(
        "user_id", "login_id", "user_name")
    return enrich(relations.select("client_id", "user_id"), staff, "user_id",
                  "user_id", {"login_id": "login_id", "user_name": "user_name"},
                  hot=hot_table(src.service_relations, "user_id", settings))


def team_strings(pairs: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS,
                 precount: bool = True) -> DataFrame:
    """Per client, ``|``-wrapped lists of member ids, logins and names.

    With ``precount`` repeated pairs are first counted per (client, member),
    a map-side combined aggregate, so each client's group holds one row per
    distinct member. (A stream keeps one aggregation and skips it.)
    Elements are ordered by user id (numerically), NULL and empty logins and
    names are skipped, and values are neither trimmed nor escaped."""
    values = {"user_id_str": F.col("user_id"), "login_id_str": F.col("login_id"),
              "user_name_str": F.col("user_name")}
    sep = settings.separator
    if precount:
        members = pairs.groupBy("client_id", "user_id", "login_id", "user_name").agg(
            F.count(F.lit(1)).alias("_copies"))
        teams = group_listagg(members, ["client_id"], values, sep=sep,
                              order_by=["user_id"], wrap=sep, repeat_col="_copies")
    else:
        teams = group_listagg(pairs, ["client_id"], values, sep=sep,
                              order_by=["user_id"], wrap=sep)
    return conform(teams, TEAM_SCHEMA)


def service_team_rollup(src: SourceTables,
                        settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per client with at least one active team member."""
    return team_strings(active_team_relations(src, settings), settings)


def team_string_widths(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per client, how many UTF-8 bytes each of its team strings takes:
    ``user_id_bytes``, ``login_id_bytes`` and ``user_name_bytes``. They are
    added up from the members' values; no string is built."""
    sep = len(settings.separator.encode())

    def width(col: str) -> Column:
        members = F.greatest(F.count(col), F.lit(1))
        size = F.coalesce(F.sum(F.octet_length(F.col(col).cast("string"))), F.lit(0))
        return (size + (members + 1) * sep).cast("bigint").alias(f"{col}_bytes")

    return active_team_relations(src, settings).groupBy("client_id").agg(
        width("user_id"), width("login_id"), width("user_name"))


# ------------------------------------------------------------- accounts

def client_accounts(src: SourceTables) -> DataFrame:
    """Stage 1: one row per registered client x fund account."""
    return enrich(src.client_roster.select("client_id"), src.fund_accounts,
                  "client_id", "client_id",
                  {"fund_account": "fund_account", "client_org_id": "branch_no",
                   "open_date": "open_date"})


def _counted_lookup(table: DataFrame, columns: dict[str, str], count_col: str) -> DataFrame:
    """One row per client with the number of rows it has. Values of a client
    with several rows are not used: a build that reaches such a client
    fails."""
    return table.groupBy("client_id").agg(
        F.count(F.lit(1)).alias(count_col),
        *[F.any_value(F.col(src)).alias(out) for out, src in columns.items()])


_CONTACT = {"client_name": "client_name", "client_telephone": "phonecode",
            "client_email": "email"}
_STATUS = {"is_available": "valid_client"}
INFO_ROWS, STATUS_ROWS = "_client_info_rows", "_client_status_rows"


def client_level_stages(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS,
                        strict: bool = False, teams: DataFrame | None = None,
                        upto: int = 6) -> DataFrame:
    """Stages 1-6 (accounts, contact, branch, advisor id, advisor, status).

    With ``strict``, contact and status are taken as single-row lookups that
    carry their row count (``_client_info_rows``, ``_client_status_rows``)
    instead of multiplying rows, for the build that must fail on repeats.
    ``teams`` is left-joined on client when given. ``upto`` stops after that
    stage in the order above, to inspect a prefix of the build."""
    df = client_accounts(src)
    extra: list[str] = []
    if upto >= 2:
        if strict:
            info = _counted_lookup(src.client_info, _CONTACT, INFO_ROWS)
            df = enrich(df, info, "client_id", "client_id",
                        {**{k: k for k in _CONTACT}, INFO_ROWS: INFO_ROWS})
            extra.append(INFO_ROWS)
        else:
            df = enrich(df, src.client_info, "client_id", "client_id", _CONTACT)
    if upto >= 4:
        df = enrich(df, src.client_advisor, "client_id", "client_id",
                    {"main_serv_id": "main_servuserid"})
    if upto >= 6:
        if strict:
            status = _counted_lookup(src.client_status, _STATUS, STATUS_ROWS)
            df = enrich(df, status, "client_id", "client_id",
                        {"is_available": "is_available", STATUS_ROWS: STATUS_ROWS})
            extra.append(STATUS_ROWS)
        else:
            df = enrich(df, src.client_status, "client_id", "client_id", _STATUS)
    if teams is not None:
        team_cols = teams.select(F.col("client_id").alias("_team_client"),
                                 *TEAM_COLUMNS)
        df = equi_join(df, team_cols, "client_id", "_team_client",
                       how="left").drop("_team_client")
        extra += TEAM_COLUMNS
    if upto >= 3:
        df = enrich(df, src.organizations, "client_org_id", "organization_id",
                    {"client_org_name": "organization_name",
                     "main_serv_org_id": "organization_id",
                     "main_serv_org_name": "organization_name"},
                    hot=hot_table(src.fund_accounts, "branch_no", settings))
    if upto >= 5:
        df = enrich(df, src.staff, "main_serv_id", "user_id",
                    {"main_serv_hrid": "login_id", "main_serv_name": "user_name",
                     "main_serv_telephone": "phonecode"},
                    hot=hot_table(src.client_advisor, "main_servuserid", settings))
    present = [c for c in PROFILE_COLUMNS if c in df.columns]
    return df.select(*present, *extra)


def client_account_profile(src: SourceTables,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 15 enrichment columns per client x fund account, before the
    holdings fan-out."""
    return conform(client_level_stages(src, settings), PROFILE_SCHEMA)


# ------------------------------------------------------------ positions

COPIES = "_copies"


def listed_holdings(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS,
                    hot: DataFrame | None = None, counted: bool = True) -> DataFrame:
    """Holdings whose code is on the security master, with its name:
    ``client_id, product_code, product_name`` and in ``_copies`` how many
    position rows each row gives per account. A code listed on two markets
    counts twice; a code with a trailing blank matches nothing.

    Equal holdings of a client are counted before any join, so a client has one
    row per code, however often it holds it. (A stream cannot count ahead and
    keeps one row each, with ``counted`` off.) Security names are joined to
    these narrow rows, so the wide position rows never need a shuffle by code.
    Popular codes are spread over sub-keys (``hot``: hot codes; found from
    ``src`` when not given)."""
    held = src.holdings.select("client_id", F.col("stock_code").alias("product_code"))
    securities = src.securities
    if counted:
        held = (held.where("client_id is not null and product_code is not null")
                .groupBy("client_id", "product_code").agg(F.count(F.lit(1)).alias("_held")))
        securities = securities.groupBy("stock_code", "stock_name").agg(F.count(F.lit(1)).alias("_listed"))
    else:
        held, securities = held.withColumn("_held", F.lit(1)), securities.withColumn("_listed", F.lit(1))
    if hot is None:
        hot = hot_table(src.holdings, "stock_code", settings)
    return (enrich(held, securities, "product_code", "stock_code",
                   {"product_name": "stock_name", "_listed": "_listed"}, hot=hot, spread="left")
            .select("client_id", "product_code", "product_name",
                    (F.col("_held") * F.col("_listed")).cast("bigint").alias(COPIES)))


def cut_copies(listed: DataFrame, most: int) -> DataFrame:
    """Cut rows that stand for more than ``most`` equal ones into pieces that
    stand for at most that many; ``_piece`` numbers a row's pieces."""
    last = F.expr(f"({COPIES} - 1) div {most}")
    left = F.col(COPIES) - F.col("_piece") * most
    return (listed.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
            .withColumn(COPIES, F.least(left, F.lit(most).cast("bigint"))))


def join_holdings(profile: DataFrame, listed: DataFrame, src: SourceTables,
                  settings: BuildSettings = DEFAULT_SETTINGS,
                  hot: DataFrame | None = None) -> DataFrame:
    """The fan-out: every listed holding of the client, whatever its fund
    account, so a accounts and h holdings give a x h rows. The omnibus
    client's holdings are spread over sub-keys and its few account rows
    copied to each (``hot``: hot clients; found from ``src`` when not
    given). Equal holdings travel as counted pieces of bounded size and become
    rows after the join."""
    if hot is None:
        hot = hot_table(src.holdings, "client_id", settings)
    right = cut_copies(listed, settings.piece_rows).withColumnRenamed("client_id", "_holder")
    joined = equi_join(profile, right, "client_id", "_holder", hot=hot, spread="right")
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES))))
            .drop("_holder", "_piece", COPIES, "_copy"))


def position_rows(profile: DataFrame, src: SourceTables,
                  settings: BuildSettings = DEFAULT_SETTINGS,
                  hot_clients: DataFrame | None = None,
                  hot_codes: DataFrame | None = None, counted: bool = True) -> DataFrame:
    """Client-level rows joined with their listed holdings (stages 7-8).
    Hot clients and codes are found from ``src`` unless given, as a stream
    must, whose holdings cannot be counted ahead."""
    listed = listed_holdings(src, settings, hot_codes, counted)
    return join_holdings(profile, listed, src, settings, hot_clients)


def position_base_join(src: SourceTables,
                       settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 17 joined position columns, repeats kept."""
    return conform(position_rows(client_level_stages(src, settings), src, settings),
                   BASE_SCHEMA)


# ------------------------------------------------------------- snapshot

def widen_positions(numbered: DataFrame, run_ts: dt.datetime | Column | None,
                    settings: BuildSettings = DEFAULT_SETTINGS,
                    batch_mode: str = "derived") -> DataFrame:
    """From numbered rows (base columns, team strings, ``elasticsearch_id``)
    to the 60-column table: chunks, lanes, audit stamp, NULL placeholders.

    ``batch_mode="derived"`` deals chunks into lanes. ``"as_written"``
    evaluates the lane from the chunk column as it stood before this update,
    when it was still NULL, so every lane is NULL: the layout some existing
    loaders expect."""
    if batch_mode not in ("derived", "as_written"):
        raise ValueError(f"batch_mode must be 'derived' or 'as_written', not {batch_mode!r}")
    df = assign_chunks(numbered, "elasticsearch_id", settings.chunk_size, "batch_sub_id")
    if batch_mode == "derived":
        df = assign_lanes(df, "batch_sub_id", settings.lanes, "batch_id")
    else:
        df = df.withColumn("batch_id", F.lit(None).cast("bigint"))
    df = stamp_audit(df, run_ts, settings.operate_type)
    return conform(df, POSITION_SCHEMA)


def _guards(settings: BuildSettings) -> dict[str, Column]:
    """The build's failure rules, attached to the values they concern."""
    width = settings.team_string_bytes
    return {"client_email": guard_single("client_email", INFO_ROWS, "client_info"),
            "is_available": guard_single("is_available", STATUS_ROWS, "client_status"),
            **{c: enforce_width(c, width, c) for c in TEAM_COLUMNS}}


def guarded_positions(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Base columns and team strings of every position row, with the build's
    failure rules attached to the values: a client with several contact or
    status rows, or a team string wider than its column, fails the query
    that produces these rows. Only rows that survive every join are checked,
    so repeats of clients without positions pass."""
    teams = service_team_rollup(src, settings)
    profile = client_level_stages(src, settings, strict=True, teams=teams)
    return position_rows(profile, src, settings).withColumns(_guards(settings)).select(*BASE_COLUMNS, *TEAM_COLUMNS)


# What names a position apart from details that may change: names, contacts,
# status and team.
IDENTITY = ["client_id", "fund_account", "client_org_id", "open_date", "main_serv_id", "product_code", "product_name"]
COPY_NO = "_copy_no"


@dataclass(frozen=True)
class PositionParts:
    """What a set of position rows is made of, stored and ranked within each
    client: its account rows and its counted holdings, and per client the number
    of holdings (``_holdings``) and of position rows (``_rows``). ``more`` names
    columns beyond those of a position."""

    accounts: DataFrame
    held: DataFrame
    sizes: DataFrame
    more: tuple[str, ...] = ()


def position_parts(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS,
                   per_account: dict[str, Column] | None = None,
                   per_holding: dict[str, Column] | None = None) -> PositionParts:
    """Store the parts of all position rows. ``per_account`` and ``per_holding``
    add columns made from an account row or a holding alone."""
    per_account, per_holding = per_account or {}, per_holding or {}

    def staged(df: DataFrame, label: str) -> DataFrame:
        path = new_stage_path(df.sparkSession, label)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def ranked(columns: list[str]) -> WindowSpec:
        return Window.partitionBy("client_id").orderBy(*[F.col(c).asc_nulls_first() for c in columns])

    teams = service_team_rollup(src, settings)
    by_row = ranked(PROFILE_COLUMNS[1:])
    named = [c for c in IDENTITY[1:] if c in PROFILE_COLUMNS]
    by_name = Window.partitionBy("client_id", *named).orderBy(*[F.col(c).asc_nulls_first() for c in PROFILE_COLUMNS])
    # Equal account rows share ``_rank`` and are told apart by ``_twin``.
    profile = staged(
        client_level_stages(src, settings, strict=True, teams=teams).withColumns({
            "_rank": F.rank().over(by_row) - 1, "_twin": F.row_number().over(by_row) - F.rank().over(by_row),
            "_twins": F.count(F.lit(1)).over(by_row.rangeBetween(Window.currentRow, Window.currentRow)),
            "_namesake": F.row_number().over(by_name) - 1, **per_account}), "accounts")
    earlier = ranked(["product_code", "product_name"]).rowsBetween(Window.unboundedPreceding, -1)
    held = staged(listed_holdings(src, settings).withColumns({
        "_before": F.coalesce(F.sum(COPIES).over(earlier), F.lit(0)), **per_holding}), "holdings")
    sizes = (profile.groupBy("client_id").agg(F.count(F.lit(1)).alias("_accounts"))
             .join(held.groupBy("client_id").agg(F.sum(COPIES).alias("_holdings")), "client_id")
             .select("client_id", "_holdings", (F.col("_accounts") * F.col("_holdings")).alias("_rows")))
    return PositionParts(profile, held, sizes, (*per_account, *per_holding))


def pair_positions(parts: PositionParts, clients: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The position rows of ``parts``, numbered from ``_first`` of their client in
    ``clients``. The failure rules are checked here, before any row is made."""
    accounts = parts.accounts.join(clients.select("client_id", "_holdings", "_first"), "client_id")
    accounts.agg(*[F.count(check) for check in _guards(settings).values()]).collect()
    return _pair_up(accounts, parts.held, settings, parts.more)


def numbered_positions(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS,
                       per_account: dict[str, Column] | None = None,
                       per_holding: dict[str, Column] | None = None) -> DataFrame:
    """The rows of :func:`guarded_positions` with ``elasticsearch_id``, which
    numbers them 1..N in the order of the base columns, and ``_copy_no``, which
    tells rows apart that agree in ``IDENTITY``.

    Neither takes a sort or a shuffle of the position rows. The account rows
    and the counted holdings, both narrow against the result, are ranked within
    their client and stored. A client's rows are all pairs of the two, so their
    number follows from the two counts, and each id from a running total over
    the clients and the ranks. The pairs are made last, in pieces of at most
    ``piece_rows`` holdings of one client, and written once by the caller."""
    parts = position_parts(src, settings, per_account, per_holding)
    return pair_positions(parts, running_totals(parts.sizes, "client_id", "_rows", "_first"), settings)


def cut_holdings(held: DataFrame, most: int) -> DataFrame:
    """Cut each client's holdings, in their order, into pieces (``_piece``) of
    ``most`` position rows per account. A row whose copies reach over several
    pieces is repeated in each, with its share from ``_from`` to ``_to``."""
    end = F.col("_before") + F.col(COPIES)
    start = F.col("_piece") * most
    return (held.withColumn("_piece", F.explode(F.sequence(
                F.expr(f"_before div {most}"), F.expr(f"(_before + {COPIES} - 1) div {most}"))))
            .withColumns({"_from": F.greatest(F.col("_before"), start) - F.col("_before"),
                          "_to": F.least(end, start + most) - F.col("_before") - 1}))


def _pair_up(profile: DataFrame, held: DataFrame, settings: BuildSettings, more: tuple[str, ...]) -> DataFrame:
    most = settings.piece_rows
    left = (profile
            .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_holdings - 1) div {most}"))))
            .withColumn("_place", F.struct("client_id", "_piece")).drop("_piece"))
    right = cut_holdings(held, most).withColumn("_place", F.struct("client_id", "_piece")).drop("client_id", "_piece")
    number = (F.col("_first") + F.col("_rank") * F.col("_holdings") + F.col("_before") * F.col("_twins")
              + F.col("_twin") * F.col(COPIES) + F.col("_copy") + 1)
    # The inputs are small against the rows that they give, so adaptive execution
    # must not merge partitions by the inputs' size.
    tasks = int(profile.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (left.repartition(tasks, "_place").join(right.repartition(tasks, "_place"), "_place")
            .withColumn("_copy", F.explode(F.sequence("_from", "_to")))
            .select(*BASE_COLUMNS, *TEAM_COLUMNS, *more, number.cast("bigint").alias("elasticsearch_id"),
                    (F.col("_namesake") * F.col(COPIES) + F.col("_copy")).cast("bigint").alias(COPY_NO)))


def client_position_snapshot(src: SourceTables, run_ts: dt.datetime | Column | None = None,
                             settings: BuildSettings = DEFAULT_SETTINGS,
                             batch_mode: str = "derived") -> DataFrame:
    """The daily 60-column client-position table.

    Ids follow the order of the 17 base columns, so equal inputs give equal
    ids. When this function is called, the inputs of the last join are stored
    and the failure checks run; the rows are made when the result is read."""
    return sized_position_snapshot(src, run_ts, settings, batch_mode)[0]


def sized_position_snapshot(src: SourceTables, run_ts: dt.datetime | Column | None = None,
                            settings: BuildSettings = DEFAULT_SETTINGS,
                            batch_mode: str = "derived") -> tuple[DataFrame, DataFrame]:
    """:func:`client_position_snapshot` and how many rows each client has in it
    (``client_id, _rows``), which is known before any of them is made."""
    parts = position_parts(src, settings)
    clients = running_totals(parts.sizes, "client_id", "_rows", "_first")
    rows = widen_positions(pair_positions(parts, clients, settings), run_ts, settings, batch_mode)
    return rows, clients.select("client_id", "_rows")
