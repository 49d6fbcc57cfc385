"""Split the source tables into clean copies and rows set aside.

A row is set aside for the first of these reasons that applies:

* ``repeat``: an equal row stays;
* ``unmatched``: it refers to nothing, or to a row that does not exist, so the
  position build would drop it;
* ``superseded``: the client has a later row in a table that should hold one
  row per client. Such rows make the build fail or multiply its result.

Text is compared as stored. Every source row ends in exactly one of the two."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwide.operators.skew import equi_join
from snapwide.plans.positions import DEFAULT_SETTINGS, BuildSettings, hot_table
from snapwide.session import new_stage_path
from snapwide.sources.storage import create_table_as
from snapwide.sources.tables import SOURCE_SCHEMAS, SourceTables, table_path

# Column of a table -> the table and column that it refers to.
_CLIENT = {"client_id": ("client_roster", "client_id")}
REFERENCES = {
    "fund_accounts": _CLIENT | {"branch_no": ("organizations", "organization_id")},
    "client_info": _CLIENT,
    "client_advisor": _CLIENT | {"main_servuserid": ("staff", "user_id")},
    "client_status": _CLIENT,
    "holdings": _CLIENT | {"stock_code": ("securities", "stock_code")},
    "service_relations": _CLIENT | {"user_id": ("staff", "user_id")},
}
# Tables with one row per client, and the column that tells the latest.
LATEST = {"client_info": "modify_time", "client_advisor": "update_time", "client_status": "index_date"}


def judged_rows(src: SourceTables, name: str, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The distinct rows of a table with ``_copies``, how often each occurs, and
    ``_reason``, why it is set aside (NULL: it stays)."""
    table = src.stored(name)
    columns = table.columns
    rows = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    matched = F.lit(True)
    for k, (col, (other, key)) in enumerate(REFERENCES.get(name, {}).items()):
        known = src.stored(other).select(F.col(key).alias(f"_key{k}")).distinct().withColumn(f"_known{k}", F.lit(True))
        rows = equi_join(rows, known, col, f"_key{k}", how="left", hot=hot_table(table, col, settings))
        matched = matched & F.col(f"_known{k}").isNotNull()
    rows = rows.select(*columns, "_copies", F.when(~matched, "unmatched").alias("_reason"))
    if name in LATEST:
        # Of tied rows the greatest stays, so that one does.
        value = F.struct(LATEST[name], *columns)
        last = rows.where("_reason is null").groupBy(F.col("client_id").alias("_client")).agg(F.max(value).alias("_last"))
        rows = equi_join(rows, last, "client_id", "_client", how="left").withColumn(
            "_reason", F.when(F.col("_reason").isNull() & ~value.eqNullSafe(F.col("_last")), "superseded")
            .otherwise(F.col("_reason")))
    return rows.select(*columns, "_copies", "_reason")


def clean_sources(src: SourceTables, root: str, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write each table's clean copy to ``root``/clean, from where the jobs can
    read it like the original, and the rows set aside, whole and with their
    ``reason``, to ``root``/aside.

    Returns the number of rows set aside (``row_count``) per ``source_table``,
    ``reason`` and ``row_key``, the row's first column as a string."""
    counts = []
    for name, schema in SOURCE_SCHEMAS.items():
        rows = judged_rows(src, name, settings)
        judged = create_table_as(rows, new_stage_path(rows.sparkSession, f"judged-{name}"))
        columns = schema.fieldNames()
        create_table_as(judged.where("_reason is null").select(*columns), table_path(f"{root}/clean", name))
        repeats = (judged.where("_copies > 1").withColumn("_copy", F.explode(F.expr("sequence(2, _copies)")))
                   .select(*columns, F.lit("repeat").alias("reason")))
        others = judged.where("_reason is not null").select(*columns, F.col("_reason").alias("reason"))
        aside = create_table_as(repeats.unionByName(others), table_path(f"{root}/aside", name))
        counts.append(aside.groupBy(F.lit(name).alias("source_table"), "reason",
                                    F.col(columns[0]).cast("string").alias("row_key"))
                      .agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)
