"""The 60-column client-position table and schema widening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()
_DEC = T.DecimalType(19, 2)

# The joined position columns, in table order, with their sources.
BASE_FIELDS: list[tuple[str, T.DataType]] = [
    ("client_id", _B), ("fund_account", _B), ("client_org_id", _B),
    ("open_date", _TS), ("client_name", _S), ("client_telephone", _S),
    ("client_email", _S), ("client_org_name", _S), ("main_serv_org_id", _B),
    ("main_serv_org_name", _S), ("main_serv_id", _B), ("main_serv_hrid", _S),
    ("main_serv_name", _S), ("main_serv_telephone", _S), ("is_available", _S),
    ("product_code", _S), ("product_name", _S),
]

TEAM_COLUMNS = ["user_id_str", "login_id_str", "user_name_str"]

# Added columns in table order. Declared widths are in bytes; the team
# strings are checked against theirs, the rest are never filled here.
ADDED_FIELDS: list[tuple[str, T.DataType]] = (
    [(c, _S) for c in TEAM_COLUMNS]
    + [(f"quota_{i}", _DEC) for i in range(1, 11)]
    + [(f"quota_name_{i}", _S) for i in range(1, 11)]
    + [(f"extend_value_{i}", _S) for i in range(1, 6)]
    + [(f"extend_key_{i}", _S) for i in range(1, 6)]
    + [("operate_type", _S), ("batch_id", _B), ("elasticsearch_id", _B),
       ("elasticsearch_tag", _S), ("elasticsearch_tag_name", _S),
       ("create_time", _TS), ("update_time", _TS), ("batch_sub_id", _B),
       ("extend_value_6", _S), ("extend_key_6", _S)]
)

TEAM_STRING_BYTES = 1000

BASE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BASE_FIELDS])
POSITION_SCHEMA = T.StructType([T.StructField(n, t, True)
                                for n, t in BASE_FIELDS + ADDED_FIELDS])
BASE_COLUMNS = BASE_SCHEMA.fieldNames()
POSITION_COLUMNS = POSITION_SCHEMA.fieldNames()
TEAM_SCHEMA = T.StructType([T.StructField("client_id", _B, True)]
                           + [T.StructField(c, _S, True) for c in TEAM_COLUMNS])


def add_null_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Append the fields of ``schema`` that ``df`` lacks, NULL and typed."""
    missing = {f.name: F.lit(None).cast(f.dataType)
               for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in its order and types; absent ones NULL."""
    return add_null_columns(df, schema).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
