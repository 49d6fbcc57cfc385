"""Scans of the brokerage source tables.

Each source is read with its declared schema. Only the declared columns are
selected, so Parquet column pruning and filter pushdown reach the scan, and
every empty string reads as NULL, which is how the source database stores
an empty text value. Other text, blanks included, is kept exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()
_DEC = T.DecimalType(19, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared schema of every source table, in stored column order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "client_roster": _schema(("client_id", _B), ("client_kind", _S),
                             ("register_time", _TS)),
    "fund_accounts": _schema(("client_id", _B), ("fund_account", _B),
                             ("branch_no", _B), ("open_date", _TS),
                             ("main_flag", _S), ("account_status", _S)),
    "client_info": _schema(("client_id", _B), ("client_name", _S),
                           ("phonecode", _S), ("email", _S),
                           ("modify_time", _TS)),
    "organizations": _schema(("organization_id", _B), ("organization_name", _S),
                             ("parent_id", _B), ("org_level", _S)),
    "client_advisor": _schema(("client_id", _B), ("main_servuserid", _B),
                              ("update_time", _TS)),
    "staff": _schema(("user_id", _B), ("login_id", _S), ("user_name", _S),
                     ("phonecode", _S), ("rec_status", _S), ("branch_no", _B)),
    "client_status": _schema(("client_id", _B), ("valid_client", _S),
                             ("index_date", _TS)),
    "holdings": _schema(("client_id", _B), ("fund_account", _B),
                        ("exchange_type", _S), ("stock_account", _S),
                        ("stock_code", _S), ("current_amount", _DEC),
                        ("market_value", _DEC), ("init_date", _TS),
                        ("update_time", _TS)),
    "securities": _schema(("stock_code", _S), ("exchange_type", _S),
                          ("stock_name", _S), ("stock_type", _S),
                          ("list_date", _TS)),
    "service_relations": _schema(("client_id", _B), ("user_id", _B),
                                 ("user_relatype", _S), ("begin_date", _TS)),
}

# The change feed of positions: a holdings row after each change.
CHANGE_SCHEMA = _schema(("change_id", _B), ("removed", _S),
                        *[(f.name, f.dataType) for f in SOURCE_SCHEMAS["holdings"].fields])


def _declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _normalise(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    """Path of source table ``name``'s main file inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(name: str) -> str:
    """File-name pattern of a table: ``<name>.parquet`` plus the files added
    later as ``<name>-<part>.parquet``."""
    return f"{{{name}.parquet,{name}-*.parquet}}"


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored rows of one source table, declared columns only, before
    empty strings are read as NULL."""
    schema = SOURCE_SCHEMAS[name]
    raw = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table_files(name)}")
    return _declared(raw, schema)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table: its main file (or folder) and any added parts."""
    return _normalise(scan_source(spark, folder, name), SOURCE_SCHEMAS[name])


def read_source_stream(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one source table as a stream of new files.

    The file source watches this table's paths: ``<name>.parquet``, a file or
    a folder of part files, and, as they arrive, ``<name>-<part>.parquet``.
    """
    schema = SOURCE_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(f"{folder.rstrip('/')}/{table_files(name)}")
    return _normalise(raw, schema)


def read_changes_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``holding_changes`` as a stream of new files, text as stored."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table_files('holding_changes')}")


@dataclass(frozen=True)
class SourceTables:
    """The ten source tables of the position build, as lazy DataFrames."""

    client_roster: DataFrame
    fund_accounts: DataFrame
    client_info: DataFrame
    organizations: DataFrame
    client_advisor: DataFrame
    staff: DataFrame
    client_status: DataFrame
    holdings: DataFrame
    securities: DataFrame
    service_relations: DataFrame
    raw: Mapping[str, DataFrame] = field(default_factory=dict, compare=False, repr=False)

    def coded(self, name: str, codes: Mapping[str, str]) -> DataFrame:
        """Table ``name`` restricted to rows whose columns equal the given
        codes exactly. For a non-empty code, testing the stored value is the
        same as testing it after empty strings became NULL, so the test is
        applied before that step and reaches the Parquet scan."""
        test = None
        for col, code in codes.items():
            term = F.col(col) == F.lit(code)
            test = term if test is None else test & term
        raw = self.raw.get(name)
        if test is None:
            return getattr(self, name)
        if raw is not None and all(code != "" for code in codes.values()):
            return _normalise(raw.where(test), SOURCE_SCHEMAS[name])
        return getattr(self, name).where(test)

    def stored(self, name: str) -> DataFrame:
        """Table ``name`` with text exactly as stored (empty strings kept),
        for reports that show stored values; the read table otherwise."""
        return self.raw.get(name, getattr(self, name))

    def replace(self, **tables: DataFrame) -> "SourceTables":
        """A copy with some tables swapped (for example a streamed one)."""
        current = {f.name: getattr(self, f.name) for f in fields(self) if f.name != "raw"}
        current.update(tables)
        raw = {k: v for k, v in self.raw.items() if k not in tables}
        return SourceTables(**current, raw=raw)


def load_sources(spark: SparkSession, folder: str) -> SourceTables:
    """Lazily scan all ten source tables from ``folder``."""
    raw = {name: scan_source(spark, folder, name) for name in SOURCE_SCHEMAS}
    return SourceTables(**{name: _normalise(df, SOURCE_SCHEMAS[name])
                           for name, df in raw.items()}, raw=raw)


def read_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The log of snapshot versions and the positions in each, as stored."""
    versions, positions = (spark.read.parquet(f"{folder.rstrip('/')}/{table_files(name)}")
                           for name in ("snapshot_versions", "version_positions"))
    return versions, positions
