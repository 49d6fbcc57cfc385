"""Copies of the tables for use outside production, without real client numbers,
names or contact details.

A replacement follows from the value, its column and a secret. Equal values get
equal replacements in every table, so all joins give what they gave before.

Numbers go through a keyed permutation of all 64-bit numbers, so two of them never
get the same replacement. It also turns the sign, so no number is replaced by
another one in use. Texts become 20 characters of a keyed hash. NULL and empty
texts stay.

The key is part of the query plans. Whoever may read a cluster's event logs could
undo the masking of numbers."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwide.sources.storage import create_table_as
from snapwide.sources.tables import SOURCE_SCHEMAS, table_files, table_path

NUMBERS = ("client_id", "fund_account")
TEXTS = ("stock_account", "client_name", "phonecode", "email", "login_id", "user_name")
TABLES = (*SOURCE_SCHEMAS, "holding_changes", "snapshot_versions", "version_positions")
_ROUNDS = 8


def _key(secret: str, column: str) -> str:
    if not secret:
        raise ValueError("the secret must not be empty")
    return hashlib.sha256(f"{column}\0{secret}".encode()).hexdigest()


def masked_number(value: Column, column: str, secret: str) -> Column:
    """The replacement of a bigint: a Feistel network over its 63 bits beside the
    sign, whose halves change in turn, each by a keyed hash of the other."""
    key = _key(secret, column)

    def mixed(turn: int, half: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(f"{key}:{turn}"), half), 256)
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")

    # All bits are set for a negative number, none for another. Plain expressions
    # are compiled, and Spark works out each half once however often it is named.
    sign = F.shiftright(value, 63)
    bits = value.bitwiseXOR(sign)
    a, b = F.shiftright(bits, 32), bits.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    for turn in range(1, _ROUNDS + 1):
        if turn % 2:
            a = a.bitwiseXOR(F.shiftright(mixed(turn, b), 1))
        else:
            b = b.bitwiseXOR(mixed(turn, a))
    return F.shiftleft(a, 32).bitwiseOR(b).bitwiseXOR(F.bitwise_not(sign))


def masked_text(value: Column, column: str, secret: str) -> Column:
    """The replacement of a text: 120 bits of a keyed hash in 20 characters."""
    digest = F.sha2(F.concat(F.lit(_key(secret, column)), value), 256)
    return F.when(value == "", value).otherwise(F.base64(F.unhex(F.substring(digest, 1, 30))))


def masked(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with every column replaced that holds client data, by its name."""
    return df.withColumns({c: masked_number(F.col(c), c, secret) for c in NUMBERS if c in df.columns}
                          | {c: masked_text(F.col(c), c, secret) for c in TEXTS if c in df.columns})


def _refuse_reused_numbers(tables: list[DataFrame], secret: str) -> None:
    """Where a column has numbers of both signs, a replacement could be another
    number in use. That is very unlikely, and looked up."""
    for column in NUMBERS:
        values = reduce(DataFrame.union, [t.select(column) for t in tables if column in t.columns])
        signs = values.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
        if signs.low is not None and signs.low < 0 <= signs.high:
            values = values.distinct()
            reused = values.select(masked_number(F.col(column), column, secret).alias(column)).join(values, column, "left_semi")
            if not reused.isEmpty():
                raise ValueError(f"a replacement in {column} is a number in use; choose another secret")


def write_masked_tables(spark: SparkSession, folder: str, target: str, secret: str) -> str:
    """Write a masked copy of each table in ``folder`` to ``target``, with the same
    columns, types and number of rows. Returns ``target``, which the jobs can read
    like the original folder."""
    tables = {name: spark.read.parquet(f"{folder.rstrip('/')}/{table_files(name)}") for name in TABLES}
    _refuse_reused_numbers(list(tables.values()), secret)
    for name, table in tables.items():
        create_table_as(masked(table, secret), table_path(target, name))
    return target
