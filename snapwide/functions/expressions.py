"""Scalar column expressions, all built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_null_as_empty(*cols: ColumnOrName) -> Column:
    """Concatenate strings treating NULL as empty; an empty result is NULL.

    This is the text concatenation of databases where the empty string and
    NULL are the same value. Plain ``concat`` would yield NULL as soon as
    one part is NULL.
    """
    return F.nullif(F.concat_ws("", *[_col(c) for c in cols]), F.lit(""))


def ceil_divide(n: ColumnOrName, d: int | ColumnOrName) -> Column:
    """True division followed by ceiling, as a ``bigint``."""
    divisor = F.lit(d) if isinstance(d, int) else _col(d)
    return F.ceil(_col(n) / divisor).cast("bigint")


def mod_plus_one(n: ColumnOrName, m: int) -> Column:
    """``n mod m + 1``; NULL stays NULL."""
    return (_col(n) % F.lit(m) + F.lit(1)).cast("bigint")


def statement_time() -> Column:
    """The statement's start time to whole seconds, without zone.

    Spark fixes ``localtimestamp()`` once per query, so every row of one
    statement sees the same instant.
    """
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def day_start_plus(ts: ColumnOrName, days: float) -> Column:
    """Midnight of ``ts``'s calendar day plus a fractional number of days.

    ``days=1.175`` gives 04:12:00 on the following day. The offset is added
    as an exact number of seconds, so there are no zone or daylight-saving
    shifts; NULL stays NULL.
    """
    seconds = round(days * 86400)
    start = F.date_trunc("day", _col(ts).cast("timestamp_ntz")).cast("timestamp_ntz")
    return start + F.make_dt_interval(secs=F.lit(seconds))


def enforce_width(c: ColumnOrName, max_bytes: int, label: str) -> Column:
    """Pass ``c`` through unchanged, failing the query when its UTF-8 byte
    length exceeds ``max_bytes`` (a declared column width).

    The check is part of the value, so it runs wherever the column is
    produced; a projection that drops the column also drops the check.
    """
    col = _col(c)
    message = F.concat(F.lit(f"value of {label} is wider than {max_bytes} bytes: "),
                       F.octet_length(col).cast("string"), F.lit(" bytes"))
    return F.when(F.octet_length(col) > F.lit(max_bytes),
                  F.raise_error(message).cast("string")).otherwise(col)


def guard_single(c: ColumnOrName, n_matches: ColumnOrName, label: str) -> Column:
    """Pass ``c`` through, failing when its lookup found more than one row.

    A scalar lookup that matches several rows is an error rather than a
    silent choice; ``n_matches`` is the number of lookup rows for the key.
    """
    col = _col(c)
    return F.when(_col(n_matches) > F.lit(1),
                  F.raise_error(F.lit(f"lookup {label} returned more than one row"))
                  ).otherwise(col)


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock value given.

    Built from its text, because a Python datetime literal would pass
    through the local time zone of the Python process."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
