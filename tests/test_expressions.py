"""Scalar expressions: NULL-as-empty concatenation, chunk and lane
arithmetic, statement time, the schedule interval and the width check."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from snapwide.functions.expressions import (ceil_divide, concat_null_as_empty,
                                            day_start_plus, enforce_width, guard_single,
                                            mod_plus_one, statement_time)
from snapwide.plans.tables import next_run_time


def test_concat_null_as_empty(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("", "b")], "x string, y string")
    out = [r[0] for r in df.select(concat_null_as_empty("x", "y")).collect()]
    assert out == ["a", None, "b"]


def test_chunks_and_lanes(spark):
    ids = [1, 10000, 10001, 70000, 70001, 80001]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    chunk = ceil_divide("id", 10000)
    out = df.select(chunk.alias("c"), mod_plus_one(chunk, 8).alias("l")).collect()
    assert [r.c for r in out] == [1, 1, 2, 7, 8, 9]
    assert [r.l for r in out] == [2, 2, 3, 8, 1, 2]
    assert dict(df.select(chunk.alias("c")).dtypes)["c"] == "bigint"


def test_mod_plus_one_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "n long")
    assert df.select(mod_plus_one("n", 8)).first()[0] is None


def test_statement_time_is_one_whole_second_value(spark):
    df = spark.range(1000).repartition(8).select(statement_time().alias("t"))
    values = {r.t for r in df.collect()}
    assert len(values) == 1
    assert next(iter(values)).microsecond == 0
    assert dict(df.dtypes)["t"] == "timestamp_ntz"


def test_day_start_plus_schedule(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 28, 23, 59, 59),), (None,),
                                (dt.datetime(2023, 12, 31, 0, 0, 0),)], "t timestamp_ntz")
    out = [r[0] for r in df.select(day_start_plus("t", 1.175)).collect()]
    assert out == [dt.datetime(2024, 2, 29, 4, 12), None, dt.datetime(2024, 1, 1, 4, 12)]
    assert next_run_time(dt.datetime(2024, 2, 28, 23, 59, 59)) == dt.datetime(2024, 2, 29, 4, 12)


@pytest.mark.parametrize("value, fails", [
    ("x" * 1000, False),
    ("x" * 1001, True),
    ("中" * 333, False),   # 999 bytes
    ("中" * 334, True),    # 1002 bytes in UTF-8, 334 characters
])
def test_enforce_width_counts_utf8_bytes(spark, value, fails):
    df = spark.createDataFrame([(value,)], "s string")
    checked = df.select(enforce_width("s", 1000, "s").alias("s"))
    if fails:
        with pytest.raises(PySparkException, match="wider than 1000 bytes"):
            checked.collect()
    else:
        assert checked.first().s == value


def test_guard_single(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "v string, n long")
    assert [r[0] for r in df.select(guard_single("v", "n", "t")).collect()] == ["a", "b"]
    bad = spark.createDataFrame([("a", 2)], "v string, n long")
    with pytest.raises(PySparkException, match="more than one row"):
        bad.select(guard_single("v", "n", "t")).collect()
    # The check is part of the value: a query that does not read it passes.
    assert bad.select(guard_single("v", "n", "t").alias("v"), "n").select("n").count() == 1


def test_timestamp_literal_ignores_local_zones(spark, monkeypatch):
    import time

    from snapwide.functions.expressions import timestamp_literal
    value = dt.datetime(2027, 1, 9, 4, 12)
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        got = spark.range(1).select(timestamp_literal(value)).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == value
