"""Masked copies: one-to-one replacements that keep every join."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from snapwide.plans import masking as M
from snapwide.plans import positions as P
from snapwide.sources.tables import load_sources, table_files

# Made up for the tests.
SECRET = "not a real secret"
# The position columns that hold masked values, and the columns they come from.
ORIGINS = {"client_name": "client_name", "client_telephone": "phonecode", "client_email": "email",
           "main_serv_hrid": "login_id", "main_serv_name": "user_name", "main_serv_telephone": "phonecode"}


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_numbers_are_permuted_and_change_sign(spark):
    edge = [0, 1, -1, 2**31, 2**32 - 1, 2**32, 2**63 - 1, -2**63]
    values = spark.range(5000).union(spark.createDataFrame([(v,) for v in edge], "id long")).distinct()
    rows = values.select("id", M.masked_number(F.col("id"), "client_id", SECRET).alias("new")).collect()
    assert len({r.new for r in rows}) == len(rows)
    assert all((r.id < 0) != (r.new < 0) for r in rows)
    other = values.select("id", M.masked_number(F.col("id"), "client_id", SECRET + "2").alias("new")).collect()
    assert not {tuple(r) for r in rows} & {tuple(r) for r in other}
    # Half the bits differ between neighbours, give or take.
    new = {r.id: r.new for r in rows}
    assert 28 < sum(((new[k] ^ new[k + 1]) & (2**63 - 1)).bit_count() for k in range(4000)) / 4000 < 35


def test_texts(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), ("é" * 500,), ("",), (None,)], "email string")
    a, upper, blank, long, empty, null = [r.email for r in M.masked(df, SECRET).collect()]
    assert len({a, upper, blank, long}) == 4 and all(len(t.encode()) == 20 for t in (a, upper, blank, long))
    assert empty == "" and null is None
    with pytest.raises(ValueError):
        M.masked(df, "")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_copies_join_as_before(spark, data_root, scratch_dir, table):
    folder = f"{data_root}/{table}"
    copies = M.write_masked_tables(spark, folder, f"{scratch_dir}/masked", SECRET)
    for name in M.TABLES:
        old, new = (spark.read.parquet(f"{f}/{table_files(name)}") for f in (folder, copies))
        assert new.dtypes == old.dtypes and new.count() == old.count()
        for column in set(M.NUMBERS + M.TEXTS) & set(old.columns):
            kept = new.select(column).where(F.col(column).cast("string") != "")
            assert kept.join(old.select(column), column, "left_semi").isEmpty()
    rows = P.position_base_join(load_sources(spark, folder))
    expected = rows.withColumns({c: M.masked_number(F.col(c), c, SECRET) for c in M.NUMBERS}
                                | {c: M.masked_text(F.col(c), origin, SECRET) for c, origin in ORIGINS.items()})
    assert _rows(P.position_base_join(load_sources(spark, copies))) == _rows(expected)


def test_numbers_are_masked_by_compiled_code(spark):
    masked = spark.range(3).select(M.masked_number(F.col("id"), "client_id", "made up"))
    assert "lambda" not in masked._jdf.queryExecution().optimizedPlan().toString()
