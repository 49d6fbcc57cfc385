"""File order of token files, and mixing that meets its targets. All rows are
made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from snapwide.llm import mixing
from snapwide.llm.token_files import part_number


def test_files_are_ordered_by_number(spark):
    names = [f"file:/x/part-{k}-abc-c000.txt" for k in ("100000", "99999", "00007")]
    found = spark.createDataFrame([(n,) for n in names], "file string").orderBy(part_number()).collect()
    assert [r.file for r in found] == names[::-1]


@pytest.mark.parametrize("grow", [True, False])
def test_totals_meet_targets_with_few_changes(spark, grow):
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        low, toxic = rng.choice([(0.001, 0.001), (0.001, 0.002), (0.9, 0.01), (0.3, 0.1), (0.01, 0.98)])
        rows.append(([1 - low - toxic, low, toxic], rng.randint(0, 300)))
    docs = spark.createDataFrame(rows, "posteriors array<double>, n_tokens long")
    rate = mixing.fit_rates(docs, [0.97, 0.02, 0.01], anchor=0, grow=grow)
    found = docs.withColumn("rate", rate).collect()
    totals = [sum(r.rate * r.n_tokens * r.posteriors[k] for r in found) for k in range(3)]
    assert min(r.rate for r in found) >= 0
    assert [t / sum(totals) for t in totals] == pytest.approx([0.97, 0.02, 0.01], abs=2e-3)
    clean = [r.rate for r in found if r.posteriors[0] > 0.99]
    assert 0.9 < min(clean) and max(clean) < 1.5
