"""Periodic runs against trying every period. All texts are made up for the
tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from snapwide.llm.periodic_runs import longest_lyndon_words, periodic_runs, strongest_run

SCHEMA = "doc_id long, text string, runs string, `n.x` string"


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        s = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(1, 12))]
        is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(j - i for j in range(i + 1, len(s) + 1) if is_lyndon(s[i:j])) for i in range(len(s))]
        assert longest_lyndon_words(np.array(s)).tolist() == want


def all_runs(words: list[bytes], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(min_length, min_exponent * q):
                found.setdefault((i, length), q)  # a multiple of a period gives the same stretch
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def texts() -> list[str | None]:
    rng = random.Random(2)
    out: list[str | None] = [None, "", " \n", "one", "a " * 5, "a " * 6, "a " * 7 + "b", "A a " * 4, "x\x00 é " * 9,
                             "a b a b a b a b a c " * 5, "to be or not " * 6000]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 6)):
            part = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 9))]
            words += (part * rng.randint(1, 7))[:rng.randint(1, 50)]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out + out[:5] + out[20:25]


@pytest.mark.parametrize("min_length,min_exponent", [(6, 4), (3, 3), (12, 5)])
def test_runs_equal_trying_every_period(spark, min_length, min_exponent):
    rows = [(k if k % 7 else None, t) for k, t in enumerate(texts())]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA).repartition(3)
    want = []
    for i, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        if len(words) > 9999:
            runs = [(0, len(words), 4)]
        else:
            runs = all_runs(words, min_length, min_exponent)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        want.append((i, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), best))
    found = periodic_runs(docs, min_length, min_exponent).withColumn("best", strongest_run("runs")).collect()
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed, r.best and tuple(r.best)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_documents_and_short_runs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert periodic_runs(empty).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(empty, min_exponent=2)
