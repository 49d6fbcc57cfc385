"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest

from snapwide.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, `n.x` string"


def counted(rows, min_count: int, max_words: int, top: int, percent: int) -> list[tuple]:
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = collections.Counter()
        for p, a in frequent.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * longer[p] < percent * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "a", "é", "ΣΑ", "x\x00", "b-c", "New"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ",", " "])
                     for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None, "und", ""])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), ("  ..", "en"), ("to be or not to be " * 4000, "en"), ("aa aa aa aa aa", "de")] + rows[:9]


@pytest.mark.parametrize("min_count,max_words,top,percent,shards", [(5, 4, 2000, 80, 4), (2, 3, 7, 50, 1), (9, 2, 50, 80, 2)])
def test_collocations_equal_plain_counting(spark, min_count, max_words, top, percent, shards):
    rows = texts()
    docs = spark.createDataFrame([(k, t, lang, "clash", None) for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations(docs, min_count, max_words, top, percent, shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = counted(rows, min_count, max_words, top, percent)
    assert len(want) > 10 and sorted(map(tuple, found.collect())) == want


def test_no_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "one two", "en", None, None)], SCHEMA)).count() == 0
