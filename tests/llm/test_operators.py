"""The corpus operators against plain Python on small tables. All texts are
made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from snapwide.llm import mixing, words
from snapwide.llm.components import connected_components
from snapwide.llm.decontamination import mark_leaks
from snapwide.llm.exact_dedup import exact_groups
from snapwide.llm.jaccard_join import near_duplicate_groups
from snapwide.llm.quality import score_quality
from snapwide.llm.repeated_bytes import remove_repeated_bytes, repeated_starts
from snapwide.llm.sharding import assign_shards, shard_of, shard_tree
from snapwide.llm.span_dedup import remove_repeated_runs
from snapwide.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string, `score` double, `n.x` string"
VOCABULARY = [a + b for a in "bcdfglmnprst" for b in ("an", "el", "io", "um", "ar", "est", "ind")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n)).capitalize() + "."


def corpus() -> list[tuple[int | None, str | None]]:
    """Random texts with exact and near copies, shared passages, and odd rows:
    NULL ids and texts, blanks, one word, a very long text, repeated rows."""
    rng = random.Random(5)
    texts = [" ".join(sentence(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 14))) for _ in range(60)]
    passage = " ".join(sentence(rng, 11) for _ in range(8))
    for k in range(0, 20, 2):
        changed = texts[k].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [" ".join(changed), texts[k].upper(), f"{sentence(rng, 4)} {passage} {texts[k + 1]}"]
    texts += ["", "  \n", "one", "One", "a b c", "a b c", "é" * 300, "ab" * 450, " ".join(texts) * 3, "x\x00y ΣΑΣ."]
    rows = [*enumerate(texts), (900, None), (901, None), (None, texts[3]), (None, None), (5, texts[5]), (7, texts[8])]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", None, "clash") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> frozenset:
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if len(found) < n:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[k:k + n]) for k in range(len(found) - n + 1))


def test_words_hash_alike_wherever_they_stand():
    def hashes(text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return words.find_words(data, np.array([0, len(data)])).hashes().tolist()

    assert hashes("One two") == hashes("  one\n two ")
    assert len(set(hashes("a b ab ba é"))) == 5
    assert hashes("") == []


def test_exact_groups(docs, rows, empty):
    digest = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[digest(t)].append(i)
    for counters in (1, 2000):
        found = exact_groups(docs, counters=counters).collect()
        assert sorted((r.doc_id or -1, r.text_sha256) for r in found) == sorted((i or -1, digest(t)) for i, t in rows)
        kept = collections.Counter(r.text_sha256 for r in found if r.kept)
        assert set(kept.values()) == {1} and set(kept) == set(groups)
        for r in found:
            ids = groups[r.text_sha256]
            assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert exact_groups(empty).count() == 0


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                parent[root(a)] = root(b)
    groups = collections.defaultdict(list)
    for k, (i, _) in enumerate(rows):
        groups[root(k)].append(i)
    want = sorted((i or -1, len(sets[k]), min((x for x in groups[root(k)] if x is not None), default=-1))
                  for k, (i, _) in enumerate(rows))
    for tile_rows in (2000, 3):
        found = near_duplicate_groups(docs, size, percent, tile_rows=tile_rows).collect()
        assert sorted((r.doc_id or -1, r.n_shingles, -1 if r.component_id is None else r.component_id)
                      for r in found) == want


def test_connected_components(spark, empty):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(40)] + [(100, rng.randrange(101, 160)) for _ in range(80)] + [(-5, 7), (3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[k] == -5 for k in range(41))
    assert all(c == 100 for n, c in found.items() if n >= 100)


@pytest.mark.parametrize("pack_bytes", [1 << 20, 600])
def test_repeated_bytes_equal_brute_force(docs, rows, empty, pack_bytes):
    length = 400
    texts = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    want = []
    for (i, _), t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        want.append((i or -1, len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    found = remove_repeated_bytes(docs, pack_bytes=pack_bytes).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(want)
    assert remove_repeated_bytes(empty).count() == 0


def test_merging_many_shards_finds_the_same_repeats():
    rng = random.Random(3)
    common = bytes(rng.randrange(97, 123) for _ in range(500))
    texts = [bytes(rng.randrange(97, 123) for _ in range(450)) + common[k:k + 420] for k in range(0, 60, 7)]
    one, many = repeated_starts(texts, 400), repeated_starts(texts, 400, shard_bytes=1000)
    assert sum(f.sum() for f in one) > 0
    assert all((a == b).all() for a, b in zip(one, many))


def test_repeated_runs_keep_the_first(spark):
    rng = random.Random(9)
    passage = " ".join(sentence(rng, 10) for _ in range(6))
    own = [" ".join(sentence(rng, 9) for _ in range(3)) for _ in range(3)]
    table = spark.createDataFrame([(3, f"{own[0]} {passage} {own[1]}"), (1, f"{passage} {own[2]}"), (2, own[0]),
                                   (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeated_runs(table).collect()}
    assert found[1].text == f"{passage} {own[2]}" and found[2].text == own[0]
    assert found[3].text == own[1] and found[3].n_removed == 9
    assert found[4].text is None and found[5].text == ""


@pytest.mark.parametrize("lengths", [(15, 6, 10), (10, 6, 15), (3, 18, 2, 2, 17, 1), (19, 1), (40, 2, 3, 4)])
def test_repeated_runs_are_removed_to_their_last_sentence(spark, lengths):
    rng = random.Random(10)
    passage = " ".join(sentence(rng, n) for n in lengths)
    before, after = sentence(rng, 7), sentence(rng, 8)
    table = spark.createDataFrame([(1, passage), (2, f"{before} {passage} {after}")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_runs(table).collect()}
    assert found == {1: (passage, 0), 2: (f"{before} {after}", len(lengths))}


def test_leaks_with_changed_parameters(spark, docs):
    item = ("A train leaves the station with 12 wagons at noon and then Anna counts 12 more wagons "
            "before the train reaches the old bridge after 30 km of track.")
    changed = item.replace("12", "45").replace("Anna", "Boris").replace("30 km", "7 mi")
    broken = item.replace("with 12", "with 45")
    table = spark.createDataFrame([(1, f"Some words. {item} More words."), (2, changed), (3, broken), (4, None), (5, "")],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(70, item), (71, None), (None, item), (72, "too short")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(table, items).collect()}
    assert found == {1: [70], 2: [70], 3: [], 4: [], 5: []}
    assert mark_leaks(docs, items).where(F.size("leaks") > 0).count() == 0
    assert mark_leaks(docs, items.limit(0)).where(F.size("leaks") > 0).count() == 0


def found_items(spark, items: list[str], texts: list[str]) -> list[list[int]]:
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    marked = mark_leaks(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    return [[x.item_id for x in r.leaks] for r in sorted(marked, key=lambda r: r.doc_id)]


def test_leaks_with_changed_decimals_and_thousands(spark):
    item = "a pen costs 2.50 coins and a book costs 3.50 coins so how much do 1,000 pens and 2,000 books cost"
    changed = item.replace("2.50", "4.25").replace("3.50", "5.75").replace("1,000", "3,125").replace("2,000", "4,250")
    assert found_items(spark, [item], [changed, changed.replace("4.25", "4"), "ends in 12.", "5 begins"]) == [[0], [0], [], []]


def test_short_items_and_copies_in_other_case_are_leaks(spark):
    items = ["What is 48 + 127 * 3 - 15?", "Define entropy.",
             "Yesterday Anna met Boris in Paris and Clara saw Dmitri in London before Elena called Felix from Rome"]
    texts = [f"First this. {items[0]} Then that.", "please DEFINE entropy now", items[2].lower(), items[2].upper(),
             "What is 48 and 127?", "entropy, define"]
    assert found_items(spark, items, texts) == [[0], [1], [2], [2], [], []]


def test_benchmark_items_stay_off_the_driver(spark, monkeypatch):
    item = "one old grey heron stands still beside the mill pond until the miller comes home"
    rows = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: rows.append(df.columns) or collect(df))
    marked = mark_leaks(spark.createDataFrame([(1, item), (1, item), (None, item), (2, None)], "doc_id long, text string"),
                        spark.createDataFrame([(5, item), (6, item)], "item_id long, text string"))
    assert not any({"text", "item", "span"} & set(columns) for columns in rows)
    assert sorted(len(r.leaks) for r in collect(marked)) == [0, 2, 2, 2]


def test_leaks_with_added_words_and_longer_names(spark):
    item = ("A shop sells red pens for 2.50 coins each and blue pens for 3.50 coins each so how many coins "
            "does Anna pay there for six red pens and nine blue pens")
    words = item.split()
    added = " ".join([*words[:15], "lovely", *words[15:]])
    dropped = " ".join([*words[:15], *words[16:]])
    changed = item.replace("2.50", "4").replace("3.50", "7").replace("Anna", "Maria Lopez")
    other = "A shop sells red pens for 4 coins each " + " ".join(VOCABULARY[:40])
    assert found_items(spark, [item], [added, dropped, changed, other]) == [[0], [0], [0], []]


def test_shards(spark, docs, rows, empty):
    placed = assign_shards(docs, shard_tree(), rows_per_task=2).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(empty, shard_tree()).count() == 0
    ids = spark.range(20000)
    grown = ids.select(shard_of(F.col("id"), shard_tree()).alias("a"), shard_of(F.col("id"), shard_tree(added=1)).alias("b"),
                       shard_of(F.col("id"), shard_tree(added=2)).alias("c")).collect()
    assert {r.b for r in grown if r.a != r.b} == {24} and {r.c for r in grown if r.b != r.c} == {25}
    heavy = ids.select(shard_of(F.col("id"), [[[1.0, 3.0]], [[0.0, 4.0]]]).alias("s")).groupBy("s").count().collect()
    assert {r.s: round(r["count"] / 2500) for r in heavy} == {0: 1, 1: 3, 3: 4}


def test_scores_on_held_out_texts(spark, docs, empty):
    rng = random.Random(2)
    data, labels = [], []
    for k in range(400):
        text = " ".join(sentence(rng, 8) for _ in range(6))
        poor, toxic = k % 4 == 0, k % 5 == 0
        text = " ".join(w + "!!" for w in text.split()) if poor else text
        data.append((k, text + " you horrid wretch" if toxic else text))
        labels.append((k, int(not poor), int(toxic)))
    texts = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    usable = F.col("doc_id") % 3 != 0
    for score, label in ((score_quality, "quality"), (score_toxicity, "toxic")):
        found = score(texts, labels, usable).join(labels.dropna(), "doc_id").where(~usable).collect()
        assert np.mean([(r.score >= 0.5) == bool(r[label]) for r in found]) > 0.95
        assert score(docs, labels, usable).where("score between 0 and 1").count() == docs.count()
        assert {r.score for r in score(docs, labels.limit(0), usable).collect()} == {0.5}
        assert score(empty, labels, usable).count() == 0


def test_rates_meet_targets(spark, empty):
    rng = np.random.default_rng(4)
    posteriors = rng.dirichlet([0.2, 0.1, 0.05], 3000)
    table = spark.createDataFrame([(int(rng.integers(0, 900)), p.tolist()) for p in posteriors],
                                  "n_tokens long, posteriors array<double>")
    rate = mixing.fit_rates(table, [0.8, 0.15, 0.05])
    found = table.withColumn("rate", rate).toPandas()
    totals = (np.stack(found.posteriors) * (found.rate * found.n_tokens).to_numpy()[:, None]).sum(0)
    assert found.rate.min() >= 0
    assert np.allclose(totals, found.n_tokens.sum() * np.array([0.8, 0.15, 0.05]), atol=2e-3 * found.n_tokens.sum())


def test_scarce_domains_are_raised_to_their_targets(spark):
    rng = random.Random(6)
    data = []
    for k in range(400):
        text = " ".join(sentence(rng, 8) for _ in range(6))
        text = " ".join(w + "!!" for w in text.split()) if k % 10 == 0 else text
        data.append((k, text + " you horrid wretch" if k % 20 == 1 else text, int(k % 10 != 0), int(k % 20 == 1)))
    table = spark.createDataFrame(data, "doc_id long, text string, quality int, toxic int")
    targets = {"clean": 0.5, "low_quality": 0.3, "toxic": 0.2}
    for grow in (True, False):
        found = mixing.mix_documents(table.select("doc_id", "text"), table.drop("text"), F.lit(True), targets, grow).toPandas()
        tokens = np.stack(found.posteriors) * found.n_tokens.to_numpy()[:, None]
        now, mixed = tokens.sum(0), (tokens * found.rate.to_numpy()[:, None]).sum(0)
        want = now[0] / 0.5 * np.array([0.5, 0.3, 0.2]) if grow else now
        assert np.allclose(mixed, want, atol=2e-3 * now[0] / 0.5)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_round_trip(spark, docs, rows, scratch_dir, empty):
    from pathlib import Path

    from tokenizers import Tokenizer

    from snapwide.llm.token_files import read_file, read_tokens, token_checksums, write_token_files

    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    extra = spark.createDataFrame([(2000, "it's <|endoftext|> ***'s «a»", None, None, None)], SCHEMA)
    write_token_files(docs.unionByName(extra), f"{scratch_dir}/t", vocabulary, 1, 3, frame_tokens=500)
    tokenizer = Tokenizer.from_str(vocabulary)
    want = sorted((i if i is not None else -1, tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
                  for i, t in [*rows, (2000, "it's <|endoftext|> ***'s «a»")])
    found = read_tokens(spark, f"{scratch_dir}/t").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in found) == want
    assert {r.doc_id for r in read_tokens(spark, f"{scratch_dir}/t", {4, 2000}).collect()} == {4, 2000}
    sums = sorted(token_checksums(spark, f"{scratch_dir}/t").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in sums if r.doc_id is not None]
    assert ids == sorted(ids) and [r.start for r in sums] == np.cumsum([0, *(r.n_tokens for r in sums)])[:-1].tolist()
    assert {(r.doc_id, r.ids_crc32) for r in sums} == {(r.doc_id, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found}

    import zstandard
    content = next(p for p in sorted(Path(scratch_dir, "t").glob("part-*")) if p.stat().st_size).read_bytes()
    plain = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert plain == b"".join(ids.tobytes() for *_, ids in read_file(content))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_file(content[:40] + bytes([content[40] ^ 1]) + content[41:]))
    write_token_files(empty, f"{scratch_dir}/e", vocabulary, 1, 3)
    assert token_checksums(spark, f"{scratch_dir}/e").count() == 0
