"""Formatted conversations read back exactly. All turns are made up for the
tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snapwide.llm.chat_format import PART, PartVisitor, format_chats, read_turns, text_part, trained_text

PIECES = ["</turn>", "<turn user>", "<\\/turn>\n", "\\", "<", "/turn>", "<image 1>", "\n", "ok", "é𝄞", "### Assistant:", "<|end|>", "$1", ""]


def test_texts_read_back(spark):
    rng = random.Random(4)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 6)):
            text = rng.choice([None, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "a > b\n%é", None, ""]), text, "clash"))
    rows += [(1000, k, "assistant" if k % 2 else "user", "long </turn> " * 50, "clash") for k in range(700)]
    rows += rows[:10]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, `for.matted` string").repartition(5)
    want = {}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (repr(r[0]), r[1], (r[2] or "").encode(), r[3] is not None, (r[3] or "").encode())):
        want.setdefault(conv, []).append((role or "", text or ""))
    found = format_chats(turns, text_part("text")).withColumns({"turns": read_turns(), "learned": trained_text()}).collect()
    assert len(found) == len(want)
    for r in found:
        assert [tuple(x) for x in r.turns] == want[r.conv_id]
        assert r.learned == "".join(text for role, text in want[r.conv_id] if role == "assistant")
        assert r.attachments == []
    assert format_chats(turns.limit(0), text_part("text")).count() == 0


def test_parts_become_numbered_placeholders(spark):
    rows = [(1, 0, "user", [("text", "see </turn>", None, None), ("image", None, "a.png", 2.5), (None, "x", None, None), ("text", "y", None, None)]),
            (1, 1, "assistant", [("audio", None, "b.wav", 3.01), ("video", "ignored", "c.mp4", None), ("text", "<audio 1>", None, None)]),
            (1, 2, "user", None), (2, 0, "user", [("document", None, None, None)])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>")
    found = {r.conv_id: r for r in format_chats(turns, F.col("parts"), PartVisitor(tokens_per_tile=100)).collect()}
    assert found[1].formatted == ("<turn user>see <\\/turn><image 1>x\ny</turn>\n"
                                  "<turn assistant><audio 2><attachment 3><\\audio 1></turn>\n<turn user></turn>\n")
    assert [tuple(a) for a in found[1].attachments] == [(1, "image", "a.png", 250), (2, "audio", "b.wav", 76), (3, "video", "c.mp4", 1)]
    assert [found[1].formatted[s.start:s.start + s.length] for s in found[1].loss_spans] == ["<audio 2><attachment 3><\\audio 1>"]
    assert [tuple(a) for a in found[2].attachments] == [(1, "document", None, 1024)]


def test_only_spark_functions(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    plan = format_chats(turns, text_part("text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
