"""Chat logs folded, formatted and read back; all conversations here are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from routewise.llm import chat

EVENTS = "conv_id long, message int, sequence int, kind string, role string, text string, events string"
MESSAGES = "conv_id long, message int, role string, text string, turns string"


def test_events_fold_into_messages(spark):
    events = [
        (1, 0, 0, "delta", "user", "Hel", "x"),
        (1, 0, 1, "delta", "user", "lo", "x"),
        (1, 1, 2, "delta", "assistant", "Bad answ", "x"),
        (1, 1, 3, "regenerate", "assistant", None, "x"),
        (1, 1, 5, "delta", None, " there", "x"),
        (1, 1, 4, None, "assistant", "Hi", "x"),
        (1, 2, 6, "delta", "user", "Thx", "x"),
        (1, 2, 7, "edit", "user", "Thanks", "x"),
        (1, 2, 8, "delta", "user", "!", "x"),
        (None, None, None, "edit", None, None, None),
    ]
    found = chat.fold_events(spark.createDataFrame(events, EVENTS)).collect()
    assert {tuple(r) for r in found} == {(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi there"), (1, 2, "user", "Thanks!"), (None, None, None, "")}
    assert chat.fold_events(spark.createDataFrame([], EVENTS)).count() == 0


def test_conversations_come_back(spark):
    rng = random.Random(3)
    parts = ["<|start|>", "<|text|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "|", "\n", "a", "user", "\U0001f600"]
    rows = []
    for i in range(60):
        for k in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "system", None, "<|end|>"])
            rows.append((i, k, role, rng.choice([None, "", *["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(8)]]), "x"))
    rows += [(99, 0, "assistant", "word " * 50_000, "x")] * 2
    found = chat.format_conversations(spark.createDataFrame(rows, MESSAGES))
    read = found.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("pieces")).alias("learned"))
    result = {r.conv_id: r for r in read.collect()}
    for i in {r[0] for r in rows}:
        said = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == i]
        assert [tuple(t) for t in result[i].turns] == said
        assert result[i].learned == "".join(text for role, text in said if role == "assistant")
        assert result[i].formatted.count("<|end|>") == len(said) and "</s>" not in result[i].formatted
    assert chat.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
