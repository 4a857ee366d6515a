"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from routewise.llm import runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(12, 2 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def sequences(seed: int, count: int):
    """Random words, repeated stretches of all lengths, and words that repeat at every scale."""
    rng = random.Random(seed)
    for _ in range(count):
        few, words = rng.choice([1, 2, 3, 50]), []
        while len(words) < rng.randint(1, 300):
            stretch = [rng.randrange(few) for _ in range(rng.choice([1, 2, 3, 5, 13, 40]))]
            words += (stretch * rng.randint(1, 40))[: rng.randint(1, 140)]
            words *= rng.choice([1, 1, 2])
        yield words[:500]
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    yield b
    yield ([0, 1] * 60 + [1, 0] * 60) * 2


def test_runs_of_word_numbers():
    for words in sequences(1, 400):
        found = runs.find_runs(np.array(words, np.int64))
        assert [(s, e - s, p) for s, e, p in found.tolist()] == all_runs(words)


def test_collapsed_texts(spark, odd_documents):
    texts = [" ".join(f"w{x}" for x in words) for words in sequences(2, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in runs.collapse_runs(docs).collect():
        words = texts[row.doc_id].split()
        expected = all_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    odd = {(r.doc_id, r.collapsed): r.runs for r in runs.collapse_runs(odd_documents).collect()}
    assert odd[1, ""] == odd[2, ""] == odd[6, ""] == [] and odd[3, "word"][0].length == 30_000
    assert runs.collapse_runs(odd_documents.limit(0)).count() == 0


def test_long_text_of_long_periods():
    rng = random.Random(5)
    half = [str(rng.randrange(1000)) for _ in range(150_000)]
    ((starts, lengths, periods, collapsed),) = runs.text_runs([" ".join(half + half)])
    assert (starts, lengths, periods) == ([0], [300_000], [150_000]) and collapsed == " ".join(half)
