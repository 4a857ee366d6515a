"""All stages of the corpus pipeline on a small made-up table with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from routewise.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_from_documents_to_tokens(spark, tmp_path):
    rng = random.Random(17)
    words = ["river", "stone", "winter", "garden", "letter", "morning", "quiet", "window", "bread", "story", "travel", "summer"]

    def good() -> str:
        return ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(12)) + "."

    def junk() -> str:
        return " ".join(rng.choice(["$$$", "BUY", "&&&", "###", "CLICK", "!!!"]) for _ in range(80))

    texts = [good() for _ in range(80)] + [junk() for _ in range(80)]
    passage = " ".join(f"question{i}" for i in range(14))
    texts += [texts[0], texts[0], good() + f" {passage}.", good() + " Write to ann@example.org soon.", None, "", "  "]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, SCHEMA).write.parquet(table_path(folder, "documents"))
    labels = [(i, int(i < 80), 0) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(table_path(folder, "benchmark"))

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in found if i < 80} == set(range(80)), "good documents stay"
    assert not any(80 <= i < 160 for i in found), "junk goes"
    assert 160 not in found and 161 not in found and 162 not in found, "copies and benchmark passages go"
    assert "<email>" in found[163].text and "ann@" not in found[163].text
