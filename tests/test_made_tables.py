"""Jobs on attempts made up here: odd values, many card types, unusable rows."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import write_tables
from routewise import session
from routewise.plans import features, reports
from routewise.schema import ATTEMPT_SCHEMA

START = dt.datetime(2025, 3, 3, 9, 0, 0, 123456)


@pytest.fixture
def shared(monkeypatch, tmp_path):
    """A shared folder of the test's own, so that it finds what a job writes."""
    monkeypatch.setattr(session, "shared_dir", lambda spark: str(tmp_path / "shared"))
    return str(tmp_path / "shared")


def test_unusable_rows_are_kept_apart(spark, small_dir, tmp_path, shared):
    rows = [
        (0, START, "X", 1.0, 1, "UK_Card", 0, "A"),
        (1, None, "X", 1.0, 1, "UK_Card", 0, "A"),
        (2, START, "X", 1.0, 1, None, 0, "A"),
        (3, START, "X", 1.0, 1, "uk_card", 0, "A"),
    ]
    folder = write_tables(spark, tmp_path / "tables", spark.createDataFrame(rows, ATTEMPT_SCHEMA), small_dir)
    for job in (features.model_features, features.analysis_features, features.provider_model_features):
        assert [r.row_id for r in job(spark, folder).collect()] == [0]
        apart = spark.read.parquet(f"{shared}/{job.__name__}/*/quarantine")
        assert sorted(r.row_id for r in apart.collect()) == [1, 2, 3]


def test_audit_export_keeps_every_value(spark, small_dir, tmp_path, shared):
    texts = ["", None, " a ", 'say "hi"', "back\\slash\\", "two\nlines", "a,b", "\\N ", "é", "''", '"']
    rows = [(i, START + dt.timedelta(seconds=i), text, 0.1 + i, i % 2, "UK_Card", 0, text) for i, text in enumerate(texts)]
    folder = write_tables(spark, tmp_path / "tables", spark.createDataFrame(rows, ATTEMPT_SCHEMA), small_dir)
    found = features.retry_audit_export(spark, folder).orderBy("row_id").collect()
    assert [(r.row_id, r.tmsp, r.country, r.amount, r.success, r.PSP, r.three_d_secured, r.card) for r in found] == rows


def test_breakdown_order(spark, small_dir, tmp_path):
    counts = {"B": (3, 0), "A": (3, 3), "C": (5, 1)}  # rows and successes
    rows = [
        (len(card) + 10 * k + 100 * ord(card), START, "X", 1.0, int(k < wins), "UK_Card", 0, card)
        for card, (n, wins) in counts.items()
        for k in range(n)
    ]
    folder = write_tables(spark, tmp_path / "tables", spark.createDataFrame(rows, ATTEMPT_SCHEMA), small_dir)
    found = [tuple(r) for r in reports.sorted_breakdown(spark, folder).collect() if r.dimension in ("card", "success")]
    assert found == [
        ("count", "card", 1, "C", 5.0),
        ("count", "card", 2, "A", 3.0),
        ("count", "card", 3, "B", 3.0),
        ("percent", "success", 1, "1", pytest.approx(400 / 11)),
        ("percent", "success", 2, "0", pytest.approx(700 / 11)),
        ("rate", "card", 1, "A", 1.0),
        ("rate", "card", 2, "C", 0.2),
        ("rate", "card", 3, "B", 0.0),
    ]
