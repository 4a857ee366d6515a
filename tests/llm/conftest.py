"""A small session for the tests of this folder, and rows with odd values."""

from __future__ import annotations

import pytest

LONG = "word " * 30_000


@pytest.fixture
def odd_documents(spark):
    """Nulls, empty, long and repeated texts, with columns named like the operators' own."""
    rows = [
        (1, None, "en", "a", 1, "x"),
        (2, "", None, "a", 2, "x"),
        (3, LONG, "en", None, 3, "x"),
        (4, "A few short words.", "en", "a", 4, "x"),
        (4, "A few short words.", "en", "a", 4, "x"),
        (None, "A few short words.", "en", "a", 5, None),
        (6, " \n\t ", "en", "a", 6, "x"),
        (7, "caf\u00e9 \U0001f600 na\u00efve \u00a0 e\u0301", "fr", "b", 7, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, found string")
