"""File-order retry annotation on hand-worked rows, for several block sizes and batch splits."""

from __future__ import annotations

import datetime as dt

import pytest

from routewise.operators.cleaning import usable_attempts
from routewise.operators.retries import chain_summary
from routewise.operators.sequence import annotate_sequence, state_after
from routewise.schema import ATTEMPT_SCHEMA
from routewise.sources.tables import schedule_from_rows

FEES = schedule_from_rows(
    "reference",
    [("Moneycard", 0, 5.0, 2.0), ("Goldcard", 1, 10.0, 5.0), ("UK_Card", 2, 3.0, 1.0), ("Simplecard", 3, 1.0, 0.5)],
)


def ts(text):
    return dt.datetime.fromisoformat(text)


# Invented attempts: a chain with a switch across a row_id gap, a duplicate,
# time going backwards, and null keys that never match.
ROWS = [
    (0, ts("2019-01-04 07:59:50"), "North", 100.0, 0, "UK_Card", 0, "Alpha"),
    (1, ts("2019-01-04 08:00:00"), "North", 100.0, 0, "UK_Card", 0, "Alpha"),
    (2, ts("2019-01-04 08:00:00"), "North", 100.0, 0, "UK_Card", 0, "Alpha"),
    (3, ts("2019-01-04 08:00:45"), "North", 100.0, 0, "Simplecard", 0, "Alpha"),
    (4, ts("2019-01-04 08:02:00"), "North", 100.0, 1, "Simplecard", 0, "Alpha"),
    (5, ts("2019-01-04 20:00:00"), "North", 100.0, 1, "Goldcard", 0, "Alpha"),
    (6, ts("2019-01-05 00:00:00"), "South", 50.0, 0, "Moneycard", 1, "Beta"),
    (7, ts("2019-01-04 23:59:30"), "North", 100.0, 0, "Goldcard", 0, "Alpha"),
    (8, ts("2019-01-06 19:59:59"), "West", None, 0, "UK_Card", 0, "Gamma"),
    (9, ts("2019-01-07 00:00:00"), "West", None, 1, "Moneycard", 0, "Gamma"),
    (10, ts("2019-01-04 07:59:50"), "North", 100.0, 0, "UK_Card", 0, "Alpha"),
    (12, ts("2019-01-07 00:00:01.200"), "West", 7.0, 0, "PayFlex", 0, "Gamma"),
    (13, None, "West", 7.0, 0, "UK_Card", 0, "Gamma"),
]

# row_id: (timedelta, is_retry, chain_id, retry_count, step, sticky)
EXPECTED = {
    0: (0, False, 0, 0, False, False),
    1: (10, True, 0, 1, False, False),
    3: (45, True, 0, 2, True, True),
    4: (75, True, 0, 3, False, True),
    5: (43080, True, 0, 4, True, True),
    6: (14400, False, 6, 0, False, False),
    7: (-30, False, 7, 0, False, False),
    8: (158429, False, 8, 0, False, False),
    9: (14401, False, 9, 0, False, False),
}

COLUMNS = ["row_id", "timedelta", "is_retry", "chain_id", "retry_count", "switch_step", "switch_sticky"]


def _collect(df):
    return {r["row_id"]: tuple(r[c] for c in COLUMNS[1:]) for r in df.select(*COLUMNS).collect()}


@pytest.mark.parametrize("block_rows", [1, 2, 3, 4096])
def test_hand_worked_chains(spark, block_rows):
    rows = usable_attempts(spark.createDataFrame(ROWS, ATTEMPT_SCHEMA), FEES)
    assert _collect(annotate_sequence(rows, block_rows)) == EXPECTED


@pytest.mark.parametrize("cut", [1, 3, 5, 7])
def test_sequence_continues_across_batches(spark, cut):
    usable = usable_attempts(spark.createDataFrame(ROWS, ATTEMPT_SCHEMA), FEES)
    first = annotate_sequence(usable.where(f"row_id <= {cut}"), 2)
    state = state_after(first)
    second = annotate_sequence(usable.where(f"row_id > {cut}"), 2, state)
    assert {**_collect(first), **_collect(second)} == EXPECTED


def test_sub_second_gaps_truncate_toward_zero(spark):
    rows = spark.createDataFrame(
        [
            (0, ts("2020-01-01 00:00:00"), "A", 1.0, 0, "UK_Card", 0, "X"),
            (1, ts("2020-01-01 00:00:01.200"), "A", 1.0, 0, "UK_Card", 0, "X"),
            (2, ts("2020-01-01 00:00:00"), "A", 1.0, 1, "UK_Card", 0, "X"),
        ],
        ATTEMPT_SCHEMA,
    )
    got = {r["row_id"]: r["timedelta"] for r in annotate_sequence(rows, 1).collect()}
    assert got == {0: 0, 1: 1, 2: -1}


def test_rows_are_sorted_into_blocks_once(spark):
    """What follows the annotation reads the written rows."""
    annotated = annotate_sequence(usable_attempts(spark.createDataFrame(ROWS, ATTEMPT_SCHEMA), FEES), 4)
    assert "hashpartitioning(tmsp" not in annotated._jdf.queryExecution().executedPlan().toString()


def test_chains_are_shuffled_once(spark):
    annotated = annotate_sequence(usable_attempts(spark.createDataFrame(ROWS, ATTEMPT_SCHEMA), FEES), 4)
    chains = chain_summary(annotated, FEES.names)
    assert chains._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(chain_id") == 1
    assert {r.chain_id: (r.attempts, r.providers) for r in chains.collect()} == {0: (5, 3), 6: (1, 1), 7: (1, 1), 8: (1, 1), 9: (1, 1)}
