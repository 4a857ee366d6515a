"""Deduplication, usability checks and quarantine of attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.schema import ATTEMPT_COLUMNS, DATA_COLUMNS
from routewise.sources.tables import FeeSchedule


def deduplicate(attempts: DataFrame) -> DataFrame:
    """Keep the lowest ``row_id`` of every group of rows equal in all data columns.

    Grouping treats nulls as equal and compares strings byte for byte.  The
    aggregate is a hash aggregate with map-side partial aggregation, so a group
    with many copies collapses to one row per task before the shuffle.
    """
    return attempts.groupBy(*DATA_COLUMNS).agg(F.min("row_id").alias("row_id")).select(*ATTEMPT_COLUMNS)


def usable_condition(schedule: FeeSchedule) -> F.Column:
    """Rows the feature and model jobs can use: a time and a known provider."""
    return F.col("tmsp").isNotNull() & schedule.known(F.col("PSP"))


def usable_attempts(attempts: DataFrame, schedule: FeeSchedule) -> DataFrame:
    """Usable rows with repeats removed.

    The filter depends only on data columns, so filtering before deduplicating
    gives the same rows as the other order and lets Parquet skip null times.
    """
    return deduplicate(attempts.where(usable_condition(schedule)))


def quarantine_reason(schedule: FeeSchedule) -> F.Column:
    """The first failing check of a row, or null when it passes all of them."""
    return (
        F.when(F.col("tmsp").isNull(), F.lit("null_tmsp"))
        .when(F.col("PSP").isNull() | ~schedule.known(F.col("PSP")), F.lit("unknown_psp"))
        .when(F.col("success").isNull() | ~F.col("success").isin(0, 1), F.lit("bad_success"))
    )


def split_quarantine(attempts: DataFrame, schedule: FeeSchedule) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with ``row_id`` and ``reason``)."""
    tagged = attempts.withColumn("reason", quarantine_reason(schedule))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("row_id", "reason")
    return clean, bad


def duplicate_groups(attempts: DataFrame) -> DataFrame:
    """Groups of two or more equal rows: first and last ``row_id`` and copy count."""
    return (
        attempts.groupBy(*DATA_COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_row_id", "last_row_id", "copies")
    )


def repeated_row_count(attempts: DataFrame) -> DataFrame:
    """One row: the number of rows that repeat a lower ``row_id`` row."""
    return (
        attempts.groupBy(*DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    )
