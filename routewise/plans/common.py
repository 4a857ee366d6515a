"""Shared building blocks of the jobs: loading, usable rows, file-order annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.operators.cleaning import usable_attempts
from routewise.operators.sequence import annotate_sequence, choose_blocks
from routewise.schema import REFERENCE_SCHEDULE
from routewise.sources.tables import FeeSchedule, load_schedule, read_attempts, read_fee_table


def attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_attempts(spark, base_dir)


def schedule(spark: SparkSession, base_dir: str, name: str = REFERENCE_SCHEDULE) -> FeeSchedule:
    return load_schedule(read_fee_table(spark, base_dir), name)


def usable(spark: SparkSession, base_dir: str, name: str = REFERENCE_SCHEDULE) -> DataFrame:
    """Rows with a time and a provider of the schedule, repeats removed."""
    return usable_attempts(attempts(spark, base_dir), schedule(spark, base_dir, name))


def annotated(spark: SparkSession, base_dir: str, block_rows: int | None = None) -> DataFrame:
    """Usable rows with gaps, retry flags, chains and switch flags in file order."""
    raw = attempts(spark, base_dir)
    rows = usable_attempts(raw, schedule(spark, base_dir))
    return annotate_sequence(rows, block_rows or choose_blocks(raw))
