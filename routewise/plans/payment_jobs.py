"""Jobs on whole payments and on cleaned attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.operators import payments, spelling
from routewise.plans.common import attempts, schedule, usable
from routewise.schema import ATTEMPT_COLUMNS, CATEGORICAL_COLUMNS
from routewise.session import job_dir
from routewise.sources.tables import table_path


def reconstruct_payments(spark: SparkSession, base_dir: str, max_gap_seconds: float = 60) -> DataFrame:
    """Every payment with its attempts, outcome and fees, also where other payments lie between them in the file."""
    rows = payments.with_payment_id(usable(spark, base_dir), job_dir(spark, "payments"), max_gap_seconds)
    return payments.payments(rows, schedule(spark, base_dir))


def standardize_attempts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attempts with one spelling for each country, provider and card.

    The rows are written as the attempts table of ``out_dir`` (a new folder by default), where all
    other jobs can read them.  Running the job on that table changes nothing more.
    """
    out_dir = out_dir or job_dir(spark, "standardized")
    raw = attempts(spark, base_dir)
    changes_path = f"{job_dir(spark, 'spelling')}/changes"
    spelling.spelling_changes(raw, CATEGORICAL_COLUMNS).write.parquet(changes_path)
    clean = spelling.standardized(raw, CATEGORICAL_COLUMNS, spark.read.parquet(changes_path))
    clean.select(*ATTEMPT_COLUMNS).write.parquet(table_path(out_dir, "payment_attempts"))
    return attempts(spark, out_dir)
