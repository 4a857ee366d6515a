"""Jobs over usable attempts annotated in file order: gaps, retries, chains, switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import retries
from routewise.plans.common import annotated, schedule, usable
from routewise.schema import RETRY_KEY


def time_since_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole seconds since the previous usable attempt in file order."""
    return annotated(spark, base_dir).select("row_id", "timedelta")


def detect_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each usable attempt repeats the previous attempt's payment key."""
    return annotated(spark, base_dir).select("row_id", "is_retry")


def retry_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain of each usable attempt (row_id of its first attempt) and position in it."""
    return annotated(spark, base_dir).select("row_id", "chain_id", "retry_count")


def psp_switch_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider switch flags in the constant, per-step and sticky meanings."""
    return annotated(spark, base_dir).select(
        "row_id",
        F.lit(True).alias("switch_constant"),
        F.col("switch_step"),
        F.col("switch_sticky"),
    )


def filter_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retries with their raw columns and gap; retries are found before filtering."""
    return retries.retries(annotated(spark, base_dir)).select(
        "row_id", "tmsp", "timedelta", *RETRY_KEY, "PSP", "success"
    )


def retry_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return retries.retry_gap_histogram(annotated(spark, base_dir))


def slow_retry_gap_counts(spark: SparkSession, base_dir: str, threshold: int = 40) -> DataFrame:
    return retries.slow_retry_gap_counts(annotated(spark, base_dir), threshold)


def slow_retry_distinct_gaps(spark: SparkSession, base_dir: str, threshold: int = 60) -> DataFrame:
    return retries.slow_retry_distinct_gaps(annotated(spark, base_dir), threshold)


def slow_retry_total(spark: SparkSession, base_dir: str, threshold: int = 60) -> DataFrame:
    return retries.slow_retry_total(annotated(spark, base_dir), threshold)


def out_of_order_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts whose time is at least a second before the previous attempt's."""
    return retries.out_of_order(annotated(spark, base_dir))


def provider_switch_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return retries.provider_switch_matrix(annotated(spark, base_dir))


def retry_chain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return retries.chain_summary(annotated(spark, base_dir), schedule(spark, base_dir).names)


def success_by_retry_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return retries.success_by_position(annotated(spark, base_dir))


def switch_effect_on_chain_success(spark: SparkSession, base_dir: str) -> DataFrame:
    return retries.switch_effect(annotated(spark, base_dir))


def retry_key_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten payment keys with the most usable rows and their share."""
    return retries.key_skew(usable(spark, base_dir))


def chain_outcome_by_first_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often retry chains end in success, by the provider their first attempt went to."""
    return retries.chain_outcome_by_first_provider(annotated(spark, base_dir))


def chain_cost_by_provider_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fees that retry chains incurred, by the sequence of providers that they tried."""
    fee = schedule(spark, base_dir).realized_fee(F.col("PSP"), F.col("success"))
    return retries.chain_cost_by_path(annotated(spark, base_dir), fee)
