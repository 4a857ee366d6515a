"""Jobs over the raw attempts table: profiles, distributions and success rates.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame; none of them removes repeats, since the exploration looks at the
table as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import cleaning, explore, sketches
from routewise.plans.common import attempts


def column_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, declared type and non-null count of every column, with the row count."""
    return explore.column_info(attempts(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of amount, success, 3-D Secure and time."""
    return explore.describe_columns(attempts(spark, base_dir))


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, distinct, zero and top counts and skewness per column, plus repeated rows."""
    return explore.profile_table(attempts(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of amount, success and 3-D Secure on pairwise-complete rows."""
    return explore.correlation_matrix(attempts(spark, base_dir))


def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 equal-width bins of amount, empty bins included."""
    return explore.amount_histogram(attempts(spark, base_dir))


def amount_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median amount, found without sorting the table in one task."""
    return explore.amount_median(attempts(spark, base_dir))


def amount_decile_success_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success rate by amount decile; equal amounts share a decile."""
    return explore.amount_deciles(attempts(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass approximate amount quantiles (rank error 1e-4 of the rows)."""
    return sketches.approx_quantiles(attempts(spark, base_dir))


def approx_distinct_retry_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct payment keys per country and overall, from HLL sketches."""
    return sketches.approx_distinct_keys(attempts(spark, base_dir))


def approx_heavy_retry_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment keys holding about 1 % of the keyed rows or more."""
    return sketches.heavy_keys(attempts(spark, base_dir))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact value of country, provider and card."""
    return explore.category_counts(attempts(spark, base_dir))


def flag_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percent per value of the success and 3-D Secure flags."""
    return explore.flag_shares(attempts(spark, base_dir))


def success_rate_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success rate by country, provider, card and 3-D Secure, in one scan."""
    return explore.success_rate_by(attempts(spark, base_dir))


def sorted_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, percentages and success rates per category value, in chart order."""
    return explore.sorted_breakdown(attempts(spark, base_dir))


def overall_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.overall_success_rate(attempts(spark, base_dir))


def volume_and_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.volume_and_rate_by(attempts(spark, base_dir), "hour")


def volume_and_rate_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.volume_and_rate_by(attempts(spark, base_dir), "weekday")


def volume_and_rate_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.volume_and_rate_by(attempts(spark, base_dir), "date")


def hour_weekday_success_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.hour_weekday_grid(attempts(spark, base_dir))


def country_card_success_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.country_card_grid(attempts(spark, base_dir))


def hourly_country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.hourly_share(attempts(spark, base_dir), "country")


def hourly_provider_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.hourly_share(attempts(spark, base_dir), "PSP")


def daily_provider_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.daily_provider_share(attempts(spark, base_dir))


def weekday_card_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.weekday_rate_grid(attempts(spark, base_dir), "card")


def weekday_3ds_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.weekday_rate_grid(attempts(spark, base_dir), "three_d_secured")


def rolling_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.rolling_daily_volume(attempts(spark, base_dir))


def day_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every date with attempts and its label such as '03-04 Di'."""
    return explore.day_labels(attempts(spark, base_dir))


def first_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order, as loaded (a top-n, not a full sort)."""
    return explore.first_rows(attempts(spark, base_dir), n)


def deduplicate_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table with repeated rows removed, keeping the first copy in file order."""
    return cleaning.deduplicate(attempts(spark, base_dir))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group of repeated rows: first and last row_id and number of copies."""
    return cleaning.duplicate_groups(attempts(spark, base_dir))


def row_slice(spark: SparkSession, base_dir: str, start: int = 100, stop: int = 150) -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` of the deduplicated table in file order.

    The deduplicated table is reduced to its ``stop`` smallest row_ids with a
    top-n (each task keeps at most ``stop`` rows), then numbered.
    """
    deduped = cleaning.deduplicate(attempts(spark, base_dir))
    return deduped.orderBy("row_id").limit(stop).offset(start)


def quarantine_invalid_attempts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows the feature and model jobs cannot use, with the first failing check.

    The clean rows (unchanged) and the failing rows (with their reason) are
    written as Parquet tables ``clean`` and ``quarantine`` under ``out_dir``,
    by default a new folder in the shared working folder.
    """
    from routewise.plans.common import schedule
    from routewise.session import job_dir

    out_dir = out_dir or job_dir(spark, "quarantine")
    raw = attempts(spark, base_dir)
    sched = schedule(spark, base_dir)
    clean, _ = cleaning.split_quarantine(raw, sched)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    raw.withColumn("reason", cleaning.quarantine_reason(sched)).where(F.col("reason").isNotNull()).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select("row_id", "reason")
