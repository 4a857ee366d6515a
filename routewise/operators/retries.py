"""Reports over attempts annotated in file order (see ``sequence``).

All of them aggregate by small keys (gap length, provider pair, chain) with
partial aggregation; none needs the rows of a chain in one place.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.binning import equal_width_histogram


def retries(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("is_retry"))


def slow_retries(annotated: DataFrame, threshold: int) -> DataFrame:
    """Retries whose gap is strictly above ``threshold`` seconds."""
    return annotated.where(F.col("is_retry") & (F.col("timedelta") > threshold))


def retry_gap_histogram(annotated: DataFrame, bins: int = 100) -> DataFrame:
    return equal_width_histogram(retries(annotated), "timedelta", bins)


def slow_retry_gap_counts(annotated: DataFrame, threshold: int = 40) -> DataFrame:
    return slow_retries(annotated, threshold).groupBy("timedelta", "is_retry").agg(F.count(F.lit(1)).alias("count"))


def slow_retry_distinct_gaps(annotated: DataFrame, threshold: int = 60) -> DataFrame:
    return slow_retries(annotated, threshold).groupBy("timedelta").agg(F.min("row_id").alias("first_row_id"))


def slow_retry_total(annotated: DataFrame, threshold: int = 60) -> DataFrame:
    return slow_retries(annotated, threshold).agg(F.count(F.lit(1)).cast("long").alias("slow_retries"))


def out_of_order(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("timedelta") < 0).select(
        "row_id", F.col("prev_row_id").alias("previous_row_id"), "timedelta"
    )


def provider_switch_matrix(annotated: DataFrame) -> DataFrame:
    return (
        retries(annotated)
        .groupBy(F.col("prev_psp").alias("from_psp"), F.col("PSP").alias("to_psp"))
        .agg(F.count(F.lit(1)).alias("retries"), F.avg("success").cast("double").alias("rate"))
    )


def chain_summary(annotated: DataFrame, providers: list[str]) -> DataFrame:
    """One row per chain, with how many of ``providers`` it tried.

    A long chain is summed by partial aggregates, never gathered.  A flag per provider keeps this to one shuffle.
    """
    tried = [F.bool_or(F.col("PSP") == name).cast("long") for name in providers]
    return annotated.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("tmsp", "row_id").alias("first_tmsp"),
        F.max_by("tmsp", "row_id").alias("last_tmsp"),
        reduce(add, tried).alias("providers"),
        F.count_if(F.col("switch_step")).alias("switches"),
        F.coalesce(F.bool_or(F.col("success") == 1), F.lit(False)).alias("any_success"),
        F.max_by("success", "row_id").alias("last_success"),
    )


def success_by_position(annotated: DataFrame) -> DataFrame:
    return annotated.groupBy("retry_count").agg(
        F.count("success").alias("attempts"), F.avg("success").cast("double").alias("rate")
    )


def switch_effect(annotated: DataFrame) -> DataFrame:
    chains = (
        annotated.groupBy("chain_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bool_or(F.col("switch_step")).alias("switched"),
            F.coalesce(F.bool_or(F.col("success") == 1), F.lit(False)).alias("ok"),
        )
        .where(F.col("n") >= 2)
    )
    return chains.groupBy("switched").agg(
        F.count(F.lit(1)).alias("chains"), F.avg(F.col("ok").cast("double")).alias("success_rate")
    )


def chain_outcome_by_first_provider(annotated: DataFrame) -> DataFrame:
    """Chains grouped by the provider of their first attempt: count, length and success share."""
    chains = annotated.groupBy("chain_id").agg(
        F.min_by("PSP", "row_id").alias("first_psp"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bool_or(F.col("success") == 1), F.lit(False)).alias("ok"),
    )
    return chains.groupBy("first_psp").agg(
        F.count(F.lit(1)).alias("chains"),
        F.avg("n").alias("mean_attempts"),
        F.avg(F.col("ok").cast("double")).alias("success_rate"),
    )


def chain_cost_by_path(annotated: DataFrame, fee: Column) -> DataFrame:
    """Chains grouped by the providers that they tried, one entry per attempt, with the sum of each attempt's ``fee``.

    The path is part of the result, so a chain's providers, but no other columns, come together in one row.
    """
    chains = annotated.groupBy("chain_id").agg(
        F.array_sort(F.collect_list(F.struct("row_id", "PSP"))).alias("tries"),
        F.coalesce(F.bool_or(F.col("success") == 1), F.lit(False)).alias("ok"),
        F.coalesce(F.sum(fee), F.lit(0.0)).alias("cost"),
    )
    paths = chains.groupBy(F.array_join("tries.PSP", " > ").alias("path"))
    return paths.agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if("ok").alias("successful_chains"),
        F.sum("cost").alias("total_cost"),
        F.avg("cost").alias("mean_cost"),
    )


def key_skew(usable: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` payment keys by usable rows, with their share of all usable rows."""
    from pyspark.sql import Window

    from routewise.schema import RETRY_KEY

    total = usable.count()
    keyed = usable.where(F.col("country").isNotNull() & F.col("amount").isNotNull()
                         & F.col("three_d_secured").isNotNull() & F.col("card").isNotNull())
    counts = keyed.groupBy(*RETRY_KEY).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), *[F.asc(k) for k in RETRY_KEY]]
    best = counts.orderBy(*order).limit(top)
    return (
        best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", *RETRY_KEY, "rows", (F.col("rows") / F.lit(total)).alias("share"))
    )
