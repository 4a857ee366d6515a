"""Fees actually incurred, fee schedule comparison and segment-rate routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import cleaning, routing, split
from routewise.plans.common import attempts, schedule
from routewise.plans.features import materialize
from routewise.schema import REFERENCE_SCHEDULE
from routewise.sources.tables import load_all_schedules, read_fee_table


def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable de-repeated rows (reference providers) with a known outcome."""
    rows = cleaning.usable_attempts(attempts(spark, base_dir), schedule(spark, base_dir))
    return rows.where(F.col("success").isNotNull())


def provider_kpis(spark: SparkSession, base_dir: str, schedule_name: str = REFERENCE_SCHEDULE) -> DataFrame:
    """Attempts, successes, success rate and realized fees per provider of a schedule."""
    sched = schedule(spark, base_dir, schedule_name)
    stats = (
        _outcomes(spark, base_dir)
        .groupBy("PSP")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("success") == 1).alias("successes"),
            F.sum(sched.realized_fee(F.col("PSP"), F.col("success"))).alias("realized_cost"),
        )
    )
    providers = spark.createDataFrame([(p.name,) for p in sched.providers], "PSP string")
    return providers.join(stats, "PSP", "left").select(
        "PSP",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
        (F.col("successes") / F.col("attempts")).alias("success_rate"),
        F.coalesce("realized_cost", F.lit(0.0)).alias("realized_cost"),
    )


def daily_provider_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date and provider: attempts, successes, success rate and realized fees."""
    sched = schedule(spark, base_dir)
    return (
        _outcomes(spark, base_dir)
        .groupBy(F.to_date("tmsp").alias("date"), "PSP")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("success") == 1).alias("successes"),
            F.sum(sched.realized_fee(F.col("PSP"), F.col("success"))).alias("realized_cost"),
        )
        .select("date", "PSP", "attempts", "successes", (F.col("successes") / F.col("attempts")).alias("success_rate"), "realized_cost")
    )


def fee_schedule_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the observed outcomes would have cost under each schedule, per provider.

    Outcomes are counted once per provider (a partial aggregate); each
    schedule's fees then price those few counts.
    """
    counts = (
        _outcomes(spark, base_dir)
        .groupBy("PSP")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("success") == 1).alias("ok"), F.count_if(F.col("success") == 0).alias("ko"))
    )
    rows = []
    for sched in load_all_schedules(read_fee_table(spark, base_dir)):
        for p in sched.providers:
            rows.append((sched.name, p.name, p.cost_if_success, p.cost_if_failure))
    fees = spark.createDataFrame(rows, "schedule string, PSP string, s double, f double")
    return fees.join(counts, "PSP", "left").select(
        "schedule",
        "PSP",
        F.coalesce("n", F.lit(0)).cast("long").alias("attempts"),
        (F.coalesce("ok", F.lit(0)) * F.col("s") + F.coalesce("ko", F.lit(0)) * F.col("f")).alias("cost"),
    )


SEGMENT = ["country", "card", "three_d_secured"]
# Parts that each segment's payments are spread over, so that no task gets a whole large segment.
SEGMENT_PARTS = 16


def segment_rate_routing(spark: SparkSession, base_dir: str, schedule_name: str = REFERENCE_SCHEDULE) -> DataFrame:
    """Route test payments by the historical success rate of their segment and provider.

    The provider is chosen once per segment, from one grouped aggregate, and joined to the
    test rows on the segment (nulls match nulls); a provider the segment never used falls
    back to its overall training rate.
    """
    sched = schedule(spark, base_dir, schedule_name)
    rows = cleaning.usable_attempts(attempts(spark, base_dir), sched).where(F.col("success").isNotNull())
    flagged = split.with_test_flag(materialize(spark, rows, "segment_rows"))
    learned = F.when(~F.col("is_test"), F.col("success"))
    overall = {r["PSP"]: r["rate"] for r in flagged.groupBy("PSP").agg(F.avg(learned).alias("rate")).collect()}
    segments = flagged.groupBy(*SEGMENT).pivot("PSP", sched.names).agg(F.avg(learned))
    for i, p in enumerate(sched.providers):
        rate = F.coalesce(F.col(f"`{p.name}`"), F.lit(overall.get(p.name)).cast("double"))
        segments = segments.withColumn(f"_p{i}", rate)
        segments = segments.withColumn(f"_c{i}", rate * p.cost_if_success + (1 - rate) * p.cost_if_failure)
    chosen = segments.select(
        *[F.col(c).alias(f"_{c}") for c in SEGMENT],
        routing.cheapest(sched).alias("best"),
        F.explode(F.sequence(F.lit(0), F.lit(SEGMENT_PARTS - 1))).alias("_part"),
    )
    test = flagged.where("is_test").withColumn("part", F.pmod(F.xxhash64("row_id"), F.lit(SEGMENT_PARTS)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SEGMENT]
    return test.join(chosen, [F.col("part") == F.col("_part"), *same]).select(
        "row_id",
        F.col("best.candidate").alias("provider"),
        F.col("best.p_success").alias("p_success"),
        F.col("best.expected_cost").alias("min_cost"),
    )
