"""One-pass approximate summaries for large attempt tables.

Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``; distinct
counts use mergeable HLL sketches (per group, then unioned for the total), with
an exact recount only for groups whose estimate is small; heavy keys are found
with a partially aggregated count, so a hot key collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.schema import RETRY_KEY

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Relative rank error of percentile_approx is 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Below this estimate a group's distinct count is recounted exactly.
EXACT_BELOW = 2_000


def approx_quantiles(attempts: DataFrame, col: str = "amount", probs: list[float] | None = None) -> DataFrame:
    probs = probs or QUANTILE_PROBS
    spark = attempts.sparkSession
    row = attempts.agg(
        F.count(col).alias("n"), F.percentile_approx(F.col(col), probs, QUANTILE_ACCURACY).alias("qs")
    ).first()
    if not row["n"]:
        return spark.createDataFrame([], "q double, amount double")
    values = list(row["qs"])
    # percentile_approx is monotone already; keep it so under any float noise.
    for i in range(1, len(values)):
        values[i] = max(values[i], values[i - 1])
    return spark.createDataFrame([(float(q), float(v)) for q, v in zip(probs, values)], "q double, amount double")


def _key_rows(attempts: DataFrame) -> DataFrame:
    cond = None
    for k in RETRY_KEY:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return attempts.where(cond)


def approx_distinct_keys(attempts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct payment keys per country and overall (country null).

    Each country builds an HLL sketch; the overall estimate is the union of the
    country sketches.  Countries estimated below ``EXACT_BELOW`` keys are counted
    exactly over their own rows only, and so is the whole table if all are.
    """
    keyed = _key_rows(attempts).select(*RETRY_KEY)
    sketches = keyed.groupBy("country").agg(F.hll_sketch_agg(F.xxhash64(*RETRY_KEY), lg_k).alias("sketch"))
    small = sketches.where(F.hll_sketch_estimate("sketch") < EXACT_BELOW).select("country")
    exact = keyed.join(small, "country", "left_semi").distinct().groupBy("country").agg(F.count("*").alias("exact"))
    groups = sketches.join(exact, "country", "left")
    per_country = groups.select("country", F.coalesce("exact", F.hll_sketch_estimate("sketch")).alias("keys"))
    # Keys of different countries differ, so exact counts add up.
    total = F.when(F.count("exact") == F.count("*"), F.sum("exact")).otherwise(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    overall = groups.agg(F.coalesce(total, F.lit(0)).cast("long").alias("keys"))
    return per_country.unionByName(overall.select(F.lit(None).cast("string").alias("country"), "keys"))


def heavy_keys(attempts: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Payment keys holding at least ``report_share`` of the keyed rows.

    Counting is a hash aggregate with map-side combining: a key with a third of
    the rows costs one partial row per task.  With the default share every key
    at 1 % or more is reported and none below 0.5 %; counts are exact.
    """
    keyed = _key_rows(attempts)
    counts = keyed.groupBy(*RETRY_KEY).agg(F.count(F.lit(1)).alias("est_rows"))
    total = keyed.count()
    return counts.where(F.col("est_rows") >= F.lit(total * report_share)).select(*RETRY_KEY, "est_rows")
