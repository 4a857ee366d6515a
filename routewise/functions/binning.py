"""Equal-width histograms and exact order statistics that scale out.

Exact quantiles are found without gathering values in one task.  Approximate
quantiles first give narrow brackets around the wanted ones; all values outside
count as one value beside a bracket.  The values are then counted, and cut
into ranges whose running counts are computed with a window plus a small prefix
table, as in file-order sequences.  So only values near a wanted quantile are
shuffled one by one, and only the few rows holding the wanted ranks reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 512
# Approximate ranks are off by at most 1 / BRACKET_ACCURACY of the rows.  Brackets reach farther on
# both sides, so that the next rank is inside too, in all but tiny tables.
BRACKET_ACCURACY = 10_000
BRACKET_SHARE = 0.002


def equal_width_histogram(values: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """``bin, lower, upper, count`` over the non-null values of ``col``.

    ``bins`` equal-width bins from min to max (min-0.5 to max+0.5 when they are
    equal); a value on an inner edge goes to the upper bin and the max to the
    last bin.  Empty bins are kept; no rows when there are no values.  The
    bounds are one small aggregate read back as literals.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    mn, mx, n = v.agg(F.min("v"), F.max("v"), F.count(F.lit(1))).first()
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    width = (hi - lo) / bins
    counts = (
        v.select(F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def order_key(col: Column, kind: str) -> Column:
    """A double that orders like ``col`` (timestamps as microseconds)."""
    if kind == "timestamp":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col).cast(
            "double"
        )
    return col.cast("double")


def ranked_distinct(
    counts: DataFrame,
    value: str,
    weight: str,
    kind: str = "number",
    group: str | None = None,
    ranges: int = DEFAULT_RANGES,
    extra_aggs: list | None = None,
) -> tuple[DataFrame, list]:
    """Adds ``below``: the total ``weight`` of strictly smaller values (per ``group``).

    ``counts`` holds one row per distinct non-null ``value`` (and group).  The
    values are cut into ranges at approximate quantiles (at most ``ranges`` cut
    points per group), each range is summed with a window, and the per-range
    totals (one small row per range) are broadcast back.  Returns the ranked
    DataFrame and the collected per-group totals (``_g``, ``_n`` and any
    ``extra_aggs``) of the one action that found the cut points.
    """
    g = F.col(group) if group else F.lit("")
    keyed = counts.withColumn("_key", order_key(F.col(value), kind)).withColumn("_g", g)
    probs = [i / ranges for i in range(1, ranges)]
    totals = keyed.groupBy("_g").agg(
        F.sum(weight).alias("_n"),
        F.percentile_approx("_key", probs, 10 * ranges).alias("_cuts"),
        *(extra_aggs or []),
    ).collect()
    # One sorted list of cut points serves every group: within a group the
    # range index stays monotone in the value, and each group's own cuts are
    # among them, so no range is wider than with the group's cuts alone.  The
    # range of a value is then a binary search (Bucketizer), not a scan.
    cut_points = sorted({float(c) for t in totals for c in (t["_cuts"] or []) if c is not None})
    splits = [float("-inf"), *(cut_points or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_rng", handleInvalid="keep").transform(keyed)
    in_range = Window.partitionBy("_g", "_rng").orderBy("_key")
    local = bucketed.withColumn(
        "_local", F.coalesce(F.sum(weight).over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    offsets = (
        bucketed.groupBy("_g", "_rng")
        .agg(F.sum(weight).alias("_t"))
        .select(
            "_g",
            "_rng",
            F.coalesce(
                F.sum("_t").over(
                    Window.partitionBy("_g").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_off"),
        )
    )
    ranked = (
        local.join(F.broadcast(offsets), ["_g", "_rng"])
        .withColumn("below", (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_key", "_rng", "_local", "_off", "_g")
    )
    return ranked, totals


def quantile_brackets(longform: DataFrame, group: str, value: str, probs: list[float]) -> dict:
    """``{group: [(low, high), ...]}``: ascending bounds around the values at ``probs``."""
    edges = sorted({min(max(q + side * BRACKET_SHARE, 0.0), 1.0) for q in probs for side in (-1, 1)})
    found = longform.groupBy(group).agg(F.percentile_approx(value, edges, BRACKET_ACCURACY).alias("_edges")).collect()
    brackets = {}
    for row in found:
        at = dict(zip(edges, row["_edges"] or []))
        pairs = sorted((at[max(q - BRACKET_SHARE, 0.0)], at[min(q + BRACKET_SHARE, 1.0)]) for q in probs if at)
        brackets[row[group]] = pairs
    return brackets


def _nearest_in_brackets(value: Column, brackets: list[tuple[float, float]]) -> Column:
    """The value, or the number just outside a bracket next to it; never changes the order of two values."""
    nearest = F.lit(math.nextafter(brackets[-1][1], math.inf))
    for low, high in reversed(brackets):
        inside = F.when(value < low, F.lit(math.nextafter(low, -math.inf))).otherwise(value)
        nearest = F.when(value <= high, inside).otherwise(nearest)
    return nearest


def exact_quantiles_by(longform: DataFrame, group: str, value: str, probs: list[float]) -> dict:
    """Interpolated quantiles at (n-1)*q of the double ``value`` for every ``group`` (few, not null).

    Returns ``{group: {"count": n, q: value}}``; groups without values are absent.
    """
    values = longform.where(F.col(value).isNotNull())
    near = F.col(value)
    for name, brackets in quantile_brackets(values, group, value, probs).items():
        near = F.when(F.col(group) == name, _nearest_in_brackets(F.col(value), brackets)).otherwise(near)
    result = _quantiles_of(values.withColumn("_near", near), group, value, "_near", probs)
    # A wanted value outside its bracket: then every value is counted.
    return result if result is not None else _quantiles_of(values, group, value, value, probs)


def _quantiles_of(values: DataFrame, group: str, value: str, near: str, probs: list[float]) -> dict | None:
    """Quantiles from counts of ``near``; none if one falls among different values that ``near`` has merged."""
    counts = values.groupBy(group, F.col(near).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    ranked, totals = ranked_distinct(counts, "_v", "_c", group=group)
    wanted = {}
    hit = None
    for t in totals:
        n = int(t["_n"])
        spots = {}
        for q in probs:
            pos = (n - 1) * q
            lo = int(pos // 1)
            spots[q] = (lo, min(lo + 1, n - 1), pos - lo)
        wanted[t["_g"]] = (n, spots)
        for p in sorted({p for lo, hi, _ in spots.values() for p in (lo, hi)}):
            cond = (F.col(group) == t["_g"]) & (F.col("below") <= p) & (F.lit(p) < F.col("below") + F.col("_c"))
            hit = cond if hit is None else hit | cond
    rows = ranked.where(hit).select(group, "_low", "_high", "below", "_c").collect() if hit is not None else []
    if any(r["_low"] != r["_high"] for r in rows):
        return None
    out = {}
    for gname, (n, spots) in wanted.items():
        mine = [r for r in rows if r[group] == gname]

        def at(p):
            for r in mine:
                if r["below"] <= p < r["below"] + r["_c"]:
                    return float(r["_low"])
            raise RuntimeError(f"rank {p} not found")

        res = {"count": n}
        for q, (lo, hi, frac) in spots.items():
            a, b = at(lo), at(hi)
            res[q] = a + (b - a) * frac
        out[gname] = res
    return out


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> dict:
    """Interpolated quantiles of one column: ``{"count": n, q: value}``."""
    longform = values.select(F.lit("v").alias("_col"), F.col(col).cast("double").alias("_v"))
    res = exact_quantiles_by(longform, "_col", "_v", probs)
    return res.get("v", {"count": 0, **{q: None for q in probs}})
