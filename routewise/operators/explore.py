"""Exploration aggregates over the raw attempts table (repeats included).

Every function takes the attempts DataFrame and returns the table behind one
chart or printout of the exploration notebook.  Grouped aggregates use hash
aggregation with partial (map-side) aggregation, so skewed groups collapse
before the shuffle; wide breakdowns are computed in one scan with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.binning import equal_width_histogram, exact_quantiles, exact_quantiles_by, ranked_distinct
from routewise.functions.calendar import day_label, weekday
from routewise.operators.positions import with_positions
from routewise.session import job_dir

NUMERIC_COLUMNS = ["amount", "success", "three_d_secured"]
CATEGORY_DIMENSIONS = ["country", "PSP", "card"]


def _rate(success_col: str = "success"):
    """(attempts, rate) over non-null success values."""
    return [
        F.count(success_col).alias("attempts"),
        F.avg(success_col).cast("double").alias("rate"),
    ]


def column_info(attempts: DataFrame) -> DataFrame:
    fields = attempts.schema.fields
    counts = attempts.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    stack = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', _nn{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {stack}) as (position, `column`, data_type, non_null)", "_total as total_rows"
    ).select(
        F.col("position").cast("int"), "column", "data_type", F.col("non_null").cast("long"),
        F.col("total_rows").cast("long"),
    )


def describe_columns(attempts: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    ``tmsp`` is measured in seconds since 1970-01-01 and gets no std.
    """
    spark = attempts.sparkSession
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    measured = attempts.select(
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS],
        (F.timestamp_diff("MICROSECOND", epoch, F.col("tmsp")) / F.lit(1e6)).alias("tmsp"),
    )
    cols = [*NUMERIC_COLUMNS, "tmsp"]
    moments = measured.agg(
        *[
            expr
            for c in cols
            for expr in (
                F.avg(c).alias(f"{c}__mean"),
                F.stddev_samp(c).alias(f"{c}__std"),
                F.min(c).alias(f"{c}__min"),
                F.max(c).alias(f"{c}__max"),
            )
        ]
    ).first()
    longform = measured.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in cols])).alias("kv")
    ).select("kv.column", "kv.v")
    quantiles = exact_quantiles_by(longform, "column", "v", [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        q = quantiles.get(c, {"count": 0, 0.25: None, 0.5: None, 0.75: None})
        n = q["count"]
        std = moments[f"{c}__std"] if (c != "tmsp" and n >= 2) else None
        rows.append(
            (c, n, moments[f"{c}__mean"], std, moments[f"{c}__min"], q[0.25], q[0.5], q[0.75], moments[f"{c}__max"])
        )
    return spark.createDataFrame(
        rows,
        "column string, count bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double",
    )


def profile_table(attempts: DataFrame) -> DataFrame:
    """Missing, distinct, zero and top counts and skewness per column, plus repeats."""
    from routewise.operators.cleaning import repeated_row_count

    data_cols = [c for c in attempts.columns if c != "row_id"]
    # One scan for missing, distinct, zeros and moments.
    aggs = []
    for c in data_cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__missing"))
        if c in NUMERIC_COLUMNS:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"{c}__zeros"))
            aggs.append(F.skewness(F.col(c).cast("double")).alias(f"{c}__skew"))
    stats = attempts.agg(*aggs)
    # Distinct and top counts per column from one unpivoted value count.
    longform = attempts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                    for c in data_cols
                ]
            )
        ).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    top = (
        longform.groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column")
        .agg(F.max("n").alias("top_count"), F.count(F.lit(1)).alias("distinct"))
    )
    dups = repeated_row_count(attempts).first()["duplicate_rows"]
    stack = ", ".join(
        f"'{c}', `{c}__missing`, "
        + (f"`{c}__zeros`, `{c}__skew`" if c in NUMERIC_COLUMNS else "cast(null as bigint), cast(null as double)")
        for c in data_cols
    )
    per_col = stats.selectExpr(f"stack({len(data_cols)}, {stack}) as (`column`, missing, zeros, skewness)")
    return (
        per_col.join(F.broadcast(top), "column", "left")
        .withColumn("duplicate_rows", F.lit(dups))
        .select(
            "column",
            F.col("missing").cast("long"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
            F.col("zeros").cast("long"),
            F.coalesce(F.col("top_count"), F.lit(0)).cast("long").alias("top_count"),
            F.col("skewness").cast("double"),
            F.col("duplicate_rows").cast("long"),
        )
    )


def correlation_matrix(attempts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows; null when undefined."""
    cols = cols or NUMERIC_COLUMNS
    spark = attempts.sparkSession
    aggs = []
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    for x, y in pairs:
        a, b = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_sxy(a, b).alias(f"{x}|{y}|sxy"),
            F.regr_sxx(a, b).alias(f"{x}|{y}|sxx"),
            F.regr_syy(a, b).alias(f"{x}|{y}|syy"),
            F.regr_count(a, b).alias(f"{x}|{y}|n"),
        ]
    row = attempts.agg(*aggs).first()
    values = {}
    for x, y in pairs:
        sxy, sxx, syy, n = (row[f"{x}|{y}|{k}"] for k in ("sxy", "sxx", "syy", "n"))
        r = None
        if n is not None and n >= 2 and sxx and syy and sxx > 0 and syy > 0:
            r = sxy / (sxx * syy) ** 0.5
            if x == y:
                r = 1.0
            r = max(-1.0, min(1.0, r))
        values[(x, y)] = values[(y, x)] = r
    rows = [(x, y, values[(x, y)]) for x in cols for y in cols]
    return spark.createDataFrame(rows, "x string, y string, r double")


def amount_histogram(attempts: DataFrame, bins: int = 100) -> DataFrame:
    return equal_width_histogram(attempts, "amount", bins)


def amount_median(attempts: DataFrame) -> DataFrame:
    q = exact_quantiles(attempts, "amount", [0.5])
    return attempts.sparkSession.createDataFrame([(q[0.5],)], "median double")


def amount_deciles(attempts: DataFrame) -> DataFrame:
    """Success rate per amount decile, where equal amounts share a decile."""
    per_amount = (
        attempts.where(F.col("amount").isNotNull())
        .groupBy("amount")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.count("success").alias("att"),
            F.sum("success").alias("succ"),
        )
    )
    ranked, totals = ranked_distinct(per_amount, "amount", "c")
    n = totals[0]["_n"] if totals else 0
    spark = attempts.sparkSession
    if not n:
        return spark.createDataFrame([], "decile int, min_amount double, max_amount double, attempts bigint, rate double")
    return (
        ranked.withColumn("decile", F.floor(F.col("below") * 10 / F.lit(n)).cast("int"))
        .groupBy("decile")
        .agg(
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.sum("att").cast("long").alias("attempts"),
            F.sum("succ").alias("_s"),
        )
        .select(
            "decile", "min_amount", "max_amount", "attempts",
            F.when(F.col("attempts") > 0, F.col("_s") / F.col("attempts")).alias("rate"),
        )
    )


def _dimension_long(attempts: DataFrame, dims: list[str], extra: list[str]) -> DataFrame:
    return attempts.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
        ).alias("kv"),
    ).select("kv.dimension", "kv.value", *extra)


def category_counts(attempts: DataFrame, dims: list[str] | None = None) -> DataFrame:
    dims = dims or CATEGORY_DIMENSIONS
    return (
        _dimension_long(attempts, dims, [])
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def flag_shares(attempts: DataFrame, dims: list[str] | None = None) -> DataFrame:
    dims = dims or ["success", "three_d_secured"]
    counts = (
        attempts.select(
            F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("value")) for d in dims])).alias("kv")
        )
        .select("kv.dimension", "kv.value")
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per_dim = Window.partitionBy("dimension")
    return counts.withColumn("percent", F.col("count") * 100.0 / F.sum("count").over(per_dim))


def success_rate_by(attempts: DataFrame, dims: list[str] | None = None) -> DataFrame:
    dims = dims or ["country", "PSP", "card", "three_d_secured"]
    return (
        _dimension_long(attempts, dims, ["success"])
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(*_rate())
    )


def overall_success_rate(attempts: DataFrame) -> DataFrame:
    return attempts.agg(*_rate())


def volume_and_rate_by(attempts: DataFrame, bucket: str) -> DataFrame:
    """Attempts (non-null success) and success rate by hour, weekday or date."""
    t = F.col("tmsp")
    exprs = {"hour": F.hour(t).cast("int"), "weekday": weekday(t).cast("int"), "date": F.to_date(t)}
    return attempts.where(t.isNotNull()).groupBy(exprs[bucket].alias(bucket)).agg(*_rate())


def hour_weekday_grid(attempts: DataFrame) -> DataFrame:
    t = F.col("tmsp")
    return (
        attempts.where(t.isNotNull())
        .groupBy(weekday(t).cast("int").alias("weekday"), F.hour(t).cast("int").alias("hour"))
        .agg(*_rate())
    )


def country_card_grid(attempts: DataFrame) -> DataFrame:
    return (
        attempts.where(F.col("country").isNotNull() & F.col("card").isNotNull())
        .groupBy("country", "card")
        .agg(*_rate())
    )


def _full_grid(counted: DataFrame, bucket: str, category: str) -> DataFrame:
    """Every observed category value with every observed bucket.

    Buckets are hours, weekdays or dates, which are few; categories can be many.  So the
    buckets become one list, and each category value is spread over it.
    """
    buckets = [r[0] for r in counted.select(bucket).distinct().collect()]
    kind = dict(counted.dtypes)[bucket]
    options = F.array(*[F.lit(b) for b in buckets]).cast(f"array<{kind}>")
    return counted.select(category).distinct().select(F.explode(options).alias(bucket), category)


def _share_grid(rows: DataFrame, bucket, bucket_name: str, category: str) -> DataFrame:
    """Percent of each category within each bucket; 0 for absent pairs.

    Counts are one grouped aggregate; the grid of every observed bucket and
    category comes from exploding the short list of buckets per category.
    """
    counted = rows.groupBy(bucket.alias(bucket_name), F.col(category)).agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy(bucket_name).agg(F.sum("n").alias("total"))
    grid = _full_grid(counted, bucket_name, category)
    return (
        grid.join(totals, bucket_name)
        .join(counted, [bucket_name, category], "left")
        .select(
            bucket_name,
            category,
            (F.coalesce(F.col("n"), F.lit(0)) * 100.0 / F.col("total")).alias("percent"),
        )
    )


def hourly_share(attempts: DataFrame, category: str) -> DataFrame:
    rows = attempts.where(
        F.col("tmsp").isNotNull() & F.col(category).isNotNull() & F.col("success").isNotNull()
    )
    return _share_grid(rows, F.hour("tmsp").cast("int"), "hour", category)


def daily_provider_share(attempts: DataFrame) -> DataFrame:
    rows = attempts.where(F.col("tmsp").isNotNull() & F.col("PSP").isNotNull())
    return _share_grid(rows, F.to_date("tmsp"), "date", "PSP")


def weekday_rate_grid(attempts: DataFrame, category: str) -> DataFrame:
    """Mean success per weekday and category value; null for absent pairs."""
    rows = attempts.where(F.col("tmsp").isNotNull() & F.col(category).isNotNull())
    rated = rows.groupBy(weekday("tmsp").cast("int").alias("weekday"), F.col(category)).agg(
        F.avg("success").cast("double").alias("rate")
    )
    grid = _full_grid(rated, "weekday", category)
    return grid.join(rated, ["weekday", category], "left").select("weekday", category, "rate")


def sorted_breakdown(attempts: DataFrame) -> DataFrame:
    """Counts, percentages and success rates per category value, in the order of the charts.

    Counts and rates come largest first, percentages with the flag's 1 before its 0, and ties
    by value.  One aggregate over all dimensions feeds the three reports.  Positions are counted in
    sorted ranges, so a column may have any number of values.
    """
    dimensions = ["country", "PSP", "card", "success", "three_d_secured"]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    counted = (
        attempts.select(F.explode(pairs).alias("pair"), "success")
        .select("pair.*", "success")
        .where("value is not null")
        .groupBy("dimension", "value")
        .agg(F.count("*").cast("double").alias("n"), F.avg("success").alias("rate"))
    )
    total = F.sum("n").over(Window.partitionBy("dimension"))
    counts = counted.where(F.col("dimension").isin("country", "PSP", "card")).select(
        F.lit("count").alias("report"), "dimension", "value", F.col("n").alias("measure"), F.col("n").alias("rank")
    )
    percents = counted.where(F.col("dimension").isin("success", "three_d_secured")).select(
        F.lit("percent").alias("report"), "dimension", "value", (100 * F.col("n") / total).alias("measure"), F.col("value").cast("double").alias("rank")
    )
    rates = counted.where(F.col("dimension") != "success").select(
        F.lit("rate").alias("report"), "dimension", "value", F.col("rate").alias("measure"), F.col("rate").alias("rank")
    )
    everything = counts.unionByName(percents).unionByName(rates)
    folder = job_dir(attempts.sparkSession, "sorted_breakdown")
    placed = with_positions(everything, ["report", "dimension"], [F.desc_nulls_last("rank"), F.col("value")], folder)
    position = (F.col("position") + 1).cast("int").alias("position")
    return placed.select("report", "dimension", position, "value", "measure").orderBy("report", "dimension", "position")


def rolling_daily_volume(attempts: DataFrame) -> DataFrame:
    """Daily attempts and the mean over that date and the two observed dates before it.

    The input of the window is one row per observed date, so its single
    partition stays small however large the table is.
    """
    daily = (
        attempts.where(F.col("tmsp").isNotNull())
        .groupBy(F.to_date("tmsp").alias("date"))
        .agg(F.count("success").alias("attempts"))
    )
    w = Window.orderBy("date").rowsBetween(-2, 0)
    return daily.select(
        "date",
        "attempts",
        F.when(F.count(F.lit(1)).over(w) == 3, F.avg("attempts").over(w)).alias("rolling_mean_3"),
    )


def day_labels(attempts: DataFrame) -> DataFrame:
    dates = attempts.where(F.col("tmsp").isNotNull()).select(F.to_date("tmsp").alias("date")).distinct()
    return dates.select("date", day_label(F.col("date")).alias("label"))


def first_rows(attempts: DataFrame, n: int = 5) -> DataFrame:
    return attempts.orderBy("row_id").limit(n)
