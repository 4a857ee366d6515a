"""Calendar parts, histograms, exact quantiles and other edge cases."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewise.functions.binning import equal_width_histogram, exact_quantiles, exact_quantiles_by, quantile_brackets
from routewise.functions.calendar import calendar_parts, cyclical_encode, day_label
from routewise.operators import explore

CALENDAR = [
    ("2018-12-31 07:59:59", 12, 1, 31, 0, 7, 59, False, False),
    ("2019-01-04 08:00:00", 1, 1, 4, 4, 8, 0, False, True),
    ("2019-01-05 19:59:59.9", 1, 1, 5, 5, 19, 59, True, True),
    ("2021-01-03 20:00:00", 1, 53, 3, 6, 20, 0, True, False),
    ("2024-02-29 06:00:30", 2, 9, 29, 3, 6, 30, False, False),
]


def test_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(r[0]),) for r in CALENDAR], "tmsp timestamp_ntz")
    got = calendar_parts(df).orderBy("tmsp").collect()
    for row, expected in zip(got, CALENDAR):
        assert (row.month, row.week, row.day, row.dow, row.hour, row.second, row.is_weekend, row.is_business_hours) == expected[1:]


def test_cyclical_values(spark):
    df = spark.createDataFrame([(31, 0, 6)], "day long, dow long, hour long")
    r = cyclical_encode(df).first()
    assert math.isclose(r.hour_sin, 1, abs_tol=1e-12) and math.isclose(r.hour_cos, 0, abs_tol=1e-12)
    assert math.isclose(r.dow_sin, 0, abs_tol=1e-12) and math.isclose(r.dow_cos, 1, abs_tol=1e-12)
    assert math.isclose(r.day_sin, 0, abs_tol=1e-12) and math.isclose(r.day_cos, 1, abs_tol=1e-12)


def test_day_label(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 4),), (dt.date(1899, 12, 30),)], "d date")
    assert [r[0] for r in df.select(day_label(df.d)).collect()] == ["03-04 Di", "12-30 Sa"]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in (4, 1, 3, 2)], "v double")
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert (q["count"], q[0.25], q[0.5], q[0.75]) == (4, 1.75, 2.5, 3.25)


def test_quantiles_equal_a_full_sort(spark):
    rng = random.Random(8)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(20_000)],
        "ties": [float(rng.choice([1, 1, 1, 2, 5])) for _ in range(9_999)],
        "few": [float(i * i) for i in range(7)],
        "one": [3.5],
    }
    df = spark.createDataFrame([(name, v) for name, values in columns.items() for v in values], "name string, v double")
    got = exact_quantiles_by(df.repartition(7), "name", "v", [0.0, 0.1, 0.5, 0.999, 1.0])
    for name, values in columns.items():
        assert got[name].pop("count") == len(values)
        assert list(got[name].values()) == pytest.approx(np.quantile(values, list(got[name])).tolist(), rel=1e-12)


def test_only_values_near_the_quantile_stay_apart(spark):
    df = spark.range(100_000).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    low, high = quantile_brackets(df, "g", "v", [0.5])["a"][0]
    assert 49_000 < low < 49_999 < 50_000 < high < 51_000


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5])[0.5] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (4.0,), (None,)], "v double")
    got = [r["count"] for r in equal_width_histogram(df, "v", 4).orderBy("bin").collect()]
    assert got == [1, 2, 0, 1]


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = equal_width_histogram(df, "v", 100).orderBy("bin").collect()
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5 and sum(r["count"] for r in rows) == 2


def test_rolling_mean_skips_missing_days(spark):
    days = [(dt.date(2024, 1, d), n) for d, n in ((1, 3), (2, 6), (5, 9), (6, 12))]
    rows = [(i, dt.datetime.combine(d, dt.time()), "A", 1.0, 1, "UK_Card", 0, "X") for d, n in days for i in range(n)]
    rows = [(k,) + r[1:] for k, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "row_id long, tmsp timestamp_ntz, country string, amount double, success int, PSP string, three_d_secured int, card string")
    got = [r.rolling_mean_3 for r in explore.rolling_daily_volume(df).orderBy("date").collect()]
    assert got == [None, None, 6.0, 9.0]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 0, 0), (2, 2.0, 0, 1), (3, 3.0, 0, 0)], "row_id long, amount double, success int, three_d_secured int")
    r = {(x.x, x.y): x.r for x in explore.correlation_matrix(df).collect()}
    assert r[("amount", "success")] is None and r[("amount", "amount")] == 1.0
