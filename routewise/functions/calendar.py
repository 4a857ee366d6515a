"""Calendar parts, cyclical encodings and day labels of an attempt time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.schema import CYCLE_PERIODS

# German weekday abbreviations, Monday to Sunday, used in day labels.
GERMAN_WEEKDAYS = ["Mo", "Di", "Mi", "Do", "Fr", "Sa", "So"]


def weekday(ts: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6 (not ``dayofweek``, where Sunday is 1)."""
    return F.weekday(ts)


def calendar_parts(df: DataFrame, ts: str = "tmsp") -> DataFrame:
    """Adds month, ISO week, day, dow, hour, second (all bigint) and the two flags."""
    t = F.col(ts)
    return df.withColumns(
        {
            "month": F.month(t).cast("long"),
            "week": F.weekofyear(t).cast("long"),
            "day": F.dayofmonth(t).cast("long"),
            "dow": weekday(t).cast("long"),
            "hour": F.hour(t).cast("long"),
            "second": F.floor(F.second(t)).cast("long"),
        }
    ).withColumns(
        {
            "is_weekend": F.col("dow") >= 5,
            "is_business_hours": (F.col("hour") >= 8) & (F.col("hour") < 20),
        }
    )


def cyclical_encode(df: DataFrame, periods: dict[str, int] | None = None) -> DataFrame:
    """Adds ``<part>_sin`` and ``<part>_cos`` of 2*pi*part/period for each part."""
    periods = periods or CYCLE_PERIODS
    cols = {}
    for part, period in periods.items():
        angle = F.col(part) * F.lit(2 * math.pi / period)
        cols[f"{part}_sin"] = F.sin(angle)
        cols[f"{part}_cos"] = F.cos(angle)
    return df.withColumns(cols)


def day_label(date: Column) -> Column:
    """'MM-dd' and the German weekday abbreviation, e.g. '03-04 Di'."""
    names = F.array(*[F.lit(n) for n in GERMAN_WEEKDAYS])
    return F.concat_ws(" ", F.date_format(date, "MM-dd"), F.element_at(names, F.weekday(date) + 1))
