"""One spelling per category value, chosen by what most rows use."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tidied(value: str) -> str:
    """Composed Unicode form without white space around it."""
    return unicodedata.normalize("NFC", value).strip()


def _category(value: str) -> str:
    """What spellings of one category have in common: no case, white space or underscores."""
    return "".join(value.lower().replace("_", " ").split())


def _forms(values: pa.Array) -> pa.Array:
    tidied = [_tidied(v) for v in values.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array(tidied, pa.string()), pa.array([_category(v) for v in tidied], pa.string())], names=["form", "category"]
    )


_forms.__annotations__ = {"values": pa.Array, "return": pa.Array}


def spelling_changes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``feature``, ``value`` and the ``standard`` spelling of every value that should change.

    Only distinct values reach Python.  Of the tidied spellings of a category the most frequent
    one is the standard, and of equally frequent ones the first by code point.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    counts = rows.select(F.explode(pairs).alias("pair")).select("pair.*").where("value IS NOT NULL").groupBy("feature", "value").count()
    forms = counts.withColumn("forms", F.arrow_udf(_forms, "form string, category string")("value")).select("*", "forms.*").drop("forms")
    by_form = forms.groupBy("feature", "category", "form").agg(F.sum("count").alias("rows"))
    standard = by_form.groupBy("feature", "category").agg(F.min(F.struct(-F.col("rows"), "form"))["form"].alias("standard"))
    return forms.join(standard, ["feature", "category"]).where("value != standard").select("feature", "value", "standard")


def standardized(rows: DataFrame, columns: list[str], changes: DataFrame) -> DataFrame:
    """``rows`` with the ``changes`` applied.  Nulls and all other columns stay."""
    for c in columns:
        own = changes.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("standard").alias("_standard"))
        joined = rows.join(own, F.col(c) == F.col("_value"), "left")
        rows = joined.withColumn(c, F.coalesce("_standard", c)).drop("_value", "_standard")
    return rows
