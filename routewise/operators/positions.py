"""Positions of rows in a sorted order, for groups of any size.

``row_number`` would sort a whole group in one task.  Here rows are range-partitioned and sorted,
each partition numbers its own rows, and only the counts per group and partition are summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, groups: list[str], order: list[Column], folder: str) -> DataFrame:
    """Adds ``position``, counted from 0 within each group.  The sorted rows are written to ``folder``.

    Groups may be null; rows that are equal in ``order`` get their positions in any order.
    """
    keys = [F.col(g) for g in groups] + order
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    # Structs, since nulls are equal inside them.
    group = F.struct(*groups)
    parts = rows.groupBy(group.alias("_group"), "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_part")) - F.col("_rows")
    shifts = parts.select(F.struct("_group", "_part").alias("_stretch"), (before - F.col("_first")).alias("_shift"))
    joined = rows.withColumn("_stretch", F.struct(group.alias("_group"), "_part")).join(shifts, "_stretch")
    return joined.withColumn("position", F.col("_row") + F.col("_shift")).drop("_stretch", "_part", "_row", "_shift")
