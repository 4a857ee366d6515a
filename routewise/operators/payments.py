"""Payments put together from their attempts, wherever these stand in the file.

Attempts of one payment share country, amount, 3-D Secure flag and card, and follow each other in
time.  A window per such key would put the most frequent one into a single task.  Instead all rows
are sorted by key and time across range partitions and cut into blocks of neighbouring rows.
Each block finds its payments on its own, and one summary row per block says which payment is
still open where the next block begins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.schema import RETRY_KEY
from routewise.sources.tables import FeeSchedule

# Rows of a block, at most.  The summary has one row per block, so this should grow with tables
# of over some ten billion attempts.
BLOCK_ROWS = 1 << 16


def _begins(row: Column, before: Column, max_gap_seconds: float) -> Column:
    """Whether ``row`` starts a payment, given the row before it in order."""
    same_key = reduce(lambda a, b: a & b, [row[k] == before[k] for k in RETRY_KEY])
    gap = F.timestamp_diff("MICROSECOND", before["tmsp"], row["tmsp"])
    follows = same_key & (gap <= F.lit(round(max_gap_seconds * 1_000_000))) & ~F.coalesce(before["success"] == 1, F.lit(False))
    return ~F.coalesce(follows, F.lit(False))


def with_payment_id(attempts: DataFrame, folder: str, max_gap_seconds: float = 60, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``payment_id``, the ``row_id`` of the payment's first attempt, and ``place``, which sorts by key and time.

    An attempt belongs to the payment of the one before it with the same key, unless that one
    succeeded or lies more than ``max_gap_seconds`` back.  An attempt with a null in its key is a
    payment of its own.  The sorted rows are written to ``folder``.
    """
    order = [*RETRY_KEY, "tmsp", "row_id"]
    ordered = attempts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    rows = attempts.sparkSession.read.parquet(folder)

    row = F.struct(*RETRY_KEY, "tmsp", "success")
    in_block = Window.partitionBy("_block").orderBy("place")
    rows = rows.withColumn("_block", F.floor(F.col("place") / block_rows)).withColumn("_before", F.lag(row).over(in_block))
    # The first row of a block is settled by the summary.
    inner = F.col("_before").isNotNull() & _begins(row, F.col("_before"), max_gap_seconds)
    start = F.when(inner, F.struct("place", "row_id"))
    rows = rows.withColumn("_start", F.max(start).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))

    summary = rows.groupBy("_block").agg(
        F.min_by(row, "place").alias("_first"),
        F.min(F.struct("place", "row_id")).alias("_first_id"),
        F.max_by(row, "place").alias("_last"),
        F.max("_start").alias("_latest"),
    )
    by_block = Window.orderBy("_block")
    summary = summary.withColumn("_before", F.lag("_last").over(by_block))
    opens = F.col("_before").isNull() | _begins(F.col("_first"), F.col("_before"), max_gap_seconds)
    summary = summary.withColumn("_own", F.when(opens, F.col("_first_id")))
    earlier = F.max(F.coalesce("_latest", "_own")).over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select("_block", F.coalesce("_own", earlier)["row_id"].alias("_carried"))
    joined = rows.join(carried, "_block")
    return joined.withColumn("payment_id", F.coalesce("_start.row_id", "_carried")).drop("_block", "_before", "_start", "_carried")


def payments(attempts: DataFrame, sched: FeeSchedule) -> DataFrame:
    """One row per ``payment_id``: its attempts, first and last provider and time, outcome and fees."""
    fee = sched.realized_fee(F.col("PSP"), F.col("success"))
    ends = F.struct("tmsp", "PSP", "success")
    found = attempts.groupBy("payment_id").agg(
        F.count("*").alias("attempts"),
        F.min_by(ends, "place").alias("first"),
        F.max_by(ends, "place").alias("last"),
        F.coalesce(F.sum(fee), F.lit(0.0)).alias("fees"),
    )
    return found.select(
        "payment_id",
        "attempts",
        F.col("first.tmsp").alias("first_tmsp"),
        F.col("last.tmsp").alias("last_tmsp"),
        F.col("first.PSP").alias("first_psp"),
        F.col("last.PSP").alias("last_psp"),
        F.coalesce(F.col("last.success") == 1, F.lit(False)).alias("paid"),
        "fees",
    )
