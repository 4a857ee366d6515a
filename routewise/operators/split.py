"""A repeatable train/test split that does not depend on partitioning.

Rows are ordered by ``md5('<seed>:' || row_id)`` then ``row_id``, and the first
``ceil(n / 5)`` are test rows.  Instead of sorting the table, the boundary row
is found by narrowing hash prefixes: count rows per next 4 hex digits of the
hash (at most 65,536 small counts per step) and descend into the bucket that
holds the boundary until the boundary is alone in it.  The flag is then a plain
comparison with the boundary, a projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.schema import SPLIT_SEED, TEST_FRACTION_DENOMINATOR

STEP_DIGITS = 4


def split_hash(row_id: Column, seed: int = SPLIT_SEED) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))


def test_row_count(n: int) -> int:
    return -(-n // TEST_FRACTION_DENOMINATOR)


def test_boundary(rows: DataFrame, k: int, seed: int = SPLIT_SEED, key: str = "row_id") -> tuple[str, int | str] | None:
    """(hash, key) of the k-th row in split order, or None when k is 0."""
    if k <= 0:
        return None
    hashed = rows.select(split_hash(F.col(key), seed).alias("_h"), key)
    prefix, remaining = "", k
    while True:
        scope = hashed.where(F.col("_h").startswith(prefix)) if prefix else hashed
        depth = len(prefix)
        counts = sorted(
            (r["b"], r["n"])
            for r in scope.groupBy(F.substring("_h", depth + 1, STEP_DIGITS).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        for bucket, n in counts:
            if remaining <= n:
                prefix += bucket
                break
            remaining -= n
        else:
            raise ValueError("fewer rows than the requested test size")
        if n == 1 or len(prefix) >= 32:
            last = (
                hashed.where(F.col("_h").startswith(prefix))
                .orderBy("_h", key)
                .offset(remaining - 1)
                .limit(1)
                .first()
            )
            return last["_h"], last[key]


def with_test_flag(rows: DataFrame, n: int | None = None, seed: int = SPLIT_SEED, key: str = "row_id") -> DataFrame:
    """Adds ``is_test``; ``rows`` should be materialized, since it is read a few times.

    ``key`` names the column of unique values that decides.
    """
    n = rows.count() if n is None else n
    boundary = test_boundary(rows, test_row_count(n), seed, key)
    if boundary is None:
        return rows.withColumn("is_test", F.lit(False))
    h, last = boundary
    hv = split_hash(F.col(key), seed)
    return rows.withColumn("is_test", (hv < F.lit(h)) | ((hv == F.lit(h)) & (F.col(key) <= F.lit(last))))
