"""Connected components of a link table, by repeated hooking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(neighbours: DataFrame) -> DataFrame:
    """Every node's neighbours (column b) linked to the smallest of them and the node itself."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return neighbours.join(smallest, "a")


def smallest_reachable(links: DataFrame, work_dir: str) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``): ``node`` and the smallest ``component`` member.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller neighbours are.  Both keep what is connected, and
    the links end as stars around the smallest nodes, in a number of rounds that grows with
    the logarithm of the longest path.  A hub with very many links is spread by skewed-join
    handling, as neither step gathers a node's neighbours.  Every round is written to
    ``work_dir``, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{work_dir}/{name}")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    proper = F.col("a") != F.col("b")
    links = written(
        links.where(proper).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0"
    )
    before, round_ = state(links), 0
    while before[0]:
        round_ += 1
        # Larger neighbours go to the smallest neighbour ...
        large = _hook(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # ... then smaller ones, with the node itself.
        down = large.where(proper).distinct()
        small = _hook(down)
        links = written(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .where(proper)
            .distinct(),
            str(round_),
        )
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
