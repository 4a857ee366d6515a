"""Verdicts on web addresses from people's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import split
from routewise.session import job_dir
from routewise.sources.tables import table_path

LABELLED_URLS_SQL = r"""
WITH counted AS (
    SELECT url, reviewer_id, arg_max(lower(trim(verdict)), review_id) AS verdict
    FROM url_reviews
    WHERE url IS NOT NULL AND reviewer_id IS NOT NULL AND lower(trim(verdict)) IN ('keep', 'block')
    GROUP BY url, reviewer_id
),
voted AS (SELECT url, count(*) AS reviews, count(*) FILTER (verdict = 'block') AS blocks FROM counted GROUP BY url),
labelled AS (
    SELECT url, lower(regexp_extract(CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE url END, '^[^/?#]*')) AS host,
        reviews, (2 * blocks > reviews)::INT AS label
    FROM voted WHERE 2 * blocks <> reviews
),
hosts AS (SELECT host, row_number() OVER (ORDER BY md5('42:' || host), host) AS place, count(*) OVER () AS n FROM (SELECT DISTINCT host FROM labelled))
SELECT url, host, reviews, label, place <= ceil(0.2 * n) AS is_test FROM labelled JOIN hosts USING (host)
"""


def label_urls(reviews: DataFrame) -> DataFrame:
    """``url``, ``host``, ``reviews`` and ``label`` (1: block) of every address that most reviewers agree on.

    Only the last verdict of a reviewer on an address counts.  Verdicts other than keep and
    block, and reviews without an address or a reviewer, don't count.
    """
    verdict = F.lower(F.trim("verdict"))
    counted = reviews.where(F.col("url").isNotNull() & F.col("reviewer_id").isNotNull() & verdict.isin("keep", "block"))
    last = counted.groupBy("url", "reviewer_id").agg(F.max_by(verdict == "block", "review_id").alias("blocks"))
    votes = last.groupBy("url").agg(F.count("*").alias("reviews"), F.count_if("blocks").alias("blocks"))
    after_scheme = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.col("url"))
    return votes.where("2 * blocks <> reviews").select(
        "url",
        F.lower(F.regexp_extract(after_scheme, "^[^/?#]*", 0)).alias("host"),
        "reviews",
        (2 * F.col("blocks") > F.col("reviews")).cast("int").alias("label"),
    )


def labelled_urls(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict per reviewed address, and whether its host is held out for tests.

    All addresses of a host are on one side.  The rows are written as a table of ``out_dir``, from
    which the URL filter can learn.
    """
    labels = label_urls(spark.read.parquet(table_path(base_dir, "url_reviews")))
    folder = job_dir(spark, "url_labels")
    labels.write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    labels.select("host").distinct().write.parquet(f"{folder}/hosts")
    hosts = split.with_test_flag(spark.read.parquet(f"{folder}/hosts"), key="host")
    path = table_path(out_dir or folder, "labelled_urls")
    labels.join(hosts, "host").select("url", "host", "reviews", "label", "is_test").write.parquet(path)
    return spark.read.parquet(path)
