"""The stored feature table and the one-hot arrays that are returned."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from helpers import write_tables
from routewise.plans.features import model_features, retry_audit_export
from routewise.schema import ATTEMPT_COLUMNS


def test_stored_features_follow_the_rows(spark, small_dir, tmp_path):
    """Every attempt has a card of its own: arrays as long as the table are returned, but not stored."""
    rows = spark.range(40).select(
        F.col("id").alias("row_id"),
        F.expr("timestamp_ntz'2025-03-03 10:00:00' + make_interval(0, 0, 0, 0, 0, cast(id as int))").alias("tmsp"),
        F.lit("Italy").alias("country"),
        F.lit(5.0).alias("amount"),
        F.lit(1).alias("success"),
        F.lit("UK_Card").alias("PSP"),
        F.lit(0).alias("three_d_secured"),
        F.format_string("card %02d", "id").alias("card"),
    )
    found = model_features(spark, write_tables(spark, tmp_path, rows.select(*ATTEMPT_COLUMNS), small_dir))
    arrays = {r.row_id: r.card_onehot for r in found.collect()}
    assert arrays == {i: [float(i == k) for k in range(40)] for i in range(40)}
    stored = spark.read.parquet(*found.inputFiles())
    assert {r.row_id: r.card_position for r in stored.collect()} == {i: i for i in range(40)}
    assert not [name for name, kind in stored.dtypes if kind.startswith("array")]


def test_audit_files_are_compressed(spark, small_dir, tmp_path):
    """Whole CSV files with a header each, in less than a quarter of the space of their text."""
    rows = retry_audit_export(spark, small_dir, str(tmp_path / "csv")).count()
    files = list((tmp_path / "csv").glob("*.csv.gz"))
    texts = [gzip.decompress(file.read_bytes()) for file in files]
    assert rows and all(text.startswith(b'"row_id","tmsp","timedelta",') for text in texts)
    assert sum(text.count(b"\n") - 1 for text in texts) == rows
    assert 4 * sum(file.stat().st_size for file in files) < sum(map(len, texts))
