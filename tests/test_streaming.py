"""Streaming jobs over attempts arriving in several files equal their batch counterparts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import write_tables
from routewise.operators import cleaning
from routewise.plans import common
from routewise.session import recommended_conf
from routewise.streaming import jobs

PARTS = 4


def _arrivals(spark, base_dir, folder):
    """Writes the attempts as PARTS files in row_id order, as consecutive deliveries."""
    raw = common.attempts(spark, base_dir)
    bounds = raw.approxQuantile("row_id", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *bounds, None]
    for i in range(PARTS):
        part = raw
        if edges[i] is not None:
            part = part.where(raw.row_id > edges[i])
        if edges[i + 1] is not None:
            part = part.where(raw.row_id <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return raw


def test_stream_matches_batch(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    raw = _arrivals(spark, small_dir, src)
    sched = common.schedule(spark, small_dir)
    source = f"{src}/*"
    dedup = jobs.run_deduplicate(spark, source, str(tmp_path / "dedup"))
    assert sorted(map(tuple, dedup.collect())) == sorted(map(tuple, cleaning.deduplicate(raw).collect()))
    streamed = jobs.run_retry_detection(spark, source, str(tmp_path / "retries"), sched)
    batch = common.annotated(spark, small_dir).select("row_id", "timedelta", "is_retry", "retry_count")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    hourly = jobs.run_hourly_provider_rates(spark, source, str(tmp_path / "hourly"))
    total = raw.where("tmsp is not null and PSP is not null and success is not null").count()
    assert hourly.agg({"attempts": "sum"}).first()[0] == total


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def part_files(spark, small_dir, tmp_path_factory):
    """The small tables with the attempts as a folder of several files."""
    return write_tables(spark, tmp_path_factory.mktemp("tables"), common.attempts(spark, small_dir), small_dir, PARTS)


def test_counts_over_part_files(spark, part_files):
    raw = common.attempts(spark, part_files)
    wins = F.count_if(F.col("success") == 1)
    known = raw.where("tmsp is not null and PSP is not null and success is not null")
    hours = known.groupBy(F.date_trunc("hour", "tmsp").cast("timestamp_ntz").alias("window_start"), "PSP").agg(
        F.count("*").alias("attempts"), wins.alias("successes"), (wins / F.count("*")).alias("rate")
    )
    assert rows_of(jobs.stream_provider_hourly_rates(spark, part_files)) == rows_of(hours)
    alerts = jobs.run_provider_health(spark, f"{part_files}/payment_attempts.parque*", jobs.job_dir(spark, "health"), 0.3, 5)
    expected = hours.where("attempts >= 5 and rate < 0.3").select("window_start", "PSP", "attempts", "rate")
    assert rows_of(alerts) == rows_of(expected) and expected.count()
    assert jobs.stream_provider_health(spark, part_files).where("attempts < 50 or rate >= 0.1").isEmpty()

    # Dates are those of the wall clock, whatever the session's time zone.
    days = raw.where("tmsp > timestamp_ntz'1970-01-01'").groupBy(F.to_date("tmsp").alias("date")).agg(
        F.count("success").alias("attempts"), wins.alias("successes")
    )
    expected = rows_of(days.withColumn("rate", F.col("successes") / F.col("attempts")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(jobs.stream_daily_volume(spark, part_files)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_restart_continues_and_refuses_earlier_rows(spark, small_dir, tmp_path):
    raw = common.attempts(spark, small_dir)
    low, high = raw.approxQuantile("row_id", [0.3, 0.7], 0.0)
    source, folder, sched = str(tmp_path / "source"), str(tmp_path / "job"), common.schedule(spark, small_dir)
    for part in (raw.where((F.col("row_id") > low) & (F.col("row_id") <= high)), raw.where(F.col("row_id") > high)):
        part.write.mode("append").parquet(source)
        found = jobs.run_retry_detection(spark, source, folder, sched)
    rows = cleaning.usable_attempts(raw.where(F.col("row_id") > low), sched)
    batch = jobs.annotate_sequence(rows).select("row_id", "timedelta", "is_retry", "retry_count")
    assert rows_of(found) == rows_of(batch)
    raw.where(F.col("row_id") <= low).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="earlier batches reached"):
        jobs.run_retry_detection(spark, source, folder, sched)


def test_batch_is_computed_once(spark, small_dir, tmp_path):
    """Every further read of a stream's batch would update its whole state again."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(row_id):
        reads.add(1)
        return row_id

    raw = common.attempts(spark, small_dir).limit(100).localCheckpoint()
    batch = raw.withColumn("_last", counted.asNondeterministic()("row_id"))
    assert jobs._new_first_copies(batch, str(tmp_path), 0).count() == reads.value == 100


def test_state_is_saved_as_changes(spark, small_dir, tmp_path):
    """A batch saves what it changed in the state, and the session's own settings stay."""
    settings = {k: spark.conf.get(k, None) for k in recommended_conf()}
    src = str(tmp_path / "src")
    _arrivals(spark, small_dir, src)
    jobs.run_deduplicate(spark, f"{src}/*", str(tmp_path / "dedup"))
    assert list((tmp_path / "dedup" / "_checkpoint" / "state").rglob("*.changelog"))
    assert {k: spark.conf.get(k, None) for k in settings} == settings
