"""Structured Streaming jobs over arriving attempts and export files.

Every job reads a stream, keeps its state in Spark's checkpointed state store
or in small per-batch files under its own folder, and writes idempotently per
micro-batch (``batch=<id>`` folders overwritten on replay), so a restart from
the checkpoint neither loses nor repeats rows.  Each ``run_*`` function drains
what is available (``availableNow``) and returns the sink as a batch table.

Attempts are expected to arrive in ascending ``row_id`` (file order), one
micro-batch after another.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import cleaning
from routewise.operators.sequence import SequenceState, annotate_sequence, state_after
from routewise.schema import ATTEMPT_COLUMNS, ATTEMPT_SCHEMA, DATA_COLUMNS, EXPORT_FILE_SCHEMA
from routewise.session import job_dir, recommended_conf
from routewise.sources.tables import FeeSchedule, table_path

BLOCK_ROWS = 1 << 16
STATE_STORE = "spark.sql.streaming.stateStore."
ATTEMPT_DDL = (
    "row_id bigint, tmsp timestamp_ntz, country string, amount double, success int, PSP string, "
    "three_d_secured int, card string"
)


def attempt_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Attempts arriving as Parquet files in the folder ``source``."""
    reader = spark.readStream.schema(ATTEMPT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _drain(writer, checkpoint: str, spark: SparkSession | None = None) -> None:
    """Runs the stream until it has caught up.  With ``spark`` given, its state is kept on disk instead of in memory."""
    wanted = {k: v for k, v in recommended_conf().items() if spark and k.startswith(STATE_STORE)}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema + ", batch long").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch long")


# -- small per-batch state records (one JSON text per batch id) --------------------


def _load_state(spark: SparkSession, folder: str, batch_id: int) -> dict | None:
    """State that the batch before ``batch_id`` left; every batch leaves one."""
    if batch_id == 0:
        return None
    saved = spark.read.schema("state string").parquet(f"{folder}/state/batch={batch_id - 1}")
    return json.loads(saved.first()["state"])


def _save_state(spark: SparkSession, folder: str, batch_id: int, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/state/batch={batch_id}"
    )


# -- windowed counts ---------------------------------------------------------------


def _run_updates(spark: SparkSession, result: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Write the rows that each batch changes, and return the latest version of every row.

    Earlier versions stay in place, so readers find a whole table at any time.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{folder}/updates", batch_id)

    _drain(result.writeStream.outputMode("update").foreachBatch(sink), f"{folder}/_checkpoint")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema)
    updates = _read_batches(spark, f"{folder}/updates", columns)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*result.columns), "batch").alias("row"))
    return latest.select("row.*")


def hourly_provider_rates(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("tmsp").isNotNull() & F.col("PSP").isNotNull() & F.col("success").isNotNull())
    t = F.col("tmsp")
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return rows.groupBy(hour_start.alias("window_start"), "PSP").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success") == 1).alias("successes")
    ).withColumn("rate", F.col("successes") / F.col("attempts"))


def run_hourly_provider_rates(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Hourly attempts, successes and rate per provider; late rows update their hour.

    No watermark: the state holds one row per hour and provider, which grows
    with the covered period only.
    """
    return _run_updates(spark, hourly_provider_rates(attempt_stream(spark, source)), folder, ["window_start", "PSP"])


def run_provider_health(
    spark: SparkSession, source: str, folder: str, min_rate: float = 0.1, min_attempts: int = 50,
) -> DataFrame:
    """Alerts for (clock hour, provider) with enough attempts and a success rate below ``min_rate``.

    They are written to ``alerts`` when the stream has caught up, since late rows can end an alert.
    """
    rates = run_hourly_provider_rates(spark, source, folder)
    alerts = rates.where((F.col("attempts") >= min_attempts) & (F.col("rate") < min_rate))
    path = f"{folder}/alerts/{uuid.uuid4().hex}"
    alerts.select("window_start", "PSP", "attempts", "rate").write.parquet(path)
    return spark.read.parquet(path)


def run_daily_volume(spark: SparkSession, source: str, folder: str, lateness: str = "2 days") -> DataFrame:
    """Daily attempts and successes with a watermark: rows later than ``lateness`` are dropped.

    Updated days are written per batch; the latest version of each day wins.
    """
    stream = attempt_stream(spark, source).where(F.col("tmsp").isNotNull())
    t = F.col("tmsp")
    # The wall clock read as UTC, so that days don't depend on the session's time zone.
    event_time = F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), F.lit("UTC"))
    timed = stream.withColumn("event_time", event_time).withWatermark("event_time", lateness)
    daily = timed.groupBy(F.window("event_time", "1 day").alias("w")).agg(
        F.min(F.to_date("tmsp")).alias("date"),
        F.count("success").alias("attempts"),
        F.count_if(F.col("success") == 1).alias("successes"),
    ).select("date", "attempts", "successes")

    return _run_updates(spark, daily, folder, ["date"]).withColumn("rate", F.col("successes") / F.col("attempts"))


# -- first copies --------------------------------------------------------------------


def first_copies(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per distinct row: its lowest and highest row_id so far.

    The state (one row per distinct row, in the checkpointed state store) is
    what makes a repeat arriving hours later recognisable.
    """
    return stream.groupBy(*DATA_COLUMNS).agg(F.min("row_id").alias("row_id"), F.max("row_id").alias("_last"))


def _new_first_copies(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Rows of this batch's updated groups that first appeared in this batch.

    With attempts arriving in ascending row_id, a group is new exactly when
    its lowest row_id lies above every row_id of the earlier batches.  A row that
    arrives out of order would be lost, so it stops the stream with an error.

    The batch is written first, in place of the one before: each read of the stream's own
    table would update the whole state again.
    """
    spark = batch.sparkSession
    path = f"{folder}/current_batch"
    batch.write.mode("overwrite").parquet(path)
    batch = spark.read.schema(batch.schema).parquet(path)
    prior = _load_state(spark, folder, batch_id)
    high_water = prior["high_water"] if prior else None
    if high_water is not None and not batch.where(F.col("_last") <= F.lit(high_water)).isEmpty():
        raise ValueError(f"batch {batch_id} has rows before row_id {high_water}, which earlier batches reached")
    fresh = batch if high_water is None else batch.where(F.col("row_id") > F.lit(high_water))
    top = batch.agg(F.max("_last")).first()[0]
    _save_state(spark, folder, batch_id, {"high_water": top if top is not None else high_water})
    return fresh.select(*ATTEMPT_COLUMNS)


def run_deduplicate(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """First copies of repeated rows, emitted once, as the stream arrives."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_new_first_copies(batch, folder, batch_id), f"{folder}/out", batch_id)

    _drain(first_copies(attempt_stream(spark, source)).writeStream.outputMode("update").foreachBatch(sink), f"{folder}/_checkpoint", spark)
    return _read_batches(spark, f"{folder}/out", ATTEMPT_DDL).select(*ATTEMPT_COLUMNS)


# -- file-order sequences across micro-batches ---------------------------------------


def _sequence_state(saved: dict | None) -> SequenceState | None:
    if not saved or "sequence" not in saved:
        return None
    return SequenceState(**saved["sequence"])


def _annotate_batch(spark: SparkSession, fresh: DataFrame, folder: str, batch_id: int) -> tuple[DataFrame, dict | None]:
    """Annotates this batch's new usable rows, continuing the previous batch's sequence."""
    prior = _load_state(spark, folder, batch_id)
    return annotate_sequence(fresh, BLOCK_ROWS, _sequence_state(prior)), prior


def run_retry_detection(spark: SparkSession, source: str, folder: str, sched: FeeSchedule) -> DataFrame:
    """Gap, retry flag and chain position of every usable first copy, in arrival order."""
    usable = attempt_stream(spark, source).where(cleaning.usable_condition(sched))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = _new_first_copies(batch, f"{folder}/dedup", batch_id)
        annotated, prior = _annotate_batch(session, fresh, folder, batch_id)
        out = annotated.select("row_id", "timedelta", "is_retry", "retry_count")
        _write_batch(out, f"{folder}/out", batch_id)
        state = state_after(annotated, _sequence_state(prior))
        _save_state(session, folder, batch_id, {"sequence": state.__dict__})

    _drain(first_copies(usable).writeStream.outputMode("update").foreachBatch(sink), f"{folder}/_checkpoint", spark)
    return _read_batches(
        spark, f"{folder}/out", "row_id bigint, timedelta bigint, is_retry boolean, retry_count bigint"
    ).drop("batch")


def run_score_attempts(spark: SparkSession, source: str, folder: str, model_dir: str, sched: FeeSchedule) -> DataFrame:
    """Scores each kept attempt with a saved success tree as it arrives."""
    from routewise.operators import models
    from routewise.plans.features import build_model_features

    model, vocab, order = models.load_success_model(spark, model_dir)
    kept = attempt_stream(spark, source).where(
        cleaning.usable_condition(sched)
        & F.col("success").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("three_d_secured").isNotNull()
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = _new_first_copies(batch, f"{folder}/dedup", batch_id)
        annotated, prior = _annotate_batch(session, fresh, folder, batch_id)
        feats = build_model_features(annotated, sched, vocab, strict=False)
        scored = models.success_probability(model, models.with_features(feats, order), "features", "p_success")
        out = scored.select("row_id", "p_success", F.when(F.col("p_success") > 0.5, 1).otherwise(0).alias("predicted"))
        _write_batch(out, f"{folder}/out", batch_id)
        state = state_after(annotated, _sequence_state(prior))
        _save_state(session, folder, batch_id, {"sequence": state.__dict__})

    _drain(first_copies(kept).writeStream.outputMode("update").foreachBatch(sink), f"{folder}/_checkpoint", spark)
    return _read_batches(spark, f"{folder}/out", "row_id bigint, p_success double, predicted int").drop("batch")


def run_routing_decisions(
    spark: SparkSession, source: str, folder: str, model_dir: str, sched: FeeSchedule
) -> DataFrame:
    """Picks the cheapest provider of ``sched`` for each kept attempt as it arrives.

    Each attempt is restated under every provider of the schedule and scored
    with the saved success tree inside its own row, as in batch routing.
    """
    from routewise.operators import models, routing
    from routewise.plans.features import build_model_features

    model, vocab, order = models.load_success_model(spark, model_dir)
    kept = attempt_stream(spark, source).where(
        cleaning.usable_condition(sched)
        & F.col("success").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("three_d_secured").isNotNull()
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = _new_first_copies(batch, f"{folder}/dedup", batch_id)
        annotated, prior = _annotate_batch(session, fresh, folder, batch_id)
        feats = build_model_features(annotated, sched, vocab, strict=False)
        scored = routing.score_candidates(feats, model, order, vocab, sched)
        best = routing.cheapest(sched)
        out = scored.select(
            "row_id", best["candidate"].alias("provider"), best["p_success"].alias("p_success"),
            best["expected_cost"].alias("min_cost"),
        )
        _write_batch(out, f"{folder}/out", batch_id)
        state = state_after(annotated, _sequence_state(prior))
        _save_state(session, folder, batch_id, {"sequence": state.__dict__})

    _drain(first_copies(kept).writeStream.outputMode("update").foreachBatch(sink), f"{folder}/_checkpoint", spark)
    return _read_batches(
        spark, f"{folder}/out", "row_id bigint, provider string, p_success double, min_cost double"
    ).drop("batch")


# -- export files ----------------------------------------------------------------------


def run_export_file_ingest(spark: SparkSession, source: str, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parses export files as they are delivered into the attempts table (exactly once)."""
    from routewise.sources import exports

    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.parquet(source)
    parsed = exports.parse_export_files(files)
    writer = parsed.writeStream.format("parquet").option("path", f"{folder}/parsed").partitionBy("kind")
    _drain(writer, f"{folder}/_checkpoint")
    table = spark.read.schema(exports.PARSE_SCHEMA).parquet(f"{folder}/parsed")
    return exports.good_rows(table.where(F.col("kind") == "row"))


# -- registered jobs: (spark, folder of tables) -----------------------------------------


def _source(base_dir: str, name: str) -> str:
    """The table as a stream source, whether it is one file or a folder of part files."""
    return f"{table_path(base_dir, name)[:-1]}*"


def stream_provider_hourly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_hourly_provider_rates(spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_hourly"))


def stream_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_volume(spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_daily"))


def stream_provider_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_provider_health(spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_health"))


def stream_deduplicate_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_deduplicate(spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_dedup"))


def stream_retry_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    from routewise.plans.common import schedule

    return run_retry_detection(
        spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_retries"), schedule(spark, base_dir))


def stream_score_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains and saves the success tree once, then scores the attempt stream with it."""
    from routewise.plans.routing_jobs import prepare_success_model

    sm = prepare_success_model(spark, base_dir, save=True)
    return run_score_attempts(
        spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_score"), f"{sm.folder}/model", sm.schedule)


def stream_routing_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains and saves the success tree once, then routes each arriving attempt to its cheapest provider."""
    from routewise.plans.routing_jobs import prepare_success_model

    sm = prepare_success_model(spark, base_dir, save=True)
    return run_routing_decisions(
        spark, _source(base_dir, "payment_attempts"), job_dir(spark, "stream_routing"), f"{sm.folder}/model", sm.schedule)


def stream_export_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_export_file_ingest(spark, _source(base_dir, "attempt_files"), job_dir(spark, "stream_exports"))
