"""Feature tables for analysis and for the two tree models.

``model_features`` is the success model's input: calendar, cyclical, fee and
retry-chain columns plus one-hot arrays of country, card and provider, for
every usable, de-repeated attempt.  The vocabulary is learnt over all rows of
the raw table, dirty spellings included, so any usable row can be encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.calendar import calendar_parts, cyclical_encode
from routewise.operators import cleaning, encoding, split
from routewise.operators.sequence import annotate_sequence, choose_blocks
from routewise.plans.common import attempts, schedule
from routewise.schema import ATTEMPT_COLUMNS, CATEGORICAL_COLUMNS, RETRY_KEY
from routewise.session import job_dir
from routewise.sources.tables import FeeSchedule

CALENDAR_COLUMNS = [
    "month", "week", "day", "dow", "hour", "second", "is_weekend", "is_business_hours",
    "day_sin", "day_cos", "dow_sin", "dow_cos", "hour_sin", "hour_cos",
]
SEQUENCE_COLUMNS = ["timedelta", "is_retry", "retry_count", "PSP_switch"]

# Scalar inputs of the success model, in feature order; the categories follow.
SUCCESS_SCALARS = ["amount", "three_d_secured", *CALENDAR_COLUMNS, "cost_if_success", "cost_if_failure", *SEQUENCE_COLUMNS]
SUCCESS_CATEGORIES = ["country", "card", "PSP"]

# Scalar inputs of the provider model, in feature order; the categories follow.
PROVIDER_SCALARS = ["amount", "three_d_secured", *CALENDAR_COLUMNS, "cost", *SEQUENCE_COLUMNS]
PROVIDER_CATEGORIES = ["country", "card"]


def with_time_features(df: DataFrame) -> DataFrame:
    return cyclical_encode(calendar_parts(df))


def annotated_usable(raw: DataFrame, sched: FeeSchedule, block_rows: int | None = None) -> DataFrame:
    rows = cleaning.usable_attempts(raw, sched)
    return annotate_sequence(rows, block_rows or choose_blocks(raw))


def success_inputs(annotated: DataFrame, sched: FeeSchedule, kept: tuple[str, ...] = ()) -> DataFrame:
    """The success model's inputs from annotated usable rows, categories as they are, and the columns ``kept``."""
    df = with_time_features(annotated).withColumns(
        {
            "cost_if_success": sched.success_fee(F.col("PSP")),
            "cost_if_failure": sched.failure_fee(F.col("PSP")),
            # As the project defines it, the chain switch flag is true on every row.
            "PSP_switch": F.lit(True),
        }
    )
    return df.select("row_id", "amount", "success", *SUCCESS_SCALARS[1:], *SUCCESS_CATEGORIES, *kept)


def as_positions(df: DataFrame, vocab: encoding.Vocabulary, categories: list[str], strict: bool = True) -> DataFrame:
    """Adds the position of each category."""
    for c in categories:
        df = encoding.with_position(df, vocab, c, strict)
    return df


def build_model_features(
    annotated: DataFrame, sched: FeeSchedule, vocab: encoding.Vocabulary, strict: bool = True
) -> DataFrame:
    """The success model's inputs from annotated usable rows, categories as positions."""
    return as_positions(success_inputs(annotated, sched), vocab, SUCCESS_CATEGORIES, strict).drop(*SUCCESS_CATEGORIES)


def as_arrays(df: DataFrame, vocab: encoding.Vocabulary, categories: list[str]) -> DataFrame:
    """One-hot arrays in place of category positions."""
    for c in categories:
        df = encoding.one_hot(df, vocab, c)
    return df.drop(*[f"{c}_position" for c in categories])


def write_quarantine(raw: DataFrame, sched: FeeSchedule, folder: str) -> None:
    """Writes the rows without a time or a known provider, which the feature tables leave out."""
    unusable = F.col("PSP").isNull() | F.col("tmsp").isNull() | ~cleaning.usable_condition(sched)
    raw.where(unusable).write.parquet(f"{folder}/quarantine")


def model_features_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, encoding.Vocabulary, FeeSchedule]:
    raw = attempts(spark, base_dir)
    sched = schedule(spark, base_dir)
    vocab = encoding.fit_vocabulary(raw, CATEGORICAL_COLUMNS, job_dir(spark, "vocabulary"))
    return build_model_features(annotated_usable(raw, sched), sched, vocab), vocab, sched


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder of the shared working folder and read it back.

    Later stages read the written table, which cuts the lineage and survives
    lost executors.
    """
    path = f"{job_dir(spark, name)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the success model's feature table.

    Also writes the quarantined rows (null time or unknown provider) and the
    vocabulary with its order beside it.  The written table has the position of
    each one-hot array's 1, so its size follows the rows and not the number of
    categories; the returned table has the arrays.
    """
    df, vocab, sched = model_features_frame(spark, base_dir)
    out = job_dir(spark, "model_features")
    write_quarantine(attempts(spark, base_dir), sched, out)
    vocab.table(spark).write.parquet(f"{out}/vocabulary")
    df.write.parquet(f"{out}/features")
    return as_arrays(spark.read.parquet(f"{out}/features"), vocab, SUCCESS_CATEGORIES)


def analysis_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw columns plus calendar features, realized fee and retry-chain facts.

    Also writes the quarantined rows (null time or unknown provider).
    """
    raw = attempts(spark, base_dir)
    sched = schedule(spark, base_dir)
    write_quarantine(raw, sched, job_dir(spark, "analysis_features"))
    df = with_time_features(annotated_usable(raw, sched)).withColumns(
        {"cost": sched.realized_fee(F.col("PSP"), F.col("success")), "PSP_switch": F.col("switch_step")}
    )
    return df.select(*ATTEMPT_COLUMNS, *CALENDAR_COLUMNS, "cost", *SEQUENCE_COLUMNS)


def provider_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider model's inputs, categories as they are.  Also writes the rows that it can't use."""
    raw = attempts(spark, base_dir)
    sched = schedule(spark, base_dir)
    write_quarantine(raw, sched, job_dir(spark, "provider_model_features"))
    df = with_time_features(annotated_usable(raw, sched)).withColumns(
        {"cost": sched.realized_fee(F.col("PSP"), F.col("success")), "PSP_switch": F.col("switch_step")}
    )
    return df.select("row_id", "amount", "success", "PSP", *PROVIDER_SCALARS[1:], *PROVIDER_CATEGORIES)


def provider_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis features with country and card one-hot encoded over the usable rows.

    Also writes the quarantined rows (null time or unknown provider).
    """
    # Removing repeats does not change which values occur, so the vocabulary
    # is read from the filtered rows without the deduplicating shuffle.
    usable = attempts(spark, base_dir).where(cleaning.usable_condition(schedule(spark, base_dir)))
    vocab = encoding.fit_vocabulary(usable, PROVIDER_CATEGORIES, job_dir(spark, "vocabulary"))
    encoded = as_positions(provider_inputs(spark, base_dir), vocab, PROVIDER_CATEGORIES).drop(*PROVIDER_CATEGORIES)
    return as_arrays(encoded, vocab, PROVIDER_CATEGORIES)


def fit_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered vocabulary of country, card and provider over all rows, also saved."""
    raw = attempts(spark, base_dir)
    return encoding.fit_vocabulary(raw, CATEGORICAL_COLUMNS, job_dir(spark, "vocabulary")).table(spark)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """``is_test`` for every usable row: the first fifth in seeded hash order."""
    rows = materialize(spark, cleaning.usable_attempts(attempts(spark, base_dir), schedule(spark, base_dir)).select("row_id"), "split_rows")
    return split.with_test_flag(rows).select("row_id", "is_test")


def retry_audit_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every usable attempt beside its gap and retry flag, written as CSV with a header.

    The files are compressed with gzip, since quoted text takes several times the space of the table.
    """
    raw = attempts(spark, base_dir)
    audit = annotated_usable(raw, schedule(spark, base_dir)).select(
        "row_id", "tmsp", "timedelta", *RETRY_KEY, "PSP", "success", "is_retry"
    )
    out_dir = out_dir or f"{job_dir(spark, 'retry_audit')}/csv"
    # Text comes back exactly: spaces, quotes, backslashes, line breaks, and "" apart from null.
    exact = {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "nullValue": "\\N",
        "emptyValue": "",
        "quoteAll": True,
        "escape": '"',
        "multiLine": True,
    }
    audit.write.mode("overwrite").options(**exact).csv(out_dir, compression="gzip")
    return (
        spark.read.schema(
            "row_id bigint, tmsp timestamp_ntz, timedelta bigint, country string, amount double, "
            "three_d_secured int, card string, PSP string, success int, is_retry boolean"
        )
        .options(**exact)
        .csv(out_dir)
    )


def provider_candidates(spark: SparkSession, base_dir: str, schedule_name: str = "reference") -> DataFrame:
    """Every usable row restated under each provider of a schedule, with its fees.

    The schedule is a checked, small driver-side list, so the restatement is
    an ``explode`` of a literal array: no join and no shuffle.
    """
    sched = schedule(spark, base_dir, schedule_name)
    rows = cleaning.usable_attempts(attempts(spark, base_dir), sched)
    options = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("candidate"),
                F.lit(p.ordinal).cast("int").alias("ordinal"),
                F.lit(p.cost_if_success).cast("double").alias("cost_if_success"),
                F.lit(p.cost_if_failure).cast("double").alias("cost_if_failure"),
            )
            for p in sched.providers
        ]
    )
    return rows.select("row_id", F.explode(options).alias("c")).select("row_id", "c.*")
