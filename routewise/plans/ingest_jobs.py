"""Ingest of delivered export files: one-shot and resumable incremental runs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.plans.routing_jobs import routing_evaluation
from routewise.schema import ATTEMPT_COLUMNS
from routewise.session import job_dir
from routewise.sources import exports
from routewise.sources.tables import read_attempts, read_export_files, read_fee_table, table_path


def write_parsed(parsed: DataFrame, out_dir: str) -> None:
    """Writes good rows to ``attempts`` and bad lines to ``quarantine`` in one pass.

    The parse runs once: its output is written partitioned by ``kind``, and
    the two tables are the two partitions.
    """
    parsed.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/parsed")


def ingest_export_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every delivered file (resent copies included) into typed attempt rows.

    Good rows are written as the attempts table, bad lines with file name, line
    number, raw text and reason as the quarantine table.
    """
    out_dir = out_dir or job_dir(spark, "export_ingest")
    write_parsed(exports.parse_export_files(read_export_files(spark, base_dir)), out_dir)
    return attempts_table(spark, out_dir)


def attempts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return exports.good_rows(spark.read.schema(exports.PARSE_SCHEMA).parquet(f"{out_dir}/parsed").where(F.col("kind") == "row"))


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return exports.bad_lines(spark.read.schema(exports.PARSE_SCHEMA).parquet(f"{out_dir}/parsed").where(F.col("kind") == "bad"))


def _committed(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/_commits"
    try:
        return spark.read.schema("file_name string, file_key string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_name string, file_key string")


def ingest_run(spark: SparkSession, files: DataFrame, table_dir: str, max_files: int | None = None, fail_before_commit: bool = False) -> int:
    """One incremental run: parse the files not yet committed and commit them.

    Files are taken in ``received_at`` order, at most ``max_files`` of them.
    Their rows are written into partitions keyed by a hash of the file name with
    dynamic partition overwrite, so a file parsed again after a stop replaces
    its own earlier, uncommitted output instead of adding to it.  Only then is
    the file recorded in the commit log; readers see committed files only.
    Returns the number of files committed.
    """
    import uuid

    committed = _committed(spark, table_dir)
    pending = files.join(committed.select("file_name"), "file_name", "left_anti")
    if max_files:
        pending = pending.orderBy("received_at", "file_name").limit(max_files)
    # Fix this run's file list in the shared folder: the parse and the commit
    # below read the same list even if more files arrive meanwhile.
    run_list = f"{table_dir}/_runs/{uuid.uuid4().hex}"
    pending.select("file_name").write.parquet(run_list)
    names = spark.read.parquet(run_list)
    chosen = names.count()
    if not chosen:
        return 0
    batch = files.join(names, "file_name", "left_semi")
    parsed = exports.parse_export_files(batch).withColumn("file_key", F.md5("file_name"))
    (
        parsed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "file_key")
        .parquet(f"{table_dir}/parsed")
    )
    if fail_before_commit:
        raise RuntimeError("stopped before commit")
    names.withColumn("file_key", F.md5("file_name")).write.mode("append").parquet(f"{table_dir}/_commits")
    return chosen


def committed_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good rows of committed files only."""
    keys = _committed(spark, table_dir).select("file_key").distinct()
    parsed = spark.read.parquet(f"{table_dir}/parsed").where(F.col("kind") == "row")
    return exports.good_rows(parsed.join(keys, "file_key", "left_semi"))


def resume_export_ingest(spark: SparkSession, base_dir: str, table_dir: str | None = None, files_per_run: int | None = None) -> DataFrame:
    """Run incremental ingests until every delivered file is committed; return the table.

    Each run handles all uncommitted files, or the next ``files_per_run`` in arrival order;
    a stopped run is simply run again.
    """
    table_dir = table_dir or job_dir(spark, "export_table")
    files = read_export_files(spark, base_dir)
    while ingest_run(spark, files, table_dir, files_per_run):
        pass
    return committed_rows(spark, table_dir)


def numbered_attempts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attempts with ``row_id`` 0, 1, 2 and so on by delivery time, file name and line.

    Each file's rows are numbered on their own and moved by the rows of the files before it,
    so only one count per file is ordered in one task.
    """
    counts = rows.groupBy("file_name").agg(F.count("*").alias("n")).join(files.select("file_name", "received_at"), "file_name")
    before = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_file = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")) - 1
    numbered = rows.withColumn("in_file", in_file).join(offsets, "file_name")
    return numbered.withColumn("row_id", F.col("offset") + F.col("in_file")).select(*ATTEMPT_COLUMNS)


def load_exports(spark: SparkSession, base_dir: str, tables_dir: str) -> None:
    """Write the delivered files' rows, and the fees, as tables in ``tables_dir`` for all other jobs."""
    rows = ingest_export_files(spark, base_dir, f"{tables_dir}/ingest")
    attempts = numbered_attempts(rows, read_export_files(spark, base_dir))
    attempts.write.parquet(table_path(tables_dir, "payment_attempts"))
    read_fee_table(spark, base_dir).write.parquet(table_path(tables_dir, "provider_fees"))


def evaluate_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """From delivered files to the success tree's test accuracy and the lowest total expected fee."""
    tables_dir = job_dir(spark, "export_tables")
    load_exports(spark, base_dir, tables_dir)
    attempts = read_attempts(spark, tables_dir).count()
    result = routing_evaluation(spark, tables_dir)
    return result.select(F.lit(attempts).cast("long").alias("attempts"), "test_rows", "accuracy", "total_expected_cost")
