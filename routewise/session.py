"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for (AQE with skew handling, UTC, Arrow)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming first-copy state grows with the distinct rows seen; keep it on disk.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # Counting the state's rows would look up every key once more before each write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  A local session without it gets a
    fresh folder of its own, which Spark then keeps for every later job.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if context.getCheckpointDir() is None:
        if not path and not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="routewise-"))
    return (path or context.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
