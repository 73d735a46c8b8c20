"""Session helpers: the settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: UTC for date and window output, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast of sides that turn out small).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "keystream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to a folder every executor sees; an unset value is an error there.
    Only a local-mode session without it (a test or a laptop run) gets a fresh local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="keystream-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for a job's own intermediate output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Computes ``df`` once and cuts its lineage, returning a DataFrame that reads the result.

    Used where a job reads the same intermediate result more than once (a window pass and a
    per-bucket table over the same rows): without it both branches recompute the scan and its
    shuffles. The result is written as a Parquet table under the shared checkpoint folder (one
    computation, unlike an RDD checkpoint, which computes its input again to save it), so a lost
    executor costs a re-read, not a recomputation. Streaming DataFrames pass through unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    path = scratch_path(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
