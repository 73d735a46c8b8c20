"""Repeat-safe sinks for ``foreachBatch`` that never delete anything.

A micro-batch may run twice (after a failure between writing and committing). Every attempt
writes a new folder ``<root>/batch_id=<id>/attempt=<attempt id>``; Spark's commit protocol makes a
folder's files visible only when its write succeeded. Readers keep one attempt per batch id, and
all attempts of a batch hold the same rows, so a reader never sees a batch twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_attempt() -> str:
    """A fresh attempt id, ordered by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}/attempt={new_attempt()}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one attempt of a micro-batch to its own new folder."""
    df.write.mode("errorifexists").format(fmt).save(batch_folder(root, batch_id))


def folder_sink(root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each (optionally transformed) batch with ``write_batch``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, root, batch_id, fmt)
    return run


def one_attempt(df: DataFrame, by: str) -> DataFrame:
    """Keeps the rows of the first attempt of every ``by`` value (attempts repeat the same rows).

    The attempts to keep, a row per batch, go to the rows: dealt by batch, all rows of a large batch would meet in one task.
    """
    first = df.groupBy(by).agg(F.min("attempt").alias("attempt"))
    return df.join(F.broadcast(first), [by, "attempt"], "left_semi").drop("attempt")


def read_sink(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Everything a folder sink holds, one attempt per batch, with the ``batch_id`` of each row."""
    d = spark.read.format(fmt).load(root)
    return one_attempt(d.withColumn("batch_id", F.col("batch_id").cast("long")), "batch_id")


def read_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One attempt of a folder written by repeated attempts (``<folder>/attempt=<id>``)."""
    d = spark.read.parquet(folder)
    first = d.agg(F.min("attempt")).first()[0]
    return d.where(F.col("attempt") == F.lit(first)).drop("attempt")
