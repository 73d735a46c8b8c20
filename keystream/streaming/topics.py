"""A topic that one streaming job writes and others read as a stream.

A topic is a folder of Parquet files with the record envelope. The writing query numbers records in
keyed state, one key per partition, and writes through Spark's file sink, which commits a batch
and its offsets together. A streaming or batch read of the folder sees committed files only, so a restart of
any job loses no record and repeats none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from keystream.streaming.jobs import start_query

#: ``source_id`` names the input that a record came from and travels with it from topic to topic.
RECORD = "topic string, partition int, offset long, key string, value string, timestamp timestamp, source_id long"
DEFAULT_PARTITIONS = 6


def _numbering(in_order: bool):
    """Numbers the records of a partition from its next offset (a closure, which Spark ships by value).

    Records pass through chunk by chunk, so a partition's batch never lies in one frame unless it must be sorted.
    """
    import pandas as pd

    def number(key: tuple, chunks: Iterator, state) -> Iterator:
        if in_order:
            chunks = [pd.concat(list(chunks), ignore_index=True).sort_values("source_id")]
        following = state.get[0] if state.exists else 0
        for chunk in chunks:
            chunk["offset"] = range(following, following + len(chunk))
            following += len(chunk)
            yield chunk
        state.update((following,))
    return number


def start_topic_writer(records: DataFrame, topic: str, folder: str, checkpoint: str, partitions: int = DEFAULT_PARTITIONS,
                       in_order: bool = False, fmt: str = "parquet",
                       typed: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Appends a stream of records (key, value, timestamp, source_id) to the topic in ``folder``.

    Records of a key go to one partition, those without a key to one by their source_id. Offsets run from 0 without
    gaps in each partition, in order of arrival; ``in_order`` sorts each batch of a partition by source_id, which needs
    its records in memory, so bound the batches then. The number of partitions must stay as it is while a checkpoint is in use.
    ``typed`` may turn the numbered records into other columns before they are written in the file format ``fmt``.
    """
    spread = F.pmod(F.xxhash64(F.coalesce("key", F.col("source_id").cast("string"))), F.lit(partitions)).cast("int")
    placed = records.select(F.lit(topic).alias("topic"), spread.alias("partition"), F.lit(0).cast("long").alias("offset"),
                            "key", "value", "timestamp", F.col("source_id").cast("long").alias("source_id"))
    numbered = placed.groupBy("partition").applyInPandasWithState(_numbering(in_order), RECORD, "next long", "append", GroupStateTimeout.NoTimeout)
    written = typed(numbered) if typed else numbered
    return start_query(written.writeStream.format(fmt).option("path", folder), checkpoint, available_now, processing_time)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All committed records of a topic."""
    return spark.read.schema(RECORD).parquet(folder)


def follow_topic(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A topic as a stream from its first record; the reading job's checkpoint remembers how far it got."""
    reader = spark.readStream.schema(RECORD)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def start_topic_action(spark: SparkSession, folder: str, checkpoint: str, action: Callable[[DataFrame, int], None],
                       files_per_batch: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Hands every batch of a topic, with its batch id, to a terminal action such as printing or calling another system.

    A batch is handed over again if the job stopped before it was done, with the same id and records.
    """
    query = follow_topic(spark, folder, files_per_batch).writeStream.foreachBatch(action)
    return start_query(query, checkpoint, available_now, processing_time)


def print_records(batch: DataFrame, batch_id: int) -> None:
    """Prints one line per record on the executors, where a large batch stays spread."""
    def show(rows: Iterator) -> None:
        for r in rows:
            print(f"{r.topic}[{r.partition}]@{r.offset} {r.key}: {r.value}")

    batch.foreachPartition(show)
