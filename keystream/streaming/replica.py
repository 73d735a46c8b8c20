"""A replica of a database table: copied in incremental runs to a topic, and loaded from there as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keystream.streaming.feeds import copy_new_rows, read_loaded, start_table_load

def replicate(spark: SparkSession, table: DataFrame, id_col: str, topic: str, folder: str) -> DataFrame:
    """Copies the rows of ``table`` above the last copied id to the topic, loads what is new there into the replica and
    returns the replica. ``folder`` keeps the topic, the replica and how far both got; call again to go on."""
    at = lambda name: f"{folder.rstrip('/')}/{name}"
    copy_new_rows(spark, table, id_col, at(topic), at(f"{topic}-positions"))
    start_table_load(spark, at(topic), at(f"{topic}-positions"), at(f"{topic}-table"), at("load-checkpoint")).awaitTermination()
    return read_loaded(spark, at(f"{topic}-table"))
