"""Erasure of deleted persons: a copy of the person topics without anything that was stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.functions.jsonfields import Field, with_checked_record
from keystream.plans.persons import ORDER, TABLE, _SQL_CHANGES, checked_changes
from keystream.session import scratch_path
from keystream.sources.topics import distinct_records, read_table


def deleted_persons(messages: DataFrame) -> DataFrame:
    """Keys of persons that were deleted and not created again."""
    last = F.max_by("deleted", F.struct(*ORDER))
    return checked_changes(messages, one_per_record=False).where("applies").groupBy("key").agg(last.alias("gone")).where("gone").select("key")


def with_held_id(messages: DataFrame) -> DataFrame:
    """Adds ``held_id``, the id in a value that is a JSON object with a text as id. The other fields don't matter."""
    return with_checked_record(messages, "value", [Field("id", "string")], "held_error", "held_").drop("held_error")


def erase_deleted(messages: DataFrame) -> DataFrame:
    """The records, each once, without the values of deleted persons.

    A value goes if its key or the id inside it is that of a deleted person, so copies under a wrong key or none go too.
    Deletes stay: whoever copied a topic earlier still has to learn of them.
    """
    records, gone = with_held_id(distinct_records(messages)), deleted_persons(messages)
    for column in ("key", "held_id"):
        theirs = gone.select(F.col("key").alias("gone"))
        records = records.join(theirs, (F.col(column) == F.col("gone")) & F.col("value").isNotNull(), "left_anti")
    return records.select(*messages.columns)


def unattributed(messages: DataFrame) -> DataFrame:
    """Values with neither a key nor a readable id. Nobody can tell whose they are, so a person has to review them."""
    return with_held_id(messages.where("key is null and value is not null")).where("held_id is null").select(*messages.columns)


def write_erased(messages: DataFrame, folder: str) -> None:
    """Writes the cleaned topics to ``folder/topics`` and what is left to review to ``folder/review``; both must be new."""
    erase_deleted(messages).write.parquet(f"{folder}/topics")
    unattributed(messages.sparkSession.read.parquet(f"{folder}/topics")).write.parquet(f"{folder}/review")


def deleted_person_erasure(spark: SparkSession, base: str) -> DataFrame:
    """The person topics after erasure, as their new copy holds them."""
    folder = scratch_path(spark, "erased-persons")
    write_erased(read_table(spark, base, TABLE), folder)
    return spark.read.parquet(f"{folder}/topics").select("topic", "partition", "offset", "key", "value", "timestamp", "schema_id")


PERSON_ERASURE_SQL = f"""
WITH {_SQL_CHANGES},
gone AS (SELECT key FROM ch GROUP BY key HAVING arg_max(deleted, ("timestamp", topic, "partition", "offset"))),
held AS (SELECT DISTINCT *, CASE WHEN NOT json_valid(value) THEN NULL
                                 WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR' THEN value ->> '$.id' END AS held_id
         FROM person_messages)
SELECT topic, "partition", "offset", key, value, "timestamp", schema_id FROM held
WHERE value IS NULL OR NOT (coalesce(key IN (SELECT key FROM gone), false) OR coalesce(held_id IN (SELECT key FROM gone), false))
"""
