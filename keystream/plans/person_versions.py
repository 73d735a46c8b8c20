"""The person table over time: its history with periods of validity, and the changes of its adult part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystream.plans.persons import ORDER, PAYLOAD, _SQL_CHANGES, person_changes
from keystream.sources.topics import RECORD_ID, read_table

CHANGE = ["key", *ORDER, "deleted", *PAYLOAD]


def _in_order():
    return Window.partitionBy("key").orderBy(*ORDER)


def with_periods(changes: DataFrame) -> DataFrame:
    """Adds valid_from and valid_to to applied changes; deletes stay, as they end a period."""
    return changes.withColumns({"valid_from": F.col("timestamp"), "valid_to": F.lead("timestamp").over(_in_order())})


def merge_history(stored: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Adds a batch of person messages to a stored history.

    Only persons named in the batch get new periods: a record that arrives late splits the period it falls into. Records
    that the history holds already change nothing, so a batch can be merged again. Deletes are kept in the stored history.
    """
    batch = person_changes(messages).select(*CHANGE)
    if stored is None:
        return with_periods(batch)
    named = batch.select("key").distinct()
    known = stored.join(named, "key", "left_semi").select(*CHANGE)
    fresh = batch.join(known.select(*RECORD_ID), RECORD_ID, "left_anti")
    return stored.join(named, "key", "left_anti").unionByName(with_periods(known.unionByName(fresh)))


def person_versions(history: DataFrame) -> DataFrame:
    """The versions of a history, without its deletes."""
    return history.where(~F.col("deleted")).select("topic", "partition", "offset", "key", "name", "age", "married", "children",
                                                   "valid_from", "valid_to")


def person_history_table(spark: SparkSession, base: str) -> DataFrame:
    return person_versions(merge_history(None, read_table(spark, base, "person_messages")))


def passing_changes(changes: DataFrame, passes) -> DataFrame:
    """The changelog of a filtered table: applied changes after which their key passes, and those after which it no
    longer does though it did before, as deletes. Other changes say nothing to a consumer and are left out."""
    marked = changes.withColumn("_passes", ~F.col("deleted") & F.coalesce(passes, F.lit(False)))
    before = F.coalesce(F.lag("_passes").over(_in_order()), F.lit(False))
    return (marked.withColumn("_before", before).where("_passes or _before")
            .withColumn("deleted", ~F.col("_passes")).drop("_passes", "_before"))


def adult_person_changelog(spark: SparkSession, base: str, min_age: int = 18) -> DataFrame:
    found = passing_changes(person_changes(read_table(spark, base, "person_messages")).select(*CHANGE), F.col("age") >= min_age)
    kept = lambda c: F.when(~F.col("deleted"), F.col(c)).alias(c)
    return found.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "deleted", kept("name"), kept("age"))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

HISTORY_TABLE_SQL = f"""
WITH {_SQL_CHANGES},
v AS (SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset") AS valid_to FROM ch)
SELECT topic, "partition", "offset", key, p_name AS name, p_age AS age, p_married AS married, p_children AS children,
       "timestamp" AS valid_from, valid_to FROM v WHERE NOT deleted
"""

ADULT_CHANGELOG_SQL = f"""
WITH {_SQL_CHANGES},
p AS (SELECT *, NOT deleted AND p_age >= 18 AS passes FROM ch),
b AS (SELECT *, coalesce(lag(passes) OVER (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset"), false) AS before FROM p)
SELECT topic, "partition", "offset", "timestamp" AS ts, key, NOT passes AS deleted, CASE WHEN passes THEN p_name END AS name,
       CASE WHEN passes THEN p_age END AS age FROM b WHERE passes OR before
"""
