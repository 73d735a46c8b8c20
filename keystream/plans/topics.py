"""Jobs across every landed topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.operators.records import union_all
from keystream.sources.topics import read_table

TOPIC_TABLES = ("long_records", "person_messages", "counter_records")


def envelopes(spark: SparkSession, base: str, tables=TOPIC_TABLES) -> DataFrame:
    """The envelope of every record of the topic tables, one row per (topic, partition, offset).

    Keys differ in type between tables (bytes or text), so only whether the key is null is kept.
    """
    parts = [read_table(spark, base, t).select("topic", "partition", "offset", "timestamp",
                                              F.col("key").isNull().alias("null_key"))
             for t in tables]
    return union_all(*parts).distinct()


def offset_bounds(env: DataFrame) -> DataFrame:
    return (env.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_ts"),
                 F.max("timestamp").alias("max_ts"), F.count(F.when(F.col("null_key"), 1)).alias("null_keys")))


def topic_offset_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: distinct records, offset range, time range and keyless records."""
    return offset_bounds(envelopes(spark, base))


OFFSET_BOUNDS_SQL = """
WITH e AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key IS NULL AS null_key FROM long_records
  UNION SELECT DISTINCT topic, "partition", "offset", "timestamp", key IS NULL FROM person_messages
  UNION SELECT DISTINCT topic, "partition", "offset", "timestamp", key IS NULL FROM counter_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts, count(*) FILTER (WHERE null_key) AS null_keys
FROM e GROUP BY 1, 2
"""


def key_skew(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct keys, keyless records, and the hottest key with its
    record count and share. Counts per key combine map-side, so a hot key stays cheap."""
    per_key = records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("c"))
    keyed = F.col("key").isNotNull()
    hottest = F.min_by(F.struct("key", "c"), F.when(keyed, F.struct(-F.col("c"), F.col("key"))))
    out = (per_key.groupBy("topic", "partition")
           .agg(F.sum("c").alias("records"), F.count(F.when(keyed, 1)).alias("keys"),
                F.coalesce(F.sum(F.when(~keyed, F.col("c"))), F.lit(0)).alias("null_keys"), hottest.alias("__h")))
    return out.select("topic", "partition", F.col("records").cast("long"), "keys", F.col("null_keys").cast("long"),
                      F.col("__h.key").cast("string").alias("top_key"), F.col("__h.c").alias("top_key_records"),
                      (F.col("__h.c") / F.col("records")).alias("top_key_share"))


def topic_key_skew(spark: SparkSession, base: str) -> DataFrame:
    """Key skew of the long-valued topics, one row per topic partition."""
    return key_skew(read_table(spark, base, "long_records").distinct())


KEY_SKEW_SQL = """
WITH d AS (SELECT DISTINCT * FROM long_records),
c AS (SELECT topic, "partition", key, count(*) AS c FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key IS NULL ORDER BY c DESC, key) AS rn FROM c),
t AS (SELECT topic, "partition", sum(c) AS records, count(key) AS keys,
             coalesce(sum(c) FILTER (WHERE key IS NULL), 0) AS null_keys FROM c GROUP BY 1, 2)
SELECT t.topic, t."partition", CAST(t.records AS BIGINT) AS records, t.keys, CAST(t.null_keys AS BIGINT) AS null_keys,
       decode(r.key) AS top_key, r.c AS top_key_records, r.c / t.records AS top_key_share
FROM t LEFT JOIN r ON t.topic = r.topic AND t."partition" = r."partition" AND r.key IS NOT NULL AND r.rn = 1
"""
