"""Limit breaches as episodes: stretches of time in which a key's readings stayed above its limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.operators.ordered import time_buckets
from keystream.operators.runs import Finish, Step, group_runs
from keystream.plans.longs import AS_OF_SLICE_SECONDS, _SQL_AS_OF, governed_readings
from keystream.sources.topics import read_table

EPISODE = ("partition int, offset long, key string, started_at timestamp, last_at timestamp, ended_at timestamp, "
           "readings long, peak long")
ORDER = ["ts", "partition", "offset"]


def breach_episodes(readings: DataFrame) -> DataFrame:
    """One row per longest run of readings (key_bytes, key, ts, partition, offset, value, limit) above their own limits."""
    above = F.coalesce(F.col("value") > F.col("limit"), F.lit(False))
    marked = readings.withColumn("above", above)
    place = F.struct(*ORDER)
    runs = group_runs(marked, ["key_bytes"], ORDER, time_buckets("ts", AS_OF_SLICE_SECONDS), F.col("above")).agg(
        F.min(F.when(F.col("above"), place)).alias("first"), F.first("key").alias("key"), F.max(F.when(F.col("above"), F.col("ts"))).alias("last_at"),
        F.max(F.when(~F.col("above"), F.col("ts"))).alias("ended_at"), F.count_if("above").alias("readings"),
        F.max(F.when(F.col("above"), F.col("value"))).alias("peak"))
    return runs.where("readings > 0").select("first.partition", "first.offset", "key", F.col("first.ts").alias("started_at"),
                                             "last_at", "ended_at", "readings", "peak")


def breach_rule() -> tuple[Step, Finish]:
    """The same rule as logic for ``fold_keys`` and ``fold_key_stream``. An episode is put out when it ends."""
    def step(episode, row):
        limit = row.limit
        if limit is not None and limit == limit and row.value > limit:
            if episode is None:
                return (row.partition, row.offset, row.key, row.ts, row.ts, 1, row.value), []
            return (*episode[:4], row.ts, episode[5] + 1, max(episode[6], row.value)), []
        return None, [(*episode[:5], row.ts, *episode[5:])] if episode else []

    def finish(episode):
        return [(*episode[:5], None, *episode[5:])] if episode else []

    return step, finish


def limit_breach_episodes(spark: SparkSession, base: str) -> DataFrame:
    return breach_episodes(governed_readings(read_table(spark, base, "long_records")))


BREACH_EPISODES_SQL = f"""{_SQL_AS_OF},
o AS (SELECT lk.*, rd.key_bytes, coalesce(reading > "limit", false) AS above FROM lk JOIN rd USING ("partition", "offset")),
n AS (SELECT *, count(*) FILTER (WHERE NOT above) OVER (PARTITION BY key_bytes ORDER BY ts, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM o)
SELECT arg_min("partition", (ts, "partition", "offset")) FILTER (WHERE above) AS "partition",
       arg_min("offset", (ts, "partition", "offset")) FILTER (WHERE above) AS "offset", any_value(key) AS key,
       min(ts) FILTER (WHERE above) AS started_at, max(ts) FILTER (WHERE above) AS last_at, max(ts) FILTER (WHERE NOT above) AS ended_at,
       count(*) FILTER (WHERE above) AS readings, max(reading) FILTER (WHERE above) AS peak
FROM n GROUP BY key_bytes, run HAVING count(*) FILTER (WHERE above) > 0
"""
