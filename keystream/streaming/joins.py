"""Streaming joins on the record key.

Interval joins use Spark's stream-stream join: both sides carry a watermark, the time-range
condition lets Spark drop state older than the bound, and an unmatched record of an outer side is
emitted once, after the watermark shows that no match can still arrive.

Table-table joins keep the newest reading and limit of each key as a streaming aggregate, and emit the
joined row whenever either side changes, or a withdrawal when the key leaves the result. The
output is a changelog whose newest row per key is the join's current state.

The as-of lookup holds readings back until no limit change that governs them can still arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystream.functions.codec import key_text, long_from_bytes
from keystream.plans.longs import readings_with_limit
from keystream.session import scratch_path
from keystream.sources.topics import LONG_TOPIC_SCHEMA, readings, stream_path
from keystream.streaming.jobs import start_query, topic_stream
from keystream.streaming.sinks import folder_sink, read_attempts, read_sink, write_batch


def keyed_longs(records: DataFrame) -> DataFrame:
    """Readings and limit changes with a key: an 8-byte value, or none, which deletes the key."""
    return records.where(F.col("topic").isin("longs", "long-limits") & F.col("key").isNotNull()
                         & (F.col("value").isNull() | (F.octet_length("value") == 8)))


def start_interval_join(spark: SparkSession, source: str, checkpoint: str, output: str, how: str = "inner",
                        within_seconds: int = 10, *, lateness: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Readings paired with limit records of the same key within ``within_seconds``.

    ``lateness`` is the watermark delay on both sides: records later than that behind the newest
    timestamp seen are dropped, and state older than it is removed.
    """
    recs = topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch)
    r = (readings(recs, "longs").dropDuplicates(["partition", "offset"])
         .select(F.col("key_bytes").alias("r_key"), F.col("partition").alias("reading_partition"),
                 F.col("offset").alias("reading_offset"), F.col("ts").alias("reading_ts"),
                 F.col("value").alias("reading"))
         .withWatermark("reading_ts", lateness))
    lim = (readings(recs, "long-limits").dropDuplicates(["partition", "offset"])
           .select(F.col("key_bytes").alias("l_key"), F.col("partition").alias("limit_partition"),
                   F.col("offset").alias("limit_offset"), F.col("ts").alias("limit_ts"),
                   F.col("value").alias("limit"))
           .withWatermark("limit_ts", lateness))
    w = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    cond = ((F.col("r_key") == F.col("l_key"))
            & (F.col("limit_ts") >= F.col("reading_ts") - w) & (F.col("limit_ts") <= F.col("reading_ts") + w))
    j = r.join(lim, cond, {"inner": "inner", "left": "leftOuter", "full_outer": "fullOuter"}[how])
    out = j.select(key_text(F.coalesce("r_key", "l_key")).alias("key"), "reading_partition", "reading_offset",
                   "reading_ts", "reading", "limit_partition", "limit_offset", "limit_ts", "limit")
    return start_query(out.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)


# --- table-table join ----------------------------------------------------------------------------

def _newest(topic: str) -> Column:
    """The key's last change in a topic: its value, or a delete. Null if the topic has none."""
    place = F.when(F.col("topic") == topic, F.struct("timestamp", "partition", "offset"))
    return F.max_by(F.struct(long_from_bytes("value").alias("value"), F.col("value").isNull().alias("deleted")), place)


def start_table_join(spark: SparkSession, source: str, checkpoint: str, output: str, how: str = "inner",
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The current reading and limit per key, kept as a changelog in ``output``: each batch
    writes one row per key with new records, with ``present`` false when the key is not in the join.

    The state is one aggregate per key, combined before the shuffle. Copies and late older records don't change it.
    """
    changes = keyed_longs(topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch))
    sides = changes.groupBy("key").agg(_newest("longs").alias("r"), _newest("long-limits").alias("l"))
    has_r, has_l = (F.coalesce(~F.col(f"{side}.deleted"), F.lit(False)) for side in ("r", "l"))
    present = {"inner": has_r & has_l, "left": has_r, "full_outer": has_r | has_l}[how]
    out = sides.select("key", F.col("r.value").alias("reading"), F.col("l.value").alias("limit"), present.alias("present"))
    return start_query(out.writeStream.outputMode("update").foreachBatch(folder_sink(output)), checkpoint,
                  available_now, None)


def current_join(spark: SparkSession, output: str) -> DataFrame:
    """The join's current rows: the newest change per key, where the key is present."""
    newest = F.max_by(F.struct("reading", "limit", "present"), "batch_id")
    t = read_sink(spark, output).groupBy("key").agg(newest.alias("r")).where("r.present")
    return t.select(key_text("key").alias("key"), "r.reading", "r.limit", F.try_subtract("r.limit", "r.reading").alias("headroom"))


def limit_table_join_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keys with a current reading and a current limit, after a stream kept the join."""
    folder = scratch_path(spark, "table-join")
    start_table_join(spark, stream_path(base, "long_records"), f"{folder}/checkpoint", f"{folder}/changes").awaitTermination()
    return current_join(spark, f"{folder}/changes")


# --- as-of lookup whose changes may arrive after the readings -------------------------------------------

def still_open(records: DataFrame, bound: int) -> DataFrame:
    """What later readings can need of the records: those from ``bound`` on, and each key's last limit change before it."""
    at = F.unix_micros("timestamp")
    before = records.where((F.col("topic") == "long-limits") & (at < bound))
    newest = F.max_by(F.struct(*records.columns), F.struct("timestamp", "partition", "offset"))
    return records.where(at >= bound).unionByName(before.groupBy("key").agg(newest.alias("r")).select("r.*"))


def start_limit_lookup(spark: SparkSession, source: str, checkpoint: str, output: str, *, lateness: dt.timedelta,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Gives each reading the limit that was current at its timestamp, also when that change arrives after the reading.

    A reading waits until the newest timestamp is more than ``lateness`` ahead of its own, and then goes to
    ``output/found`` once. Records that arrive later than that, copies of settled ones included, change nothing and go to
    ``output/late``. ``output/open`` holds after each batch what the next one needs: the records within the
    lateness and one limit change per key. Settled readings take the same lookup as the batch job, which splits hot keys by time.
    """
    late_by = lateness // dt.timedelta(microseconds=1)
    if late_by < 0:
        raise ValueError("lateness must not be negative")

    def bound_of(records: DataFrame) -> int | None:
        newest = records.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        return None if newest is None else newest - late_by

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = read_attempts(session, f"{output}/open/batch_id={batch_id - 1}") if batch_id else batch.where("false")
        passed = bound_of(held)
        late = F.lit(False) if passed is None else F.unix_micros("timestamp") < passed
        write_batch(batch.where(late), f"{output}/late", batch_id)
        records = held.unionByName(batch.where(~late)).distinct().persist()
        bound = bound_of(records) or 0
        write_batch(readings_with_limit(records.where(F.unix_micros("timestamp") < bound)), f"{output}/found", batch_id)
        write_batch(still_open(records, bound), f"{output}/open", batch_id)
        records.unpersist()

    stream = keyed_longs(topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch))
    return start_query(stream.writeStream.foreachBatch(settle), checkpoint, available_now, None)


def looked_up(spark: SparkSession, output: str) -> DataFrame:
    """Every reading so far with its limit: the settled ones, and those still waiting with the limit known for them now."""
    waiting = read_sink(spark, f"{output}/open")
    last = waiting.agg(F.max("batch_id")).first()[0]
    settled = read_sink(spark, f"{output}/found")
    if last is None:
        return settled.drop("batch_id")
    return settled.where(F.col("batch_id") <= last).drop("batch_id").unionByName(
        readings_with_limit(waiting.where(F.col("batch_id") == last).drop("batch_id")))


def reading_limit_lookup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the limit that was current at its time, found on a stream."""
    folder = scratch_path(spark, "limit-lookup")
    start_limit_lookup(spark, stream_path(base, "long_records"), f"{folder}/checkpoint", folder, lateness=dt.timedelta(days=1)).awaitTermination()
    return looked_up(spark, folder)
