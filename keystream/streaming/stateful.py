"""Stateful streaming transforms with per-key state (``applyInPandasWithState``).

Each key keeps a small state across micro-batches: the running total, or the last value. Within
a batch a key's rows are gathered from all of its pandas chunks and sorted by (partition, offset)
before folding, since a shuffle does not keep row order. A batch is bounded by the trigger size
(``files_per_batch``), which bounds what one key brings into one call.

The result equals the batch job when each key's records arrive in (partition, offset) order, as
they do when a key lives in one topic partition; a record that arrives after a later-ordered one
of its key is folded in arrival order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from keystream.functions.jsonfields import NUMBER_FIELDS, with_checked_record
from keystream.session import scratch_path
from keystream.sources.topics import LONG_TOPIC_SCHEMA, TEXT_TOPIC_SCHEMA, readings, stream_path
from keystream.streaming.jobs import start_query, topic_stream
from keystream.streaming.sinks import read_attempts, read_sink, write_batch

RUNNING_SUM_OUT = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("nr", T.IntegerType()),
    T.StructField("running_sum", T.LongType())])
RUNNING_SUM_STATE = T.StructType([T.StructField("total", T.LongType())])

CHANGES_OUT = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.LongType()), T.StructField("prev_value", T.LongType())])
CHANGES_STATE = T.StructType([T.StructField("last", T.LongType())])


def _running_sum_fn():
    """The per-key fold of the running sums. Built as a closure with its helpers inside, so Spark
    ships it to the Python workers by value."""
    import pandas as pd

    def fn(key, pdfs, state):
        frames = list(pdfs)
        pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        pdf = pdf.sort_values(["partition", "offset"], kind="stable")
        start = state.get[0] if state.exists else 0
        sums = pdf["nr"].astype("int64").cumsum() + int(start)
        state.update((int(sums.iloc[-1]),))
        yield pd.DataFrame({"partition": pdf["partition"], "offset": pdf["offset"], "key": pdf["key"],
                            "nr": pdf["nr"], "running_sum": sums})
    return fn


def _value_changes_fn():
    """The per-key fold keeping readings that differ from the previous one (a closure, see above)."""
    import pandas as pd

    def fn(key, pdfs, state):
        frames = list(pdfs)
        pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        pdf = pdf.sort_values(["partition", "offset"], kind="stable")
        values = pdf["value"].astype("int64")
        # Filled with a long, as a missing first value would turn the column into doubles.
        prev = values.shift(1, fill_value=int(state.get[0]) if state.exists else 0)
        keep = values != prev
        first = not state.exists
        if first:
            keep.iloc[0] = True
        state.update((int(values.iloc[-1]),))
        out = pdf.loc[keep, ["partition", "offset", "key", "ts", "value"]].copy()
        before = prev[keep].astype("Int64")
        if first:
            before.iloc[0] = pd.NA
        out["prev_value"] = before
        yield out
    return fn


def start_running_sums(spark: SparkSession, source: str, checkpoint: str, output: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The reduce-by-key changelog as a stream: each accepted number with its key's new total."""
    s = topic_stream(spark, source, TEXT_TOPIC_SCHEMA, files_per_batch)
    s = s.where((F.col("topic") == "add-number") & F.col("key").isNotNull() & F.col("value").isNotNull())
    s = with_checked_record(s, "value", NUMBER_FIELDS).select("partition", "offset", "key", "nr", "error")
    s = s.dropDuplicates(["partition", "offset"]).where(F.col("error").isNull()).drop("error")
    out = s.groupBy("key").applyInPandasWithState(_running_sum_fn(), RUNNING_SUM_OUT, RUNNING_SUM_STATE, "append",
                                                  GroupStateTimeout.NoTimeout)
    return start_query(out.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)


def start_value_changes(spark: SparkSession, source: str, checkpoint: str, output: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Readings that differ from their key's previous reading, as a stream."""
    rs = readings(topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch))
    rs = rs.dropDuplicates(["partition", "offset"]).select("partition", "offset", "key", "ts", "value")
    out = rs.groupBy("key").applyInPandasWithState(_value_changes_fn(), CHANGES_OUT, CHANGES_STATE, "append",
                                                   GroupStateTimeout.NoTimeout)
    return start_query(out.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)


def keys_in_one_partition(df: DataFrame, key: str = "key") -> DataFrame:
    """Keys whose records all sit in one partition: the keys for which arrival order is key order."""
    return df.groupBy(key).agg(F.countDistinct("partition").alias("__p")).where(F.col("__p") == 1).select(key)


# --- regrouping a table with withdrawals ---------------------------------------------------------------

def start_married_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Current persons counted by married status on a stream.

    A batch is first reduced to the newest record of each key, which is compared with the newest one that earlier batches saw.
    If it is newer, the key leaves its old group and enters its new one; a delete only leaves. ``output/persons`` holds
    the keys that each batch changed, ``output/counts`` the new counts of the groups that it changed.
    """
    from keystream.plans.persons import checked_persons
    from keystream.sources.topics import PERSON_TOPIC_SCHEMA
    order = ["timestamp", "topic", "partition", "offset"]

    def keep(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("key").agg(F.max(F.struct(*order, "present", "married")).alias("now"))
        if batch_id:
            earlier = read_sink(batch.sparkSession, f"{output}/persons").where(F.col("batch_id") < batch_id)
            before = earlier.join(newest.select("key"), "key", "left_semi").groupBy("key").agg(F.max("now").alias("before"))
            changed = newest.join(before, "key", "left").where(F.col("before").isNull() | (F.col("now") > F.col("before")))
        else:
            changed = newest.withColumn("before", F.lit(None).cast(newest.schema["now"].dataType))
        write_batch(changed, f"{output}/persons", batch_id)
        moves = read_attempts(batch.sparkSession, f"{output}/persons/batch_id={batch_id}").select(F.explode(F.array(
            F.struct("now.present", "now.married", F.lit(1).alias("n")),
            F.struct("before.present", "before.married", F.lit(-1).alias("n")))).alias("move")).select("move.*").where("present").drop("present")
        if batch_id:
            moves = moves.unionByName(newest_counts(batch.sparkSession, output, batch_id))
        write_batch(moves.groupBy("married").agg(F.sum("n").alias("n")), f"{output}/counts", batch_id)

    s = topic_stream(spark, source, PERSON_TOPIC_SCHEMA, files_per_batch).where(F.col("key").isNotNull())
    s = checked_persons(s).where(F.col("value").isNull() | F.col("error").isNull())
    s = s.select("key", *order, F.col("value").isNotNull().alias("present"), "married")
    return start_query(s.writeStream.foreachBatch(keep), checkpoint, available_now, processing_time)


def newest_counts(spark: SparkSession, output: str, before_batch: int | None = None) -> DataFrame:
    """The newest count of each group, or the newest one that batches before the given one left."""
    counts = read_sink(spark, f"{output}/counts")
    if before_batch is not None:
        counts = counts.where(F.col("batch_id") < before_batch)
    return counts.groupBy("married").agg(F.max_by("n", "batch_id").alias("n"))


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Newest count per group; groups that reached zero are gone."""
    return newest_counts(spark, output).where(F.col("n") > 0)


def person_count_by_married_stream(spark: SparkSession, base: str) -> DataFrame:
    """Current persons by married status, after a stream kept the counts."""
    folder = scratch_path(spark, "married-counts")
    start_married_counts(spark, stream_path(base, "person_messages"), f"{folder}/checkpoint", folder).awaitTermination()
    return current_counts(spark, folder)


# --- mirroring with dense target offsets -----------------------------------------------------------------

MIRROR_OUT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()), T.StructField("target_offset", T.LongType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("timestamp_type", T.IntegerType())])
MIRROR_STATE = T.StructType([T.StructField("next", T.LongType())])


def _mirror_fn():
    """The per-partition numbering of mirrored records (a closure, see above)."""
    import pandas as pd
    names = [f.name for f in MIRROR_OUT.fields]

    def fn(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("offset", kind="stable")
        start = state.get[0] if state.exists else 0
        out = pdf.rename(columns={"offset": "source_offset"})
        out["target_offset"] = range(int(start), int(start) + len(out))
        state.update((int(start) + len(out),))
        yield out[names]
    return fn


def start_mirror(spark: SparkSession, source: str, checkpoint: str, output: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Copies topic records keeping key, value, partition and timestamp, with dense target offsets
    per topic partition continued across batches and restarts (the next target offset is the
    partition's state). Records are numbered in source offset order within each batch, so the copy
    follows source order when each partition's files arrive in offset order. The file sink commits
    each batch once, so a restart copies no record twice."""
    s = topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch).dropDuplicates(["topic", "partition", "offset"])
    out = s.groupBy("topic", "partition").applyInPandasWithState(_mirror_fn(), MIRROR_OUT, MIRROR_STATE, "append",
                                                                 GroupStateTimeout.NoTimeout)
    return start_query(out.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)
