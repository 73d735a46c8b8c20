"""Jobs over the long-valued topics: readings ('longs') and per-key limits ('long-limits').

Jobs that count, sum or list records first keep one row per record identity (topic, partition,
offset), after the filters that copies share, so the dedup shuffle moves as little as possible;
jobs whose result copies cannot change (the newest record per key) skip that shuffle. Aggregates
combine map-side, and order-dependent jobs split each key into offset or time buckets (see
operators.ordered).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystream.functions.codec import key_text, long_from_bytes, long_value_status
from keystream.functions.timewin import utc_date, window_start
from keystream.operators import aggregate as agg
from keystream.operators.changelog import latest_by_key
from keystream.operators.joins import as_of_lookup, interval_join, table_join
from keystream.operators.ordered import (DEFAULT_OFFSET_BUCKET, offset_buckets, position_in_group, previous_value,
                                         running_aggregates)
from keystream.operators.records import filter_not, filter_records, take_first
from keystream.session import materialize
from keystream.sources.topics import distinct_records, long_changes, read_table, readings

TABLE = "long_records"
# Time slice of the as-of lookup: a slice of one key is sorted in one task, and earlier slices
# pass on their last change through a table with at most one row per key and slice.
AS_OF_SLICE_SECONDS = 60


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def distinct_readings(records: DataFrame, topic: str = "longs") -> DataFrame:
    """Readings of one topic, one row per record (partition, offset)."""
    return readings(records, topic).distinct()


# --- windowed averages -------------------------------------------------------------------------

def window_averages(rs: DataFrame, seconds: int) -> DataFrame:
    """Average reading per key and tumbling window, from one count-and-sum aggregate."""
    return agg.windowed_stats(rs, "ts", seconds).select("key", "window_start", "n", "total", "avg")


def long_window_averages(spark: SparkSession, base: str) -> DataFrame:
    """Average per key in 10-second windows, with the published text of each average."""
    out = window_averages(distinct_readings(_records(spark, base)), 10)
    return out.withColumn("message", agg.double_text("avg"))


def long_window_averages_1s(spark: SparkSession, base: str) -> DataFrame:
    return window_averages(distinct_readings(_records(spark, base)), 1)


def window_revisions(rs: DataFrame, seconds: int = 10, bucket_width: int | None = None) -> DataFrame:
    """Each reading with its window's running n, total and avg in (partition, offset) order, and
    whether an earlier reading of the key fell in a later window (a late reading).

    One pass over offset buckets: within a (key, partition, bucket) both running values come from
    windows on the same partitioning; what earlier buckets contribute comes from two small carry
    tables, per (key, window, bucket) counts and sums and per (key, bucket) latest window.
    """
    width = int(bucket_width or DEFAULT_OFFSET_BUCKET)
    d = materialize(rs.select("partition", "offset", "key", "value", window_start("ts", seconds).alias("window_start"))
                    .withColumn("__b", F.floor(F.col("offset") / F.lit(width)).cast("long")))
    order = ["partition", "offset"]
    in_key = Window.partitionBy("key", "partition", "__b").orderBy(*order)
    in_win = Window.partitionBy("key", "partition", "__b", "window_start").orderBy(*order)
    d = d.withColumns({
        "__in_max": F.max("window_start").over(in_key.rowsBetween(Window.unboundedPreceding, -1)),
        "__in_n": F.count(F.lit(1)).over(in_win.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__in_total": F.sum("value").over(in_win.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    before = Window.unboundedPreceding, -1
    per_win = (d.groupBy("key", "window_start", "partition", "__b")
               .agg(F.count(F.lit(1)).alias("__c"), F.sum("value").alias("__s")))
    w_win = Window.partitionBy("key", "window_start").orderBy("partition", "__b").rowsBetween(*before)
    per_win = per_win.select("key", "window_start", "partition", "__b",
                             F.sum("__c").over(w_win).alias("__pre_n"), F.sum("__s").over(w_win).alias("__pre_total"))
    per_key = d.groupBy("key", "partition", "__b").agg(F.max("window_start").alias("__mx"))
    w_key = Window.partitionBy("key").orderBy("partition", "__b").rowsBetween(*before)
    per_key = per_key.select("key", "partition", "__b", F.max("__mx").over(w_key).alias("__pre_max"))
    out = (d.join(per_win, ["key", "window_start", "partition", "__b"], "inner")
           .join(per_key, ["key", "partition", "__b"], "inner"))
    n = F.coalesce(F.col("__pre_n"), F.lit(0)) + F.col("__in_n")
    total = F.coalesce(F.col("__pre_total"), F.lit(0)) + F.col("__in_total")
    seen = F.greatest(F.col("__pre_max"), F.col("__in_max"))
    return out.select("partition", "offset", "key", "window_start", n.cast("long").alias("n"),
                      total.cast("long").alias("total"), (total.cast("double") / n.cast("double")).alias("avg"),
                      F.coalesce(seen > F.col("window_start"), F.lit(False)).alias("is_late"))


def late_window_revisions(spark: SparkSession, base: str) -> DataFrame:
    return window_revisions(distinct_readings(_records(spark, base)))


# --- codecs, filters, heads ---------------------------------------------------------------------

def long_value_codec(spark: SparkSession, base: str) -> DataFrame:
    """Every record's key as text and 8-byte value as a long, with a status for the value."""
    return (distinct_records(_records(spark, base))
            .select("topic", "partition", "offset", key_text("key").alias("key"),
                    long_from_bytes("value").alias("value"), long_value_status("value").alias("status")))


def _decoded_longs(spark: SparkSession, base: str) -> DataFrame:
    return (_records(spark, base).where(F.col("topic") == "longs")
            .select("partition", "offset", "key", long_from_bytes("value").alias("value"), "timestamp")
            .distinct())


def in_range(value: str, lo: int, hi: int):
    return F.col(value).between(F.lit(lo), F.lit(hi))


def long_range_filter(spark: SparkSession, base: str, lo: int = 0, hi: int = 500) -> DataFrame:
    """Readings whose value lies in [lo, hi]."""
    return filter_records(_decoded_longs(spark, base), in_range("value", lo, hi))


def long_range_filter_not(spark: SparkSession, base: str, lo: int = 0, hi: int = 500) -> DataFrame:
    """Exactly the records the range filter drops, including those without a usable value.
    A plain negation would lose rows whose predicate is null."""
    return filter_not(_decoded_longs(spark, base), in_range("value", lo, hi))


def topic_head(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    recs = distinct_records(_records(spark, base))
    return take_first(recs, n).select("topic", "partition", "offset", "key", "value", "timestamp")


def long_key_stats(spark: SparkSession, base: str) -> DataFrame:
    s = agg.key_stats(distinct_readings(_records(spark, base)))
    return s.select("key", "n", "total", "min_value", "max_value", "avg", "first_ts", "last_ts")


# --- tables and joins ---------------------------------------------------------------------------

def long_table(records: DataFrame, topic: str, name: str) -> DataFrame:
    """Current value per key of a long changelog topic: newest by (timestamp, partition, offset).
    Landed copies leave the newest record unchanged, so they are not removed first."""
    ch = long_changes(records, topic)
    t = latest_by_key(ch, "key_bytes", ["ts", "partition", "offset"], ["value"])
    return t.select("key_bytes", F.col("value").alias(name))


def limit_table_join(spark: SparkSession, base: str, how: str) -> DataFrame:
    recs = _records(spark, base)
    j = table_join(long_table(recs, "longs", "reading"), long_table(recs, "long-limits", "limit"), "key_bytes", how)
    return j.select(key_text("key_bytes").alias("key"), "reading", "limit",
                    (F.col("limit") - F.col("reading")).alias("headroom"))


def limit_table_join_inner(spark: SparkSession, base: str) -> DataFrame:
    return limit_table_join(spark, base, "inner")


def limit_table_join_left(spark: SparkSession, base: str) -> DataFrame:
    return limit_table_join(spark, base, "left")


def limit_table_join_outer(spark: SparkSession, base: str) -> DataFrame:
    return limit_table_join(spark, base, "full_outer")


def limit_stream_join(spark: SparkSession, base: str, how: str, within_seconds: int = 10) -> DataFrame:
    recs = _records(spark, base)
    r = distinct_readings(recs, "longs").select(
        "key_bytes", F.col("partition").alias("reading_partition"), F.col("offset").alias("reading_offset"),
        F.col("ts").alias("reading_ts"), F.col("value").alias("reading"))
    lim = distinct_readings(recs, "long-limits").select(
        "key_bytes", F.col("partition").alias("limit_partition"), F.col("offset").alias("limit_offset"),
        F.col("ts").alias("limit_ts"), F.col("value").alias("limit"))
    j = interval_join(r, lim, "key_bytes", "reading_ts", "limit_ts", within_seconds, how,
                      left_id=["reading_partition", "reading_offset"], right_id=["limit_partition", "limit_offset"])
    return j.select(key_text("key_bytes").alias("key"), "reading_partition", "reading_offset", "reading_ts", "reading",
                    "limit_partition", "limit_offset", "limit_ts", "limit")


def limit_stream_join_inner(spark: SparkSession, base: str) -> DataFrame:
    return limit_stream_join(spark, base, "inner")


def limit_stream_join_left(spark: SparkSession, base: str) -> DataFrame:
    return limit_stream_join(spark, base, "left")


def limit_stream_join_outer(spark: SparkSession, base: str) -> DataFrame:
    return limit_stream_join(spark, base, "full_outer")


def governed_readings(records: DataFrame, bucket_seconds: int = AS_OF_SLICE_SECONDS) -> DataFrame:
    """Every reading (key_bytes, key, partition, offset, ts, value) with ``limit`` and ``limit_ts``, those of the change
    that was current for its key at its timestamp (as-of lookup)."""
    rs = distinct_readings(records, "longs").select("key_bytes", "key", "partition", "offset", "ts", "value")
    ch = (long_changes(records, "long-limits").distinct()
          .select("key_bytes", "partition", "offset", "ts", F.col("value").alias("limit_value"),
                  F.col("ts").alias("limit_ts")))
    j = as_of_lookup(rs, ch, "key_bytes", "ts", ["limit_value", "limit_ts"], bucket_seconds=bucket_seconds)
    return j.select("key_bytes", "key", "partition", "offset", "ts", "value",
                    F.col("current.limit_value").alias("limit"), F.col("current.limit_ts").alias("limit_ts"))


def readings_with_limit(records: DataFrame, bucket_seconds: int = AS_OF_SLICE_SECONDS) -> DataFrame:
    return governed_readings(records, bucket_seconds).select(
        "partition", "offset", "key", "ts", F.col("value").alias("reading"), "limit", "limit_ts")


def reading_limit_lookup(spark: SparkSession, base: str) -> DataFrame:
    return readings_with_limit(_records(spark, base))


def limit_breach_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per key and hour: readings, readings under a limit, and readings above their limit."""
    j = readings_with_limit(_records(spark, base))
    return (j.groupBy("key", window_start("ts", 3600).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("limit").alias("limited"),
                 F.count(F.when(F.col("reading") > F.col("limit"), 1)).alias("breaches")))


def compact_topic(records: DataFrame) -> DataFrame:
    """Log compaction: per partition and key bytes the highest-offset record stays when it is not
    a tombstone. ``max_by`` combines map-side, so a hot key stays cheap."""
    newest = F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset"))
    return (records.where(F.col("key").isNotNull())
            .groupBy("partition", "key").agg(newest.alias("__r"))
            .where(F.col("__r.value").isNotNull())
            .select("partition", "__r.offset", "key", "__r.value", "__r.timestamp"))


def limit_topic_compact(spark: SparkSession, base: str) -> DataFrame:
    recs = _records(spark, base).where(F.col("topic") == "long-limits")
    return compact_topic(recs)


def write_compacted(compacted: DataFrame, path: str) -> None:
    """Writes a compacted topic as a new folder (never over the input)."""
    compacted.write.mode("errorifexists").parquet(path)


# --- topic health ---------------------------------------------------------------------------------

def key_copartition_check(spark: SparkSession, base: str) -> DataFrame:
    """Keys found in more than one partition of a topic, with their main partition and strays."""
    recs = distinct_records(_records(spark, base)).where(F.col("key").isNotNull())
    per = recs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("c"))
    main = F.max_by(F.col("partition"), F.struct(F.col("c"), -F.col("partition")))
    out = (per.groupBy("topic", "key")
           .agg(F.sort_array(F.collect_list("partition")).alias("partitions"),
                F.sum("c").alias("records"), main.alias("main_partition"),
                F.max_by(F.col("c"), F.struct(F.col("c"), -F.col("partition"))).alias("__main_c"))
           .where(F.size("partitions") >= 2))
    return out.select("topic", key_text("key").alias("key"), "partitions", F.col("records").cast("long"),
                      "main_partition", (F.col("records") - F.col("__main_c")).cast("long").alias("stray"))


def redelivered_record_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Producer retries collapsed: one row per (topic, key, value, timestamp) copy group, the copy
    with the lowest (partition, offset), and the group size."""
    recs = distinct_records(_records(spark, base))
    out = (recs.groupBy("topic", "key", "value", "timestamp")
           .agg(F.min(F.struct("partition", "offset")).alias("__first"), F.count(F.lit(1)).alias("copies")))
    return out.select("topic", "__first.partition", "__first.offset", "key", "value", "timestamp", "copies")


def record_time_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    recs = distinct_records(_records(spark, base)).where(F.col("key").isNotNull())
    return (recs.groupBy("topic", key_text("key").alias("key"), window_start("timestamp", 60).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones")))


def site_reading_totals(spark: SparkSession, base: str) -> DataFrame:
    """Readings regrouped on the site part of the key (text before the first '/'), per hour."""
    rs = distinct_readings(_records(spark, base)).withColumn("site", F.substring_index("key", "/", 1))
    return (rs.groupBy("site", window_start("ts", 3600).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").cast("long").alias("total"),
                 F.countDistinct("key_bytes").alias("keys")))


def value_changes(rs: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Readings whose value differs from the key's previous reading in (partition, offset) order."""
    b = offset_buckets(bucket_width) if bucket_width else offset_buckets()
    d = previous_value(rs, ["key"], ["partition", "offset"], b, "value", "prev_value")
    return (d.where(F.col("prev_value").isNull() | (F.col("value") != F.col("prev_value")))
            .select("partition", "offset", "key", "ts", "value", "prev_value"))


def long_value_changes(spark: SparkSession, base: str) -> DataFrame:
    return value_changes(distinct_readings(_records(spark, base)))


def long_window_quantiles(spark: SparkSession, base: str) -> DataFrame:
    rs = distinct_readings(_records(spark, base))
    return agg.window_quantiles(rs, "ts", 3600).select("key", "window_start", "n", "p50", "p95")


def distinct_keys_per_hour(spark: SparkSession, base: str) -> DataFrame:
    recs = distinct_records(_records(spark, base)).where(F.col("key").isNotNull())
    return agg.window_distinct_keys(recs, ["topic"], "timestamp", 3600, "key")


def lateness_profile(records: DataFrame, bound_seconds: float = 10.0, bucket_width: int | None = None) -> DataFrame:
    """Per topic partition in offset order: how far records fall behind the newest earlier timestamp."""
    b = [offset_buckets(bucket_width)[1]] if bucket_width else [offset_buckets()[1]]
    d = running_aggregates(records.select("topic", "partition", "offset", "timestamp"), ["topic", "partition"],
                           ["offset"], b, {"__prior_max": ("max", F.unix_micros("timestamp"))}, inclusive=False)
    lat = F.greatest(F.col("__prior_max") - F.unix_micros("timestamp"), F.lit(0))
    d = d.withColumn("__lat_us", F.coalesce(lat, F.lit(0)))
    return (d.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("__lat_us") > F.lit(int(bound_seconds * 1_000_000)), 1)).alias("late"),
                 F.floor(F.max("__lat_us") / F.lit(1000)).cast("long").alias("max_lateness_ms"),
                 F.count(F.when(F.col("__lat_us") > 0, 1)).alias("out_of_order")))


def record_lateness_profile(spark: SparkSession, base: str, bound_seconds: float = 10.0) -> DataFrame:
    return lateness_profile(distinct_records(_records(spark, base)), bound_seconds)


# --- replay, archive, mirror ------------------------------------------------------------------------

def offsets_between(records: DataFrame, start: dict[int, int] | None = None,
                    end: dict[int, int] | None = None) -> DataFrame:
    """Records at or after each partition's start offset and below its end offset (exclusive)."""
    cond = F.lit(True)
    if start:
        m = F.create_map(*[x for p, o in start.items() for x in (F.lit(int(p)), F.lit(int(o)))])
        cond = cond & F.coalesce(F.col("offset") >= F.element_at(m, F.col("partition")), F.lit(True))
    if end:
        m = F.create_map(*[x for p, o in end.items() for x in (F.lit(int(p)), F.lit(int(o)))])
        cond = cond & F.coalesce(F.col("offset") < F.element_at(m, F.col("partition")), F.lit(True))
    return records.where(cond)


def topic_replay_from_offsets(spark: SparkSession, base: str, start: dict[int, int] | None = None,
                              end: dict[int, int] | None = None) -> DataFrame:
    recs = _records(spark, base).where(F.col("topic") == "longs")
    return offsets_between(recs, start, end).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type").distinct()


def with_archive_date(records: DataFrame) -> DataFrame:
    return records.withColumn("date", utc_date("timestamp"))


def topic_archive_daily(spark: SparkSession, base: str) -> DataFrame:
    recs = distinct_records(_records(spark, base))
    return with_archive_date(recs).select("topic", "partition", "offset", "key", "value", "timestamp",
                                          "timestamp_type", "date")


def mirror_offsets(records: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Dense target offsets per topic partition, in source offset order, from 0."""
    b = [offset_buckets(bucket_width)[1]] if bucket_width else [offset_buckets()[1]]
    d = position_in_group(records, ["topic", "partition"], ["offset"], b, name="target_offset", start=0)
    return d.select("topic", "partition", F.col("offset").alias("source_offset"), "target_offset", "key", "value",
                    "timestamp", "timestamp_type")


def topic_mirror_copy(spark: SparkSession, base: str) -> DataFrame:
    return mirror_offsets(distinct_records(_records(spark, base)))


def processing_time_window_counts(spark: SparkSession, base: str, seconds: int = 10) -> DataFrame:
    """Records per topic and key in tumbling windows of the time they are processed.

    ``current_timestamp()`` is fixed for one query (one micro-batch on a stream), so in a batch run
    all records share one window; on a stream each micro-batch lands in its own window.
    """
    recs = distinct_records(_records(spark, base)).where(F.col("key").isNotNull())
    return (recs.withColumn("processed_at", F.current_timestamp())
            .groupBy("topic", key_text("key").alias("key"), window_start("processed_at", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))




# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

# An 8-byte big-endian signed long read from a BLOB column named value.
_SQL_I64 = ("CASE WHEN octet_length(value) = 8 THEN CAST(CASE WHEN CAST(('0x' || hex(value)) AS UBIGINT) "
            "> 9223372036854775807 THEN CAST(('0x' || hex(value)) AS UBIGINT)::HUGEINT - 18446744073709551616 "
            "ELSE CAST(('0x' || hex(value)) AS UBIGINT)::HUGEINT END AS BIGINT) END")


def _sql_win(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}) * {seconds})"


_SQL_READINGS = f"""
r AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM long_records
      WHERE topic = 'longs' AND key IS NOT NULL AND octet_length(value) = 8),
rd AS (SELECT "partition", "offset", key AS key_bytes, decode(key) AS key, "timestamp" AS ts,
              {_SQL_I64} AS value FROM r)"""

WINDOW_AVERAGES_10S_SQL = f"""
WITH {_SQL_READINGS},
a AS (SELECT key, {_sql_win('ts', 10)} AS window_start, count(*) AS n, CAST(sum(value) AS BIGINT) AS total
      FROM rd GROUP BY 1, 2)
SELECT key, window_start, n, total, CAST(total AS DOUBLE) / n AS avg,
       CAST(CAST(total AS DOUBLE) / n AS VARCHAR) AS message FROM a
"""

WINDOW_AVERAGES_1S_SQL = f"""
WITH {_SQL_READINGS}
SELECT key, {_sql_win('ts', 1)} AS window_start, count(*) AS n, CAST(sum(value) AS BIGINT) AS total,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg FROM rd GROUP BY 1, 2
"""

WINDOW_REVISIONS_SQL = f"""
WITH {_SQL_READINGS},
w AS (SELECT *, {_sql_win('ts', 10)} AS window_start FROM rd)
SELECT "partition", "offset", key, window_start,
       count(*) OVER (PARTITION BY key, window_start ORDER BY "partition", "offset") AS n,
       CAST(sum(value) OVER (PARTITION BY key, window_start ORDER BY "partition", "offset") AS BIGINT) AS total,
       CAST(sum(value) OVER (PARTITION BY key, window_start ORDER BY "partition", "offset") AS DOUBLE)
         / count(*) OVER (PARTITION BY key, window_start ORDER BY "partition", "offset") AS avg,
       coalesce(max(window_start) OVER (PARTITION BY key ORDER BY "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > window_start, false) AS is_late
FROM w
"""

VALUE_CODEC_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key, {_SQL_I64} AS value,
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 8 THEN 'ok' ELSE 'bad_length' END AS status
FROM (SELECT DISTINCT * FROM long_records)
"""

_SQL_DECODED_LONGS = f"""
d AS (SELECT "partition", "offset", key, {_SQL_I64} AS value, "timestamp"
      FROM (SELECT DISTINCT * FROM long_records WHERE topic = 'longs'))"""

RANGE_FILTER_SQL = f"WITH {_SQL_DECODED_LONGS} SELECT * FROM d WHERE value BETWEEN 0 AND 500"

RANGE_FILTER_NOT_SQL = f"WITH {_SQL_DECODED_LONGS} SELECT * FROM d WHERE NOT coalesce(value BETWEEN 0 AND 500, false)"

TOPIC_HEAD_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn
  FROM (SELECT DISTINCT * FROM long_records)) WHERE rn <= 100
"""

KEY_STATS_SQL = f"""
WITH {_SQL_READINGS}
SELECT key, count(*) AS n, CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg, min(ts) AS first_ts, max(ts) AS last_ts
FROM rd GROUP BY key
"""


def _sql_long_table(topic: str, name: str) -> str:
    return f"""(SELECT key, {name} FROM (
      SELECT key, {_SQL_I64} AS {name}, value IS NULL AS deleted,
             row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM (SELECT DISTINCT * FROM long_records WHERE topic = '{topic}' AND key IS NOT NULL
            AND (value IS NULL OR octet_length(value) = 8))) WHERE rn = 1 AND NOT deleted)"""


def _sql_table_join(how: str) -> str:
    return f"""
SELECT decode(coalesce(r.key, l.key)) AS key, r.reading, l."limit", l."limit" - r.reading AS headroom
FROM {_sql_long_table('longs', 'reading')} r {how} JOIN {_sql_long_table('long-limits', '"limit"')} l ON r.key = l.key
"""


TABLE_JOIN_INNER_SQL = _sql_table_join("INNER")
TABLE_JOIN_LEFT_SQL = _sql_table_join("LEFT")
TABLE_JOIN_OUTER_SQL = _sql_table_join("FULL OUTER")


def _sql_stream_join(how: str) -> str:
    return f"""
WITH {_SQL_READINGS},
lr AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM long_records
       WHERE topic = 'long-limits' AND key IS NOT NULL AND octet_length(value) = 8),
ld AS (SELECT "partition" AS limit_partition, "offset" AS limit_offset, key AS lkey, "timestamp" AS limit_ts,
              {_SQL_I64} AS "limit" FROM lr)
SELECT decode(coalesce(rd.key_bytes, ld.lkey)) AS key, rd."partition" AS reading_partition,
       rd."offset" AS reading_offset, rd.ts AS reading_ts, rd.value AS reading,
       limit_partition, limit_offset, limit_ts, "limit"
FROM rd {how} JOIN ld ON rd.key_bytes = ld.lkey
  AND abs(epoch_us(rd.ts) - epoch_us(ld.limit_ts)) <= 10000000
"""


STREAM_JOIN_INNER_SQL = _sql_stream_join("INNER")
STREAM_JOIN_LEFT_SQL = _sql_stream_join("LEFT")
STREAM_JOIN_OUTER_SQL = _sql_stream_join("FULL OUTER")

_SQL_AS_OF = f"""
WITH {_SQL_READINGS},
ch AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM long_records
       WHERE topic = 'long-limits' AND key IS NOT NULL AND (value IS NULL OR octet_length(value) = 8)),
cd AS (SELECT key AS ckey, "timestamp" AS cts, "partition" AS cp, "offset" AS co, {_SQL_I64} AS lim FROM ch),
m AS (SELECT rd.*, cd.lim, cd.cts,
             row_number() OVER (PARTITION BY rd."partition", rd."offset"
                                ORDER BY cd.cts DESC NULLS LAST, cd.cp DESC NULLS LAST, cd.co DESC NULLS LAST) AS rn
      FROM rd LEFT JOIN cd ON rd.key_bytes = cd.ckey AND cd.cts <= rd.ts),
lk AS (SELECT "partition", "offset", key, ts, value AS reading, lim AS "limit", cts AS limit_ts FROM m WHERE rn = 1)"""

READING_LIMIT_LOOKUP_SQL = _SQL_AS_OF + "\nSELECT * FROM lk\n"

LIMIT_BREACH_COUNTS_SQL = _SQL_AS_OF + f"""
SELECT key, {_sql_win('ts', 3600)} AS window_start, count(*) AS readings, count("limit") AS limited,
       count(*) FILTER (WHERE reading > "limit") AS breaches FROM lk GROUP BY 1, 2
"""

TOPIC_COMPACT_SQL = """
SELECT "partition", "offset", key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM (SELECT DISTINCT * FROM long_records WHERE topic = 'long-limits' AND key IS NOT NULL))
WHERE rn = 1 AND value IS NOT NULL
"""

COPARTITION_CHECK_SQL = """
WITH c AS (SELECT topic, key, "partition", count(*) AS c FROM (SELECT DISTINCT * FROM long_records)
           WHERE key IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT topic, key, list_sort(list("partition")) AS partitions, CAST(sum(c) AS BIGINT) AS records,
             arg_max("partition", c * 100000 - "partition") AS main_partition, max(c) AS main_c
      FROM c GROUP BY 1, 2)
SELECT topic, decode(key) AS key, partitions, records, main_partition, records - main_c AS stray
FROM m WHERE len(partitions) >= 2
"""

REDELIVERY_DEDUP_SQL = """
SELECT topic, min_by("partition", "partition" * 1e15 + "offset") AS "partition",
       min_by("offset", "partition" * 1e15 + "offset") AS "offset", key, value, "timestamp", count(*) AS copies
FROM (SELECT DISTINCT * FROM long_records) GROUP BY topic, key, value, "timestamp"
"""

MINUTE_COUNTS_SQL = f"""
SELECT topic, decode(key) AS key, {_sql_win('"timestamp"', 60)} AS window_start, count(*) AS n,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM (SELECT DISTINCT * FROM long_records) WHERE key IS NOT NULL GROUP BY 1, 2, 3
"""

SITE_TOTALS_SQL = f"""
WITH {_SQL_READINGS}
SELECT split_part(key, '/', 1) AS site, {_sql_win('ts', 3600)} AS window_start, count(*) AS n,
       CAST(sum(value) AS BIGINT) AS total, count(DISTINCT key_bytes) AS keys FROM rd GROUP BY 1, 2
"""

VALUE_CHANGES_SQL = f"""
WITH {_SQL_READINGS},
p AS (SELECT "partition", "offset", key, ts, value,
             lag(value) OVER (PARTITION BY key ORDER BY "partition", "offset") AS prev_value FROM rd)
SELECT * FROM p WHERE prev_value IS NULL OR value <> prev_value
"""

LATENESS_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM long_records),
p AS (SELECT topic, "partition", greatest(coalesce(max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition"
         ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us("timestamp"), 0), 0) AS lat
      FROM d)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE lat > 10000000) AS late,
       CAST(floor(max(lat) / 1000) AS BIGINT) AS max_lateness_ms, count(*) FILTER (WHERE lat > 0) AS out_of_order
FROM p GROUP BY 1, 2
"""

REPLAY_ALL_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestamp_type FROM long_records WHERE topic = 'longs'
"""

ARCHIVE_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", timestamp_type,
       CAST(to_timestamp(floor(epoch_us("timestamp") / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date
FROM (SELECT DISTINCT * FROM long_records)
"""

MIRROR_SQL = """
SELECT topic, "partition", "offset" AS source_offset,
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS target_offset,
       key, value, "timestamp", timestamp_type
FROM (SELECT DISTINCT * FROM long_records)
"""
