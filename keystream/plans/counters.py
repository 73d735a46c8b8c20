"""Jobs over the counter topics: 'add-number' ({"nr": int}) and 'updates' ({"name", "count"})."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.functions.jsonfields import NUMBER_FIELDS, UPDATE_FIELDS, with_checked_record
from keystream.operators import aggregate as agg
from keystream.operators.ordered import offset_buckets, position_in_group, running_aggregates, time_buckets
from keystream.sources.topics import distinct_records, read_table

TABLE = "counter_records"

# Slice width for numbering records by time: earlier slices pass on their counts.
PRINTOUT_SLICE_SECONDS = 1


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def numbers(records: DataFrame) -> DataFrame:
    """Accepted add-number records, one per (partition, offset): key, nr, partition, offset, ts.

    A value is accepted when it is a JSON object whose nr is an integral number in int range.
    """
    d = records.where((F.col("topic") == "add-number") & F.col("key").isNotNull() & F.col("value").isNotNull())
    d = d.select("partition", "offset", "key", "value", F.col("timestamp").alias("ts")).distinct()
    d = with_checked_record(d, "value", NUMBER_FIELDS)
    return d.where(F.col("error").isNull()).select("partition", "offset", "key", "nr", "ts")


def number_key_counts(spark: SparkSession, base: str) -> DataFrame:
    return agg.count_by_key(numbers(_records(spark, base))).select("key", "n")


DEFAULT_LOOKUP_KEYS = ("counter-total", "counter-0001", "no-such-key")


def count_lookup(counts_source: DataFrame, keys: list[str]) -> DataFrame:
    """Current counts for the given keys (null for a key with none).

    The key list is the caller's and small; the filter reaches the scan before any shuffle.
    """
    spark = counts_source.sparkSession
    wanted = spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], "key string")
    counts = agg.count_by_key(counts_source.where(F.col("key").isin(*keys)))
    return wanted.join(counts, on="key", how="left").select("key", "n")


def key_count_lookup(spark: SparkSession, base: str, keys: tuple[str, ...] = DEFAULT_LOOKUP_KEYS) -> DataFrame:
    return count_lookup(numbers(_records(spark, base)), list(keys))


def running_sums(nums: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """The reduce-by-key changelog: each number with its key's total so far, (partition, offset) order."""
    b = offset_buckets(bucket_width) if bucket_width else offset_buckets()
    d = running_aggregates(nums, ["key"], ["partition", "offset"], b,
                           {"running_sum": ("sum", F.col("nr").cast("long"))})
    return d.select("partition", "offset", "key", "nr", F.col("running_sum").cast("long"))


def number_running_sums(spark: SparkSession, base: str) -> DataFrame:
    return running_sums(numbers(_records(spark, base)))


def number_sums_int_wrap(spark: SparkSession, base: str) -> DataFrame:
    return agg.sum_with_int_wrap(numbers(_records(spark, base))).select("key", "n", "total_int", "total_long")


def printout_lines(records: DataFrame, slice_seconds: int = PRINTOUT_SLICE_SECONDS) -> DataFrame:
    """Each record numbered per topic in (timestamp, partition, offset) order, with its printed line."""
    d = position_in_group(records, ["topic"], ["timestamp", "partition", "offset"],
                          time_buckets("timestamp", slice_seconds), name="n", start=1)
    line = F.concat(F.lit("==> ["), F.col("topic"), F.lit(" - "), F.col("n").cast("string"),
                    F.lit("] ==> key='"), F.coalesce(F.col("key"), F.lit("null")),
                    F.lit("', value='"), F.coalesce(F.col("value"), F.lit("null")), F.lit("'"))
    return d.select("topic", "partition", "offset", "n", line.alias("line"))


def number_record_printout(spark: SparkSession, base: str) -> DataFrame:
    return printout_lines(distinct_records(_records(spark, base)))


def print_lines(lines: DataFrame, action=print) -> None:
    """Hands each line to a terminal action on the executors (``print`` goes to executor logs)."""
    lines.select("line").foreach(lambda r: action(r.line))


def typed_scan(records: DataFrame) -> DataFrame:
    """Counter records decoded with the declared schema of their topic, with a decode error."""
    num = with_checked_record(records.where(F.col("topic") == "add-number"), "value", NUMBER_FIELDS,
                              error_col="__e1", prefix="__n_")
    num = num.withColumns({"nr": F.col("__n_nr"), "name": F.lit(None).cast("string"),
                           "count": F.lit(None).cast("int"), "error": F.col("__e1")})
    upd = with_checked_record(records.where(F.col("topic") == "updates"), "value", UPDATE_FIELDS,
                              error_col="__e2", prefix="__u_")
    upd = upd.withColumns({"nr": F.lit(None).cast("int"), "name": F.col("__u_name"),
                           "count": F.col("__u_count"), "error": F.col("__e2")})
    cols = ["topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "nr", "name", "count",
            F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.col("error")).alias("error")]
    return num.select(*cols).unionByName(upd.select(*cols))


def topic_typed_scan(spark: SparkSession, base: str) -> DataFrame:
    return typed_scan(distinct_records(_records(spark, base)))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

def _sql_numbers() -> str:
    from keystream.functions.jsonfields import duckdb_check
    err, vals = duckdb_check("j", NUMBER_FIELDS)
    return f"""
src AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM counter_records
        WHERE topic = 'add-number' AND key IS NOT NULL AND value IS NOT NULL),
js AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM src),
num AS (SELECT "partition", "offset", key, "timestamp" AS ts, {vals['nr']} AS nr, {err} AS error FROM js),
nums AS (SELECT * FROM num WHERE error IS NULL)"""


NUMBER_COUNTS_SQL = f"WITH {_sql_numbers()} SELECT key, count(*) AS n FROM nums GROUP BY key"

KEY_COUNT_LOOKUP_SQL = f"""
WITH {_sql_numbers()},
wanted AS (SELECT unnest(['counter-total', 'counter-0001', 'no-such-key']) AS key),
c AS (SELECT key, count(*) AS n FROM nums GROUP BY key)
SELECT w.key, c.n FROM wanted w LEFT JOIN c ON w.key = c.key
"""

RUNNING_SUMS_SQL = f"""
WITH {_sql_numbers()}
SELECT "partition", "offset", key, nr,
       CAST(sum(nr) OVER (PARTITION BY key ORDER BY "partition", "offset") AS BIGINT) AS running_sum FROM nums
"""

INT_WRAP_SUMS_SQL = f"""
WITH {_sql_numbers()},
s AS (SELECT key, count(*) AS n, CAST(sum(nr) AS BIGINT) AS total_long FROM nums GROUP BY key)
SELECT key, n, CAST(((total_long::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
       AS total_int, total_long FROM s
"""

PRINTOUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM counter_records),
n AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS n FROM d)
SELECT topic, "partition", "offset", n,
       '==> [' || topic || ' - ' || n || '] ==> key=''' || coalesce(key, 'null') || ''', value='''
       || coalesce(value, 'null') || '''' AS line FROM n
"""


def _sql_typed_scan() -> str:
    from keystream.functions.jsonfields import duckdb_check
    ne, nv = duckdb_check("j", NUMBER_FIELDS)
    ue, uv = duckdb_check("j", UPDATE_FIELDS)
    return f"""
WITH d AS (SELECT DISTINCT * FROM counter_records),
js AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d)
SELECT topic, "partition", "offset", "timestamp" AS ts, key,
       CASE WHEN topic = 'add-number' THEN {nv['nr']} END AS nr,
       CASE WHEN topic = 'updates' THEN {uv['name']} END AS name,
       CASE WHEN topic = 'updates' THEN {uv['count']} END AS count,
       CASE WHEN value IS NULL THEN 'null_value' WHEN topic = 'add-number' THEN {ne} ELSE {ue} END AS error
FROM js WHERE topic IN ('add-number', 'updates')
"""


TYPED_SCAN_SQL = _sql_typed_scan()
