"""Topics landed as Parquet with a Kafka-style envelope.

A record is named by (topic, partition, offset). Landing may write a record twice, so every job
first keeps one row per record identity. That shuffle is on the identity, which is spread evenly
whatever the key skew, and later aggregates combine map-side before their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystream.functions.codec import key_text, long_from_bytes

RECORD_ID = ["topic", "partition", "offset"]

LONG_TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

TEXT_TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

PERSON_TOPIC_SCHEMA = T.StructType(TEXT_TOPIC_SCHEMA.fields + [T.StructField("schema_id", T.IntegerType())])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def stream_path(base: str, name: str) -> str:
    """The path of a table for a stream. It is a pattern, as streams take a single file only by a pattern."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_topic_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed topic files as a stream, with a declared schema (never inferred)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset). Landed copies are equal in every column, so a
    hash ``distinct`` over the columns present removes them; it needs no sort."""
    return df.distinct()


def of_topic(df: DataFrame, *topics: str) -> DataFrame:
    return df.where(F.col("topic").isin(*topics))


def readings(records: DataFrame, topic: str = "longs") -> DataFrame:
    """Keyed long readings of a topic: non-null key, 8-byte value decoded; others skipped.

    Output: partition, offset, key_bytes, key (text), ts, value, plus the input's timestamp.
    """
    return (of_topic(records, topic)
            .where(F.col("key").isNotNull() & (F.octet_length("value") == 8))
            .select("partition", "offset",
                    F.col("key").alias("key_bytes"),
                    key_text("key").alias("key"),
                    F.col("timestamp").alias("ts"),
                    long_from_bytes("value").alias("value")))


def long_changes(records: DataFrame, topic: str) -> DataFrame:
    """Changelog records of a long topic: non-null key, and an 8-byte value or a null (a delete).

    Values of other lengths change nothing and are dropped. Output: partition, offset, key_bytes,
    ts, value (null for a delete), deleted.
    """
    return (of_topic(records, topic)
            .where(F.col("key").isNotNull()
                   & (F.col("value").isNull() | (F.octet_length("value") == 8)))
            .select("partition", "offset",
                    F.col("key").alias("key_bytes"),
                    F.col("timestamp").alias("ts"),
                    long_from_bytes("value").alias("value"),
                    F.col("value").isNull().alias("deleted")))


def order_struct(*cols: str | Column) -> Column:
    """A struct of the ordering columns; structs compare field by field, so it orders records."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
