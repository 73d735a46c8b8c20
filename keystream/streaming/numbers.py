"""Accepted numbers published to two topics: as JSON text and as typed binary records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.plans.requests import TOPICS_NUMBER, validated_number_requests
from keystream.session import scratch_path
from keystream.sources.topics import stream_path
from keystream.streaming.publish import REQUEST_SCHEMA
from keystream.streaming.topics import read_topic, start_topic_writer

JSON_TOPIC, BINARY_TOPIC, KEY = "AddNumber", "AddNumberAvro", "number"
#: Spark's own Avro files, by the name of the class, as the short name needs another package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def publish_numbers(spark: SparkSession, source: str, folder: str) -> None:
    """Publishes the numbers of accepted requests under ``source`` that aren't in both topics yet.

    Each topic has a checkpoint of its own. A run that stops between the two leaves the second behind, and the next run
    completes it without writing anything twice.
    """
    requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(source).where(F.col("route") == TOPICS_NUMBER)
    records = validated_number_requests(requests).where(F.col("error").isNull()).select(
        F.lit(KEY).alias("key"), F.to_json(F.struct("nr")).alias("value"), F.current_timestamp().alias("timestamp"), F.col("request_id").alias("source_id"))
    binary = lambda numbered: numbered.withColumn("nr", F.from_json("value", "nr int")["nr"]).drop("value")
    start_topic_writer(records, JSON_TOPIC, f"{folder}/{JSON_TOPIC}", f"{folder}/json-checkpoint").awaitTermination()
    start_topic_writer(records, BINARY_TOPIC, f"{folder}/{BINARY_TOPIC}", f"{folder}/binary-checkpoint", fmt=AVRO, typed=binary).awaitTermination()


def published_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """What both topics hold: topic, request_id, partition, offset, key, nr."""
    json = read_topic(spark, f"{folder}/{JSON_TOPIC}").withColumn("nr", F.from_json("value", "nr int")["nr"])
    columns = ["topic", F.col("source_id").alias("request_id"), "partition", "offset", "key", "nr"]
    return json.select(*columns).unionByName(spark.read.format(AVRO).load(f"{folder}/{BINARY_TOPIC}").select(*columns))


def number_request_dual_publish(spark: SparkSession, base: str) -> DataFrame:
    """Both topics after the request log was published, and published again."""
    folder = scratch_path(spark, "numbers")
    for _ in range(2):
        publish_numbers(spark, stream_path(base, "create_requests"), folder)
    return published_numbers(spark, folder)
