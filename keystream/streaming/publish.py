"""Publishing validated requests to two topics at once, safe to rerun.

Each micro-batch is validated once and persisted; accepted records go to a JSON topic and to a
binary-record topic (framed Avro) under the same key, rejected requests to a rejects folder with
their reason. Every output is written to a folder named by the batch id, so a rerun of a batch
replaces what its earlier attempt wrote and publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keystream.functions.avro import AvroField, encode_framed
from keystream.plans.persons import PERSON_AVRO_FIELDS, PERSON_SCHEMA_ID
from keystream.plans.requests import (TOPICS_NUMBER, TOPICS_PERSON, person_records, validated_number_requests,
                                      validated_person_requests)
from keystream.streaming.jobs import start_query
from keystream.streaming.sinks import write_batch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()), T.StructField("body", T.StringType())])
NUMBER_AVRO_FIELDS = [AvroField("nr", "int")]
NUMBER_SCHEMA_ID = 1


def publish_person_batch(requests: DataFrame, batch_id: int, json_topic: str, binary_topic: str,
                         rejects: str) -> None:
    v = validated_person_requests(requests.where(F.col("route") == TOPICS_PERSON)).persist()
    try:
        acc = person_records(v.where(F.col("error").isNull()))
        write_batch(acc.select(F.col("id").alias("key"), F.col("message").alias("value"), "request_id"),
                    json_topic, batch_id)
        binary = encode_framed(acc, PERSON_AVRO_FIELDS, PERSON_SCHEMA_ID)
        write_batch(binary.select(F.col("id").alias("key"), "value", "request_id"), binary_topic, batch_id)
        write_batch(v.where(F.col("error").isNotNull()).select("request_id", "route", "error"), rejects, batch_id)
    finally:
        v.unpersist()


def publish_number_batch(requests: DataFrame, batch_id: int, json_topic: str, binary_topic: str,
                         rejects: str) -> None:
    v = validated_number_requests(requests).persist()
    try:
        acc = v.where(F.col("error").isNull()).withColumn("key", F.lit("number"))
        write_batch(acc.select("key", F.to_json(F.struct("nr")).alias("value"), "request_id"), json_topic, batch_id)
        write_batch(encode_framed(acc, NUMBER_AVRO_FIELDS, NUMBER_SCHEMA_ID).select("key", "value", "request_id"),
                    binary_topic, batch_id)
        write_batch(v.where(F.col("error").isNotNull()).select("request_id", "route", "error"), rejects, batch_id)
    finally:
        v.unpersist()


def start_request_publish(spark: SparkSession, source: str, checkpoint: str, json_topic: str, binary_topic: str,
                          rejects: str, kind: str = "person", files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Streams a folder of landed requests and publishes each batch with the function for ``kind``."""
    r = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    route = TOPICS_PERSON if kind == "person" else TOPICS_NUMBER
    s = r.parquet(source).where(F.col("route") == route)
    fn = publish_person_batch if kind == "person" else publish_number_batch
    return start_query(s.writeStream.foreachBatch(lambda b, i: fn(b, i, json_topic, binary_topic, rejects)),
                  checkpoint, available_now, None)


def publish_name_remap(spark: SparkSession, messages: DataFrame, name_lines: DataFrame, batch_id: int,
                       output: str, rejects: str) -> None:
    """Publishes one batch of person-created-avro records with remapped names under their input
    key, and the records that do not fit to a rejects folder with their reason."""
    from keystream.plans.persons import checked_persons, name_dictionary, remap_names
    from keystream.sources.topics import distinct_records
    m = distinct_records(messages.where((F.col("topic") == "person-created-avro") & F.col("value").isNotNull()))
    checked = checked_persons(m).persist()
    try:
        fit = remap_names(checked.where(F.col("error").isNull()), name_dictionary(name_lines))
        out = fit.select("key", F.to_json(F.struct("id", "name", "age", "married", "children")).alias("value"),
                         "partition", "offset")
        write_batch(out, output, batch_id)
        write_batch(checked.where(F.col("error").isNotNull()).select("partition", "offset", "key", "value", "error"),
                    rejects, batch_id)
    finally:
        checked.unpersist()
