"""Create-person requests as chained jobs: publish accepted requests, replace their names, act on the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystream.functions.jsonfields import PERSON_FIELDS, with_checked_record
from keystream.plans.persons import name_dictionary, remap_names
from keystream.plans.requests import TOPICS_PERSON, person_records, validated_person_requests
from keystream.session import scratch_path
from keystream.sources.topics import read_table, stream_path
from keystream.streaming.jobs import start_query
from keystream.streaming.publish import REQUEST_SCHEMA
from keystream.streaming.topics import follow_topic, print_records, read_topic, start_topic_action, start_topic_writer

CREATED, MAPPED = "PersonCreatedAvro", "MappedPersonCreatedAvro"


def _requests(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)
    return stream.where(F.col("route") == TOPICS_PERSON)


def start_create_publish(spark: SparkSession, source: str, folder: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Publishes accepted requests under ``source`` as person records, each under a new id derived from the request."""
    checked = validated_person_requests(_requests(spark, source, files_per_batch))
    persons = person_records(checked.where(F.col("error").isNull()))
    records = persons.select(F.col("id").alias("key"), F.col("message").alias("value"),
                             F.current_timestamp().alias("timestamp"), F.col("request_id").alias("source_id"))
    return start_topic_writer(records, CREATED, folder, checkpoint, available_now=available_now)


def start_reject_log(spark: SparkSession, source: str, folder: str, checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keeps the rejected requests with their reason: request_id, route, received_at, error."""
    rejected = validated_person_requests(_requests(spark, source, files_per_batch)).where(F.col("error").isNotNull())
    query = rejected.select("request_id", "route", "received_at", "error").writeStream.format("parquet").option("path", folder)
    return start_query(query, checkpoint, available_now, None)


def start_name_mapping(spark: SparkSession, created: str, dictionary: DataFrame, folder: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Reads the topic of created persons and publishes each with a drawn name under the same key."""
    persons = with_checked_record(follow_topic(spark, created, files_per_batch), "value", PERSON_FIELDS).where(F.col("error").isNull())
    mapped = remap_names(persons, dictionary)
    records = mapped.select("key", F.to_json(F.struct("id", "name", "age", "married", "children")).alias("value"), "timestamp", "source_id")
    return start_topic_writer(records, MAPPED, folder, checkpoint, available_now=available_now)


def mapped_persons(records: DataFrame) -> DataFrame:
    """Records of the mapped topic as typed rows."""
    typed = F.from_json("value", "name string, age int, married boolean, children int")
    return records.select(F.col("source_id").alias("request_id"), "partition", "offset", "key", typed.alias("p")).select(
        "request_id", "partition", "offset", "key", "p.*")


def run_chain(spark: SparkSession, source: str, names: DataFrame, folder: str, action: Callable[[DataFrame, int], None] = print_records,
              files_per_batch: int | None = None) -> DataFrame:
    """Runs the jobs over what has arrived under ``source`` and returns the mapped topic. Another call with the same
    ``folder``, which holds the topics and the jobs' checkpoints, goes on where the last one stopped."""
    at = lambda name: f"{folder.rstrip('/')}/{name}"
    start_create_publish(spark, source, at(CREATED), at("publish-checkpoint"), files_per_batch).awaitTermination()
    start_reject_log(spark, source, at("rejects"), at("reject-checkpoint"), files_per_batch).awaitTermination()
    start_name_mapping(spark, at(CREATED), name_dictionary(names), at(MAPPED), at("map-checkpoint"), files_per_batch).awaitTermination()
    start_topic_action(spark, at(MAPPED), at("action-checkpoint"), action, files_per_batch).awaitTermination()
    return mapped_persons(read_topic(spark, at(MAPPED)))


def person_create_remap_chain(spark: SparkSession, base: str) -> DataFrame:
    """Persons created by the request log, as the last topic of the chain holds them."""
    counted = lambda batch, batch_id: batch.write.format("noop").mode("overwrite").save()
    return run_chain(spark, stream_path(base, "create_requests"), read_table(spark, base, "name_lines"), scratch_path(spark, "person-chain"), counted)
