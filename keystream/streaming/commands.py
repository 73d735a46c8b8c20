"""Create-person commands handled as a stream, by the state of their entity.

Whether an entity exists follows from the event journal and the decisions of earlier batches. Each batch writes its decisions
under its batch id, so a batch that runs again after a stop decides no command twice and skips none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystream.plans.journal import ENTITY_PREFIX, EVENT, TAG, created_feed, decide_commands, rebuild_state
from keystream.session import scratch_path
from keystream.sources.topics import read_table, stream_path
from keystream.streaming.jobs import start_query, topic_stream
from keystream.streaming.sinks import read_sink, write_batch
from keystream.streaming.topics import start_topic_writer

COMMANDS = "seq_nr long, entity_id string, name string, age int, cmd_time long"
DECISIONS = "seq_nr long, entity_id string, name string, age int, accepted boolean, reason string, time long"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_command_handling(spark: SparkSession, source: str, journal: DataFrame, decisions: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Decides the commands that arrive under ``source``: the first command of an entity that has no event yet is accepted.

    An entity has an event if ``journal`` holds one or an earlier batch accepted a command for it. Within a batch the
    commands of an entity are handled by seq_nr. Every command gives a row in ``decisions``, rejected ones with a reason.
    """
    def decide(batch: DataFrame, batch_id: int) -> None:
        known = journal.select("persistence_id")
        if batch_id:
            earlier = read_sink(batch.sparkSession, decisions).where((F.col("batch_id") < batch_id) & F.col("accepted"))
            known = known.union(earlier.select(F.concat(F.lit(ENTITY_PREFIX), "entity_id")))
        began = batch.select("began").first()
        write_batch(decide_commands(batch, known, began[0] if began else 0), decisions, batch_id)

    reader = spark.readStream.schema(COMMANDS)
    commands = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)
    # The time of the batch, which stays the same when the batch runs again.
    timed = commands.withColumn("began", F.unix_millis(F.current_timestamp()))
    return start_query(timed.writeStream.foreachBatch(decide), checkpoint, available_now, None)


def decided_events(decisions: DataFrame, last_ordering: int) -> DataFrame:
    """Accepted decisions as journal rows. Orderings follow the journal's last one and rise with seq_nr, with gaps."""
    payload = F.to_json(F.struct(F.col("entity_id").alias("id"), "name", "age", "time"))
    return decisions.where("accepted").select(
        (F.lit(last_ordering + 1) + F.col("seq_nr")).alias("ordering"), F.concat(F.lit(ENTITY_PREFIX), "entity_id").alias("persistence_id"),
        F.lit(1).cast("long").alias("sequence_nr"), F.lit(TAG).alias("tag"), F.lit(EVENT).alias("event_manifest"), payload.alias("payload"),
        F.timestamp_millis("time").alias("written_at"))


def read_decisions(spark: SparkSession, decisions: str) -> DataFrame:
    return read_sink(spark, decisions).drop("batch_id")


def start_event_feed(spark: SparkSession, decisions: str, last_ordering: int, topic: str, folder: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Publishes the events of new decisions to a topic, in order of their orderings within each partition and batch.

    Decisions of a batch that ran twice are published once.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    accepted = topic_stream(spark, decisions, DECISIONS).where("accepted").dropDuplicates(["seq_nr"])
    events = decided_events(accepted, last_ordering)
    feed = created_feed(events).select("key", F.col("message").alias("value"), F.timestamp_millis("time").alias("timestamp"),
                                       F.col("ordering").alias("source_id"))
    return start_topic_writer(feed, topic, folder, checkpoint, in_order=True, available_now=available_now)


def entity_states(journal: DataFrame, decisions: DataFrame, last_ordering: int) -> DataFrame:
    """Every entity with a state: entity_id, name, age, seq_nr of its accepted command (null for one of the journal) and
    rejected, how many commands for it were rejected."""
    columns = ["ordering", "persistence_id", "sequence_nr", "tag", "event_manifest", "payload", "written_at"]
    states = rebuild_state(journal.select(columns).unionByName(decided_events(decisions, last_ordering)))
    handled = decisions.groupBy("entity_id").agg(F.max(F.when(F.col("accepted"), F.col("seq_nr"))).alias("seq_nr"),
                                                 F.count_if(~F.col("accepted")).alias("rejected"))
    return (states.select("entity_id", "name", "age").join(handled, "entity_id", "left")
            .select("entity_id", "name", "age", "seq_nr", F.coalesce("rejected", F.lit(0)).alias("rejected")))


def run_service(spark: SparkSession, source: str, journal: DataFrame, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Handles what has arrived under ``source``, publishes the new events and returns the entities' states. Another
    call with the same ``folder`` goes on where the last one stopped."""
    at = lambda name: f"{folder.rstrip('/')}/{name}"
    last = journal.agg(F.coalesce(F.max("ordering"), F.lit(0))).first()[0]
    start_command_handling(spark, source, journal, at("decisions"), at("decision-checkpoint"), files_per_batch).awaitTermination()
    start_event_feed(spark, at("decisions"), last, TAG, at(TAG), at("feed-checkpoint")).awaitTermination()
    return entity_states(journal, read_decisions(spark, at("decisions")), last)


def person_command_service(spark: SparkSession, base: str) -> DataFrame:
    """States of all entities after the commands were handled as a stream."""
    return run_service(spark, stream_path(base, "person_commands"), read_table(spark, base, "person_journal"), scratch_path(spark, "command-service"))
