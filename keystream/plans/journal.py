"""Event-sourced person entities: commands become events, events become state and a public feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.functions.jsonfields import Field, with_checked_variant, with_parsed
from keystream.functions.timewin import window_start
from keystream.operators.ordered import position_in_group
from keystream.sources.topics import read_table

ENTITY_PREFIX = "PersonEntity|"
TAG = "person-created"
EVENT = "PersonCreated"
# Commands per numbering bucket when appending events after the journal's last ordering.
SEQ_BUCKET = 1_000_000
EVENT_FIELDS = [Field("id", "string"), Field("name", "string"), Field("age", "int")]


def decide_commands(commands: DataFrame, journal: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Decides create commands in seq_nr order: the first command of an entity with no journal
    event is accepted; every other is rejected with reason 'exists'.

    The first command per entity comes from a ``min`` aggregate, which combines map-side, so an
    entity with very many retries does not gather them into one task; the per-entity table is
    then joined back (AQE splits a skewed join partition or broadcasts a small side).
    """
    clock = F.lit(int(clock_ms)) if clock_ms is not None else F.unix_millis(F.current_timestamp())
    known = (journal.where(F.col("persistence_id").startswith(ENTITY_PREFIX))
             .select(F.expr(f"substring(persistence_id, {len(ENTITY_PREFIX) + 1})").alias("entity_id"))
             .distinct().withColumn("__known", F.lit(True)))
    first = commands.groupBy("entity_id").agg(F.min("seq_nr").alias("__first"))
    first = first.join(known, "entity_id", "left").where(F.col("__known").isNull()).select("entity_id", "__first")
    d = commands.join(first, "entity_id", "left")
    accepted = F.coalesce(F.col("seq_nr") == F.col("__first"), F.lit(False))
    return d.select("seq_nr", "entity_id", accepted.alias("accepted"),
                    F.when(~accepted, F.lit("exists")).alias("reason"), "name", "age",
                    F.when(accepted, clock).cast("long").alias("time"))


def person_command_handling(spark: SparkSession, base: str, clock_ms: int | None = None) -> DataFrame:
    """Commands decided against the journal. Without a clock, the handling time is the last
    journal write plus one millisecond, so a rerun gives the same events."""
    journal = read_table(spark, base, "person_journal")
    if clock_ms is None:
        last = journal.agg(F.max(F.unix_millis("written_at"))).first()[0]
        clock_ms = (last or 0) + 1
    return decide_commands(read_table(spark, base, "person_commands"), journal, clock_ms)


def new_journal_rows(decided: DataFrame, journal: DataFrame) -> DataFrame:
    """Events for accepted commands, ordered after the journal's last ordering, as journal rows."""
    last = journal.agg(F.max("ordering")).first()[0] or 0
    acc = position_in_group(decided.where("accepted").withColumn("__all", F.lit(0)), ["__all"], ["seq_nr"],
                            [F.floor(F.col("seq_nr") / F.lit(SEQ_BUCKET)).cast("long")], name="__n", start=1)
    return acc.select(
        (F.lit(last) + F.col("__n")).cast("long").alias("ordering"),
        F.concat(F.lit(ENTITY_PREFIX), "entity_id").alias("persistence_id"),
        F.lit(1).cast("long").alias("sequence_nr"), F.lit(TAG).alias("tag"), F.lit(EVENT).alias("event_manifest"),
        F.to_json(F.struct(F.col("entity_id").alias("id"), "name", "age", "time")).alias("payload"),
        F.timestamp_millis("time").alias("written_at"))


def usable_events(journal: DataFrame) -> DataFrame:
    """Events whose payload is a JSON object with string id and name and an int age, with the
    payload fields as ``p_id``, ``p_name``, ``p_age`` and ``p_time``."""
    d = with_parsed(journal, "payload", "__v")
    d = with_checked_variant(d, "__v", EVENT_FIELDS, error_col="__err", prefix="p_")
    d = d.withColumn("p_time", F.try_variant_get(F.col("__v"), "$.time", "bigint"))
    return d.where(F.col("__err").isNull())


def rebuild_state(journal: DataFrame) -> DataFrame:
    """Each entity's state from its event with the highest sequence_nr (ties: highest ordering)."""
    ev = usable_events(journal.where(F.col("event_manifest") == EVENT))
    newest = F.max_by(F.struct("p_id", "p_name", "p_age", "sequence_nr", "ordering"),
                      F.struct("sequence_nr", "ordering"))
    t = ev.groupBy("persistence_id").agg(newest.alias("__s"))
    return t.select(F.expr(f"substring(persistence_id, {len(ENTITY_PREFIX) + 1})").alias("entity_id"),
                    F.col("__s.p_id").alias("id"), F.col("__s.p_name").alias("name"), F.col("__s.p_age").alias("age"),
                    F.col("__s.sequence_nr").alias("last_sequence_nr"), F.col("__s.ordering").alias("last_ordering"))


def person_state_rebuild(spark: SparkSession, base: str) -> DataFrame:
    return rebuild_state(read_table(spark, base, "person_journal"))


def created_feed(journal: DataFrame, saved_offset: int | None = None) -> DataFrame:
    """Public messages for tagged events after the saved offset; ``ordering`` orders publishing."""
    j = journal.where(F.col("tag") == TAG)
    if saved_offset is not None:
        j = j.where(F.col("ordering") > F.lit(int(saved_offset)))
    ev = usable_events(j)
    return ev.select("ordering", F.col("p_id").alias("key"), F.col("p_id").alias("id"), F.col("p_name").alias("name"),
                     F.col("p_age").alias("age"), F.col("p_time").alias("time"),
                     F.to_json(F.struct(F.col("p_id").alias("id"), F.col("p_name").alias("name"),
                                        F.col("p_age").alias("age"), F.col("p_time").alias("time")),
                               {"ignoreNullFields": "false"}).alias("message"))


def person_created_feed(spark: SparkSession, base: str, saved_offset: int | None = None) -> DataFrame:
    return created_feed(read_table(spark, base, "person_journal"), saved_offset)


def command_time_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "person_commands")
    return (c.groupBy(window_start(F.timestamp_millis("cmd_time"), 60).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("entity_id").alias("entities"))
            .withColumn("repeats", F.col("n") - F.col("entities")))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

def _sql_events(where: str) -> str:
    from keystream.functions.jsonfields import duckdb_check
    e, v = duckdb_check("j", EVENT_FIELDS)
    return f"""
ev AS (SELECT *, {v['id']} AS p_id, {v['name']} AS p_name, {v['age']} AS p_age,
              TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) AS p_time
       FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM person_journal WHERE {where})
       WHERE ({e}) IS NULL)"""


STATE_REBUILD_SQL = f"""
WITH {_sql_events("event_manifest = 'PersonCreated'")},
r AS (SELECT *, row_number() OVER (PARTITION BY persistence_id ORDER BY sequence_nr DESC, ordering DESC) AS rn FROM ev)
SELECT substr(persistence_id, {len(ENTITY_PREFIX) + 1}) AS entity_id, p_id AS id, p_name AS name, p_age AS age,
       sequence_nr AS last_sequence_nr, ordering AS last_ordering FROM r WHERE rn = 1
"""

CREATED_FEED_SQL = f"""
WITH {_sql_events("tag = 'person-created'")}
SELECT ordering, p_id AS key, p_id AS id, p_name AS name, p_age AS age, p_time AS time,
       json_object('id', p_id, 'name', p_name, 'age', p_age, 'time', p_time)::VARCHAR AS message FROM ev
"""

COMMAND_HANDLING_SQL = f"""
WITH known AS (SELECT DISTINCT substr(persistence_id, {len(ENTITY_PREFIX) + 1}) AS entity_id FROM person_journal
               WHERE persistence_id LIKE '{ENTITY_PREFIX}%'),
clock AS (SELECT max(epoch_us(written_at) // 1000) + 1 AS t FROM person_journal),
c AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY seq_nr) AS rn FROM person_commands),
d AS (SELECT c.*, (c.rn = 1 AND k.entity_id IS NULL) AS accepted FROM c LEFT JOIN known k ON c.entity_id = k.entity_id)
SELECT seq_nr, entity_id, accepted, CASE WHEN NOT accepted THEN 'exists' END AS reason, name, age,
       CASE WHEN accepted THEN (SELECT t FROM clock) END AS time FROM d
"""

COMMAND_MINUTE_COUNTS_SQL = """
SELECT to_timestamp(floor(cmd_time / 60000) * 60) AS window_start, count(*) AS n,
       count(DISTINCT entity_id) AS entities, count(*) - count(DISTINCT entity_id) AS repeats
FROM person_commands GROUP BY 1
"""


def append_events(spark: SparkSession, commands: DataFrame, journal_path: str, clock_ms: int) -> int:
    """Decides commands against the stored journal and appends the accepted events to it.

    Events get orderings after the journal's last one. Running the same commands again appends
    nothing: their entities now have events, so every command is rejected as 'exists'.
    """
    journal = spark.read.parquet(journal_path)
    decided = decide_commands(commands, journal, clock_ms)
    new = new_journal_rows(decided, journal).persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(journal_path)
        return n
    finally:
        new.unpersist()
