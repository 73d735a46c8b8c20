"""Jobs over the person topics ('person-created-avro', 'person-created-json') read as a changelog.

A key's records apply in (timestamp, topic, partition, offset) order: a null value deletes the
key, a value fitting the person record replaces it, and other values are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystream.functions.avro import AvroField, decode_framed, encode_framed, schema_id_of
from keystream.functions.ids import stable_draw
from keystream.functions.jsonfields import PERSON_FIELDS, with_checked_record
from keystream.operators.changelog import latest_by_key, merge_into, regroup_count, table_filter
from keystream.sources.topics import distinct_records, read_table

TABLE = "person_messages"
ORDER = ["timestamp", "topic", "partition", "offset"]
PAYLOAD = ["id", "name", "age", "married", "children"]

# Dictionary lists by role, in the order their positions are numbered.
ROLE_LISTS = {"first": ["first-female", "first-male"], "last": ["last"]}
NAME_SEED = "person-name"
# A dictionary this small is broadcast; a larger one is joined with a shuffle.
DICTIONARY_BROADCAST_ROWS = 1_000_000


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def checked_persons(messages: DataFrame) -> DataFrame:
    """Messages with the person record check: error (null when the value fits) and typed fields,
    absent married null and absent children 0."""
    d = with_checked_record(messages, "value", PERSON_FIELDS)
    return d.withColumn("children", F.when(F.col("error").isNull(), F.coalesce("children", F.lit(0))))


def person_schema_unify(spark: SparkSession, base: str) -> DataFrame:
    m = distinct_records(_messages(spark, base).where(F.col("value").isNotNull()))
    return checked_persons(m).select("topic", "partition", "offset", "key", "schema_id", *PAYLOAD, "error")


def checked_changes(messages: DataFrame, one_per_record: bool = True) -> DataFrame:
    """Every keyed person record with ``deleted`` and ``applies`` (a delete or a fitting value;
    other records change nothing), one row per (topic, partition, offset) unless
    ``one_per_record`` is off (for consumers that are not changed by repeated copies)."""
    m = messages.where(F.col("key").isNotNull())
    d = checked_persons(distinct_records(m) if one_per_record else m)
    return d.withColumns({"deleted": F.col("value").isNull(),
                          "applies": F.col("value").isNull() | F.col("error").isNull()}).drop("value")


def person_changes(messages: DataFrame) -> DataFrame:
    """The applied changes of the person table: fitting values and deletes, one per record."""
    return checked_changes(messages).where(F.col("applies"))


def person_table(messages: DataFrame) -> DataFrame:
    """Current person per key, with updated_at the applied record's timestamp.

    Landed copies need no removal here: they are equal, so the newest record per key is the same
    with or without them, and the only shuffle is that of the map-side-combined ``max_by``.
    """
    t = latest_by_key(checked_changes(messages, one_per_record=False), "key", ORDER, PAYLOAD,
                      applies=F.col("applies"))
    return t.select("key", *PAYLOAD, F.col("timestamp").alias("updated_at"))


def person_latest_table(spark: SparkSession, base: str) -> DataFrame:
    return person_table(_messages(spark, base))


def person_changelog_project(spark: SparkSession, base: str) -> DataFrame:
    ch = person_changes(_messages(spark, base))
    return ch.select("topic", "partition", "offset", "key", "deleted",
                     F.when(~F.col("deleted"), F.col("name")).alias("name"),
                     F.when(~F.col("deleted"), F.col("age")).alias("age"))


def adult_person_table(spark: SparkSession, base: str, min_age: int = 18) -> DataFrame:
    t = table_filter(person_table(_messages(spark, base)), F.col("age") >= F.lit(min_age))
    return t.select("key", "name", "age", "updated_at")


def person_count_by_married(spark: SparkSession, base: str) -> DataFrame:
    return regroup_count(person_table(_messages(spark, base)), "married").select("married", "n")


def json_messages(table: DataFrame) -> DataFrame:
    """Each current person as a keyed JSON message; ``to_json`` leaves null fields out."""
    return table.select("key", F.to_json(F.struct(*PAYLOAD)).alias("message"))


def person_json_render(spark: SparkSession, base: str) -> DataFrame:
    return json_messages(person_table(_messages(spark, base)))


def stored_table_schema_rows(changes: DataFrame) -> DataFrame:
    return changes.select("key", *PAYLOAD, *ORDER, "deleted")


def merge_person_batch(stored: DataFrame | None, batch_messages: DataFrame) -> DataFrame:
    """Merges one batch of person messages into the stored table (which keeps tombstones)."""
    batch = stored_table_schema_rows(person_changes(batch_messages))
    if stored is None:
        stored = batch.limit(0)
    return merge_into(stored, batch, "key", ORDER, PAYLOAD)


def present_rows(stored: DataFrame) -> DataFrame:
    return stored.where(~F.col("deleted")).select("key", *PAYLOAD, F.col("timestamp").alias("updated_at"))


def person_table_merge(spark: SparkSession, base: str) -> DataFrame:
    """The stored table after merging the topic as one batch into an empty store."""
    return present_rows(merge_person_batch(None, _messages(spark, base)))


# --- name dictionaries ---------------------------------------------------------------------------

def name_dictionary(lines: DataFrame) -> DataFrame:
    """First fields of the dictionary lines, numbered per role from 0 (lists in ROLE_LISTS order)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    name = F.substring_index(text, ",", 1)
    role = F.when(F.col("list").isin(*ROLE_LISTS["first"]), F.lit("first")).when(
        F.col("list").isin(*ROLE_LISTS["last"]), F.lit("last"))
    list_rank = F.when(F.col("list") == "first-female", 0).when(F.col("list") == "first-male", 1).otherwise(0)
    d = lines.select(role.alias("role"), "list", "line_no", name.alias("name"), list_rank.alias("__lr"))
    d = d.where(F.col("role").isNotNull() & (F.col("name") != ""))
    # One window per role over a fixed-size dictionary file.
    w = Window.partitionBy("role").orderBy("__lr", "line_no")
    return d.select("role", (F.row_number().over(w) - 1).cast("int").alias("position"), "list", "line_no", "name")


def name_dictionary_load(spark: SparkSession, base: str) -> DataFrame:
    return name_dictionary(read_table(spark, base, "name_lines"))


def remap_names(persons: DataFrame, dictionary: DataFrame, seed: str = NAME_SEED) -> DataFrame:
    """Replaces ``name`` with "first last", each drawn uniformly by position from the dictionary,
    from the person id and a seed only, so an id gets the same name on every run."""
    sizes = {r["role"]: r["n"] for r in dictionary.groupBy("role").count().withColumnRenamed("count", "n").collect()}
    n_first, n_last = sizes.get("first", 0), sizes.get("last", 0)
    if n_first == 0 or n_last == 0:
        raise ValueError("both first-name and last-name dictionaries must be non-empty")
    firsts = dictionary.where(F.col("role") == "first").select(F.col("position").alias("__fp"), F.col("name").alias("__first"))
    lasts = dictionary.where(F.col("role") == "last").select(F.col("position").alias("__lp"), F.col("name").alias("__last"))
    if n_first + n_last <= DICTIONARY_BROADCAST_ROWS:
        firsts, lasts = F.broadcast(firsts), F.broadcast(lasts)
    d = persons.withColumns({"__fp": stable_draw(seed + "|first", n_first, "id"),
                             "__lp": stable_draw(seed + "|last", n_last, "id")})
    d = d.join(firsts, "__fp").join(lasts, "__lp")
    return d.withColumn("name", F.concat_ws(" ", "__first", "__last")).drop("__fp", "__lp", "__first", "__last")


def person_name_remap(spark: SparkSession, base: str) -> DataFrame:
    m = _messages(spark, base).where((F.col("topic") == "person-created-avro") & F.col("value").isNotNull())
    fit = checked_persons(distinct_records(m)).where(F.col("error").isNull())
    out = remap_names(fit, name_dictionary(read_table(spark, base, "name_lines")))
    return out.select("partition", "offset", "key", "id", "name", "age", "married", "children")


def rejected_persons(messages: DataFrame) -> DataFrame:
    """Records that do not fit, with their reason, for a rejects table."""
    return checked_persons(messages).where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "error")


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

def _sql_checked(where: str) -> str:
    from keystream.functions.jsonfields import duckdb_check
    e, v = duckdb_check("j", PERSON_FIELDS)
    return f"""
src AS (SELECT DISTINCT * FROM person_messages WHERE {where}),
chk AS (SELECT *, {e} AS error, {v['id']} AS p_id, {v['name']} AS p_name, {v['age']} AS p_age,
               {v['married']} AS p_married, CASE WHEN ({e}) IS NULL THEN coalesce({v['children']}, 0) END AS p_children
        FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM src))"""


SCHEMA_UNIFY_SQL = f"""
WITH {_sql_checked('value IS NOT NULL')}
SELECT topic, "partition", "offset", key, schema_id, p_id AS id, p_name AS name, p_age AS age,
       p_married AS married, p_children AS children, error FROM chk
"""

_SQL_CHANGES = _sql_checked("key IS NOT NULL") + """,
ch AS (SELECT *, value IS NULL AS deleted FROM chk WHERE value IS NULL OR error IS NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key
          ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn FROM ch)
        WHERE rn = 1 AND NOT deleted)"""

LATEST_TABLE_SQL = f"""
WITH {_SQL_CHANGES}
SELECT key, p_id AS id, p_name AS name, p_age AS age, p_married AS married, p_children AS children,
       "timestamp" AS updated_at FROM cur
"""

CHANGELOG_PROJECT_SQL = f"""
WITH {_SQL_CHANGES}
SELECT topic, "partition", "offset", key, deleted, p_name AS name, p_age AS age FROM ch
"""

ADULT_TABLE_SQL = f"""
WITH {_SQL_CHANGES}
SELECT key, p_name AS name, p_age AS age, "timestamp" AS updated_at FROM cur WHERE p_age >= 18
"""

COUNT_BY_MARRIED_SQL = f"WITH {_SQL_CHANGES} SELECT p_married AS married, count(*) AS n FROM cur GROUP BY 1"

NAME_DICTIONARY_SQL = """
WITH d AS (SELECT CASE WHEN list IN ('first-female', 'first-male') THEN 'first' WHEN list = 'last' THEN 'last' END AS role,
                  list, line_no, split_part(regexp_replace(line, '\\r$', ''), ',', 1) AS name,
                  CASE WHEN list = 'first-male' THEN 1 ELSE 0 END AS lr FROM name_lines)
SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY lr, line_no) - 1 AS INTEGER) AS position,
       list, line_no, name FROM d WHERE role IS NOT NULL AND name <> ''
"""


# --- Avro payloads ------------------------------------------------------------------------------------

# Writer schema of the person records (the newest version, registry id 1103): the fields of the
# Avro record in order.
PERSON_SCHEMA_ID = 1103
PERSON_AVRO_FIELDS = [
    AvroField("id", "string"), AvroField("name", "string"), AvroField("age", "int"),
    AvroField("married", "boolean", nullable=True), AvroField("children", "int"),
]


def avro_person_values(persons: DataFrame, schema_id: int = PERSON_SCHEMA_ID) -> DataFrame:
    """Typed person rows with ``value``: the registry-framed Avro encoding of the record."""
    return encode_framed(persons, PERSON_AVRO_FIELDS, schema_id)


def decode_person_values(framed: DataFrame, value: str = "value") -> DataFrame:
    """Framed Avro person values decoded into typed columns, with the writer ``schema_id``."""
    d = framed.withColumn("schema_id", schema_id_of(F.col(value)))
    return decode_framed(d, value, PERSON_AVRO_FIELDS)


def avro_payload_encode(spark: SparkSession, base: str) -> DataFrame:
    """Every fitting person record of both topics encoded as a framed Avro value for publishing,
    keyed as it came in."""
    m = distinct_records(_messages(spark, base).where(F.col("value").isNotNull()))
    fit = checked_persons(m).where(F.col("error").isNull())
    out = avro_person_values(fit.select("topic", "partition", "offset", "key", *PAYLOAD))
    return out.select("topic", "partition", "offset", "key", F.lit(PERSON_SCHEMA_ID).alias("schema_id"), "value")
