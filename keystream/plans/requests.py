"""Jobs over the HTTP request log of create calls: validation, publishing and hourly outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.functions.codec import wrap_int32
from keystream.functions.ids import stable_uuid
from keystream.functions.jsonfields import Field, NUMBER_FIELDS, with_checked_variant, with_parsed
from keystream.functions.timewin import window_start
from keystream.sources.topics import read_table

TABLE = "create_requests"
API_PERSON = "POST /api/person"
TOPICS_PERSON = "POST /topics/person"
TOPICS_NUMBER = "POST /topics/number"

# Request record types: the service endpoint takes an int age, the topic endpoint a long.
API_PERSON_FIELDS = [Field("name", "string"), Field("age", "int")]
TOPICS_PERSON_FIELDS = [Field("name", "string"), Field("age", "long")]

# Seeds of the derived ids, so each request keeps its id on every run.
PERSON_ID_SEED = "person-id"
ENTITY_ID_SEED = "entity-id"


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def validated_person_requests(requests: DataFrame) -> DataFrame:
    """Person requests of both routes checked against their route's record type.

    Output: request_id, route, received_at, error (null when accepted), name, age (bigint).
    """
    d = with_parsed(requests.where(F.col("route").isin(API_PERSON, TOPICS_PERSON)), "body", "__v")
    d = with_checked_variant(d, "__v", API_PERSON_FIELDS, error_col="__e_api", prefix="__api_")
    d = with_checked_variant(d, "__v", TOPICS_PERSON_FIELDS, error_col="__e_top", prefix="__top_")
    api = F.col("route") == F.lit(API_PERSON)
    return d.select("request_id", "route", "received_at",
                    F.when(api, F.col("__e_api")).otherwise(F.col("__e_top")).alias("error"),
                    F.when(api, F.col("__api_name")).otherwise(F.col("__top_name")).alias("name"),
                    F.when(api, F.col("__api_age").cast("long")).otherwise(F.col("__top_age")).alias("age"))


def person_request_validate(spark: SparkSession, base: str) -> DataFrame:
    return validated_person_requests(_requests(spark, base)).select("request_id", "route", "error", "name", "age")


def person_records(accepted: DataFrame, seed: str = PERSON_ID_SEED) -> DataFrame:
    """Accepted topic requests as person records: a derived id, age narrowed to its low 32 bits,
    married null, children 0, and the JSON message."""
    d = accepted.select(
        "request_id", stable_uuid(seed, "request_id").alias("id"), "name",
        wrap_int32("age").alias("age"), F.lit(None).cast("boolean").alias("married"),
        F.lit(0).alias("children"))
    return d.withColumn("message", F.to_json(F.struct("id", "name", "age", "children")))


def person_request_publish(spark: SparkSession, base: str) -> DataFrame:
    v = validated_person_requests(_requests(spark, base))
    acc = v.where((F.col("route") == TOPICS_PERSON) & F.col("error").isNull())
    return person_records(acc)


def person_request_commands(spark: SparkSession, base: str, seed: str = ENTITY_ID_SEED) -> DataFrame:
    v = validated_person_requests(_requests(spark, base))
    acc = v.where((F.col("route") == API_PERSON) & F.col("error").isNull())
    return acc.select("request_id", stable_uuid(seed, "request_id").alias("entity_id"), "name",
                      F.col("age").cast("int").alias("age"), F.unix_millis("received_at").alias("cmd_time"))


def validated_number_requests(requests: DataFrame) -> DataFrame:
    d = with_parsed(requests.where(F.col("route") == TOPICS_NUMBER), "body", "__v")
    d = with_checked_variant(d, "__v", NUMBER_FIELDS)
    return d.select("request_id", "route", "received_at", "error", "nr")


def number_request_publish(spark: SparkSession, base: str) -> DataFrame:
    v = validated_number_requests(_requests(spark, base))
    ok = F.col("error").isNull()
    return v.select("request_id", "error", F.when(ok, F.lit("number")).alias("key"), "nr",
                    F.when(ok, F.to_json(F.struct("nr"))).alias("message"))


def request_outcome_hourly(spark: SparkSession, base: str) -> DataFrame:
    req = _requests(spark, base)
    persons = validated_person_requests(req).select("route", "received_at", "error", F.lit(True).alias("checked"))
    nums = validated_number_requests(req).select("route", "received_at", "error", F.lit(True).alias("checked"))
    other = (req.where(~F.col("route").isin(API_PERSON, TOPICS_PERSON, TOPICS_NUMBER))
             .select("route", "received_at", F.lit(None).cast("string").alias("error"), F.lit(False).alias("checked")))
    allr = persons.unionByName(nums).unionByName(other)
    e = F.col("error")
    return (allr.groupBy("route", window_start("received_at", 3600).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("checked") & e.isNull(), 1)).alias("accepted"),
                 *[F.count(F.when(e == F.lit(k), 1)).alias(k)
                   for k in ("malformed", "missing_field", "wrong_type", "out_of_range")]))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

def _sql_person_requests() -> str:
    from keystream.functions.jsonfields import duckdb_check
    ea, va = duckdb_check("j", API_PERSON_FIELDS)
    et, vt = duckdb_check("j", TOPICS_PERSON_FIELDS)
    return f"""
pr AS (SELECT request_id, route, received_at,
              CASE WHEN route = '{API_PERSON}' THEN {ea} ELSE {et} END AS error,
              CASE WHEN route = '{API_PERSON}' THEN {va['name']} ELSE {vt['name']} END AS name,
              CASE WHEN route = '{API_PERSON}' THEN CAST({va['age']} AS BIGINT) ELSE {vt['age']} END AS age
       FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM create_requests
             WHERE route IN ('{API_PERSON}', '{TOPICS_PERSON}')))"""


def _sql_number_requests() -> str:
    from keystream.functions.jsonfields import duckdb_check
    e, v = duckdb_check("j", NUMBER_FIELDS)
    return f"""
nr AS (SELECT request_id, route, received_at, {e} AS error, {v['nr']} AS nr
       FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM create_requests
             WHERE route = '{TOPICS_NUMBER}'))"""


PERSON_REQUEST_VALIDATE_SQL = f"WITH {_sql_person_requests()} SELECT request_id, route, error, name, age FROM pr"

NUMBER_REQUEST_PUBLISH_SQL = f"""
WITH {_sql_number_requests()}
SELECT request_id, error, CASE WHEN error IS NULL THEN 'number' END AS key, nr,
       CASE WHEN error IS NULL THEN '{{"nr":' || nr || '}}' END AS message FROM nr
"""

def _sql_uuid(seed: str, col: str) -> str:
    h = f"md5('{seed}' || '|' || CAST({col} AS VARCHAR))"
    variant = f"substr('89ab', CAST(('0x' || substr({h}, 17, 1)) AS INTEGER) % 4 + 1, 1)"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-4' || substr({h}, 14, 3) || '-' "
            f"|| {variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12)")


PERSON_REQUEST_COMMANDS_SQL = f"""
WITH {_sql_person_requests()}
SELECT request_id, {_sql_uuid(ENTITY_ID_SEED, 'request_id')} AS entity_id, name, CAST(age AS INTEGER) AS age,
       epoch_us(received_at) // 1000 AS cmd_time
FROM pr WHERE route = '{API_PERSON}' AND error IS NULL
"""

PERSON_REQUEST_PUBLISH_SQL = f"""
WITH {_sql_person_requests()},
p AS (SELECT request_id, {_sql_uuid(PERSON_ID_SEED, 'request_id')} AS id, name,
             CAST(((age::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS age
      FROM pr WHERE route = '{TOPICS_PERSON}' AND error IS NULL)
SELECT request_id, id, name, age, CAST(NULL AS BOOLEAN) AS married, 0 AS children,
       json_object('id', id, 'name', name, 'age', age, 'children', 0)::VARCHAR AS message FROM p
"""

REQUEST_OUTCOME_HOURLY_SQL = f"""
WITH {_sql_person_requests()}, {_sql_number_requests()},
allr AS (SELECT route, received_at, error, true AS checked FROM pr
         UNION ALL SELECT route, received_at, error, true FROM nr
         UNION ALL SELECT route, received_at, NULL, false FROM create_requests
                   WHERE route NOT IN ('{API_PERSON}', '{TOPICS_PERSON}', '{TOPICS_NUMBER}'))
SELECT route, to_timestamp(floor(epoch_us(received_at) / 3600000000) * 3600) AS window_start,
       count(*) AS requests, count(*) FILTER (WHERE checked AND error IS NULL) AS accepted,
       count(*) FILTER (WHERE error = 'malformed') AS malformed,
       count(*) FILTER (WHERE error = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE error = 'wrong_type') AS wrong_type,
       count(*) FILTER (WHERE error = 'out_of_range') AS out_of_range
FROM allr GROUP BY 1, 2
"""
