"""Every input that fails its schema check, in one stored table for repair and resending."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.functions.jsonfields import (NUMBER_FIELDS, PERSON_FIELDS, UPDATE_FIELDS, Field, duckdb_check, with_checked_variant,
                                            with_parsed)
from keystream.plans.requests import API_PERSON, API_PERSON_FIELDS, TOPICS_NUMBER, TOPICS_PERSON, TOPICS_PERSON_FIELDS
from keystream.session import scratch_path
from keystream.sources.topics import distinct_records, read_table

REJECT = "source string, partition int, offset long, reason string, raw string"
IDENTITY = ["source", "partition", "offset"]
#: What each route and topic must hold.
RECORD_TYPES: dict[str, list[Field]] = {
    API_PERSON: API_PERSON_FIELDS, TOPICS_PERSON: TOPICS_PERSON_FIELDS, TOPICS_NUMBER: NUMBER_FIELDS,
    "add-number": NUMBER_FIELDS, "updates": UPDATE_FIELDS,
    "person-created-avro": PERSON_FIELDS, "person-created-json": PERSON_FIELDS}


def _rejected(rows: DataFrame, types: dict[str, list[Field]]) -> DataFrame:
    """Rows (source, partition, offset, raw) that don't fit their source's record type. Each text is parsed once."""
    checked, errors = with_parsed(rows.where(F.col("source").isin(*types)), "raw", "_v"), []
    distinct = {tuple(fields): [s for s, f in types.items() if f == fields] for fields in types.values()}
    for i, (fields, sources) in enumerate(distinct.items()):
        checked = with_checked_variant(checked, "_v", list(fields), error_col=f"_e{i}", prefix=f"_p{i}_")
        errors.append(F.when(F.col("source").isin(*sources), F.col(f"_e{i}")))
    return checked.withColumn("reason", F.coalesce(*errors)).where(F.col("reason").isNotNull()).select(*IDENTITY, "reason", "raw")


def rejected_inputs(requests: DataFrame, *topics: DataFrame) -> DataFrame:
    """Rejects of the request log and of topics. A null request body is malformed; a null topic value is a delete."""
    asked = requests.select(F.col("route").alias("source"), F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.col("body").alias("raw"))
    of = lambda names: {n: f for n, f in RECORD_TYPES.items() if n.startswith("POST ") == names}
    records = [distinct_records(t.where(F.col("value").isNotNull()).select(F.col("topic").alias("source"), "partition", "offset", F.col("value").alias("raw")))
               for t in topics]
    return _rejected(asked, of(True)).unionByName(_rejected(reduce(DataFrame.unionByName, records), of(False)))


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REJECT).parquet(table)


def add_rejects(rejects: DataFrame, table: str) -> None:
    """Appends the rejects that the stored table doesn't hold yet, so a run over the same input adds nothing."""
    try:
        rejects = rejects.join(read_rejects(rejects.sparkSession, table).select(*IDENTITY), IDENTITY, "left_anti")
    except AnalysisException as e:  # no table yet
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    rejects.write.mode("append").parquet(table)


def rejected_input_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored table after a run over all requests and topics."""
    table = scratch_path(spark, "rejects")
    read = lambda name: read_table(spark, base, name)
    add_rejects(rejected_inputs(read("create_requests"), read("person_messages"), read("counter_records")), table)
    return read_rejects(spark, table)


# --- reference SQL (DuckDB) stating what the job above returns ------------------------------------

def _sql_rejects() -> str:
    reasons = " ".join(f"WHEN source = '{name}' THEN {duckdb_check('j', fields)[0]}" for name, fields in RECORD_TYPES.items())
    return f"""
WITH src AS (SELECT route AS source, 0 AS "partition", request_id AS "offset", body AS raw FROM create_requests
             UNION ALL SELECT DISTINCT topic, "partition", "offset", value FROM person_messages WHERE value IS NOT NULL
             UNION ALL SELECT DISTINCT topic, "partition", "offset", value FROM counter_records WHERE value IS NOT NULL),
c AS (SELECT *, CASE {reasons} END AS reason FROM (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM src))
SELECT source, "partition", "offset", reason, raw FROM c WHERE reason IS NOT NULL
"""


REJECTED_INPUTS_SQL = _sql_rejects()
