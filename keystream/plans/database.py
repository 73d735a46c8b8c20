"""Jobs between the database tables and topics: incremental ingest, whole-database copy, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.plans.persons import checked_persons
from keystream.sources.jdbc import rows_above, table_as_topic_records
from keystream.sources.topics import distinct_records, read_table

PERSON_COLUMNS = ["id", "name", "age", "married", "created_at", "updated_at"]
# The database's tables and the landed snapshots they are read from.
DATABASE_TABLES = {"person": "person_rows", "request_log": "create_requests"}


def person_db_incremental_ingest(spark: SparkSession, base: str, last_id: int = 0) -> DataFrame:
    """Person rows above the last copied id, from the table as read at this run."""
    return rows_above(read_table(spark, base, "person_rows"), "id", last_id).select(*PERSON_COLUMNS)


def database_topic_copy(spark: SparkSession, base: str) -> DataFrame:
    out = None
    for table, landed in DATABASE_TABLES.items():
        recs = table_as_topic_records(read_table(spark, base, landed), table)
        out = recs if out is None else out.unionByName(recs)
    return out


def exportable_persons(messages: DataFrame) -> DataFrame:
    """Fitting person records of a topic, one row per record, as database rows."""
    m = checked_persons(distinct_records(messages.where(F.col("value").isNotNull())))
    return m.where(F.col("error").isNull()).select(
        "topic", "partition", "offset", "id", "name", "age", "married", "children")


def topic_db_export(spark: SparkSession, base: str) -> DataFrame:
    return exportable_persons(read_table(spark, base, "person_messages"))


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

INCREMENTAL_INGEST_SQL = "SELECT id, name, age, married, created_at, updated_at FROM person_rows WHERE id > 0"


def _sql_topic_export() -> str:
    from keystream.functions.jsonfields import PERSON_FIELDS, duckdb_check
    e, v = duckdb_check("j", PERSON_FIELDS)
    return f"""
SELECT topic, "partition", "offset", {v['id']} AS id, {v['name']} AS name, {v['age']} AS age,
       {v['married']} AS married, coalesce({v['children']}, 0) AS children
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM (SELECT DISTINCT * FROM person_messages)
      WHERE value IS NOT NULL) WHERE ({e}) IS NULL
"""


TOPIC_EXPORT_SQL = _sql_topic_export()
