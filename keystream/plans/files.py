"""File jobs: lines of dropped files as records, parsing exported lines, exporting topics and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.functions.jsonfields import Field, with_checked_variant, with_parsed
from keystream.operators.ordered import position_in_group
from keystream.sources.topics import read_table

# Records per exported file: a file set never holds more than this many records per file.
EXPORT_FILE_RECORDS = 50_000
# Ids per numbering bucket when placing rows into export files in id order.
ID_BUCKET = 1_000_000

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
SQL_TUPLE_PATTERN = r"^\(\s*'([^']*)'\s*,\s*(-?[0-9]+)\s*\)\s*,?\z"
EXPORT_FIELDS = [Field("name", "string"), Field("age", "long")]


def strip_cr(col: str = "line"):
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(col), r"\r\z", "")


def line_records(lines: DataFrame) -> DataFrame:
    """Each line of a file as a keyless record, in line order per file."""
    return lines.select("path", "line_no", strip_cr("line").alias("value"))


def file_line_ingest(spark: SparkSession, base: str) -> DataFrame:
    return line_records(read_table(spark, base, "file_lines"))


def read_line_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Lines of the text files in a folder as (path, line_no, line).

    Each file is read whole so that line numbers are exact; on a stream only files not yet seen
    are read, and a restarted query resumes from its checkpoint.
    """
    r = spark.readStream if stream else spark.read
    files = r.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select("path", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def parse_exported_lines(lines: DataFrame) -> DataFrame:
    """Parses exported person lines by file kind, keeping malformed lines with their reason."""
    kind = (F.when(F.col("path").endswith(".json"), F.lit("json"))
            .when(F.col("path").endswith(".sql"), F.lit("sql"))
            .when(F.col("path").endswith(".txt"), F.lit("txt")))
    text = F.trim(strip_cr("line"))
    d = lines.select("path", "line_no", kind.alias("kind"), text.alias("__t")).where(F.col("__t") != "")
    d = with_parsed(d.withColumn("__jt", F.when(F.col("kind") == "json", F.col("__t"))), "__jt", "__v").drop("__jt")
    d = with_checked_variant(d, "__v", EXPORT_FIELDS, error_col="__jerr", prefix="__j_")
    jerr, jval = F.col("__jerr"), {"name": F.col("__j_name"), "age": F.col("__j_age")}
    sql_name = F.regexp_extract("__t", SQL_TUPLE_PATTERN, 1)
    sql_age = F.regexp_extract("__t", SQL_TUPLE_PATTERN, 2).try_cast("long")
    sql_ok = F.col("__t").rlike(SQL_TUPLE_PATTERN) & sql_age.isNotNull()
    txt_ok = F.col("__t").rlike(UUID_PATTERN)
    ok = (F.when(F.col("kind") == "json", jerr.isNull())
          .when(F.col("kind") == "sql", sql_ok)
          .when(F.col("kind") == "txt", txt_ok)
          .otherwise(F.lit(False)))
    name = (F.when(F.col("kind") == "json", jval["name"]).when(F.col("kind") == "sql", sql_name)
            .when(F.col("kind") == "txt", F.col("__t")))
    age = F.when(F.col("kind") == "json", jval["age"]).when(F.col("kind") == "sql", sql_age)
    return d.select("path", "line_no", "kind", F.when(ok, name).alias("name"), F.when(ok, age).cast("long").alias("age"),
                    F.when(~ok, F.lit("malformed")).alias("error"))


def exported_line_parse(spark: SparkSession, base: str) -> DataFrame:
    return parse_exported_lines(read_table(spark, base, "file_lines"))


def topic_lines(messages: DataFrame, topic: str) -> DataFrame:
    """Topic values as text lines (the text null for a null value), one per record."""
    return (messages.where(F.col("topic") == topic)
            .select("partition", "offset", F.coalesce(F.col("value"), F.lit("null")).alias("line")).distinct())


def topic_file_export(spark: SparkSession, base: str) -> DataFrame:
    return topic_lines(read_table(spark, base, "person_messages"), "person-created-json")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Writes lines as text files, one folder per topic partition, in offset order within it."""
    (lines.repartition("partition").sortWithinPartitions("partition", "offset")
     .select("partition", "line").write.mode("errorifexists").partitionBy("partition").text(folder))


def export_rows(rows: DataFrame, per_file: int = EXPORT_FILE_RECORDS) -> DataFrame:
    """Person rows rendered as JSON lines and SQL value tuples, placed into files of at most
    ``per_file`` records in id order."""
    d = position_in_group(rows.withColumn("__all", F.lit(0)), ["__all"], ["id"],
                          [F.floor(F.col("id") / F.lit(ID_BUCKET)).cast("long")], name="__r", start=0)
    d = d.withColumn("file_no", F.floor(F.col("__r") / F.lit(per_file)).cast("int"))
    js = F.to_json(F.struct("name", "age"), {"ignoreNullFields": "false"})
    q_name = F.when(F.col("name").isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), F.replace(F.col("name"), F.lit("'"), F.lit("''")), F.lit("'")))
    q_age = F.coalesce(F.col("age").cast("string"), F.lit("NULL"))
    sql = F.concat(F.lit("("), q_name, F.lit(", "), q_age, F.lit(")"))
    return (d.select(F.lit("json").alias("format"), "file_no", "id", js.alias("text"))
            .unionByName(d.select(F.lit("sql").alias("format"), "file_no", "id", sql.alias("text"))))


def person_export_files(spark: SparkSession, base: str) -> DataFrame:
    return export_rows(read_table(spark, base, "person_rows"))


def write_export_files(rendered: DataFrame, folder: str) -> None:
    """Writes each format's files to its own folder: a file is its records in id order joined by
    '\\n' (json) or ',' (sql). A file holds at most the per-file limit of records, so one file's
    text is assembled in one task."""
    texts = F.col("__recs.text")
    joined = F.when(F.col("format") == "json", F.array_join(texts, "\n")).otherwise(F.array_join(texts, ","))
    files = (rendered.groupBy("format", "file_no")
             .agg(F.sort_array(F.collect_list(F.struct("id", "text"))).alias("__recs"))
             .select("format", "file_no", joined.alias("value")))
    files.repartition("format", "file_no").write.mode("errorifexists").partitionBy("format", "file_no").text(folder)


# --- reference SQL (DuckDB) stating what the jobs above return ------------------------------------

LINE_INGEST_SQL = "SELECT path, line_no, regexp_replace(line, '\\r$', '') AS value FROM file_lines"


def _sql_exported_parse() -> str:
    from keystream.functions.jsonfields import duckdb_check
    e, v = duckdb_check("j", EXPORT_FIELDS)
    tup = SQL_TUPLE_PATTERN.replace("'", "''")
    return f"""
WITH t AS (SELECT path, line_no,
                  CASE WHEN ends_with(path, '.json') THEN 'json' WHEN ends_with(path, '.sql') THEN 'sql'
                       WHEN ends_with(path, '.txt') THEN 'txt' END AS kind,
                  trim(regexp_replace(line, '\\r$', ''), ' ') AS t FROM file_lines),
p AS (SELECT *, CASE WHEN kind = 'json' AND json_valid(t) THEN t END AS j,
             regexp_extract(t, '{tup}', 1) AS sql_name,
             TRY_CAST(regexp_extract(t, '{tup}', 2) AS BIGINT) AS sql_age
      FROM t WHERE t <> ''),
o AS (SELECT *, CASE WHEN kind = 'json' THEN ({e}) IS NULL
                     WHEN kind = 'sql' THEN regexp_matches(t, '{tup}') AND sql_age IS NOT NULL
                     WHEN kind = 'txt' THEN regexp_matches(t, '{UUID_PATTERN}') ELSE false END AS ok FROM p)
SELECT path, line_no, kind,
       CASE WHEN ok THEN (CASE WHEN kind = 'json' THEN {v['name']} WHEN kind = 'sql' THEN sql_name ELSE t END) END AS name,
       CASE WHEN ok THEN (CASE WHEN kind = 'json' THEN {v['age']} WHEN kind = 'sql' THEN sql_age END) END AS age,
       CASE WHEN NOT ok THEN 'malformed' END AS error FROM o
"""


EXPORTED_PARSE_SQL = _sql_exported_parse()

TOPIC_LINES_SQL = """
SELECT DISTINCT "partition", "offset", coalesce(value, 'null') AS line FROM person_messages
WHERE topic = 'person-created-json'
"""

EXPORT_ROWS_SQL = """
WITH r AS (SELECT *, CAST((row_number() OVER (ORDER BY id) - 1) // 50000 AS INTEGER) AS file_no FROM person_rows)
SELECT 'json' AS format, file_no, id, json_object('name', name, 'age', age)::VARCHAR AS text FROM r
UNION ALL
SELECT 'sql', file_no, id, '(' || CASE WHEN name IS NULL THEN 'NULL' ELSE '''' || replace(name, '''', '''''') || '''' END
       || ', ' || coalesce(CAST(age AS VARCHAR), 'NULL') || ')' FROM r
"""
