"""Database sources and sinks over JDBC: incremental copies by id and loads into tables.

An incremental copy fixes its upper id before reading, reads the range in parallel id slices
(``lowerBound``/``upperBound`` only split the read, so the range filter is explicit and pushed to
the database), and records the new high-water mark only after the copy was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_above(rows: DataFrame, id_col: str, last_id: int) -> DataFrame:
    """Rows whose id is above the last copied id. Updates and deletes of older rows are missed."""
    return rows.where(F.col(id_col) > F.lit(int(last_id)))


def id_bounds(spark: SparkSession, url: str, table: str, id_col: str, last_id: int,
              properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest id above ``last_id``. The filter and the aggregate are pushed to the
    database, and Spark's dialect quotes the identifiers."""
    props = {**(properties or {}), "pushDownAggregate": "true"}
    ids = spark.read.jdbc(url, table, properties=props).where(F.col(id_col) > F.lit(int(last_id)))
    r = ids.agg(F.min(id_col), F.max(id_col)).first()
    return (None, None) if r is None or r[1] is None else (int(r[0]), int(r[1]))


def read_incremental(spark: SparkSession, url: str, table: str, id_col: str, last_id: int,
                     num_partitions: int = 8, properties: dict[str, str] | None = None) -> tuple[DataFrame, int]:
    """Rows with last_id < id <= the current max id, read in ``num_partitions`` id slices.

    Returns the rows and the new high-water mark (``last_id`` when nothing is new).
    """
    lo, hi = id_bounds(spark, url, table, id_col, last_id, properties)
    if hi is None:
        empty = spark.read.jdbc(url, table, properties=properties or {}).where(F.lit(False))
        return empty, int(last_id)
    df = spark.read.jdbc(url, table, column=id_col, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, int(num_partitions)), properties=properties or {})
    df = df.where((F.col(id_col) > F.lit(int(last_id))) & (F.col(id_col) <= F.lit(hi)))
    return df, hi


def table_as_topic_records(rows: DataFrame, table: str, prefix: str = "postgres-") -> DataFrame:
    """A table's rows as JSON topic records: topic prefix + table, id the first column, value a JSON
    object of every column (nulls kept, timestamps as epoch milliseconds, text unchanged)."""
    cols = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        cols.append(c.alias(f.name))
    first = rows.columns[0]
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return rows.select(F.lit(prefix + table).alias("topic"), F.col(first).cast("long").alias("id"), value.alias("value"))


def write_table(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Appends rows to a database table, creating it from the DataFrame schema when absent."""
    rows.write.jdbc(url, table, mode="append", properties=properties or {})


def write_batch_once(rows: DataFrame, url: str, table: str, batch_id: int,
                     properties: dict[str, str] | None = None) -> None:
    """Appends a streaming batch tagged with its batch id, first removing rows an earlier attempt
    of the same batch left behind, so a rerun inserts nothing twice."""
    spark = rows.sparkSession
    tagged = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = None
    try:
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        meta = conn.getMetaData()
        exists = meta.getTables(None, None, table.upper(), None).next() or meta.getTables(None, None, table, None).next()
        if exists:
            st = conn.createStatement()
            # Spark creates the column with a quoted lower-case name; ANSI double quotes match it.
            st.executeUpdate(f'DELETE FROM {table} WHERE "batch_id" = {int(batch_id)}')
            st.close()
    finally:
        if conn is not None:
            conn.close()
    tagged.write.jdbc(url, table, mode="append", properties=properties or {})
