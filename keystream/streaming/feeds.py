"""Resumable batch publishing: copy what is new since the saved position, then save the position.

A run writes its rows to a folder of its own under ``output`` and then adds one row to the position store: the
largest position it wrote and the attempt that wrote it. That row alone makes the attempt part of the topic. A run that
stops before adding it leaves rows that no reader sees, and the next run publishes them again with whatever was
added meanwhile. Nothing is lost, published twice or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystream.streaming.jobs import start_query
from keystream.streaming.sinks import folder_sink, new_attempt, read_sink

PUBLICATION = "position long, attempt string"


def saved_position(spark: SparkSession, store: str) -> int | None:
    try:
        return spark.read.schema(PUBLICATION).parquet(store).agg(F.max("position")).first()[0]
    except AnalysisException as e:  # nothing was published yet
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_position(spark: SparkSession, store: str, position: int, attempt: str) -> None:
    """Makes an attempt part of the topic. The row is one file, which appears whole or not at all."""
    spark.createDataFrame([(int(position), attempt)], PUBLICATION).coalesce(1).write.mode("append").parquet(store)


def write_attempt(rows: DataFrame, output: str) -> str:
    attempt = new_attempt()
    rows.write.mode("errorifexists").parquet(f"{output}/attempt={attempt}")
    return attempt


def publish_new(spark: SparkSession, rows_after: Callable[[int | None], DataFrame], position_col: str, output: str, store: str,
                sort_within: str | None = None) -> int:
    """Publishes ``rows_after(saved)``, the rows with a position above the saved one (all when none is saved), and
    returns how many. Rows that are added while it runs are left to the next run."""
    rows = rows_after(saved_position(spark, store))
    top, n = rows.agg(F.max(position_col), F.count(F.lit(1))).first()
    if not n:
        return 0
    bounded = rows.where(F.col(position_col) <= F.lit(top))
    save_position(spark, store, top, write_attempt(bounded.orderBy(position_col) if sort_within else bounded, output))
    return n


def read_published(spark: SparkSession, output: str, store: str) -> DataFrame:
    """Everything published to ``output``: the rows of the attempts that the position store names."""
    named = spark.read.schema(PUBLICATION).parquet(store).select("attempt").distinct()
    return spark.read.parquet(output).join(named, "attempt", "left_semi").drop("attempt")


def start_table_load(spark: SparkSession, output: str, store: str, table: str, checkpoint: str,
                     transform: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Loads what is published to ``output`` into a stored table as a stream, which follows the position store.

    Each batch of publications is written under its batch id; ``read_sink`` returns the table, with one attempt of a
    batch that ran twice.
    """
    load = folder_sink(table, transform)

    def run(publications: DataFrame, batch_id: int) -> None:
        paths = [f"{output}/attempt={r.attempt}" for r in publications.collect()]  # a row for each run of the publisher
        if paths:
            load(spark.read.parquet(*paths), batch_id)

    query = spark.readStream.schema(PUBLICATION).parquet(store).writeStream.foreachBatch(run)
    return start_query(query, checkpoint, available_now, processing_time)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    return read_sink(spark, table).drop("batch_id")


def publish_person_feed(spark: SparkSession, journal: DataFrame, output: str, store: str) -> int:
    """Publishes person-created events after the saved ordering, in ordering order."""
    from keystream.plans.journal import created_feed
    return publish_new(spark, lambda saved: created_feed(journal, saved), "ordering", output, store,
                       sort_within="ordering")


def copy_new_rows(spark: SparkSession, table: DataFrame, id_col: str, output: str, store: str) -> int:
    """Incremental copy by id: rows above the saved high-water mark, then the new mark."""
    return publish_new(spark, lambda saved: table if saved is None else table.where(F.col(id_col) > F.lit(saved)), id_col, output, store)


def copy_database(spark: SparkSession, tables: dict[str, DataFrame], output: str, store_root: str,
                  id_col_of=None, prefix: str = "postgres-") -> dict[str, int]:
    """Copies every table's new rows to its own topic folder (``output/<prefix><table>``) as JSON
    records, saving per table the largest id copied. Returns the rows copied per table."""
    from keystream.sources.jdbc import rows_above, table_as_topic_records
    copied = {}
    for name, df in tables.items():
        id_col = id_col_of(name) if id_col_of else df.columns[0]
        copied[name] = publish_new(
            spark, lambda saved, df=df, id_col=id_col, name=name: table_as_topic_records(
                rows_above(df, id_col, -1 if saved is None else saved), name, prefix),
            "id", f"{output}/{prefix}{name}", f"{store_root}/{name}")
    return copied


def copy_jdbc_incremental(spark: SparkSession, url: str, table: str, id_col: str, output: str, store: str,
                          num_partitions: int = 8, properties: dict[str, str] | None = None) -> int:
    """Copies a database table's rows with an id above the saved high-water mark, read in parallel
    id slices up to an upper id fixed before reading, into ``output``; the new mark is saved only
    after the rows were written. Returns the rows copied."""
    from keystream.sources.jdbc import read_incremental
    saved = saved_position(spark, store)
    rows, hi = read_incremental(spark, url, table, id_col, -1 if saved is None else saved, num_partitions, properties)
    if hi <= (-1 if saved is None else saved):
        return 0
    attempt = write_attempt(rows, output)
    save_position(spark, store, hi, attempt)
    return spark.read.parquet(f"{output}/attempt={attempt}").count()
