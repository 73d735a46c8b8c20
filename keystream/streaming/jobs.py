"""Streaming jobs over folders of landed topic files.

Each job reads a folder as a stream with a declared schema, keeps its progress in a checkpoint
folder, and writes through a sink that is safe to rerun. Restarting a job on the same checkpoint
resumes after the last committed batch: no input file is read twice and none is skipped.

Record copies (equal (topic, partition, offset)) are removed with streaming dedup state. Without
a lateness bound that state keeps every record identity; ``dedup_lateness`` bounds it by the
record timestamp when copies are known to land within that time of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystream.functions.jsonfields import NUMBER_FIELDS, with_checked_record
from keystream.functions.timewin import utc_date, window_start
from keystream.operators.aggregate import double_text
from keystream.plans.persons import merge_person_batch, present_rows
from keystream.sources.topics import LONG_TOPIC_SCHEMA, TEXT_TOPIC_SCHEMA, PERSON_TOPIC_SCHEMA, RECORD_ID, readings
from keystream.streaming.sinks import batch_folder, folder_sink, new_attempt, read_attempts, read_sink


def topic_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(folder)


def _dedup(df: DataFrame, cols: list[str], ts: str, lateness: str | None) -> DataFrame:
    if lateness:
        return df.withWatermark(ts, lateness).dropDuplicatesWithinWatermark(cols)
    return df.dropDuplicates(cols)


def start_query(df_writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Starts a configured writer on its checkpoint: process what is there and stop
    (``available_now``), or run on a processing-time trigger."""
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


# --- windowed averages with revisions -------------------------------------------------------------

def start_window_averages(spark: SparkSession, source: str, checkpoint: str, output: str, seconds: int = 10,
                          files_per_batch: int | None = None, available_now: bool = True,
                          processing_time: str | None = None, dedup_lateness: str | None = None) -> StreamingQuery:
    """Per key and window: n, total, avg. Every batch publishes the windows it changed (new or
    revised by late readings) as text messages keyed by the plain key, into ``output``."""
    rs = readings(topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch))
    rs = _dedup(rs, ["partition", "offset"], "ts", dedup_lateness)
    agg = (rs.groupBy("key", window_start("ts", seconds).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("value").cast("long").alias("total")))

    def publish(batch: DataFrame) -> DataFrame:
        b = batch.withColumn("avg", F.col("total").cast("double") / F.col("n").cast("double"))
        return b.withColumn("message", double_text("avg"))

    writer = agg.writeStream.outputMode("update").foreachBatch(folder_sink(output, publish))
    return start_query(writer, checkpoint, available_now, processing_time)


def latest_revisions(spark: SparkSession, output: str) -> DataFrame:
    """The final table of a revision sink: the newest published value per key and window."""
    rev = read_sink(spark, output)
    newest = F.max_by(F.struct("n", "total", "avg", "message"), F.col("batch_id"))
    return rev.groupBy("key", "window_start").agg(newest.alias("r")).select("key", "window_start", "r.*")


# --- counts readable while running ------------------------------------------------------------------

def start_number_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Count of add-number records per key; changed counts go to ``output`` each batch, and the
    whole table stays readable from the checkpoint's state (``count_state``)."""
    s = topic_stream(spark, source, TEXT_TOPIC_SCHEMA, files_per_batch)
    s = s.where((F.col("topic") == "add-number") & F.col("key").isNotNull() & F.col("value").isNotNull())
    s = with_checked_record(s, "value", NUMBER_FIELDS).select("partition", "offset", "key", "error")
    s = s.dropDuplicates(["partition", "offset"]).where(F.col("error").isNull())
    counts = s.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(folder_sink(output))
    return start_query(writer, checkpoint, available_now, processing_time)


def count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current per-key counts held in the running (or stopped) query's state store."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    # The aggregate saves its state under operator name "stateStoreSave".
    op = meta.where(F.col("operatorName") == "stateStoreSave").agg(F.max("operatorId")).first()[0]
    st = spark.read.format("statestore").option("operatorId", int(op)).load(checkpoint)
    # The value struct holds the count's aggregation buffer: a single long field.
    vals = st.select(F.col("key.key").alias("key"), "value.*")
    return vals.select("key", F.col(vals.columns[1]).cast("long").alias("n"))


def lookup_counts(spark: SparkSession, checkpoint: str, keys: list[str]) -> DataFrame:
    wanted = spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], "key string")
    return wanted.join(count_state(spark, checkpoint), "key", "left")


# --- file folders ---------------------------------------------------------------------------------

def start_line_ingest(spark: SparkSession, folder: str, checkpoint: str, output: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Lines of new files in ``folder`` as keyless records (path, line_no, value) written to
    ``output``; a restart reads only files not yet read."""
    r = spark.readStream
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    files = r.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = files.select("path", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("key"), F.regexp_replace("line", r"\r\z", "").alias("value"))
    return start_query(lines.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)


def start_archive(spark: SparkSession, source: str, checkpoint: str, output: str,
                  files_per_batch: int | None = None, available_now: bool = True,
                  dedup_lateness: str | None = None) -> StreamingQuery:
    """Lands topic records on Parquet files partitioned by topic and UTC date. The file sink
    commits each batch once, so a restart archives no record twice."""
    s = _dedup(topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch), RECORD_ID, "timestamp", dedup_lateness)
    s = s.withColumn("date", utc_date("timestamp"))
    w = s.writeStream.format("parquet").option("path", output).partitionBy("topic", "date")
    return start_query(w, checkpoint, available_now, None)


def start_line_export(spark: SparkSession, source: str, checkpoint: str, output: str, topic: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Writes a topic's values as text lines ('null' for a tombstone), one folder per partition,
    each batch's lines in offset order."""
    s = topic_stream(spark, source, PERSON_TOPIC_SCHEMA, files_per_batch).where(F.col("topic") == topic)
    s = s.dropDuplicates(["partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("partition", "offset", F.coalesce("value", F.lit("null")).alias("line"))
        (lines.repartition("partition").sortWithinPartitions("offset").select("partition", "line")
         .write.mode("errorifexists").partitionBy("partition").text(batch_folder(output, batch_id)))

    return start_query(s.writeStream.foreachBatch(write), checkpoint, available_now, None)


# --- dedup of producer retries ------------------------------------------------------------------------

def start_retry_dedup(spark: SparkSession, source: str, checkpoint: str, output: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keeps the first arriving copy of each (topic, key, value, timestamp); later copies are dropped."""
    s = topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch).dropDuplicates(RECORD_ID)
    s = s.dropDuplicates(["topic", "key", "value", "timestamp"])
    return start_query(s.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)


# --- stored person table --------------------------------------------------------------------------------

def start_person_merge(spark: SparkSession, source: str, checkpoint: str, table: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merges each batch of person records into a stored table kept under ``table``.

    Batch ``i`` writes version ``i`` from version ``i - 1`` and the batch, each attempt into its own
    ``attempt=`` folder. Batch ids of one checkpoint are consecutive and a batch runs only after
    the previous one committed, so version ``i - 1`` is complete; a rerun writes another attempt
    with the same rows, and readers take one. Tombstones stay stored so a late older record cannot
    revive a key.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = read_attempts(spark, f"{table}/version={batch_id - 1}") if batch_id > 0 else None
        merged = merge_person_batch(prev, batch)
        merged.write.mode("errorifexists").parquet(f"{table}/version={int(batch_id)}/attempt={new_attempt()}")

    s = topic_stream(spark, source, PERSON_TOPIC_SCHEMA, files_per_batch)
    return start_query(s.writeStream.foreachBatch(merge), checkpoint, available_now, None)


def stored_person_table(spark: SparkSession, table: str, version: int) -> DataFrame:
    """Present rows of one version of a stored person table (the newest is the query's last batch id)."""
    return present_rows(read_attempts(spark, f"{table}/version={int(version)}"))


def last_batch_id(query: StreamingQuery) -> int | None:
    """The id of the query's most recent batch, from its progress reports."""
    p = query.lastProgress
    return None if p is None else int(p["batchId"])


# --- request/response relay ------------------------------------------------------------------------

def start_remote_relay(spark: SparkSession, folder: str, checkpoint: str, output: str, fetch,
                       max_in_flight: int = 1, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Reads request lines from new files, makes one remote call per request and publishes each
    response without a key. A batch's requests count as consumed only when the batch commits,
    after its responses were written, so a failure repeats calls rather than losing them."""
    from keystream.operators.enrich import remote_enrich
    r = spark.readStream
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    lines = r.text(folder).select(F.col("_metadata.file_path").alias("path"),
                                  F.trim(F.regexp_replace("value", r"\r\z", "")).alias("request"))
    lines = lines.where(F.col("request") != "")
    out = remote_enrich(lines, "request", fetch, out_col="value", max_in_flight=max_in_flight)
    out = out.select(F.lit(None).cast("string").alias("key"), "value", "request", "path")
    return start_query(out.writeStream.format("parquet").option("path", output), checkpoint, available_now, None)


# --- replay and mirror ------------------------------------------------------------------------------

def start_replay(spark: SparkSession, source: str, checkpoint_root: str, job_name: str, output: str,
                 start: dict[int, int] | None = None, end: dict[int, int] | None = None,
                 topic: str = "longs", files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Replays a topic folder from per-partition start offsets up to optional end offsets.

    Progress is kept under ``checkpoint_root/job_name``: the same name resumes after the last
    committed batch, and a new name replays every landed file from the start offsets.
    """
    from keystream.plans.longs import offsets_between
    s = topic_stream(spark, source, LONG_TOPIC_SCHEMA, files_per_batch).where(F.col("topic") == topic)
    s = offsets_between(s, start, end).dropDuplicates(["partition", "offset"])
    ck = f"{checkpoint_root.rstrip('/')}/{job_name}"
    return start_query(s.writeStream.format("parquet").option("path", output), ck, available_now, None)
