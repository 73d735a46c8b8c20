"""Resumable publishing, incremental JDBC copies and repeat-safe JDBC loads, on an in-memory
Derby database that lives inside the test's own Spark JVM (no server, no port)."""

import os

import pytest
from pyspark.sql import functions as F

from keystream.plans import database, journal
from keystream.sources import jdbc
from keystream.streaming import feeds, replica

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_feed_resumes_after_saved_offset(spark, small_dir, tmp_dir):
    j = spark.read.parquet(os.path.join(small_dir, "person_journal.parquet"))
    out, store = os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "pos")
    first = j.where(F.col("ordering") <= j.approxQuantile("ordering", [0.5], 0.0)[0])
    n1 = feeds.publish_person_feed(spark, first, out, store)
    n2 = feeds.publish_person_feed(spark, j, out, store)
    n3 = feeds.publish_person_feed(spark, j, out, store)
    published = feeds.read_published(spark, out, store)
    total = journal.created_feed(j).count()
    assert n1 > 0 and n2 > 0 and n3 == 0
    assert published.count() == total == n1 + n2
    assert published.select("ordering").distinct().count() == total


@pytest.mark.parametrize("stops", ["before the position is saved", "after the rows were loaded"])
def test_replica_has_every_row_once_after_a_crash(spark, small_dir, tmp_dir, monkeypatch, stops):
    persons = spark.read.parquet(os.path.join(small_dir, "person_rows.parquet")).select(*database.PERSON_COLUMNS)
    ids = sorted(r.id for r in persons.select("id").collect())
    third, two_thirds = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    grow = lambda top: replica.replicate(spark, persons.where(F.col("id") <= top), "id", "postgres-person", tmp_dir)
    grow(third)
    with monkeypatch.context() as broken:
        def crash(*args):
            raise RuntimeError("stopped")

        if stops.startswith("before"):
            broken.setattr(feeds, "save_position", crash)
        else:
            write = feeds.folder_sink
            broken.setattr(feeds, "folder_sink", lambda *a: lambda rows, batch_id: (write(*a)(rows, batch_id), crash()))
        with pytest.raises(Exception, match="stopped"):
            grow(two_thirds)
    got = grow(ids[-1])
    assert sorted(map(repr, got.select(*persons.columns).collect())) == sorted(map(repr, persons.collect()))
    assert grow(ids[-1]).count() == len(ids)


def test_jdbc_incremental_copy_and_export(spark, small_dir, tmp_dir):
    url = "jdbc:derby:memory:keystream_inc;create=true"
    props = {"driver": DERBY}
    rows = spark.read.parquet(os.path.join(small_dir, "person_rows.parquet"))
    lo_half = rows.where(F.col("id") <= rows.approxQuantile("id", [0.5], 0.0)[0])
    jdbc.write_table(lo_half, url, "PERSON", props)
    got, mark = jdbc.read_incremental(spark, url, "PERSON", "id", 0, num_partitions=4, properties=props)
    assert got.count() == lo_half.count()
    assert got.rdd.getNumPartitions() == 4
    jdbc.write_table(rows.where(F.col("id") > mark), url, "PERSON", props)
    got2, mark2 = jdbc.read_incremental(spark, url, "PERSON", "id", mark, num_partitions=4, properties=props)
    assert got2.count() == rows.count() - lo_half.count()
    assert mark2 == rows.agg(F.max("id")).first()[0]
    none, same = jdbc.read_incremental(spark, url, "PERSON", "id", mark2, properties=props)
    assert none.count() == 0 and same == mark2
    plan = got2._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "id" in plan


def test_jdbc_export_batch_rerun_inserts_once(spark, small_dir):
    url = "jdbc:derby:memory:keystream_exp;create=true"
    props = {"driver": DERBY}
    recs = database.topic_db_export(spark, small_dir)
    first, second = recs.where(F.col("partition") == 0), recs.where(F.col("partition") != 0)
    jdbc.write_batch_once(first, url, "PERSON_CREATED", 0, props)
    jdbc.write_batch_once(second, url, "PERSON_CREATED", 1, props)
    jdbc.write_batch_once(second, url, "PERSON_CREATED", 1, props)
    loaded = spark.read.jdbc(url, "PERSON_CREATED", properties=props)
    assert loaded.count() == recs.count()


def test_database_copy_per_table_topics(spark, small_dir):
    out = database.database_topic_copy(spark, small_dir)
    topics = {r.topic: r.n for r in out.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert topics == {"postgres-person": spark.read.parquet(os.path.join(small_dir, "person_rows.parquet")).count(),
                      "postgres-request_log": spark.read.parquet(os.path.join(small_dir, "create_requests.parquet")).count()}


def test_jdbc_copy_saves_mark_after_write(spark, small_dir, tmp_dir):
    url = "jdbc:derby:memory:keystream_copy;create=true"
    props = {"driver": DERBY}
    rows = spark.read.parquet(os.path.join(small_dir, "person_rows.parquet"))
    half = rows.approxQuantile("id", [0.5], 0.0)[0]
    jdbc.write_table(rows.where(F.col("id") <= half), url, "PERSON_COPY", props)
    out, store = os.path.join(tmp_dir, "postgres-person"), os.path.join(tmp_dir, "mark")
    n1 = feeds.copy_jdbc_incremental(spark, url, "PERSON_COPY", "id", out, store, 4, props)
    n_none = feeds.copy_jdbc_incremental(spark, url, "PERSON_COPY", "id", out, store, 4, props)
    jdbc.write_table(rows.where(F.col("id") > half), url, "PERSON_COPY", props)
    n2 = feeds.copy_jdbc_incremental(spark, url, "PERSON_COPY", "id", out, store, 4, props)
    assert n_none == 0 and n1 + n2 == rows.count()
    assert feeds.read_published(spark, out, store).select("id").distinct().count() == rows.count()
    assert feeds.saved_position(spark, store) == rows.agg(F.max("id")).first()[0]
