"""Jobs without reference SQL, checked against brute-force versions, error bounds or round trips."""

import json
import os

import pytest
from pyspark.sql import functions as F

from keystream.plans import database, longs, persons


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_window_quantiles_within_rank_error(spark, base):
    rs = longs.distinct_readings(spark.read.parquet(os.path.join(base, "long_records.parquet")))
    rs = rs.withColumn("window_start", F.window("ts", "3600 seconds").start)
    q = longs.long_window_quantiles(spark, base)
    j = rs.join(q, ["key", "window_start"])
    ranks = j.groupBy("key", "window_start", "n", "p50", "p95").agg(
        F.count(F.when(F.col("value") < F.col("p50"), 1)).alias("b50"),
        F.count(F.when(F.col("value") <= F.col("p50"), 1)).alias("a50"),
        F.count(F.when(F.col("value") < F.col("p95"), 1)).alias("b95"),
        F.count(F.when(F.col("value") <= F.col("p95"), 1)).alias("a95")).collect()
    assert ranks
    for r in ranks:
        for qq, below, at in ((0.5, r.b50, r.a50), (0.95, r.b95, r.a95)):
            assert below <= qq * r.n + 0.01 * r.n + 1e-9
            assert at >= qq * r.n - 0.01 * r.n - 1e-9
    assert q.count() == rs.select("key", "window_start").distinct().count()


def test_distinct_keys_estimate_within_bounds(spark, base):
    recs = spark.read.parquet(os.path.join(base, "long_records.parquet")).distinct().where("key is not null")
    exact = recs.groupBy("topic", F.window("timestamp", "3600 seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("x_records"), F.countDistinct("key").alias("x_keys"))
    got = longs.distinct_keys_per_hour(spark, base).join(exact, ["topic", "window_start"], "full_outer").collect()
    errs = [abs(r.approx_keys - r.x_keys) / r.x_keys for r in got]
    assert all(r.records == r.x_records for r in got)
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_json_render_parses_back_to_the_table(spark, base):
    table = {r.key: r for r in persons.person_latest_table(spark, base).collect()}
    rendered = persons.person_json_render(spark, base).collect()
    assert len(rendered) == len(table)
    for r in rendered:
        obj = json.loads(r.message)
        t = table[r.key]
        want = {"id": t.id, "name": t.name, "age": t.age, "children": t.children}
        if t.married is not None:
            want["married"] = t.married
        assert obj == want


def test_name_remap_is_deterministic_and_drawn_from_the_dictionaries(spark, base):
    a = persons.person_name_remap(spark, base)
    b = persons.person_name_remap(spark, base)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    d = persons.name_dictionary_load(spark, base)
    firsts = {r.name for r in d.where("role = 'first'").collect()}
    lasts = {r.name for r in d.where("role = 'last'").collect()}
    rows = a.collect()
    assert rows
    by_id = {}
    for r in rows:
        f, _, l = r.name.partition(" ")
        assert (f in firsts and l in lasts) or any(r.name == x + " " + y for x in firsts for y in lasts if x.count(" "))
        assert by_id.setdefault(r.id, r.name) == r.name
    fit = persons.person_schema_unify(spark, base).where("error is null and topic = 'person-created-avro'")
    assert a.count() == fit.count()


def test_name_draw_is_uniform_over_positions(spark):
    from keystream.functions.ids import stable_draw
    n = 7
    df = spark.range(70000).select(stable_draw("seed", n, F.col("id").cast("string")).alias("p"))
    counts = {r.p: r.c for r in df.groupBy("p").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert set(counts) == set(range(n))
    assert max(counts.values()) / min(counts.values()) < 1.1


def test_database_copy_values_parse_back(spark, base):
    out = database.database_topic_copy(spark, base).where("topic = 'postgres-person'").collect()
    rows = {r.id: r for r in spark.read.parquet(os.path.join(base, "person_rows.parquet")).collect()}
    assert len(out) == len(rows)
    for r in out:
        obj = json.loads(r.value)
        src = rows[r.id]
        assert set(obj) == {"id", "name", "age", "married", "created_at", "updated_at"}
        assert obj["name"] == src.name and obj["age"] == src.age and obj["married"] == src.married
        assert obj["created_at"] == int(src.created_at.timestamp() * 1000) or abs(
            obj["created_at"] - src.created_at.timestamp() * 1000) < 1


def test_processing_time_counts_cover_every_keyed_record(spark, base):
    got = longs.processing_time_window_counts(spark, base).agg(F.sum("n")).first()[0]
    recs = spark.read.parquet(os.path.join(base, "long_records.parquet")).distinct().where("key is not null")
    assert got == recs.count()
