"""Small hand-built cases for the operators, including nulls, ties, late records and overflow."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from keystream.functions.codec import key_text, long_from_bytes, long_to_bytes, long_value_status, wrap_int32
from keystream.functions.jsonfields import Field, with_checked_record
from keystream.operators import aggregate as agg
from keystream.operators.changelog import filter_changelog, latest_by_key, merge_into, regroup_count, table_filter
from keystream.operators.joins import as_of_lookup, interval_join, table_join
from keystream.operators.ordered import last_non_null_before, offset_buckets, position_in_group, previous_value, running_aggregates

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def naive(ms):
    """The UTC wall time Spark returns for ts(ms) in a UTC session."""
    return ts(ms).replace(tzinfo=None)


def test_long_codec_round_trip(spark):
    rng = random.Random(7)
    values = [0, 1, -1, 2**63 - 1, -(2**63), 2**40, -(2**40)] + [rng.randint(-(2**63), 2**63 - 1) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    out = df.select("v", long_from_bytes(long_to_bytes("v")).alias("back"), long_to_bytes("v").alias("b")).collect()
    for r in out:
        assert r.back == r.v
        assert bytes(r.b) == r.v.to_bytes(8, "big", signed=True)


def test_value_status_and_key_text(spark):
    rows = [(b"site-1/m", bytes(8)), (None, None), (b"k", b"123"), (b"\x00\x00\x00\x00\x07(k", b"")]
    df = spark.createDataFrame(rows, "key binary, value binary")
    got = df.select(key_text("key").alias("k"), long_value_status("value").alias("s"), long_from_bytes("value").alias("v")).collect()
    assert [(r.k, r.s, r.v) for r in got] == [
        ("site-1/m", "ok", 0), (None, "null", None), ("k", "bad_length", None), ("\x00\x00\x00\x00\x07(k", "bad_length", None)]


def test_int_wrap(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1), ("b", -5), ("b", 3)], "key string, nr int")
    got = {r.key: (r.total_long, r.total_int) for r in agg.sum_with_int_wrap(df).collect()}
    assert got == {"a": (2147483648, -2147483648), "b": (-2, -2)}
    assert spark.range(1).select(wrap_int32(F.lit(1490000000000)).alias("w")).first().w == -353651712


def test_strict_json_request_cases(spark):
    # Made-up request bodies covering each outcome.
    bodies = ['{"name":"Ada","age":36}', '{"name":"Ada"}', '{"name":5,"age":36}', '{"name":',
              '{"name":"Ada","age":1490000000000}', '{"name":"Ada","age":36.0}', '{"name":"Ada","age":"36"}',
              '{"name":"Ada","age":36.5}', None, '[1]', '{"name":null,"age":1}', '{"age":1,"name":"x","extra":[1]}',
              '{"name":"Ada","age":36}{"name":"Bo","age":1}', '{"name":"Ada","age":36}]', ' {"name":"Ada","age":36} ',
              '{"name":"Ada","age":36},{"name":"Bo","age":1}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = with_checked_record(df, "body", [Field("name", "string"), Field("age", "int")]).orderBy("i").collect()
    assert [(r.error, r.name, r.age) for r in out] == [
        (None, "Ada", 36), ("missing_field", None, None), ("wrong_type", None, None), ("malformed", None, None),
        ("out_of_range", None, None), (None, "Ada", 36), ("wrong_type", None, None), ("wrong_type", None, None),
        ("malformed", None, None), ("malformed", None, None), ("missing_field", None, None), (None, "x", 1),
        ("malformed", None, None), ("malformed", None, None), (None, "Ada", 36), ("malformed", None, None)]


def test_windowed_average_with_late_record_and_null_key(spark):
    rows = [(0, "A", 0, 4), (1, "A", 9999, -1), (2, "B", 5000, 7), (3, "A", 10000, 9), (4, "A", 3000, 3),
            (5, None, 1000, 5)]
    df = spark.createDataFrame([(0, o, k, ts(t), v) for o, k, t, v in rows],
                               "partition int, offset long, key string, ts timestamp, value long")
    got = sorted((r.key, r.window_start, r.n, r.total, r.avg) for r in agg.windowed_stats(df, "ts", 10).collect())
    assert got == [("A", naive(0), 3, 6, 2.0), ("A", naive(10000), 1, 9, 9.0), ("B", naive(0), 1, 7, 7.0)]
    from keystream.plans.longs import window_revisions
    rev = window_revisions(df.where(F.col("key").isNotNull()), 10, bucket_width=2).orderBy("offset").collect()
    a0 = [r.avg for r in rev if r.key == "A" and r.window_start == naive(0)]
    assert a0 == [4.0, 1.5, 2.0]
    assert [r.is_late for r in rev] == [False, False, False, False, True]


def test_double_text_parses_back(spark):
    vals = [2.0, 1.5, 1e7, 1099511627776.0, 3.3333333333333335e-4, -0.1, 0.0, -2.5e12, 123456789.125, 5e-4]
    df = spark.createDataFrame([(v,) for v in vals], "avg double")
    for r in df.select("avg", agg.double_text("avg").alias("t")).collect():
        assert "e" not in r.t.lower()
        assert float(r.t) == r.avg


def _whole_key_running(df):
    w = Window.partitionBy("key").orderBy("partition", "offset")
    return {(r.partition, r.offset): (r.n, r.s, r.mx, r.prev) for r in df.select(
        "partition", "offset", F.count(F.lit(1)).over(w).alias("n"), F.sum("value").over(w).alias("s"),
        F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
        F.lag("value").over(w).alias("prev")).collect()}


def test_bucketed_running_aggregates_equal_whole_key_windows(spark):
    rng = random.Random(3)
    rows = []
    for p in range(3):
        for o in range(0, 120, rng.choice([1, 2, 3])):
            rows.append((p, o, rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randint(-50, 50)))
    df = spark.createDataFrame(rows, "partition int, offset long, key string, value long")
    want = _whole_key_running(df)
    for width in (1, 4, 7, 1000):
        b = offset_buckets(width)
        d = running_aggregates(df, ["key"], ["partition", "offset"], b, {"n": ("count", F.lit(1)), "s": ("sum", F.col("value"))})
        d = running_aggregates(d, ["key"], ["partition", "offset"], b, {"mx": ("max", F.col("value"))}, inclusive=False)
        d = previous_value(d, ["key"], ["partition", "offset"], b, "value", "prev")
        got = {(r.partition, r.offset): (r.n, r.s, r.mx, r.prev) for r in d.collect()}
        assert got == want, width


def test_position_in_group_is_dense(spark):
    df = spark.createDataFrame([(0, o * 3, "t") for o in range(50)] + [(1, o, "t") for o in range(7)],
                               "partition int, offset long, topic string")
    d = position_in_group(df, ["topic", "partition"], ["offset"], [F.floor(F.col("offset") / 5)], name="n", start=0)
    for p, n in ((0, 50), (1, 7)):
        got = [r.n for r in d.where(F.col("partition") == p).orderBy("offset").collect()]
        assert got == list(range(n))


def test_as_of_lookup_case(spark):
    # One key set to x at 10, y at 20 and deleted at 30; stream rows at 5, 10, 25, 35.
    changes = spark.createDataFrame([("k", 0, 1, ts(10), "x", False), ("k", 0, 2, ts(20), "y", False),
                                     ("k", 0, 3, ts(30), None, True)],
                                    "key string, partition int, offset long, ts timestamp, v string, deleted boolean")
    stream = spark.createDataFrame([("k", 1, o, ts(t)) for o, t in enumerate([5, 10, 25, 35])],
                                   "key string, partition int, offset long, ts timestamp")
    for bucket in (1, 3600):
        out = as_of_lookup(stream, changes, "key", "ts", ["v", "deleted"], bucket_seconds=bucket)
        got = [(r.current.v if r.current else None) for r in out.orderBy("offset").collect()]
        assert got == [None, "x", "y", None]


def test_last_non_null_across_buckets(spark):
    rows = [("k", i, ("v%d" % i) if i in (2, 9) else None) for i in range(15)]
    df = spark.createDataFrame(rows, "key string, o long, v string")
    out = last_non_null_before(df, ["key"], ["o"], [F.floor(F.col("o") / 4)], "v", "cur").orderBy("o").collect()
    assert [r.cur for r in out] == [None, None] + ["v2"] * 7 + ["v9"] * 6


def test_table_cases(spark):
    left = spark.createDataFrame([(k, v, i, v is None) for i, (k, v) in enumerate([("a", 1), ("b", 2), ("a", 3), ("c", 4), ("b", None)])],
                                 "key string, value long, o long, deleted boolean")
    right = spark.createDataFrame([(k, v, i, False) for i, (k, v) in enumerate([("a", 10), ("b", 20), ("d", 40)])],
                                  "key string, value long, o long, deleted boolean")
    lt = latest_by_key(left, "key", ["o"], ["value"]).select("key", F.col("value").alias("l"))
    rt = latest_by_key(right, "key", ["o"], ["value"]).select("key", F.col("value").alias("r"))
    assert sorted(tuple(r) for r in lt.collect()) == [("a", 3), ("c", 4)]
    assert table_filter(lt, F.col("l") < 3).count() == 0
    filtered = latest_by_key(filter_changelog(left, F.col("value") < 3), "key", ["o"], ["value"])
    assert filtered.count() == 0
    assert sorted(tuple(r) for r in table_join(lt, rt, "key", "inner").collect()) == [("a", 3, 10)]
    assert sorted(tuple(r) for r in table_join(lt, rt, "key", "left").collect()) == [("a", 3, 10), ("c", 4, None)]
    outer = sorted(((r.key, r.l, r.r) for r in table_join(lt, rt, "key", "full_outer").collect()), key=repr)
    assert outer == [("a", 3, 10), ("b", None, 20), ("c", 4, None), ("d", None, 40)]


def test_regroup_after_update_and_delete(spark):
    ch = spark.createDataFrame([("u1", "eu", 0, False), ("u2", "eu", 1, False), ("u1", "us", 2, False)],
                               "key string, region string, o long, deleted boolean")
    t = latest_by_key(ch, "key", ["o"], ["region"])
    assert sorted(tuple(r) for r in regroup_count(t, "region").collect()) == [("eu", 1), ("us", 1)]
    ch2 = ch.unionByName(spark.createDataFrame([("u2", None, 3, True)], ch.schema))
    t2 = latest_by_key(ch2, "key", ["o"], ["region"])
    assert sorted(tuple(r) for r in regroup_count(t2, "region").collect()) == [("us", 1)]


def test_interval_join_case(spark):
    left = spark.createDataFrame([("a", 0, ts(0)), ("a", 1, ts(30000)), ("b", 2, ts(0))], "key string, lo long, lts timestamp")
    right = spark.createDataFrame([("a", 0, ts(10000)), ("a", 1, ts(41000)), ("c", 2, ts(0))], "key string, ro long, rts timestamp")

    def run(how):
        j = interval_join(left, right, "key", "lts", "rts", 10, how, left_id=["lo"], right_id=["ro"])
        return sorted(((r.key, r.lo, r.ro) for r in j.collect()), key=repr)
    assert run("inner") == [("a", 0, 0)]
    assert run("left") == sorted([("a", 0, 0), ("a", 1, None), ("b", 2, None)], key=repr)
    assert run("full_outer") == sorted([("a", 0, 0), ("a", 1, None), ("a", None, 1), ("b", 2, None), ("c", None, 2)], key=repr)


def test_merge_keeps_order_across_batches_and_is_idempotent(spark):
    schema = "key string, v string, o long, deleted boolean"
    b1 = spark.createDataFrame([("a", "a2", 2, False), ("b", None, 5, True)], schema)
    b2 = spark.createDataFrame([("a", "a1", 1, False), ("b", "b-old", 4, False), ("c", "c1", 1, False)], schema)
    s = merge_into(spark.createDataFrame([], schema), b1, "key", ["o"], ["v"])
    s = merge_into(s, b2, "key", ["o"], ["v"])
    again = merge_into(s, b2, "key", ["o"], ["v"])
    live = lambda t: sorted((r.key, r.v) for r in t.where(~F.col("deleted")).collect())
    assert live(s) == [("a", "a2"), ("c", "c1")]
    assert live(again) == live(s)


def test_avro_encoding_matches_the_binary_format(spark):
    from keystream.functions.avro import AvroField, decode_framed, encode_framed
    fields = [AvroField("s", "string"), AvroField("i", "int"), AvroField("l", "long"),
              AvroField("b", "boolean", nullable=True)]
    df = spark.createDataFrame([("foo", 64, -1, None), ("", -2147483648, 2**62, True)],
                               "s string, i int, l long, b boolean")
    enc = encode_framed(df, fields, 7).collect()
    # 0x00, id 7, "foo" (len 3 -> 06), 64 -> 80 01, -1 -> 01, null branch -> 00
    assert bytes(enc[0].value).hex() == "00000000070666" + "6f6f" + "8001" + "01" + "00"
    back = decode_framed(encode_framed(df, fields, 7).select("value"), "value", fields).collect()
    assert [(r.s, r.i, r.l, r.b) for r in back] == [("foo", 64, -1, None), ("", -2147483648, 2**62, True)]


def test_indexed_person_feed_case(spark):
    from keystream.operators.records import indexed_records
    people = indexed_records(spark, 10000, 4).select(
        F.lit("foo").alias("name"), F.col("i").alias("age"),
        F.when(F.col("i") % 5 == 0, F.col("i") % 3 == 0).alias("married"))
    counts = {r.married: r.n for r in people.groupBy("married").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {None: 8000, True: 667, False: 1333}
    assert people.agg(F.sum("age")).first()[0] == 49995000


def test_aggregate_by_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", -2), (None, 9)], "key string, v long")
    got = {r.key: (r.n, r.hi) for r in agg.aggregate_by_key(df, n=F.count(F.lit(1)), hi=F.max("v")).collect()}
    assert got == {"a": (2, 5), "b": (1, -2)}


def test_window_revisions_do_not_depend_on_bucket_width(spark, small_dir):
    import os
    from keystream.plans.longs import distinct_readings, window_revisions
    rs = distinct_readings(spark.read.parquet(os.path.join(small_dir, "long_records.parquet")))
    whole = sorted(map(tuple, window_revisions(rs, 10, bucket_width=10**12).collect()))
    for width in (7, 1000):
        assert sorted(map(tuple, window_revisions(rs, 10, bucket_width=width).collect())) == whole


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from keystream.plans import journal, longs, requests
    jobs = [longs.long_window_averages, longs.record_time_minute_counts, longs.topic_archive_daily,
            journal.command_time_minute_counts, requests.person_request_commands]

    def run(job):
        df = job(spark, small_dir)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else (F.col(c).cast("string").alias(c) if t == "date" else F.col(c))
                for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    before = {job.__name__: run(job) for job in jobs}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for job in jobs:
            assert run(job) == before[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_partition_by_key_puts_each_key_in_one_partition(spark):
    from keystream.operators.records import partition_by_key
    df = spark.createDataFrame([(k, p, o) for k in "abcdefg" for p in range(3) for o in range(5)],
                               "key string, partition int, offset long")
    out = partition_by_key(df, 4).withColumn("pid", F.spark_partition_id())
    per_key = out.groupBy("key").agg(F.countDistinct("pid").alias("n")).collect()
    assert all(r.n == 1 for r in per_key) and len(per_key) == 7


def test_map_table_values_passes_deletes(spark):
    from keystream.operators.changelog import map_table_values
    ch = spark.createDataFrame([("a", 2, False), ("a", None, True)], "key string, v long, deleted boolean")
    got = [(r.key, r.doubled, r.deleted) for r in map_table_values(ch, {"doubled": F.col("v") * 2}).collect()]
    assert got == [("a", 4, False), ("a", None, True)]


def test_print_action_sees_every_line(spark, small_dir):
    from keystream.plans.counters import number_record_printout, print_lines
    lines = number_record_printout(spark, small_dir)
    seen = spark.sparkContext.accumulator(0)

    def action(line):
        seen.add(1 if line.startswith("==> [") else 0)
    print_lines(lines, action)
    assert seen.value == lines.count()


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from keystream.plans import counters, longs, persons
    jobs = [longs.long_window_averages, longs.late_window_revisions, longs.reading_limit_lookup,
            longs.limit_stream_join_outer, longs.topic_mirror_copy, counters.number_running_sums,
            counters.number_record_printout, persons.person_latest_table]

    def run(job):
        return sorted(map(tuple, job(spark, small_dir).collect()), key=repr)

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {job.__name__: run(job) for job in jobs}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        for job in jobs:
            assert run(job) == one[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_compacted_topic_written_as_new_folder(spark, small_dir, tmp_dir):
    import os
    from keystream.plans.longs import limit_topic_compact, write_compacted
    out = os.path.join(tmp_dir, "compacted")
    compacted = limit_topic_compact(spark, small_dir)
    write_compacted(compacted, out)
    back = spark.read.parquet(out)
    assert back.count() == compacted.count() > 0
    assert back.groupBy("partition", "key").count().where("count > 1").count() == 0
    assert back.where("value is null").count() == 0
    src = spark.read.parquet(os.path.join(small_dir, "long_records.parquet")).where("topic = 'long-limits'")
    newest = src.groupBy("partition", "key").agg(F.max("offset").alias("offset"))
    assert back.join(newest, ["partition", "key", "offset"], "left_anti").count() == 0


def test_derived_ids_are_version_4_uuids_and_stable(spark):
    import uuid
    from keystream.functions.ids import stable_uuid
    df = spark.range(500).select("id", stable_uuid("seed", "id").alias("u"))
    first = {r.id: r.u for r in df.collect()}
    again = {r.id: r.u for r in df.collect()}
    assert first == again and len(set(first.values())) == 500
    assert all(uuid.UUID(u).version == 4 and uuid.UUID(u).variant == uuid.RFC_4122 for u in first.values())
