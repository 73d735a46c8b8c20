"""Streaming jobs: split input arrives over several batches and a restart on the same checkpoint,
and the result equals the batch job over the same input, with nothing lost or counted twice."""

import os

from pyspark.sql import functions as F

from compare import diff, spark_rows
from keystream.plans import counters, longs, persons
from keystream.streaming import jobs
from keystream.streaming.sinks import read_sink


def _split(spark, table_dir, table, folder, parts, first=0, count=None):
    """Writes the table as ``parts`` files by offset quantiles (files ``first`` to ``first + count``)."""
    df = spark.read.parquet(os.path.join(table_dir, f"{table}.parquet"))
    qs = df.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1] + [int(q) for q in qs] + [2**62]
    bounds = [(edges[i] + 1, edges[i + 1] + 1) for i in range(parts)]
    for i, (lo, hi) in list(enumerate(bounds))[first:first + (count or parts)]:
        (df.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i:02d}")))


def _same(a, b):
    ca, ra = spark_rows(a)
    _, rb = spark_rows(b.select(*ca))
    only_a, only_b = diff(ra, rb)
    assert not only_a and not only_b, (only_a, only_b)
    assert len(ra) == len(rb)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None




def test_window_averages_stream_restart_equals_batch(spark, small_dir, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 4, 0, 2)
    _run(jobs.start_window_averages(spark, src, ck, out, files_per_batch=1))
    _split(spark, small_dir, "long_records", src, 4, 2, 2)
    _run(jobs.start_window_averages(spark, src, ck, out, files_per_batch=1))
    got = jobs.latest_revisions(spark, out)
    want = longs.window_averages(longs.distinct_readings(spark.read.option("recursiveFileLookup", "true").parquet(src)), 10).withColumn(
        "message", F.lit(None))
    _same(got.drop("message"), want.drop("message"))
    assert read_sink(spark, out).select("batch_id").distinct().count() >= 4


def test_number_counts_state_is_readable(spark, small_dir, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "counter_records", src, 2)
    _run(jobs.start_number_counts(spark, src, ck, out, files_per_batch=1))
    want = counters.number_key_counts(spark, small_dir)
    _same(jobs.count_state(spark, ck), want)
    look = {r.key: r.n for r in jobs.lookup_counts(spark, ck, ["counter-total", "no-such-key"]).collect()}
    assert look["no-such-key"] is None and look["counter-total"] > 0


def test_line_ingest_reads_only_new_files(spark, tmp_dir):
    folder, ck, out = (os.path.join(tmp_dir, n) for n in ("in", "ck", "out"))
    os.makedirs(folder)
    # Made-up file contents: a CRLF line, a blank line and a cut-off last line.
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("first\r\n\nthird")
    _run(jobs.start_line_ingest(spark, folder, ck, out))
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("x\ny\n")
    _run(jobs.start_line_ingest(spark, folder, ck, out))
    rows = sorted((os.path.basename(r.path), r.line_no, r.value) for r in spark.read.parquet(out).collect())
    assert rows == [("a.txt", 1, "first"), ("a.txt", 2, ""), ("a.txt", 3, "third"), ("b.txt", 1, "x"), ("b.txt", 2, "y")]


def test_archive_restart_writes_each_record_once(spark, small_dir, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 4)
    _run(jobs.start_archive(spark, src, ck, out, files_per_batch=2))
    _run(jobs.start_archive(spark, src, ck, out, files_per_batch=2))
    arch = spark.read.parquet(out)
    want = longs.topic_archive_daily(spark, small_dir)
    assert arch.count() == want.count()
    assert arch.select("topic", "partition", "offset").distinct().count() == want.count()


def test_retry_dedup_stream_keeps_first_copy(spark, small_dir, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 4)
    _run(jobs.start_retry_dedup(spark, src, ck, out, files_per_batch=1))
    assert spark.read.parquet(out).count() == longs.redelivered_record_dedup(spark, small_dir).count()


def test_person_merge_over_batches_equals_latest_table(spark, small_dir, tmp_dir):
    src, ck, table = (os.path.join(tmp_dir, n) for n in ("src", "ck", "table"))
    _split(spark, small_dir, "person_messages", src, 3)
    q = jobs.start_person_merge(spark, src, ck, table, files_per_batch=1)
    _run(q)
    last = max(int(n.split("=")[1]) for n in os.listdir(table) if n.startswith("version="))
    _same(jobs.stored_person_table(spark, table, last), persons.person_latest_table(spark, small_dir))


def _in_one_partition(df, keys):
    return df.join(keys, "key", "left_semi")


def test_running_sums_stream_equals_batch(spark, small_dir, tmp_dir):
    from keystream.streaming.stateful import keys_in_one_partition, start_running_sums
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "counter_records", src, 3, 0, 2)
    _run(start_running_sums(spark, src, ck, out, files_per_batch=1))
    _split(spark, small_dir, "counter_records", src, 3, 2, 1)
    _run(start_running_sums(spark, src, ck, out, files_per_batch=1))
    want = counters.number_running_sums(spark, small_dir)
    keys = keys_in_one_partition(counters.numbers(spark.read.parquet(os.path.join(small_dir, "counter_records.parquet"))))
    _same(_in_one_partition(spark.read.parquet(out), keys), _in_one_partition(want, keys))


def test_value_changes_stream_equals_batch(spark, small_dir, tmp_dir):
    from keystream.streaming.stateful import keys_in_one_partition, start_value_changes
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 4)
    _run(start_value_changes(spark, src, ck, out, files_per_batch=1))
    want = longs.long_value_changes(spark, small_dir)
    keys = keys_in_one_partition(longs.distinct_readings(spark.read.parquet(os.path.join(small_dir, "long_records.parquet"))))
    _same(_in_one_partition(spark.read.parquet(out), keys), _in_one_partition(want, keys))


def test_interval_join_stream_inner_equals_batch(spark, small_dir, tmp_dir):
    from keystream.streaming.joins import start_interval_join
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 3)
    _run(start_interval_join(spark, src, ck, out, "inner", lateness="30 days", files_per_batch=1))
    _same(spark.read.parquet(out), longs.limit_stream_join_inner(spark, small_dir))


def test_table_join_stream_equals_batch(spark, small_dir, tmp_dir):
    from keystream.streaming.joins import current_join, start_table_join
    for how, batch in (("inner", longs.limit_table_join_inner), ("full_outer", longs.limit_table_join_outer)):
        src, ck, out = (os.path.join(tmp_dir, how, n) for n in ("src", "ck", "out"))
        _split(spark, small_dir, "long_records", src, 3)
        _run(start_table_join(spark, src, ck, out, how, files_per_batch=1))
        _same(current_join(spark, out), batch(spark, small_dir))


def test_table_join_stream_withdraws_keys_and_keeps_large_values(spark, tmp_dir):
    import datetime as dt
    from keystream.sources.topics import LONG_TOPIC_SCHEMA
    from keystream.streaming.joins import current_join, start_table_join
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    long = lambda v: None if v is None else v.to_bytes(8, "big", signed=True)
    big = 2**63 - 1

    def arrive(*rows):  # made-up records: topic, key, offset (their order in time), value
        new = [(k, long(v), t, 0, o, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=o), 0) for t, k, o, v in rows]
        spark.createDataFrame(new, LONG_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        _run(start_table_join(spark, src, ck, out, files_per_batch=1))
        return sorted(tuple(r) for r in current_join(spark, out).collect())

    assert arrive(("longs", b"a", 1, big - 1), ("long-limits", b"a", 2, big), ("longs", b"b", 3, -5)) == [("a", big - 1, big, 1)]
    assert arrive(("long-limits", b"b", 4, big), ("long-limits", b"a", 6, None)) == [("b", -5, big, None)]
    # A late older limit cannot bring the deleted key back.
    assert arrive(("long-limits", b"a", 5, 7), ("longs", b"b", 7, 1)) == [("b", 1, big, big - 1)]


def test_married_counts_stream_withdraws_old_groups(spark, small_dir, tmp_dir):
    from keystream.streaming.stateful import current_counts, start_married_counts
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "person_messages", src, 3)
    _run(start_married_counts(spark, src, ck, out, files_per_batch=1))
    _same(current_counts(spark, out), persons.person_count_by_married(spark, small_dir))


def test_married_counts_follow_every_batch(spark, tmp_dir):
    import datetime as dt
    from keystream.sources.topics import PERSON_TOPIC_SCHEMA
    from keystream.streaming.stateful import current_counts, start_married_counts
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    person = lambda married: f'{{"id": "i", "name": "n", "age": 3, "married": {married}}}'

    def arrive(*rows):  # made-up records: key, offset (their order in time), value
        new = [(k, v, "person-created-json", 0, o, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=o), 1) for k, o, v in rows]
        spark.createDataFrame(new, PERSON_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        _run(start_married_counts(spark, src, ck, out, files_per_batch=1))
        return {r.married: r.n for r in current_counts(spark, out).collect()}

    assert arrive(("a", 1, person("true")), ("b", 2, person("true")), ("c", 3, person("null"))) == {True: 2, None: 1}
    assert arrive(("a", 5, person("false")), ("b", 6, None), ("d", 7, "no person")) == {False: 1, None: 1}
    # A copy and a late older record change nothing, and only keys that changed are kept again.
    assert arrive(("a", 5, person("false")), ("b", 4, person("true")), ("c", 8, person("true"))) == {False: 1, True: 1}
    kept = read_sink(spark, os.path.join(out, "persons")).collect()
    assert sorted((r.batch_id, r.key) for r in kept) == [(0, "a"), (0, "b"), (0, "c"), (1, "a"), (1, "b"), (2, "c")]


def test_rows_of_a_large_batch_are_read_by_many_tasks(spark, tmp_dir):
    from keystream.streaming.sinks import write_batch
    write_batch(spark.range(4000).repartition(4), tmp_dir, 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the sink were too large to send
    try:
        assert read_sink(spark, tmp_dir).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_request_publish_rerun_publishes_nothing_twice(spark, small_dir, tmp_dir):
    from keystream.plans import requests as rq
    from keystream.streaming.publish import publish_number_batch, publish_person_batch
    reqs = spark.read.parquet(os.path.join(small_dir, "create_requests.parquet"))
    for kind, fn, batch in (("person", publish_person_batch, rq.person_request_publish),
                            ("number", publish_number_batch, rq.number_request_publish)):
        j, b, rj = (os.path.join(tmp_dir, kind, n) for n in ("json", "binary", "rejects"))
        fn(reqs, 0, j, b, rj)
        fn(reqs, 0, j, b, rj)  # the same batch again, as after a failure before commit
        expected = batch(spark, small_dir)
        if kind == "number":
            expected = expected.where("error is null")
        n = expected.count()
        assert read_sink(spark, j).count() == n == read_sink(spark, b).count()
        assert read_sink(spark, j).select("request_id").distinct().count() == n


def test_request_publish_stream(spark, small_dir, tmp_dir):
    from keystream.plans import requests as rq
    from keystream.streaming.publish import start_request_publish
    src = os.path.join(tmp_dir, "src")
    reqs = spark.read.parquet(os.path.join(small_dir, "create_requests.parquet"))
    reqs.repartition(3).write.parquet(src)
    j, b, rj, ck = (os.path.join(tmp_dir, n) for n in ("json", "binary", "rejects", "ck"))
    _run(start_request_publish(spark, src, ck, j, b, rj, "person", files_per_batch=1))
    assert read_sink(spark, j).count() == rq.person_request_publish(spark, small_dir).count()
    assert read_sink(spark, b).where(F.substring("value", 1, 1) != F.unhex(F.lit("00"))).count() == 0


def test_remote_relay_stream_publishes_each_request_once(spark, tmp_dir):
    from keystream.streaming.jobs import start_remote_relay
    folder, ck, out = (os.path.join(tmp_dir, n) for n in ("in", "ck", "out"))
    os.makedirs(folder)
    # Made-up request ids and a made-up remote service answering in-process.
    with open(os.path.join(folder, "ids-1.txt"), "w") as f:
        f.write("a\r\nb\n\n c \n")

    def fetch(req):
        return '{"echo": "%s"}' % req
    _run(start_remote_relay(spark, folder, ck, out, fetch, max_in_flight=2))
    with open(os.path.join(folder, "ids-2.txt"), "w") as f:
        f.write("d\n")
    _run(start_remote_relay(spark, folder, ck, out, fetch, max_in_flight=2))
    rows = sorted((r.request, r.value, r.key) for r in spark.read.parquet(out).collect())
    assert rows == [(x, '{"echo": "%s"}' % x, None) for x in "abcd"]


def test_append_events_rerun_appends_nothing(spark, small_dir, tmp_dir):
    from keystream.plans import journal as jr
    path = os.path.join(tmp_dir, "journal")
    spark.read.parquet(os.path.join(small_dir, "person_journal.parquet")).write.parquet(path)
    cmds = spark.read.parquet(os.path.join(small_dir, "person_commands.parquet"))
    before = spark.read.parquet(path).count()
    n1 = jr.append_events(spark, cmds, path, 1_800_000_000_000)
    n2 = jr.append_events(spark, cmds, path, 1_800_000_000_000)
    after = spark.read.parquet(path)
    assert n1 == jr.person_command_handling(spark, small_dir).where("accepted").count() and n2 == 0
    assert after.count() == before + n1
    assert after.select("ordering").distinct().count() == after.count()
    assert jr.rebuild_state(after).count() == jr.rebuild_state(spark.read.parquet(os.path.join(small_dir, "person_journal.parquet"))).count() + n1


def test_replay_job_name_resumes_and_fresh_name_replays(spark, small_dir, tmp_dir):
    from keystream.streaming.jobs import start_replay
    src, ck = (os.path.join(tmp_dir, n) for n in ("src", "ck"))
    _split(spark, small_dir, "long_records", src, 2, 0, 1)
    start = {0: 0, 1: 10**9}  # partition 1 skipped entirely, the rest from the start
    out_a = os.path.join(tmp_dir, "a")
    _run(start_replay(spark, src, ck, "job-a", out_a, start=start))
    first = spark.read.parquet(out_a).count()
    _split(spark, small_dir, "long_records", src, 2, 1, 1)
    _run(start_replay(spark, src, ck, "job-a", out_a, start=start))
    out_b = os.path.join(tmp_dir, "b")
    _run(start_replay(spark, src, ck, "job-b", out_b, start=start))
    want = longs.topic_replay_from_offsets(spark, small_dir, start=start)
    a, b = spark.read.parquet(out_a), spark.read.parquet(out_b)
    assert 0 < first < a.count() == b.count() == want.count()
    assert a.where("partition = 1").count() == 0
    assert a.select("partition", "offset").distinct().count() == a.count()


def test_mirror_stream_offsets_continue_across_restart(spark, small_dir, tmp_dir):
    from keystream.streaming.stateful import start_mirror
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 3, 0, 2)
    _run(start_mirror(spark, src, ck, out, files_per_batch=1))
    _split(spark, small_dir, "long_records", src, 3, 2, 1)
    _run(start_mirror(spark, src, ck, out, files_per_batch=1))
    _same(spark.read.parquet(out), longs.topic_mirror_copy(spark, small_dir))


def test_database_copy_saves_ids_per_table(spark, small_dir, tmp_dir):
    from keystream.streaming.feeds import copy_database
    person = spark.read.parquet(os.path.join(small_dir, "person_rows.parquet"))
    reqs = spark.read.parquet(os.path.join(small_dir, "create_requests.parquet"))
    half = person.approxQuantile("id", [0.5], 0.0)[0]
    out, store = os.path.join(tmp_dir, "topics"), os.path.join(tmp_dir, "ids")
    c1 = copy_database(spark, {"person": person.where(F.col("id") <= half), "request_log": reqs}, out, store)
    c2 = copy_database(spark, {"person": person, "request_log": reqs}, out, store)
    assert c1["request_log"] == reqs.count() and c2["request_log"] == 0
    assert c1["person"] + c2["person"] == person.count()
    from keystream.streaming.feeds import read_published
    assert read_published(spark, os.path.join(out, "postgres-person"), os.path.join(store, "person")).count() == person.count()


def test_export_files_are_joined_by_separator(spark, small_dir, tmp_dir):
    from keystream.plans.files import export_rows, write_export_files
    rows = spark.read.parquet(os.path.join(small_dir, "person_rows.parquet"))
    rendered = export_rows(rows, per_file=30)
    out = os.path.join(tmp_dir, "export")
    write_export_files(rendered, out)
    n = rows.count()
    for fmt, sep in (("json", "\n"), ("sql", ",")):
        files = spark.read.text(os.path.join(out, f"format={fmt}"), wholetext=True).collect()
        texts = [f.value.rstrip("\n") for f in files]
        assert len(texts) == -(-n // 30)
        parts = [p for t in texts for p in (t.split("\n") if fmt == "json" else t.split("),("))]
        assert len(parts) == n
        assert all(len(p.split("\n") if fmt == "json" else p.split("),(")) <= 30 for p in texts)


def test_limit_changes_may_arrive_after_their_readings(spark, small_dir, tmp_dir):
    import datetime as dt
    from keystream.streaming.joins import looked_up, start_limit_lookup
    records = spark.read.parquet(os.path.join(small_dir, "long_records.parquet"))
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    follow = lambda: _run(start_limit_lookup(spark, src, ck, out, lateness=dt.timedelta(days=400), files_per_batch=1))
    records.where("topic = 'longs'").coalesce(1).write.mode("append").parquet(src)
    follow()
    assert looked_up(spark, out).where("limit is not null").count() == 0
    records.where("topic <> 'longs'").unionByName(records.limit(50)).coalesce(1).write.mode("append").parquet(src)
    follow()
    _same(looked_up(spark, out), longs.reading_limit_lookup(spark, small_dir))


def test_readings_settle_once_and_late_records_are_kept(spark, tmp_dir):
    import datetime as dt
    from keystream.sources.topics import LONG_TOPIC_SCHEMA
    from keystream.streaming.joins import looked_up, start_limit_lookup
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    start, held = dt.datetime(2024, 1, 1), []

    def arrive(*rows):  # made-up records: topic, seconds after the start, value
        new = [(b"k", v.to_bytes(8, "big"), t, 0, len(held) + i, start + dt.timedelta(seconds=s), 0) for i, (t, s, v) in enumerate(rows)]
        held.extend(new)
        spark.createDataFrame(new, LONG_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        _run(start_limit_lookup(spark, src, ck, out, lateness=dt.timedelta(seconds=60), files_per_batch=1))
        return {r.reading: r.limit for r in looked_up(spark, out).collect()}

    assert arrive(("longs", 10, 1), ("longs", 50, 2)) == {1: None, 2: None}
    assert arrive(("long-limits", 5, 100), ("longs", 100, 3)) == {1: 100, 2: 100, 3: 100}
    # The first reading is settled now; a change before the bound of 40 seconds comes too late, one after it does not.
    assert arrive(("long-limits", 8, 200), ("long-limits", 45, 300), ("longs", 12, 4)) == {1: 100, 2: 300, 3: 300}
    assert arrive(("longs", 1000, 5)) == {1: 100, 2: 300, 3: 300, 5: 300}
    assert read_sink(spark, os.path.join(out, "late")).count() == 2
    assert sorted(r.reading for r in read_sink(spark, os.path.join(out, "found")).collect()) == [1, 2, 3]


def test_interval_join_stream_outer_after_watermark(spark, small_dir, tmp_dir):
    import datetime as dt
    from keystream.streaming.joins import start_interval_join
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "long_records", src, 2)
    recs = spark.read.parquet(os.path.join(small_dir, "long_records.parquet"))
    last = recs.agg(F.max("timestamp")).first()[0]
    # Made-up closing records far after the data, one per side, so the watermark passes every real record.
    far = last + dt.timedelta(days=60)
    closing = spark.createDataFrame(
        [(b"closing", bytes(8), t, 0, 10**15 + i, far, 0) for i, t in enumerate(["longs", "long-limits"])],
        recs.schema)
    closing.coalesce(1).write.parquet(os.path.join(src, "zz-closing"))
    _run(start_interval_join(spark, src, ck, out, "full_outer", lateness="1 day", files_per_batch=1))
    got = spark.read.parquet(out).where("key <> 'closing'")
    _same(got, longs.limit_stream_join_outer(spark, small_dir))


def test_line_export_restart_writes_each_line_once(spark, small_dir, tmp_dir):
    from keystream.plans import files
    from keystream.streaming.jobs import start_line_export
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "person_messages", src, 3, 0, 2)
    _run(start_line_export(spark, src, ck, out, "person-created-json", files_per_batch=1))
    _split(spark, small_dir, "person_messages", src, 3, 2, 1)
    _run(start_line_export(spark, src, ck, out, "person-created-json", files_per_batch=1))
    got = read_sink(spark, out, "text").select(F.col("partition").cast("int").alias("partition"), F.col("value").alias("line"))
    want = files.topic_file_export(spark, small_dir).select("partition", "line")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_name_remap_publish_keeps_keys_and_rejects(spark, small_dir, tmp_dir):
    from keystream.streaming.publish import publish_name_remap
    msgs = spark.read.parquet(os.path.join(small_dir, "person_messages.parquet"))
    names = spark.read.parquet(os.path.join(small_dir, "name_lines.parquet"))
    out, rej = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "rejects")
    publish_name_remap(spark, msgs, names, 0, out, rej)
    publish_name_remap(spark, msgs, names, 0, out, rej)  # a rerun of the batch
    got = read_sink(spark, out)
    want = persons.person_name_remap(spark, small_dir)
    assert sorted((r.partition, r.offset, r.key) for r in got.collect()) == \
        sorted((r.partition, r.offset, r.key) for r in want.collect())
    unify = persons.person_schema_unify(spark, small_dir).where("topic = 'person-created-avro' and error is not null")
    assert read_sink(spark, rej).count() == unify.count()


def test_number_counts_restart_counts_each_record_once(spark, small_dir, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, n) for n in ("src", "ck", "out"))
    _split(spark, small_dir, "counter_records", src, 3, 0, 1)
    _run(jobs.start_number_counts(spark, src, ck, out, files_per_batch=1))
    _split(spark, small_dir, "counter_records", src, 3, 1, 2)
    # A landed copy of already-counted records arrives again in a later file.
    spark.read.parquet(os.path.join(src, "part00")).limit(50).write.parquet(os.path.join(src, "part99-copies"))
    _run(jobs.start_number_counts(spark, src, ck, out, files_per_batch=1))
    _same(jobs.count_state(spark, ck), counters.number_key_counts(spark, small_dir))
    latest = read_sink(spark, out).groupBy("key").agg(F.max_by("n", "batch_id").alias("n"))
    _same(latest, counters.number_key_counts(spark, small_dir))
