"""Jobs that talk through topics, keyed state that starts from a table, per-key logic and stored tables. Each is
stopped and started again, and must lose and repeat nothing."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from keystream.functions.jsonfields import Field, with_checked_record
from keystream.operators.runs import fold_key_stream, fold_keys
from keystream.plans import episodes, erasure, files, journal, person_versions, persons, rejects, requests
from keystream.plans.longs import governed_readings
from keystream.streaming import commands, jobs, numbers, person_chain
from keystream.streaming.sinks import write_batch
from keystream.streaming.topics import RECORD, follow_topic, read_topic, start_topic_writer


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def rows_of(df):
    return sorted(map(repr, df.collect()))


def offsets_are_dense(rows):
    held = collections.defaultdict(list)
    for r in rows:
        held[r.topic, r.partition].append(r.offset)
    return all(sorted(v) == list(range(len(v))) for v in held.values())


def test_chained_jobs_go_on_after_a_stop(spark, small_dir, tmp_dir):
    log, source = read(spark, small_dir, "create_requests"), os.path.join(tmp_dir, "requests")
    names, acted = read(spark, small_dir, "name_lines"), []
    middle = log.approxQuantile("request_id", [0.5], 0.0)[0]
    act = lambda batch, batch_id: acted.extend(r.source_id for r in batch.select("source_id").collect())
    log.where(F.col("request_id") <= middle).write.mode("append").parquet(source)
    first = person_chain.run_chain(spark, source, names, tmp_dir, act).count()

    def stopped(batch, batch_id):
        raise RuntimeError("stopped")

    log.where(F.col("request_id") > middle).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="stopped"):
        person_chain.run_chain(spark, source, names, tmp_dir, stopped)
    got = person_chain.run_chain(spark, source, names, tmp_dir, act).collect()

    want = {r.request_id: (r.id, r.age) for r in requests.person_request_publish(spark, small_dir).collect()}
    assert {r.request_id: (r.key, r.age) for r in got} == want and 0 < first < len(got) == len(want)
    assert sorted(acted) == sorted(want)
    assert offsets_are_dense(read_topic(spark, os.path.join(tmp_dir, person_chain.MAPPED)).collect())
    assert all(len(r.name.split(" ")) >= 2 for r in got)
    checked = requests.validated_person_requests(log.where(F.col("route") == requests.TOPICS_PERSON)).where("error is not null")
    assert rows_of(spark.read.parquet(os.path.join(tmp_dir, "rejects")).select("request_id", "error")) == rows_of(checked.select("request_id", "error"))


def test_a_topic_is_read_in_order_of_its_writer(spark, tmp_dir):
    source, topic = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "topic")
    kind = "key string, value string, timestamp timestamp, source_id long"
    for start in (0, 50):
        spark.createDataFrame([(f"k{i % 7}" if i % 3 else None, None, None, i) for i in range(start, start + 50)], kind).write.mode("append").parquet(source)
        start_topic_writer(spark.readStream.schema(kind).parquet(source), "t", topic, os.path.join(tmp_dir, "ck"), 3, in_order=True).awaitTermination()
    rows = read_topic(spark, topic).orderBy("partition", "offset").collect()
    assert len(rows) == 100 and offsets_are_dense(rows)
    assert all(a.source_id < b.source_id for a, b in zip(rows, rows[1:]) if a.partition == b.partition)
    assert follow_topic(spark, topic).schema.simpleString() == spark.createDataFrame([], RECORD).schema.simpleString()


def test_numbers_reach_both_topics_once(spark, small_dir, tmp_dir, monkeypatch):
    source, write = os.path.join(small_dir, "create_requests.parque[t]"), numbers.start_topic_writer

    def only_json(records, topic, *args, **options):
        if topic == numbers.BINARY_TOPIC:
            raise RuntimeError("stopped")
        return write(records, topic, *args, **options)

    with monkeypatch.context() as broken:
        broken.setattr(numbers, "start_topic_writer", only_json)
        with pytest.raises(RuntimeError, match="stopped"):
            numbers.publish_numbers(spark, source, tmp_dir)
    for _ in range(2):
        numbers.publish_numbers(spark, source, tmp_dir)
    got = numbers.published_numbers(spark, tmp_dir).collect()
    want = sorted((r.request_id, r.nr) for r in requests.number_request_publish(spark, small_dir).where("error is null").collect())
    for topic in (numbers.JSON_TOPIC, numbers.BINARY_TOPIC):
        held = [r for r in got if r.topic == topic]
        assert sorted((r.request_id, r.nr) for r in held) == want
        assert len({r.partition for r in held}) == 1 and offsets_are_dense(held) and {r.key for r in held} == {"number"}


def test_command_service_goes_on_after_a_stop(spark, small_dir, tmp_dir):
    known, log = read(spark, small_dir, "person_journal"), read(spark, small_dir, "person_commands")
    source, cuts = os.path.join(tmp_dir, "commands"), log.approxQuantile("seq_nr", [0.3, 0.7], 0.0)
    for low, high in zip([-1, *cuts], [*cuts, 2 ** 62]):
        log.where((F.col("seq_nr") > low) & (F.col("seq_nr") <= high)).coalesce(1).write.mode("append").parquet(source)
        states = commands.run_service(spark, source, known, tmp_dir, files_per_batch=1)
    decisions = commands.read_decisions(spark, os.path.join(tmp_dir, "decisions"))
    want = journal.decide_commands(log, known, 0)
    assert rows_of(decisions.select("seq_nr", "accepted", "reason")) == rows_of(want.select("seq_nr", "accepted", "reason"))

    last = known.agg(F.max("ordering")).first()[0]
    events = commands.decided_events(decisions, last).orderBy("ordering").collect()
    accepted = [r for r in want.orderBy("seq_nr").collect() if r.accepted]
    assert [e.persistence_id for e in events] == [f"PersonEntity|{r.entity_id}" for r in accepted] and events[0].ordering > last
    published = read_topic(spark, os.path.join(tmp_dir, "person-created")).collect()
    assert sorted(r.source_id for r in published) == [e.ordering for e in events] and offsets_are_dense(published)

    got = {r.entity_id: r for r in states.collect()}
    assert all((got[r.entity_id].name, got[r.entity_id].age, got[r.entity_id].seq_nr) == (r.name, r.age, r.seq_nr) for r in accepted)
    assert set(got) == {r.entity_id for r in accepted} | {r.entity_id for r in journal.rebuild_state(known).select("entity_id").collect()}
    refused = collections.Counter(r.entity_id for r in want.where("not accepted").collect())
    assert all(r.rejected == refused[k] for k, r in got.items())


def test_commands_of_a_repeated_batch_count_once(spark, small_dir, tmp_dir):
    known, source = read(spark, small_dir, "person_journal"), os.path.join(small_dir, "person_commands.parque[t]")
    decisions, topic = os.path.join(tmp_dir, "decisions"), os.path.join(tmp_dir, "person-created")
    states = rows_of(commands.run_service(spark, source, known, tmp_dir))
    published = read_topic(spark, topic).count()
    # What a batch leaves that wrote its decisions, stopped and ran again.
    write_batch(commands.read_decisions(spark, decisions), decisions, 0)
    assert rows_of(commands.run_service(spark, source, known, tmp_dir)) == states
    assert read_topic(spark, topic).count() == published > 0


def test_users_own_logic_gives_the_same_episodes_in_batch_and_stream(spark, small_dir, tmp_dir):
    columns = ["key_bytes", "key", "partition", "offset", "ts", "value", "limit"]
    # A key at its limit, one without limit, and one whose single episode crosses many time slices.
    made_up = [(b"a", "a", 0, i, 60 * i, v, 5) for i, v in enumerate([6, 7, 5, 9, 4])] + [(b"b", "b", 0, 9, 0, 10, None)]
    made_up += [(b"c", "c", 1, i, 37 * i, 2 ** 53 + 1 + i % 3, 2 ** 53) for i in range(300)]
    rows = spark.createDataFrame(made_up, "key_bytes binary, key string, partition int, offset long, ts long, value long, limit long").withColumn(
        "ts", F.timestamp_seconds("ts"))
    wanted = episodes.breach_episodes(rows)
    found = {(r.key, r.offset, r.readings, r.peak, r.ended_at is None) for r in wanted.collect()}
    assert found == {("a", 0, 2, 7, False), ("a", 3, 1, 9, False), ("c", 0, 300, 2 ** 53 + 3, True)}

    step, finish = episodes.breach_rule()
    landed = governed_readings(read(spark, small_dir, "long_records")).select(*columns)
    assert rows_of(fold_keys(landed, ["key_bytes"], episodes.ORDER, step, finish, episodes.EPISODE)) == rows_of(episodes.breach_episodes(landed))

    source, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    for low, high in ((0, 3000), (3000, 10 ** 9)):
        rows.where((F.unix_seconds("ts") >= low) & (F.unix_seconds("ts") < high)).coalesce(1).write.mode("append").parquet(source)
        stream = fold_key_stream(spark.readStream.schema(rows.schema).parquet(source), ["key_bytes"], episodes.ORDER, step, episodes.EPISODE)
        jobs.start_query(stream.writeStream.format("parquet").option("path", out), os.path.join(tmp_dir, "ck"), True, None).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == rows_of(wanted.where("ended_at is not null"))


def test_late_records_split_their_period(spark, small_dir):
    messages = read(spark, small_dir, "person_messages")
    late = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)) == 0
    whole = person_versions.merge_history(None, messages)
    stored = person_versions.merge_history(None, messages.where(~late))
    for batch in (messages.where(late), messages.where(late)):
        stored = person_versions.merge_history(stored, batch)
    assert rows_of(stored.select(*whole.columns)) == rows_of(whole)
    current = person_versions.person_versions(whole).where("valid_to is null").select("key", "name", "age")
    assert rows_of(current) == rows_of(persons.person_latest_table(spark, small_dir).select("key", "name", "age"))


def test_applying_the_adult_changes_gives_the_adult_table(spark, small_dir):
    table = {}
    for r in person_versions.adult_person_changelog(spark, small_dir).orderBy("ts", "topic", "partition", "offset").collect():
        if r.deleted:
            del table[r.key]  # only a key that is there is withdrawn
        else:
            table[r.key] = (r.name, r.age)
    assert table == {r.key: (r.name, r.age) for r in persons.adult_person_table(spark, small_dir).collect()}


def test_a_second_run_adds_only_new_rejects(spark, small_dir, tmp_dir):
    requested, persons_, counters = (read(spark, small_dir, n) for n in ("create_requests", "person_messages", "counter_records"))
    table, middle = os.path.join(tmp_dir, "rejects"), requested.approxQuantile("request_id", [0.5], 0.0)[0]
    counts = []
    for part in (requested.where(F.col("request_id") <= middle), requested, requested):
        rejects.add_rejects(rejects.rejected_inputs(part, persons_, counters), table)
        counts.append(rejects.read_rejects(spark, table).count())
    assert counts[0] < counts[1] == counts[2]
    assert rows_of(rejects.read_rejects(spark, table)) == rows_of(rejects.rejected_inputs(requested, persons_, counters))


def test_huge_whole_numbers_are_out_of_range(spark):
    cases = {'{"nr":1e19}': "out_of_range", '{"nr":' + "7" * 42 + "}": "out_of_range", '{"nr":1.5e1}': None, '{"nr":1.25e1}': "wrong_type"}
    got = with_checked_record(spark.createDataFrame([(k,) for k in cases], "value string"), "value", [Field("nr", "long")])
    assert {r.value: r.error for r in got.collect()} == cases


def test_an_empty_last_line_is_a_line(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("a\n\nb\n\n\n")  # made up for the test
    jobs.start_line_ingest(spark, folder, os.path.join(tmp_dir, "ck"), os.path.join(tmp_dir, "out")).awaitTermination()
    want = ["a", "", "b", "", ""]
    assert [r.value for r in spark.read.parquet(os.path.join(tmp_dir, "out")).orderBy("line_no").collect()] == want
    assert [r.line for r in files.read_line_files(spark, folder).orderBy("line_no").collect()] == want


def test_nothing_of_a_deleted_person_is_left(spark, tmp_dir):
    import datetime as dt

    person = lambda i: f'{{"id":"{i}","name":"N","age":30}}'
    # Made-up records: a is deleted for good, b is created again, c was never deleted.
    held = [("a", person("a")), ("a", "not json"), ("c", person("a")), (None, person("a")), (None, '{"id":"a","age":"?"}'), ("a", None),
            ("b", person("b")), ("b", None), ("b", person("b")), ("c", person("c")), (None, "unreadable"), (None, None), ("A", person("a "))]
    rows = [("person-created-json", 0, i, k, v, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), None) for i, (k, v) in enumerate(held)]
    messages = spark.createDataFrame(rows + rows[:8], "topic string, partition int, offset long, key string, value string, timestamp timestamp, schema_id int")
    erasure.write_erased(messages, os.path.join(tmp_dir, "erased"))
    offsets = lambda name: sorted(r.offset for r in spark.read.parquet(os.path.join(tmp_dir, "erased", name)).collect())
    assert offsets("topics") == [5, 6, 7, 8, 9, 10, 11, 12]
    assert offsets("review") == [10]
    assert erasure.erase_deleted(messages.where("false")).count() == 0
