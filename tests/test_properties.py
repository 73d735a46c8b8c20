"""Property tests: generated inputs, checked against plain-Python versions of the same rules.

Each example is a batch of rows handled in one Spark job, so few examples cover many cases.
"""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keystream.functions.jsonfields import Field, with_checked_record
from keystream.operators.changelog import latest_by_key
from keystream.operators.joins import as_of_lookup, interval_join

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_scalar = st.one_of(
    st.none(), st.booleans(), st.text(max_size=5),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from([36.0, 36.5, 2147483647.0, 2147483648.0, -2147483648.0, 1e20]),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=2), st.integers(), max_size=1))
_MISSING = object()
_field = st.one_of(st.just(_MISSING), _scalar)


def _classify(body):
    """The record rules in plain Python: (error, name, age)."""
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    name, age = obj.get("name"), obj.get("age")
    if name is None or age is None:
        return "missing_field", None, None
    if not isinstance(name, str) or isinstance(age, bool) or not isinstance(age, (int, float)):
        return "wrong_type", None, None
    if isinstance(age, float) and (not math.isfinite(age) or age != math.floor(age)):
        return "wrong_type", None, None
    if not INT_MIN <= age <= INT_MAX:
        return "out_of_range", None, None
    return None, name, int(age)


@SETTINGS
@given(st.lists(st.tuples(_field, _field, st.booleans()), min_size=1, max_size=60))
def test_strict_json_check_matches_python(spark, rows):
    bodies = []
    for name, age, cut in rows:
        obj = {}
        if name is not _MISSING:
            obj["name"] = name
        if age is not _MISSING:
            obj["age"] = age
        text = json.dumps(obj, ensure_ascii=False)
        bodies.append(text[: len(text) // 2] if cut and len(text) > 2 else text)
        if cut and len(text) % 3 == 0:
            bodies[-1] = text + text  # two records fused on one line
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = with_checked_record(df, "body", [Field("name", "string"), Field("age", "int")]).orderBy("i").collect()
    for r, b in zip(out, bodies):
        assert (r.error, r.name, r.age) == _classify(b), b


_events = st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 120)), min_size=0, max_size=25)


def _ts(s):
    return T0 + dt.timedelta(seconds=s)


@SETTINGS
@given(_events, _events, st.sampled_from([5, 10, 30]))
def test_interval_join_matches_nested_loops(spark, left, right, within):
    l_df = spark.createDataFrame([(k, i, _ts(t)) for i, (k, t) in enumerate(left)], "key string, lo long, lts timestamp")
    r_df = spark.createDataFrame([(k, i, _ts(t)) for i, (k, t) in enumerate(right)], "key string, ro long, rts timestamp")
    pairs = {(k1, i, j) for i, (k1, t1) in enumerate(left) for j, (k2, t2) in enumerate(right)
             if k1 == k2 and abs(t1 - t2) <= within}
    lefts = {i for _, i, _ in pairs}
    rights = {j for _, _, j in pairs}
    want = {"inner": pairs,
            "left": pairs | {(k, i, None) for i, (k, _) in enumerate(left) if i not in lefts}}
    want["full_outer"] = want["left"] | {(k, None, j) for j, (k, _) in enumerate(right) if j not in rights}
    for how, expected in want.items():
        got = interval_join(l_df, r_df, "key", "lts", "rts", within, how, left_id=["lo"], right_id=["ro"])
        rows = [(r.key, r.lo, r.ro) for r in got.collect()]
        assert len(rows) == len(expected) and set(rows) == expected, how


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 300), st.one_of(st.none(), st.integers(0, 9))),
                max_size=25),
       st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 300)), min_size=1, max_size=25),
       st.sampled_from([1, 60, 3600]))
def test_as_of_lookup_matches_brute_force(spark, changes, stream, bucket):
    ch = spark.createDataFrame([(k, 0, i, _ts(t), v, v is None) for i, (k, t, v) in enumerate(changes)],
                               "key string, partition int, offset long, ts timestamp, v long, deleted boolean")
    sdf = spark.createDataFrame([(k, 1, i, _ts(t)) for i, (k, t) in enumerate(stream)],
                                "key string, partition int, offset long, ts timestamp")
    got = {r.offset: (r.current.v if r.current else None, r.current.deleted if r.current else None)
           for r in as_of_lookup(sdf, ch, "key", "ts", ["v", "deleted"], bucket_seconds=bucket).collect()}
    for i, (k, t) in enumerate(stream):
        before = [(ct, j, v) for j, (ck, ct, v) in enumerate(changes) if ck == k and ct <= t]
        if not before:
            assert got[i] == (None, None)
        else:
            _, _, v = max(before)
            assert got[i] == (v, v is None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 50), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=40))
def test_latest_by_key_matches_fold(spark, records):
    df = spark.createDataFrame([(k, t, i, v, v is None) for i, (k, t, v) in enumerate(records)],
                               "key string, t long, o long, v long, deleted boolean")
    state = {}
    for i, (k, t, v) in sorted(enumerate(records), key=lambda x: (x[1][1], x[0])):
        if v is None:
            state.pop(k, None)
        else:
            state[k] = v
    got = {r.key: r.v for r in latest_by_key(df, "key", ["t", "o"], ["v"]).collect()}
    assert got == state


def _classify_person(body):
    """The person record rules in plain Python: (error, id, name, age, married, children)."""
    try:
        obj = json.loads(body)
    except ValueError:
        return ("malformed",) + (None,) * 5
    if not isinstance(obj, dict):
        return ("malformed",) + (None,) * 5

    def is_int(v):
        return not isinstance(v, bool) and (isinstance(v, int) or (isinstance(v, float) and math.isfinite(v)
                                                                   and v == math.floor(v)))
    if any(obj.get(k) is None for k in ("id", "name", "age")):
        return ("missing_field",) + (None,) * 5
    wrong = (not isinstance(obj["id"], str) or not isinstance(obj["name"], str) or not is_int(obj["age"])
             or ("married" in obj and obj["married"] is not None and not isinstance(obj["married"], bool))
             or ("children" in obj and not is_int(obj["children"])))
    if wrong:
        return ("wrong_type",) + (None,) * 5
    if not INT_MIN <= obj["age"] <= INT_MAX or ("children" in obj and not INT_MIN <= obj["children"] <= INT_MAX):
        return ("out_of_range",) + (None,) * 5
    return (None, obj["id"], obj["name"], int(obj["age"]), obj.get("married"), int(obj.get("children", 0)))


@SETTINGS
@given(st.lists(st.tuples(_field, _field, _field, _field, _field), min_size=1, max_size=50))
def test_person_record_check_matches_python(spark, rows):
    from keystream.plans.persons import checked_persons
    bodies = []
    for values in rows:
        obj = {k: v for k, v in zip(("id", "name", "age", "married", "children"), values) if v is not _MISSING}
        bodies.append(json.dumps(obj, ensure_ascii=False))
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, value string")
    out = checked_persons(df).orderBy("i").collect()
    for r, b in zip(out, bodies):
        assert (r.error, r.id, r.name, r.age, r.married, r.children) == _classify_person(b), b


@SETTINGS
@given(st.lists(st.one_of(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
                          st.builds(lambda t, n: t / n, st.integers(-(2**40), 2**40), st.integers(1, 10**6))),
                min_size=1, max_size=80))
def test_average_text_is_plain_decimal_that_parses_back(spark, values):
    from keystream.operators.aggregate import double_text
    df = spark.createDataFrame([(float(v),) for v in values], "avg double")
    for r in df.select("avg", double_text("avg").alias("t")).collect():
        assert "e" not in r.t.lower() and float(r.t) == r.avg, (r.avg, r.t)
