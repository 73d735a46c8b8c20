"""Values near the edges of the record checks and of long arithmetic. All rows are made up for the tests."""

import pandas as pd
from pyspark.sql import functions as F

from keystream.functions.jsonfields import Field, with_checked_record
from keystream.plans.files import strip_cr
from keystream.streaming.stateful import _value_changes_fn


def test_only_exact_single_records_pass(spark):
    cases = {'{"nr":1}': True, '{"nr": 1e2}': True, '{"nr": 1e-20}': False, '{"nr":1},{"nr":2}]': False,
             '{"nr":1},0]zzz': False, '{"nr":1}{"nr":2}': False, '{"nr": 1.5}': False, '{"nr": 9223372036854775808}': False}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = with_checked_record(df, "value", [Field("nr", "long")])
    assert {r.value: r.error is None for r in got.collect()} == cases


def test_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in df.select(strip_cr("line")).collect()] == ["a\r", "a", "a"]


def test_value_changes_keep_longs_exact():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    big, state = 2 ** 53, State()
    rows = lambda at, values: pd.DataFrame({"partition": 0, "offset": range(at, at + len(values)), "key": "k", "ts": 0, "value": values})
    first = pd.concat(_value_changes_fn()(("k",), [rows(0, [big, big + 1, big + 1])], state))
    then = pd.concat(_value_changes_fn()(("k",), [rows(3, [big + 1, big + 2])], state))
    assert first["value"].tolist() == [big, big + 1] and first["prev_value"].isna().tolist() == [True, False]
    assert then["prev_value"].tolist() == [big + 1]
