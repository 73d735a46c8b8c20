"""Jobs over the small tables with nulls, repeated rows and repeated keys agree with the reference SQL."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from test_reference_sql import JOBS
from keystream.plans.oracles import ORACLE_SQL

SELECTED = ["long_window_averages", "late_window_revisions", "limit_table_join_outer", "limit_stream_join_outer",
            "reading_limit_lookup", "redelivered_record_dedup", "number_running_sums", "topic_typed_scan",
            "person_latest_table", "person_changelog_project", "request_outcome_hourly", "exported_line_parse",
            "person_command_handling", "long_value_changes", "record_lateness_profile"]


@pytest.mark.parametrize("name", SELECTED)
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    con = duck(odd)
    cols, got = spark_rows(JOBS[name](spark, odd))
    want = duck_rows(con, ORACLE_SQL[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
