"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from keystream.plans import (counters, database, episodes, erasure, files, journal, longs, person_versions, persons, rejects,
                             requests, topics)
from keystream.plans.oracles import ORACLE_SQL

JOBS = {}
for mod in (longs, counters, requests, persons, journal, files, database, topics, episodes, person_versions, rejects, erasure):
    for name in ORACLE_SQL:
        if hasattr(mod, name):
            JOBS[name] = getattr(mod, name)


def test_every_reference_sql_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    con = duck(small_dir)
    cols, got = spark_rows(JOBS[name](spark, small_dir))
    want = duck_rows(con, ORACLE_SQL[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
    assert len(got) == len(want)
