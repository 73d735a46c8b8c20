"""Enrichment by remote calls: one call per record, made on the executors.

Each task runs its batch of records through a caller-supplied ``fetch(request) -> str`` function
on a bounded thread pool, so calls overlap within a task while the number in flight per task stays
fixed. Calls are not retried: by default a failure fails the task (Spark then retries the task,
so calls are at-least-once); with ``error_col`` the failure text is kept in that column instead.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def remote_enrich(df: DataFrame, request_col: str, fetch: Callable[[str], str], out_col: str = "body",
                  max_in_flight: int = 1, error_col: str | None = None) -> DataFrame:
    """Adds ``out_col`` holding ``fetch(request)`` for every row (null request: null body)."""
    fields = list(df.schema.fields) + [T.StructField(out_col, T.StringType())]
    if error_col:
        fields.append(T.StructField(error_col, T.StringType()))
    schema = T.StructType(fields)
    workers = max(1, int(max_in_flight))

    def call(req):
        if req is None:
            return None, None
        try:
            return fetch(req), None
        except Exception as e:
            if not error_col:
                raise
            return None, f"{type(e).__name__}: {e}"

    def run(batches):
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for pdf in batches:
                results = list(pool.map(call, pdf[request_col].tolist()))
                pdf[out_col] = [r[0] for r in results]
                if error_col:
                    pdf[error_col] = [r[1] for r in results]
                yield pdf

    return df.mapInPandas(run, schema)
