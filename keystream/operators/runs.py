"""Per-key logic over records in order: runs of consecutive records, and folds with a state of the user's own."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keystream.operators.ordered import running_aggregates

#: state, record -> state, output rows. The state is None before a key's first record and may be anything that pickles.
Step = Callable[[object, object], tuple[object, list[tuple]]]
#: state -> output rows that a key still owes when its records end.
Finish = Callable[[object], list[tuple]]


def group_runs(rows: DataFrame, group: Sequence[str], order: Sequence[str], buckets: Sequence[Column], inside: Column) -> GroupedData:
    """Groups each longest run of consecutive rows of ``group`` for which ``inside`` holds, with the row that ends it.

    A run is known by how many rows outside came before it, counted over buckets (see ``operators.ordered``), so one
    that crosses many buckets, or a key that holds most rows, needs no task of its own. Rows outside that end no run form
    groups by themselves.
    """
    outside = F.when(~F.coalesce(inside, F.lit(False)), 1)
    numbered = running_aggregates(rows, group, order, buckets, {"_run": ("count", outside)}, inclusive=False)
    return numbered.groupBy(*group, "_run")


def fold_keys(rows: DataFrame, group: Sequence[str], order: Sequence[str], step: Step, finish: Finish, schema: str) -> DataFrame:
    """Runs ``step`` over each key's rows in order and returns what it and ``finish`` put out.

    Rows stream through the state, so memory holds one key's state and never its rows. A key's rows need one task all
    the same; for logic that aggregates can express, ``group_runs`` spreads a hot key. Both functions should be closures
    or lie in a module that executors have.
    """
    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        key, state, begun = None, None, False
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                its = tuple(getattr(row, g) for g in group)
                if begun and its != key:
                    found += finish(state)
                    state = None
                key, begun = its, True
                state, out = step(state, row)
                found += out
            yield pd.DataFrame(found, columns=fields, dtype=object)
        if begun:
            yield pd.DataFrame(finish(state), columns=fields, dtype=object)

    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    return rows.repartition(*group).sortWithinPartitions(*group, *order).mapInPandas(run, schema)


def fold_key_stream(rows: DataFrame, group: Sequence[str], order: Sequence[str], step: Step, schema: str) -> DataFrame:
    """``fold_keys`` over a stream: each key keeps its state between batches. The stream has no end, so there is no finish.

    A key's rows of one batch are sorted in memory; bound the batches. Records must arrive in order from batch to batch.
    """
    def run(key: tuple, chunks: Iterator, state) -> Iterator:
        import pandas as pd

        held, found = pickle.loads(state.get[0]) if state.exists else None, []
        for row in pd.concat(list(chunks), ignore_index=True).sort_values(list(order)).itertuples(index=False):
            held, out = step(held, row)
            found += out
        state.update((pickle.dumps(held),))
        yield pd.DataFrame(found, columns=fields, dtype=object)

    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    return rows.groupBy(*group).applyInPandasWithState(run, schema, "state binary", "append", GroupStateTimeout.NoTimeout)
