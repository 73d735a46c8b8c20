"""Order-dependent computations per group that stay spread out when one group is huge.

A window over a whole key puts all of that key's rows into one task. A key may hold a third of
all rows, so these helpers split each group into buckets whose order agrees with the row order
(an offset range within a partition, or a time slice). Each bucket is handled by its own window;
a small per-bucket table carries what earlier buckets contribute (a count, a sum, a maximum, a
last value) and is joined back on (group, bucket). No task ever holds more than one bucket of a
group plus one row per bucket of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystream.session import materialize

# Offsets per bucket when ordering by (partition, offset): a bucket holds at most this many rows
# of one group, since offsets are unique within a partition.
DEFAULT_OFFSET_BUCKET = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_buckets(width: int = DEFAULT_OFFSET_BUCKET) -> list[Column]:
    """Bucket columns for (partition, offset) order."""
    return [F.col("partition"), F.floor(F.col("offset") / F.lit(int(width))).cast("long")]


def time_buckets(ts: str, seconds: int) -> list[Column]:
    """Bucket columns for an order that starts with the timestamp ``ts``."""
    return [F.floor(F.unix_micros(F.col(ts)) / F.lit(int(seconds) * 1_000_000)).cast("long")]


_AGG = {
    "count": lambda c: F.count(c),
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
}


def _merge(kind: str, pre: Column, inner: Column) -> Column:
    if kind == "count":
        return F.coalesce(pre, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if kind == "sum":
        return F.when(pre.isNull(), inner).when(inner.isNull(), pre).otherwise(pre + inner)
    if kind == "max":
        return F.greatest(pre, inner)
    if kind == "min":
        return F.least(pre, inner)
    raise ValueError(kind)


def _prefix(kind: str) -> str:
    # How bucket totals combine across earlier buckets.
    return {"count": "sum", "sum": "sum", "max": "max", "min": "min"}[kind]


def _with_buckets(df: DataFrame, buckets: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    """The input with its bucket columns, computed once: both the per-bucket windows and the
    per-bucket carry table read it."""
    names = [f"__b{i}" for i in range(len(buckets))]
    return materialize(df.withColumns(dict(zip(names, buckets)))), names


def running_aggregates(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                       buckets: Sequence[Column], aggs: dict[str, tuple[str, str | Column]],
                       inclusive: bool = True) -> DataFrame:
    """Adds, per row, aggregates over the rows of its group that come before it in ``order``
    (and the row itself when ``inclusive``).

    ``aggs`` maps an output name to (kind, column), kind being count, sum, max or min. Group
    columns must not be null. ``buckets`` must be non-decreasing in ``order`` within a group.
    """
    d, bnames = _with_buckets(df, buckets)
    part = list(group) + bnames
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*[_col(o) for o in order]).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumns({f"__in_{n}": _AGG[k](_col(c)).over(w_in) for n, (k, c) in aggs.items()})

    totals = d.groupBy(*part).agg(*[_AGG[k](_col(c)).alias(f"__bt_{n}") for n, (k, c) in aggs.items()])
    w_b = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*part, *[_AGG[_prefix(k)](F.col(f"__bt_{n}")).over(w_b).alias(f"__pre_{n}")
                                    for n, (k, _) in aggs.items()])
    out = d.join(totals, on=part, how="inner")
    out = out.withColumns({n: _merge(k, F.col(f"__pre_{n}"), F.col(f"__in_{n}")) for n, (k, _) in aggs.items()})
    return out.drop(*bnames, *[f"__in_{n}" for n in aggs], *[f"__pre_{n}" for n in aggs])


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                      buckets: Sequence[Column], name: str = "n", start: int = 1) -> DataFrame:
    """Numbers each group's rows in ``order`` from ``start`` without gaps."""
    out = running_aggregates(df, group, order, buckets, {name: ("count", F.lit(1))}, inclusive=True)
    return out.withColumn(name, (F.col(name) + F.lit(start - 1)).cast("long"))


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                   buckets: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds the ``value`` of the previous row of the group in ``order`` (null for the first)."""
    d, bnames = _with_buckets(df, buckets)
    part = list(group) + bnames
    ocols = [_col(o) for o in order]
    w = Window.partitionBy(*part).orderBy(*ocols)
    d = d.withColumns({"__rn": F.row_number().over(w), "__lag": F.lag(F.col(value)).over(w)})
    last = d.groupBy(*part).agg(F.max_by(F.col(value), F.struct(*ocols)).alias("__last"))
    w_b = Window.partitionBy(*group).orderBy(*bnames)
    last = last.select(*part, F.lag("__last").over(w_b).alias("__prev_bucket_last"))
    out = d.join(last, on=part, how="inner")
    out = out.withColumn(name, F.when(F.col("__rn") == 1, F.col("__prev_bucket_last")).otherwise(F.col("__lag")))
    return out.drop(*bnames, "__rn", "__lag", "__prev_bucket_last")


def last_non_null_before(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                         buckets: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds the last non-null ``value`` of the group up to and including this row in ``order``.

    The as-of lookup: rows carrying a change have ``value`` set, the others look back to it.
    """
    d, bnames = _with_buckets(df, buckets)
    part = list(group) + bnames
    ocols = [_col(o) for o in order]
    w_in = Window.partitionBy(*part).orderBy(*ocols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__in_last", F.last(F.col(value), ignorenulls=True).over(w_in))
    # max_by skips rows whose ordering is null, so only rows with a value compete.
    bl = d.groupBy(*part).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*ocols))).alias("__bucket_last"))
    w_b = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    bl = bl.select(*part, F.last("__bucket_last", ignorenulls=True).over(w_b).alias("__pre_last"))
    out = d.join(bl, on=part, how="inner")
    out = out.withColumn(name, F.coalesce(F.col("__in_last"), F.col("__pre_last")))
    return out.drop(*bnames, "__in_last", "__pre_last")
