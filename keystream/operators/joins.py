"""Joins on the record key: table-table, interval stream-stream and as-of stream-table.

The interval join adds a time bucket to the join key, so a hot key is split by time and only
records whose buckets can match are compared. Each left record sits in exactly one bucket and
each right record is copied into the buckets its interval touches, which makes every pair meet
exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystream.operators.ordered import last_non_null_before, time_buckets
from keystream.session import materialize


def table_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins two current tables on their key; ``how`` is inner, left or full_outer.

    Both sides hold one row per key, so neither grows with the record count; the sort-merge join
    shuffles only current keys and AQE turns it into a broadcast when a side proves small.
    """
    if how not in ("inner", "left", "full_outer"):
        raise ValueError(how)
    if how == "full_outer":
        l, r = left.withColumnRenamed(key, "__lk"), right.withColumnRenamed(key, "__rk")
        j = l.join(r, F.col("__lk") == F.col("__rk"), "full_outer")
        return j.withColumn(key, F.coalesce("__lk", "__rk")).drop("__lk", "__rk")
    return left.join(right, on=key, how=how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  within_seconds: int, how: str = "inner",
                  left_id: Sequence[str] = (), right_id: Sequence[str] = ()) -> DataFrame:
    """Pairs left and right records with equal keys whose timestamps differ by at most
    ``within_seconds`` (bounds included).

    Columns of ``left`` and ``right`` must be distinct apart from ``key``. For outer joins,
    ``left_id`` / ``right_id`` name the columns identifying a record; unmatched records are found
    by anti-joining the pairs on them and are emitted once, with the other side null.
    """
    width = int(within_seconds)
    if how != "inner":
        # Outer joins read each input twice (for the pairs and for its unmatched records).
        left, right = materialize(left), materialize(right)
    lb = left.withColumn("__bucket", time_buckets(left_ts, width)[0])
    # Buckets touched by [ts - width, ts + width]: from bucket(ts - width) to bucket(ts + width).
    lo = F.floor((F.unix_micros(right_ts) - F.lit(width * 1_000_000)) / F.lit(width * 1_000_000)).cast("long")
    hi = F.floor((F.unix_micros(right_ts) + F.lit(width * 1_000_000)) / F.lit(width * 1_000_000)).cast("long")
    rb = right.withColumn("__bucket", F.explode(F.sequence(lo, hi)))
    rb = rb.withColumnRenamed(key, "__rkey")
    cond = ((F.col(key) == F.col("__rkey")) & (F.col("__bucket_l") == F.col("__bucket"))
            & (F.abs(F.unix_micros(left_ts) - F.unix_micros(right_ts)) <= F.lit(width * 1_000_000)))
    pairs = (lb.withColumnRenamed("__bucket", "__bucket_l")
             .join(rb, cond, "inner").drop("__bucket_l", "__bucket", "__rkey"))
    if how == "inner":
        return pairs
    out = pairs
    right_cols = [c for c in right.columns if c != key]
    left_cols = [c for c in left.columns if c != key]
    if how in ("left", "full_outer"):
        lone = left.join(pairs.select(*left_id).distinct(), on=list(left_id), how="left_anti")
        out = out.unionByName(lone.select(*left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                                           for c in right_cols]))
    if how == "full_outer":
        rone = right.join(pairs.select(*right_id).distinct(), on=list(right_id), how="left_anti")
        out = out.unionByName(rone.select(key, *[F.lit(None).cast(left.schema[c].dataType).alias(c)
                                                 for c in left_cols], *right_cols))
    return out


def as_of_lookup(stream: DataFrame, changes: DataFrame, key: str, ts: str,
                 change_cols: Sequence[str], order_tail: Sequence[str] = ("partition", "offset"),
                 bucket_seconds: int = 60) -> DataFrame:
    """Attaches to every stream row the table change that was current for its key at its time.

    The governing change is the key's latest change with timestamp <= the row's, ordered by
    (ts, *order_tail); a change at the same timestamp counts. ``changes`` rows carry
    ``change_cols`` (which may describe a delete); the stream row gets them in a struct column
    ``current``, null when no change came before. Rows of both sides are interleaved per key and
    time bucket, and earlier buckets pass on their last change through a small table.
    """
    s_cols = stream.columns
    change = F.struct(*[F.col(c) for c in change_cols])
    s = stream.select(*[F.col(c) for c in s_cols],
                      F.lit(1).alias("__side"),
                      F.lit(None).cast(changes.select(change.alias("c")).schema["c"].dataType).alias("__change"))
    c = changes.select(*[(F.col(col) if col in (key, ts) or col in order_tail else F.lit(None).cast(stream.schema[col].dataType)).alias(col)
                         for col in s_cols],
                       F.lit(0).alias("__side"), change.alias("__change"))
    both = s.unionByName(c)
    order = [ts, "__side", *order_tail]
    out = last_non_null_before(both, [key], order, time_buckets(ts, bucket_seconds), "__change", "current")
    return out.where(F.col("__side") == 1).drop("__side", "__change")
