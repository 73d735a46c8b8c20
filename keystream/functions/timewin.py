"""Epoch-aligned tumbling windows and time conversions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the [start, start + size) window holding ``ts``, aligned to the epoch in UTC."""
    return F.window(_c(ts), f"{int(seconds)} seconds").start


def bucket_of(ts: Column | str, seconds: int) -> Column:
    """Index of the epoch-aligned time bucket of ``ts`` (a long), for splitting hot keys by time."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(int(seconds) * 1_000_000)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(_c(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    return F.timestamp_millis(_c(ms))
