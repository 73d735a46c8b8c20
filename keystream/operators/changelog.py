"""Changelog streams read as tables.

A changelog record sets its key's value, or deletes the key when it is a tombstone. The table is
the newest applied record per key. ``max_by`` over an order struct is a built-in aggregate with a
map-side partial step, so a hot key does not gather its records into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by_key(changes: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  payload: Sequence[str], deleted: str = "deleted", keep_deleted: bool = False,
                  applies: Column | None = None) -> DataFrame:
    """The current row of every key: the payload of its newest record by ``order``.

    Keys whose newest record is a delete are dropped unless ``keep_deleted`` (then the ``deleted``
    flag and the order columns stay, so a later merge can refuse older records). ``applies``
    marks the records that count; the others are skipped inside the aggregate (``max_by`` ignores
    rows whose ordering is null), so no filter is pushed below an expensive projection.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordering = F.struct(*[F.col(o) for o in order])
    if applies is not None:
        ordering = F.when(applies, ordering)
    newest = F.max_by(F.struct(*[F.col(c) for c in list(payload) + list(order) + [deleted]]), ordering)
    t = (changes.where(F.col(keys[0]).isNotNull())
         .groupBy(*keys).agg(newest.alias("__r"))
         .where(F.col("__r").isNotNull())
         .select(*keys, "__r.*"))
    if not keep_deleted:
        t = t.where(~F.col(deleted)).drop(deleted)
    return t


def table_filter(table: DataFrame, predicate: Column) -> DataFrame:
    """Filters the current table: a key whose newest value fails is absent even if an older one
    passed. Null predicates count as failing."""
    return table.where(F.coalesce(predicate, F.lit(False)))


def filter_changelog(changes: DataFrame, predicate: Column, deleted: str = "deleted") -> DataFrame:
    """A changelog of the filtered table: records that fail become deletes instead of vanishing,
    so a key leaves the table when its newest value fails."""
    passes = F.coalesce(predicate, F.lit(False))
    return changes.withColumn(deleted, F.col(deleted) | ~passes)


def map_table_values(changes: DataFrame, mapping: dict[str, Column], deleted: str = "deleted") -> DataFrame:
    """Maps each change's value; deletes pass through with null values."""
    return changes.withColumns({k: F.when(~F.col(deleted), v) for k, v in mapping.items()})


def regroup_count(table: DataFrame, by: str | Column, name: str = "n") -> DataFrame:
    """Counts the current table's keys by a column of their newest value (null is its own group)."""
    return table.groupBy(_col(by)).agg(F.count(F.lit(1)).alias(name))


def merge_into(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[str],
               payload: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Merges a batch of changelog records into a stored table that keeps tombstones.

    The stored table has one row per key ever seen: payload, order columns and ``deleted``. A key's
    row is replaced only by a record with a higher order, so a late older record never overwrites
    a newer one or revives a deleted key, and merging the same batch twice changes nothing.
    """
    cols = [key] + list(payload) + list(order) + [deleted]
    both = stored.select(*cols).unionByName(batch.select(*cols))
    return latest_by_key(both, key, order, payload, deleted, keep_deleted=True).select(*cols)
