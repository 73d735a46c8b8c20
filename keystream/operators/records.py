"""Record-at-a-time operators over keyed records, as Column expressions Catalyst can see."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def map_values(df: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    """Replaces or adds value columns; the key and envelope stay."""
    return df.withColumns(mapping)


def map_records(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Builds new records from whole input records."""
    return df.select(*cols)


def select_key(df: DataFrame, key: Column | None, name: str = "key") -> DataFrame:
    """Sets the key from an expression; ``None`` makes the records keyless."""
    return df.withColumn(name, key if key is not None else F.lit(None).cast("string"))


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keeps records whose predicate is true (null counts as false)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def filter_not(df: DataFrame, predicate: Column) -> DataFrame:
    """Keeps exactly the records ``filter_records`` drops, including those whose predicate is null."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def partition_by_key(df: DataFrame, num_partitions: int, key: str = "key",
                     order: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Sends equal keys to one partition, rows ordered within it, as key-based joins and per-key
    processing require."""
    return df.repartition(int(num_partitions), F.col(key)).sortWithinPartitions(key, *order)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenates inputs by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def take_first(df: DataFrame, n: int, group: Sequence[str] = ("topic", "partition"),
               order: Sequence[str] = ("offset",)) -> DataFrame:
    """The first ``n`` records of each group by ``order``; each task cuts its groups to ``n`` rows
    before the shuffle, so a large group sends only ``n`` rows per task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= int(n)).drop("__rn")


def indexed_records(spark, n: int, num_partitions: int | None = None, start: int = 0) -> DataFrame:
    """``n`` rows numbered from ``start`` in column ``i``, generated in parallel on the executors."""
    return spark.range(int(start), int(start) + int(n), 1, num_partitions).withColumnRenamed("id", "i")
