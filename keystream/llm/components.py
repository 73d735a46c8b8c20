"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystream.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id by links (a, b): columns id and component.

    Each step links every id's larger neighbours, then its smaller ones, to the smallest one
    it knows, until all links end at their component's smallest id. Ids without a link aren't returned.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        after = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                            .union(lowest.select("a", "m")).distinct())
        sums = [e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for e in (edges, after)]
        edges = after
        if sums[0] == sums[1]:
            break
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct())
