"""Filter interaction audit: what each filter removes, and what it would have removed, in every order of filters."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystream.llm.text import WHITE, let

#: The filters of documents, in the order of their bits in a mask of failures.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself; null counts as empty.

    Bit 0: under 200 words. Bit 1: under half of the words are distinct. Bit 2: capitals from A to Z are over 2 %
    of the characters. Bit 3: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    # Splitting at one character takes a third of the time that a pattern takes; most texts have no other white space.
    plain = F.when(text.rlike("[\\t\\x0b\\f\\r]"), F.translate(text, WHITE[1:], " " * 5)).otherwise(F.replace(text, F.lit("\n"), F.lit(" ")))
    few = let(F.array_remove(F.split(plain, " "), ""), lambda w: F.when(F.size(w) < 200, 1).otherwise(0) + F.when(
        100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 2).otherwise(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return few + F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part (the source), mask of failed filters, and labels: part, mask, n, good, toxic.

    Bit 4 is set for a text equal to that of a smaller doc_id anywhere in the table; of rows equal in both, one
    is spared. Copies are counted together before they meet, so that a text copied very often stays a few rows.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    seen = docs.select(F.col("doc_id").alias("_doc"), F.coalesce("source", F.lit("")).alias("part"), text_failures(F.col("text")).alias("mask"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    known = seen.join(marks, F.col("_doc") == F.col("_id"), "left")
    alike = known.groupBy("digest", "part", "mask", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).agg(
        F.count("*").alias("n"), F.min(F.coalesce("_doc", F.lit(2 ** 63 - 1))).alias("first"))
    # The first row of each digest holds the text's first document. A digest has a few rows for each source at most.
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "good", "toxic"))
    spared = alike.withColumn("spared", (place == 1).cast("int"))
    split = F.array(F.struct("mask", F.col("spared").cast("long").alias("n")),
                    F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("spared")).alias("n")))
    return (spared.select("part", "good", "toxic", F.inline(split)).where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def _steps(cell: Column, order: Column) -> Column:
    """What a cell of documents adds to the counts of each filter when the filters run in ``order``."""
    none = F.lit(0).cast("long")

    def step(done: Column, bit: Column) -> Column:
        fails, alive = cell["mask"].bitwiseAND(bit) != 0, done["alive"]
        gone = alive & fails
        counts = F.struct(
            F.when(alive & ~fails, cell["n"]).otherwise(none).alias("kept"), F.when(gone, cell["n"]).otherwise(none).alias("removed"),
            F.when(~alive & fails, cell["n"]).otherwise(none).alias("redundant"),
            F.when(cell["mask"] == bit, cell["n"]).otherwise(none).alias("unique_fails"),
            F.when(gone, cell["good"]).otherwise(none).alias("good_lost"), F.when(gone, cell["toxic"]).otherwise(none).alias("toxic_lost"))
        return F.struct((alive & ~fails).alias("alive"), F.concat(done["steps"], F.array(counts)).alias("steps"))

    kind = "array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(True).alias("alive"), F.array().cast(kind).alias("steps"))
    return F.aggregate(order, start, step, lambda done: done["steps"])


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts per part, order of the filters and step, from cells (part, mask, n, good, toxic): see ``COUNTS``.

    Each cell is folded over the array of all orders; the cells of a part, at most one for each mask, are added up
    element by element. ``shapley`` is what a step's filter removes, summed over all orders. Needs a few filters
    only, as all their orders are tried.
    """
    orders = list(permutations(range(len(filters))))
    bits = F.lit([[1 << f for f in order] for order in orders])
    folded = lambda cell: F.flatten(F.transform(bits, lambda order: _steps(cell, order)))
    add = lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS])
    merged = F.aggregate(F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0))), folded(F.col("cells")[0]),
                         lambda total, cell: F.zip_with(total, folded(cell), add))
    names = F.lit(["".join(filters[f] for f in order) for order in orders])
    steps = (cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
             .select("part", F.posexplode(merged).alias("at", "counts"))
             .select("part", F.get(names, F.floor(F.col("at") / len(filters)).cast("int")).alias("filter_order"),
                     (F.col("at") % len(filters) + 1).alias("step"), "counts.*"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    removed = steps.groupBy(F.col("part").alias("_part"), letter.alias("_letter")).agg(F.sum("removed").alias("shapley"))
    return steps.join(removed, (F.col("part") == F.col("_part")) & (letter == F.col("_letter"))).drop("_part", "_letter")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audits the filters of documents (doc_id, text, source) with labels (doc_id, quality, toxic).

    Null texts and sources are empty; a null doc_id counts as the largest; other columns are ignored; documents
    without a label are neither good nor toxic; an empty table gives no row.
    """
    return audit_orders(failure_cells(docs, labels))


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions of five document filters, by source."""
    return filter_interactions(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
