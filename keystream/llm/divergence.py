"""Source divergence audit: how far the term frequencies of a language's sources lie apart, and by which terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystream.session import materialize

#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 30
#: Terms of a group reported beside the pairs.
TOP_TERMS = 50
#: Frequencies are whole numbers: parts of this one, plus 1. Every term counts this much more often than it was seen.
UNIT, EXTRA = 1_000_000_000, 5
#: Sums of terms that a task holds before it hands them on.
MAX_TERMS = 500_000
#: Terms compared at once by a task.
BLOCK_TERMS = 4096


def group_counts(docs: DataFrame, min_documents: int, max_terms: int = MAX_TERMS) -> DataFrame:
    """How often each group holds each kept term of its language: lang, source, slot (the term's number), term, count.

    ``docs`` has lang, source and text. Terms are maximal runs of letters from A to Z, lowered, and of characters beyond
    ASCII. Every task adds up the terms of its documents by group and hands on its sums whenever they hold ``max_terms``
    entries. A term is kept if ``min_documents`` documents of its language hold it.
    """
    # Lowers A to Z and blanks all other ASCII characters but letters; the bytes of characters beyond ASCII stay.
    table = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = {}, 0

        def sums() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in groups.items():
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(list(counts.values()), pa.int64()), pa.array([documents[t] for t in counts], pa.int64())],
                    ["lang", "source", "term", "count", "documents"])

        for batch in batches:
            for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
                counts, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                terms, before = text.encode().translate(table).split(), len(counts)
                counts.update(terms)
                documents.update(set(terms))
                held += len(counts) - before
                if held >= max_terms:
                    yield from sums()
                    groups, held = {}, 0
        yield from sums()

    summed = materialize(
        docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    kept = (summed.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
            .select("lang", "term", F.monotonically_increasing_id().alias("slot")))
    return summed.drop("documents").join(materialize(kept), ["lang", "term"]).select("lang", "source", "slot", "term", "count")


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + EXTRA) / (total + EXTRA * terms)), exact for all longs."""
    wide = lambda c, digits: c.cast(f"decimal({digits},0)")
    over = wide(count + EXTRA, 19) * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", over, wide(total + EXTRA * terms, 20)) + 1


def pair_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum over a language's terms of the difference of two sources' frequencies: lang, source, item, value.

    Terms are dealt to blocks. A block gets each source's frequencies of the terms it has and the one frequency of all
    others, and adds up the differences of all pairs.
    """
    blocks = counts.select("lang", F.floor(F.col("slot") / BLOCK_TERMS).alias("block")).distinct()
    # A language without terms still has its pairs, at distance 0.
    everywhere = blocks.union(groups.select("lang", F.lit(-1).cast("long"))).distinct()
    held = counts.groupBy("lang", "source", F.floor(F.col("slot") / BLOCK_TERMS).alias("block")).agg(
        F.collect_list(F.struct("slot", "p")).alias("terms"))
    rows = (groups.select("lang", "source", "none").join(everywhere, "lang").join(held, ["lang", "source", "block"], "left")
            .select("lang", "source", "block", "none", F.col("terms.slot").alias("slots"), F.col("terms.p").alias("ps")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        slots = np.unique(np.concatenate([np.empty(0, "i8"), *(s for s in rows["slots"] if s is not None)]))
        table = np.repeat(rows["none"].to_numpy("i8")[:, None], len(slots), 1)
        for i, (s, p) in enumerate(zip(rows["slots"], rows["ps"])):
            if s is not None:
                table[i, np.searchsorted(slots, s)] = p
        names, found = rows["source"].to_numpy(object), []
        for i in range(len(rows)):
            other = np.arange(len(rows)) != i
            found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[i], "item": names[other],
                                       "value": np.abs(table[other] - table[i]).sum(1)}))
        return pd.concat(found)

    kind = "lang string, source string, item string, value long"
    return rows.groupBy("lang", "block").applyInPandas(compare, kind).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compares the sources of each language by the frequencies of its terms: lang, source, part, item, value, rank.

    Part ``pair`` has every other source of the language with the sum of all differences. Part ``term`` has the terms
    that the source uses more than the language as a whole, the ``top_terms`` largest differences only.

    ``docs`` needs text, lang and source; null ones are empty and extra columns are ignored. Equal values are ranked
    by item. Repeated rows count each. A source that is alone in its language has no pairs; an empty table has no rows.
    """
    lang = F.coalesce("lang", F.lit(""))
    named = docs.select(lang.alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(group_counts(named, min_documents))
    whole = counts.groupBy("lang", "slot").agg(F.sum("count").alias("all"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("whole_n"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    filled = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    groups = materialize(
        named.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
        .select("lang", "source", filled("v").alias("v"), filled("n").alias("n"), filled("whole_n").alias("whole_n"))
        .withColumn("none", F.when(F.col("v") > 0, frequency(F.lit(0).cast("long"), F.col("n"), F.col("v"))).otherwise(0)))
    placed = materialize(counts.join(groups, ["lang", "source"]).withColumn("p", frequency(F.col("count"), F.col("n"), F.col("v"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_distances(groups, placed).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    above = (placed.join(whole, ["lang", "slot"]).withColumn("value", F.col("p") - frequency(F.col("all"), F.col("whole_n"), F.col("v")))
             .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    return pairs.unionByName(above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of each language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
