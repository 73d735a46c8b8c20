"""Benchmark decontamination: marks the words of documents that repeat passages of benchmark items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.llm.text import let, plain_words
from keystream.session import materialize

#: Words of a passage that count as a leak; a shorter item counts as a whole.
WINDOW = 10
#: Words looked up at once in each task. A larger set is looked up in blocks of this size, a pass each.
MAX_LOOKUP = 200_000


def item_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every run of ``width`` words of each item, or the whole of a shorter one: item_id, tokens."""
    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.get(w, i + k)), lambda x: x.isNotNull()))

    return (benchmark.select("item_id", F.explode(let(plain_words(F.col("text")), runs)).alias("tokens"))
            .where(F.size("tokens") > 0).distinct())


def _small(df: DataFrame) -> DataFrame:
    """Broadcasts a table of at most ``MAX_LOOKUP`` rows; leaves the join of a larger one to Spark."""
    return F.broadcast(df) if df.limit(MAX_LOOKUP + 1).count() <= MAX_LOOKUP else df


def prefix_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each distinct window with the word of it that is rarest in ``docs``, and the word's place in it.

    A document holds the window only if it holds that word. Windows with a word that no document
    holds are left out. Columns: word, place, tokens, items.
    """
    shared = windows.groupBy("tokens").agg(F.collect_set("item_id").alias("items"))
    words = shared.select("tokens", "items", F.posexplode("tokens").alias("place", "word"))
    held = docs.select(F.explode(plain_words(F.col("text"))).alias("word"))
    counts = (held.join(_small(words.select("word").distinct()), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    return (words.join(counts, "word", "left")
            .groupBy("tokens", "items").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
            .where(F.col("rarest")["n"] > 0)
            .select("rarest.word", "rarest.place", "tokens", "items"))


def _candidates(tokens: Column, lookup: list[str], width: int) -> Column:
    """Places of the looked-up words in a document, each with the ``width`` - 1 words on either side."""
    found = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(lookup), i)), lambda i: i.isNotNull())
    around = lambda i: F.transform(F.sequence(i - (width - 1), i + (width - 1)), lambda k: F.get(tokens, k))
    return F.transform(found, lambda i: F.struct(F.get(tokens, i).alias("word"), i.alias("at"), around(i).alias("around")))


def leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document (doc_id, text): n_words, n_hit (words inside a passage of an item) and items (their ids).

    A prefix-filtered set join: each window of an item is looked up by its rarest word, fits only
    where enough words stand before and after, and is then compared word by word. Documents without
    text have no words; items without words match nothing; rows that share a doc_id give one row, with
    the longest row's n_words; a null item_id is not listed but its passages are hit.
    """
    prefixes = materialize(prefix_words(docs, item_windows(benchmark, width)))
    lookup = [r.word for r in prefixes.select("word").distinct().collect()]
    passes = []
    for k in range(0, max(len(lookup), 1), MAX_LOOKUP):
        block = lookup[k:k + MAX_LOOKUP]
        found = docs.select("doc_id", F.explode(F.array(let(plain_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _candidates(w, block, width).alias("found"))))).alias("d"))
        passes.append(found.select("doc_id", "d.n_words", F.explode_outer("d.found").alias("c")))
    candidates = reduce(DataFrame.unionByName, passes).select("doc_id", "n_words", "c.*")
    start = F.col("at") - F.col("place")
    n = F.size("tokens")
    fits = (start >= 0) & (start + n <= F.col("n_words"))
    same = F.slice("around", F.greatest(F.lit(width) - F.col("place"), F.lit(1)), n) == F.col("tokens")
    return (candidates.join(_small(prefixes), (candidates["word"] == prefixes["word"]) & fits & same, "left")
            .groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"),
                 F.collect_set(F.when(n > 0, F.struct(start.alias("start"), n.alias("n")))).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("doc_id", "n_words", F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
                s["start"], s["start"] + s["n"] - 1))))).cast("long").alias("n_hit"), "items"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item, with all their columns."""
    leaked = leaks(docs, benchmark, width).where("n_hit > 0").select(F.col("doc_id").alias("_leaked"))
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
