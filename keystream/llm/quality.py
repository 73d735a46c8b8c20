"""Quality rules: per-document measures, and removal of lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.llm.text import WHITE, let, shingle_hashes, with_fields, words
from keystream.session import materialize

#: A line is boilerplate of a host if more distinct documents than this hold it there.
MAX_DOCUMENTS_PER_LINE = 20
#: A document is depleted if boilerplate lines hold more than this percentage of its characters.
MAX_REMOVED_PERCENT = 70
REPEAT_WINDOW = 5


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, given the hash of each window by position."""
    def covered(ordered: Column) -> Column:
        twin = F.filter(ordered, lambda e, i: F.coalesce(e["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
                        | F.coalesce(e["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        # A window adds the words up to the start of the next one, and all of its own at most.
        return let(F.sort_array(F.transform(twin, lambda e: e["i"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.get(at, i + 1) - x)),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered))


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(shingle_hashes(w, REPEAT_WINDOW), _repeated_words).cast("long").alias("n_repeat_words")))


def bare_line(line: Column) -> Column:
    """A line in lower case without white space."""
    return F.regexp_replace(F.lower(line), "[ \\t-\\r]+", "")


def line_hash(bare: Column) -> Column:
    """Hash of a bare line, with digit runs as one 0."""
    return F.xxhash64(F.regexp_replace(bare, "[0-9]+", "0"))


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per distinct line with a word of a document: doc_id, host, line hash, and a digest of the
    document's whole set of lines, which its copies share."""
    bare = F.filter(F.transform(F.split("text", "\n"), bare_line), lambda x: x != "")
    held = let(F.sort_array(F.array_distinct(F.transform(bare, line_hash))), lambda lines: let(
        F.xxhash64(lines), lambda digest: F.transform(lines, lambda x: F.struct(x.alias("line"), digest.alias("digest")))))
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.inline(held))


def boilerplate_lines(lines: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The (host, line) pairs that more than ``max_documents`` distinct documents of the host hold.

    Documents with the same set of lines are one document here, else a page copied often would count as
    boilerplate and vanish with all its copies. Copies that differ in a line count each.
    """
    return (lines.select("host", "line", "digest").distinct()
            .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
            .select("host", "line"))


def without_lines(text: Column, lines: Column) -> Column:
    """Struct of clean_text, the text without the lines of these hashes, and removed_chars, the characters
    other than white space that they held."""
    marked = F.transform(F.split(text, "\n"), lambda x: let(bare_line(x), lambda bare: F.struct(
        x.alias("line"),
        F.when((bare != "") & F.array_contains(lines, line_hash(bare)), F.length(bare)).alias("removed"))))
    return F.when(lines.isNull(), F.struct(text.alias("clean_text"), F.lit(0).cast("long").alias("removed_chars"))).otherwise(
        let(marked, lambda m: F.struct(
            F.array_join(F.transform(F.filter(m, lambda e: e["removed"].isNull()), lambda e: e["line"]), "\n").alias("clean_text"),
            F.aggregate(m, F.lit(0).cast("long"), lambda total, e: total + F.coalesce(e["removed"], F.lit(0))).alias("removed_chars"))))


def quality_rules(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE,
                  max_removed_percent: int = MAX_REMOVED_PERCENT) -> DataFrame:
    """Adds the measures of every document, ``clean_text`` (the text without boilerplate lines),
    ``removed_chars``, ``base_failed`` and ``kept``.

    ``docs`` needs doc_id, text and source (the host); columns named like the added ones are replaced.
    A document fails the base rules with under 10 words or over 20 % of its words in repeated
    windows. Otherwise it is kept unless boilerplate lines hold more than ``max_removed_percent`` of
    its characters. The measures are those of the whole text. A null text counts as empty and fails;
    a null source is a host of its own; rows that share a doc_id are judged each by itself.
    """
    lines = materialize(document_lines(docs))
    shared = (lines.join(materialize(boilerplate_lines(lines, max_documents)), ["host", "line"], "left_semi")
              .groupBy(F.col("doc_id").alias("_id"), F.col("host").alias("_host")).agg(F.collect_set("line").alias("_lines")))
    measured = with_fields(docs, measures(F.col("text")))
    joined = measured.join(shared, F.col("doc_id").eqNullSafe(F.col("_id"))
                           & (F.coalesce("source", F.lit("")) == F.col("_host")), "left")
    cleaned = with_fields(joined, without_lines(F.col("text"), F.col("_lines")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return cleaned.withColumns({
        "base_failed": failed,
        "kept": ~failed & (100 * F.col("removed_chars") <= max_removed_percent * F.col("word_chars")),
    }).drop("_id", "_host", "_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, verdict and cleaned text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_chars", "clean_text")
