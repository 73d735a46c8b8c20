"""Licence scans: finds licence notices in documents by MinHash over text windows and checks them by shingles."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from keystream.llm.license_notices import NOTICES
from keystream.llm.text import let, plain_words, shingle_hashes

SHINGLE = 5
#: Shingles in a window. Notices of fewer than two windows are looked up by windows of one shingle.
WINDOW = 8
#: Documents take every fourth window and notices every one, so that a copied window meets its original.
STRIDE = 4
#: One row a band: windows that share 80 % of their shingles meet with probability 1 - 0.2 ** 4 = 0.998.
BAND_MASKS = (0x1D8E4E27C47D124F, 0x6C62272E07BB0142, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)
#: Share of a notice's shingles that a copy must hold.
MIN_SHARE = 0.8
#: Shingles of notices looked up in one pass over the documents.
MAX_LOOKUP = 200_000


def band_keys(hashes: Column, stride: int) -> Column:
    """Smallest masked shingle hash of each window, for each band. The masks reorder the hashes."""
    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - WINDOW, F.lit(0)), F.lit(stride))
        return F.flatten(F.transform(starts, lambda i: F.array(*[
            F.least(*[F.get(h, i + k).bitwiseXOR(F.lit(mask)) for k in range(WINDOW)]) for mask in BAND_MASKS])))

    return let(hashes, windows)


def notice_shingles(notices: DataFrame) -> DataFrame:
    """Per notice (license, text) of five words or more: notice, license, shingles and lookup keys."""
    hashed = notices.select("license", F.array_distinct(shingle_hashes(plain_words(F.col("text")), SHINGLE)).alias("shingles"))
    keys = F.when(F.size("shingles") < 2 * WINDOW, F.col("shingles")).otherwise(F.array_distinct(band_keys(F.col("shingles"), 1)))
    return hashed.where(F.size("shingles") > 0).select(
        F.xxhash64("license", "shingles").alias("notice"), "license", "shingles", keys.alias("keys")).distinct()


def set_apart(rows: list[Row]) -> list[tuple]:
    """Adds to each notice what sets it apart from each similar notice of another licence, such as its version.

    Notices that differ in more shingles than this need no entry: a copy that holds ``MIN_SHARE`` of one holds over half of the difference.
    """
    holders, held = defaultdict(list), [set(r.shingles) for r in rows]
    for i, shingles in enumerate(held):
        for x in shingles:
            holders[x].append(i)
    found = []
    for row, mine in zip(rows, held):
        shared = Counter(i for x in mine for i in holders[x] if rows[i].license != row.license)
        apart = {frozenset(mine - held[i]) for i, n in shared.items() if len(mine) - n <= 2 * (1 - MIN_SHARE) * len(mine)}
        found.append((*row, [list(x) for x in apart if x]))
    return found


def _scan(docs: DataFrame, notices: DataFrame, shingles: list[int], keys: list[int]) -> DataFrame:
    def found(h: Column) -> Column:
        near = F.array_distinct(F.filter(F.concat(h, band_keys(h, STRIDE)), lambda k: k.isin(keys)))
        hits = F.filter(F.transform(h, lambda x, i: F.struct(x.alias("shingle"), i.alias("at"))),
                        lambda e: e["shingle"].isin(shingles))
        return F.struct(near.alias("near"), hits.alias("hits"))

    hashes = shingle_hashes(plain_words(F.col("text")), SHINGLE)
    per_doc = docs.select("doc_id", F.explode(F.array(let(hashes, found))).alias("f")).where(F.size("f.near") > 0)
    hits = per_doc.select("doc_id", "f.near", F.inline("f.hits"))
    by_shingle = notices.select("notice", "license", "keys", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # A copy lies within one of the overlapping stretches of twice the notice's length.
    stretch = F.floor(F.col("at") / F.col("n"))
    apart = notices.select("notice", "apart")
    return (hits.join(F.broadcast(by_shingle), "shingle").where(F.arrays_overlap("near", "keys"))
            .select("doc_id", "notice", "license", "n", "shingle", "at", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
            .groupBy("doc_id", "notice", "license", "n", "stretch")
            .agg(F.collect_set("shingle").alias("found"), F.min("at").alias("at"))
            .withColumn("held", F.size("found")).where(F.col("held") >= MIN_SHARE * F.col("n"))
            .join(F.broadcast(apart), "notice")
            .where(F.forall("apart", lambda a: 2 * F.size(F.array_intersect(a, F.col("found"))) > F.size(a))))


def find_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Licences that documents (doc_id, text) name, by the wording of notices (license, text).

    One row per document and licence: the best share of a notice's five-word shingles found together,
    and the word (from 0) at which the first such place begins. Where notices of two licences are alike, a copy must also
    hold most of what tells them apart, so GPL versions aren't mixed up. Case, punctuation and line breaks
    don't count. Documents and notices that are null or have under five words give no row; rows that
    share a doc_id count as one document. Notices beyond ``MAX_LOOKUP`` shingles take further passes.
    """
    table = notice_shingles(notices)
    blocks, size = [[]], 0
    for row in set_apart(table.collect()):  # a curated list, not corpus data
        n = len(row[table.columns.index("shingles")])
        if size and size + n > MAX_LOOKUP:
            blocks.append([])
            size = 0
        blocks[-1].append(row)
        size += n
    schema = StructType([*table.schema.fields, StructField("apart", ArrayType(ArrayType(LongType())))])
    scans = []
    for block in blocks:
        _, _, shingles, keys, _ = zip(*block) if block else [()] * 5
        scans.append(_scan(docs, docs.sparkSession.createDataFrame(block, schema), sorted(set().union(*shingles)), sorted(set().union(*keys))))
    return (reduce(DataFrame.unionByName, scans).groupBy("doc_id", "license")
            .agg(F.max(F.col("held") / F.col("n")).alias("share"), F.min("at").cast("long").alias("first_word")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs, spark.createDataFrame(NOTICES, "license string, text string"))
