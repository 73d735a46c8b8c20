"""Toxicity scores from two Kneser-Ney models, of toxic and of ordinary documents: word pairs over how words are spelt."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystream.llm.text import let, words
from keystream.session import materialize

#: Characters of a gram. Marks before a word fill the first ones.
ORDER = 6
PAD, STOP = "\x02" * (ORDER - 1), "\x03"
DISCOUNT = 0.75
#: Labelled documents to learn from, for each class; those with the smallest hash of their id.
MAX_DOCUMENTS = 20_000
THRESHOLD = 0.7
#: Word pairs seen less often in all are left to the spelling models.
MIN_PAIRS = 3
MAX_CACHED = 500_000
#: Files of the sample, so that its few large documents are worked on by many tasks.
SAMPLE_PARTS = 64


def columns(df: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a table of known size as arrays."""
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def gram_counts(labelled: DataFrame) -> tuple[dict[str, np.ndarray], list[dict[str, np.ndarray]]]:
    """How often toxic and ordinary documents (text, toxic) hold each gram of their words, and from the shortest to the
    longest, the ends of the grams with how many different grams have them.

    Grams and ends come as hashes, with those of their ``context`` (all but the last character) and of their ``end`` without
    the first character.
    """
    spelt = labelled.select("toxic", F.explode(words(F.lower("text"))).alias("w")).groupBy("w").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    padded = F.concat(F.lit(PAD), "w", F.lit(STOP))
    grams = F.transform(F.sequence(F.lit(1), F.length("w") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    counts = materialize(spelt.select(F.explode(grams).alias("gram"), "toxic", "ordinary").groupBy("gram")
                         .agg(F.sum("toxic").cast("float").alias("toxic"), F.sum("ordinary").cast("float").alias("ordinary")))

    def hashed(df: DataFrame, n: int, *others: str) -> dict[str, np.ndarray]:
        return columns(df.select(F.xxhash64("gram").alias("gram"), F.xxhash64(F.substring("gram", 1, n - 1)).alias("context"),
                                 F.xxhash64(F.substring("gram", 2, n - 1)).alias("end"), *others))

    ends = [hashed(counts.groupBy(F.substring("gram", ORDER - k + 1, k).alias("gram")).agg(F.count("*").alias("n")), k, "n")
            for k in range(1, ORDER)]
    return hashed(counts, ORDER, "toxic", "ordinary"), ends


def sum_by(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the sum of ``values`` over the rows with its key."""
    _, group = np.unique(keys, return_inverse=True)
    return np.bincount(group, values)[group]


def shared_backoff(grams: dict[str, np.ndarray], ends: list[dict[str, np.ndarray]]) -> np.ndarray:
    """Kneser-Ney probability of each gram's last character after the shorter context, from how many different
    grams of either class hold it: the lower orders that both models fall back on."""
    shorter = chance = None
    for level in ends:
        n = level["n"]
        lower = 1.0 / len(n) if chance is None else chance[np.searchsorted(shorter, level["end"])]
        found = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * sum_by(level["context"], np.ones(len(n))) * lower) / sum_by(level["context"], n)
        order = np.argsort(level["gram"])
        shorter, chance = level["gram"][order], found[order]
    return chance[np.searchsorted(shorter, grams["end"])]


def as_second(word: Column) -> Column:
    return F.xxhash64(F.concat(word, F.lit(STOP)))


def pair_counts(labelled: DataFrame) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """How often toxic and ordinary documents hold a word u, and how often w follows it there, for frequent pairs, all
    as hashes; and the words that come second in them, with the hashes."""
    paired = lambda w: F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                                   lambda x, i: F.struct(F.get(w, i).alias("u"), x.alias("w")))
    sums = [F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("ordinary")]
    pairs = materialize(labelled.select("toxic", F.inline(let(words(F.lower("text")), paired))).groupBy("u", "w").agg(*sums))
    totals = pairs.groupBy("u").agg(F.sum("toxic").alias("toxic_u"), F.sum("ordinary").alias("ordinary_u"))
    frequent = pairs.where(F.col("toxic") + F.col("ordinary") >= MIN_PAIRS)
    hashed = frequent.join(totals, "u").select(F.xxhash64("u").alias("u"), as_second(F.col("w")).alias("w"), "toxic", "ordinary", "toxic_u", "ordinary_u")
    return columns(hashed), columns(frequent.select("w", as_second(F.col("w")).alias("hash")).distinct())


def log_ratios(grams: dict[str, np.ndarray], ends: list[dict[str, np.ndarray]], pairs: dict[str, np.ndarray],
               seconds: dict[str, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """log P(toxic) - log P(ordinary) of each known gram, of an unknown gram after each known context, of each
    known word pair, and of what a word leaves to unknown pairs. Each is a pair of arrays: hashes and ratios."""
    shared = shared_backoff(grams, ends)
    order = np.argsort(grams["gram"])
    sorted_grams = grams["gram"][order]
    some_pairs = len(pairs["u"]) > 0
    spelt = [gram_hashes(w) for w in seconds["w"]]
    places = order[np.searchsorted(sorted_grams, np.array([h for hashes in spelt for h in hashes], "u8").view("i8"))]
    starts = np.cumsum([0] + [len(h) for h in spelt[:-1]])
    word = np.argsort(seconds["hash"])
    second = word[np.searchsorted(seconds["hash"][word], pairs["w"])] if some_pairs else np.empty(0, "i8")
    known = unknown = after = left = 0.0
    for name, sign in (("toxic", 1), ("ordinary", -1)):
        n = grams[name]
        total = sum_by(grams["context"], n)
        some = total > 0
        rest = np.where(some, DISCOUNT * sum_by(grams["context"], (n > 0) * 1.0) / np.where(some, total, 1), 1.0)
        chance = np.log(np.where(some, np.maximum(n - DISCOUNT, 0) / np.where(some, total, 1), 0.0) + rest * shared)
        known, unknown = known + sign * chance, unknown + sign * np.log(rest)
        if some_pairs:
            spelling = np.exp(np.add.reduceat(chance[places], starts))
            of = pairs[f"{name}_u"]
            seen = np.where(of > 0, np.maximum(pairs[name] - DISCOUNT, 0) / np.where(of > 0, of, 1), 0.0)
            # A word that one follows every time still leaves what was discounted.
            open_share = 1 - sum_by(pairs["u"], seen)
            after, left = after + sign * np.log(seen + open_share * spelling[second]), left + sign * np.log(open_share)
    table = lambda keys, values: (np.asarray(keys, "i8").view("u8"), np.broadcast_to(values, len(keys)).astype("f4"))
    return [table(grams["gram"], known), table(grams["context"], unknown), table(pairs["u"] ^ pairs["w"], after), table(pairs["u"], left)]


def text_hash(text: str) -> int:
    """Spark's ``xxhash64`` of a string, as an unsigned number."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode(), 42)


def gram_hashes(word: str) -> list[int]:
    spelt = PAD + word + STOP
    return [text_hash(spelt[i:i + ORDER]) for i in range(len(word) + 1)]


def evidence(text: Column, ratios: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """What speaks for the toxic model: mean log ratio of all words, that of the two strongest words, and the
    logarithm of the number of words. Zeros without words.

    The first compares the length-normalised log-likelihoods of the whole text. The few toxic words of a
    long text drown in it, so the second stands beside it; as that grows with any text, the third lets
    the length be weighed against it.
    """
    model = SparkSession.active().sparkContext.broadcast(ratios)

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, unknown, pairs, left = (dict(zip(keys.tolist(), values.tolist())) for keys, values in model.value)

        class Words(dict):
            """Per word: its hash as first and as second of a pair, its spelling's ratio, and what it leaves to unknown pairs."""

            def __missing__(self, word: str) -> tuple[int, int, float, float]:
                if len(self) > MAX_CACHED:
                    self.clear()
                spelt, total = PAD + word + STOP, 0.0
                for i, gram in enumerate(gram_hashes(word)):
                    ratio = known.get(gram)
                    total += unknown.get(text_hash(spelt[i:i + ORDER - 1]), 0.0) if ratio is None else ratio
                first = text_hash(word)
                found = self[word] = first, text_hash(word + STOP), total, left.get(first, 0.0)
                return found

        vocabulary, word = Words(), re.compile("[^ \t-\r]+")

        def features(text: str) -> list[float]:
            before, open_ratio, ratios = 0, 0.0, []
            for first, second, spelling, rest in map(vocabulary.__getitem__, word.findall(text.lower())):
                ratio = pairs.get(before ^ second)
                ratios.append(spelling + open_ratio if ratio is None else ratio)
                before, open_ratio = first, rest
            return [sum(ratios) / max(len(ratios), 1), sum(sorted(ratios)[-2:]) / 2, math.log1p(len(ratios))]

        for texts in batches:
            yield pd.Series([features(t or "") for t in texts], dtype=object)

    return score(text)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of the columns of ``x``, then the offset, of the logistic curve that turns evidence into a probability."""
    scale = np.maximum(x.std(0), 1e-9)
    features, weights = np.column_stack([(x - x.mean(0)) / scale, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = features.T @ (features * (p * (1 - p))[:, None]) + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, features.T @ (p - y) + ridge * weights)
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ x.mean(0))


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Adds ``score``, the probability that a document is toxic, learnt from labelled rows (doc_id, text, toxic).

    At most ``max_documents`` rows of each class are used: three quarters for the models, the rest to
    turn their evidence into probabilities; a class of one row serves for both. Rows without a label are left out; null
    and empty texts have no evidence; if a class is missing altogether every score is 0. A column named ``score`` is
    replaced; an empty table gives an empty one.
    """
    known_labels = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    drawn = [known_labels.where(F.col("toxic") == c).orderBy(F.abs(F.xxhash64("doc_id")), "text").limit(max_documents) for c in (0, 1)]
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", "text")))
    sample = materialize(drawn[0].unionByName(drawn[1]).withColumn("place", place).repartition(SAMPLE_PARTS))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return docs.withColumn("score", F.lit(0.0))
    fitting, held = sample.where("place % 4 <> 0"), sample.where("place % 4 = 0")
    if min(sizes.values()) < 4:
        held = sample
    ratios = log_ratios(*gram_counts(fitting), *pair_counts(fitting))
    shown = held.select("toxic", evidence(F.col("text"), ratios).alias("x")).toPandas()
    *slopes, offset = fit_logistic(np.array(shown["x"].tolist()), shown["toxic"].to_numpy(float)).tolist()
    weighed = F.zip_with(evidence(F.col("text"), ratios), F.array(*map(F.lit, slopes)), lambda x, slope: x * slope)
    return docs.withColumn("score", 1 / (1 + F.exp(-F.aggregate(weighed, F.lit(offset), lambda total, x: total + x))))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a third, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_by_labels(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Scores documents by the labels table of a folder, without those of held-out documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, docs.select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_by_labels(spark, docs, folder).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
