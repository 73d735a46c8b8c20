"""A hidden Markov language model of the corpus, trained by Baum-Welch, and a smoothed unigram score beside it."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.session import materialize

STATES, ROUNDS = 8, 8
#: The commonest words are sent to every task with their counts; the first of them are symbols of their own.
COMMON, OWN = 50_000, 8192
#: Other words emit the symbol of their last letters, and their share of that symbol's tokens.
ENDINGS = 1024
END = OWN + ENDINGS
SYMBOLS = END + 1
#: Longer documents are cut to this many tokens for training. Scores are of whole documents.
STRETCH = 512
#: Words that a task counts before it hands the sums on.
MAX_COUNTED = 500_000
#: Documents that a task works on at once.
SLICE = 500


def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``SLICE``, which bounds what a task works on at once."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.iloc[at:at + SLICE].copy()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of texts, A to Z lowered, with their counts: sums of a task, handed on whenever they hold ``MAX_COUNTED`` words."""
    counts = Counter()
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "c"])
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update((text or "").encode().lower().split())
            if len(counts) >= MAX_COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def symbol_of(word: str) -> int:
    return OWN + zlib.crc32(word[-3:].encode()) % ENDINGS


def forward(symbols: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
    """Scaled forward recursion over sequences in falling order of length, side by side. ``start`` may have a row for each.

    Returns the state probabilities and scales at each place; the log likelihood of a sequence is the sum of
    the logs of its scales.
    """
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype("i8")
    alpha, scale = np.empty((len(symbols), len(move)), "f4"), np.empty(len(symbols))
    before = None
    for t in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -t, "left"))
        at = begins[:n] + t
        now = (start if before is None else before[:n] @ move) * emit[symbols[at]]
        scale[at] = total = now.sum(1)
        before = alpha[at] = now / total[:, None]
    return begins, alpha, scale


def expected_counts(symbols, lengths, whole, start, move, emit):
    """Expected starts, moves and emissions of each state over the sequences (forward-backward).

    Those not marked in ``whole`` go on from within a document: they begin in the long-run mix of states and count no start.
    """
    within = start @ np.linalg.matrix_power(move, STRETCH)
    begins, alpha, scale = forward(symbols, lengths, np.where(whole[:, None], start, within), move, emit)
    starts, moves, emitted = np.zeros_like(start), np.zeros_like(move), np.zeros_like(emit)
    gamma = np.empty_like(alpha)
    beta = np.ones((len(lengths), len(move)))
    for t in range(int(lengths[0]) - 1, -1, -1):
        n = int(np.searchsorted(-lengths, -t, "left"))
        at = begins[:n] + t
        gamma[at] = alpha[at] * beta[:n]
        if t:
            ahead = emit[symbols[at]] * beta[:n] / scale[at][:, None]
            moves += move * (alpha[at - 1].T @ ahead)
            beta[:n] = ahead @ move.T
    starts += gamma[begins[whole]].sum(0)
    for k in range(len(start)):
        emitted[:, k] = np.bincount(symbols, gamma[:, k], len(emit))
    return starts, moves, emitted


def _sequences(rows: pd.Series, stretch: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, lengths, rows and whether it begins a document, for each stretch of the documents, longest first."""
    parts = [(i, s[k:k + (stretch or len(s))], k == 0) for i, s in enumerate(np.frombuffer(r, "<u2") for r in rows)
             for k in range(0, len(s), stretch or len(s))]
    parts.sort(key=lambda p: -len(p[1]))
    return np.concatenate([p[1] for p in parts]), np.array([len(p[1]) for p in parts]), np.array([p[0] for p in parts]), np.array([p[2] for p in parts])


def train(coded: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch over all rows of ``symbols``: each round adds up the expected counts of every partition."""
    rng = np.random.default_rng(7)
    shapes = [(STATES,), (STATES, STATES), (SYMBOLS, STATES)]
    model = [rng.random(s) + 0.5 for s in shapes]
    model[1] += 10 * STATES * np.eye(STATES)  # states that last tell languages and styles apart sooner
    normal = lambda m: (m[0] / m[0].sum(), m[1] / m[1].sum(1, keepdims=True), m[2] / m[2].sum(0))
    cuts = np.cumsum([math.prod(s) for s in shapes])
    for _ in range(ROUNDS):
        current = coded.sparkSession.sparkContext.broadcast(normal(model))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(cuts[-1])
            for batch in sliced(batches):
                if len(batch):
                    symbols, lengths, _, whole = _sequences(batch["symbols"], STRETCH)
                    total += np.concatenate([x.ravel() for x in expected_counts(symbols, lengths, whole, *current.value)])
            used = np.flatnonzero(total)
            yield pd.DataFrame({"i": used, "n": total[used]})

        sums = coded.select("symbols").mapInPandas(count, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
        flat = np.full(cuts[-1], 0.01)
        flat[sums["i"]] += sums["n"]
        model = [x.reshape(s) for x, s in zip(np.split(flat, cuts[:-1]), shapes)]
    return normal(model)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of whole documents (doc_id, text) under models of the rows not held out.

    Tokens are words with A to Z lowered, then one end. ``score`` is the hidden Markov model's and
    ``base_score`` that of token counts with half a token added to each and one kind for unknown words.
    A null text is empty: only its end is scored. Rows that share a doc_id are scored one by one. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.monotonically_increasing_id().alias("row"))
    counted = docs.where(~F.col("held_out")).select("text").mapInArrow(count_words, "word string, c long")
    counts = materialize(counted.groupBy("word").agg(F.sum("c").alias("c")))
    ends = docs.where(~F.col("held_out")).count()
    n_words, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    n, v = n_words + ends, kinds + (ends > 0)
    top = counts.orderBy(F.desc("c"), "word").limit(COMMON).collect()
    spark = docs.sparkSession
    # Places of the commonest words, with the symbol and the logarithm at each.
    common = spark.sparkContext.broadcast((
        {r.word.encode(): i for i, r in enumerate(top)},
        np.array([i if i < OWN else symbol_of(r.word) for i, r in enumerate(top)], "<u2"), np.log10(np.array([r.c for r in top], "f8") + 0.5)))
    own = {r.word for r in top[:OWN]}

    @F.pandas_udf("long")
    def symbol(word: pd.Series) -> pd.Series:
        return word.map(symbol_of)

    rest = counts.join(F.broadcast(spark.createDataFrame([(w,) for w in own], "word string")), "word", "left_anti")
    shares = np.full(SYMBOLS, 0.0)  # log10 of the tokens of an ending's symbol, as the unigram formula has them
    shares[OWN:END] = math.log10(0.5)
    for s, total, size in rest.groupBy(symbol("word").alias("s")).agg(F.sum("c"), F.count("*")).collect():
        shares[s] = math.log10(total + 0.5 * (size + 1))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, own_symbols, own_logs = common.value
        for batch in sliced(batches):
            rows = []
            for text in batch["text"]:
                found = (text or "").encode().lower().split()
                place = np.fromiter(map(places.get, found, repeat(-1)), "i8", len(found))
                hits, rare = place[place >= 0], [found[i].decode() for i in np.flatnonzero(place < 0)]
                symbols = np.full(len(found) + 1, END, "<u2")
                symbols[:-1][place >= 0] = own_symbols[hits]
                symbols[:-1][place < 0] = [symbol_of(w) for w in rare]
                logs = own_logs[hits]
                rows.append((symbols.tobytes(), len(symbols), len(logs), logs.sum(),
                             logs[own_symbols[hits] >= OWN].sum() - shares[symbols].sum(), rare))
            yield pd.DataFrame(rows, columns=["symbols", "n_tokens", "n_common", "logs", "inner", "rare"]).assign(
                row=batch["row"].to_numpy(), doc_id=batch["doc_id"].to_numpy(), held_out=batch["held_out"].to_numpy())

    coded = materialize(docs.mapInPandas(encode, "row long, doc_id long, held_out boolean, symbols binary, n_tokens long, n_common long, "
                                                 "logs double, inner double, rare array<string>"))
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("c").alias("n_rare"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs")))
    model = spark.sparkContext.broadcast(train(coded.where(~F.col("held_out"))))

    def likelihood(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            symbols, lengths, which, _ = _sequences(batch["symbols"], None)
            begins, _, scale = forward(symbols, lengths, *model.value)
            batch.loc[batch.index[which], "hidden"] = np.add.reduceat(np.log10(scale), begins)
            yield batch.drop(columns="symbols")

    fields = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, logs double, inner double"
    scored = coded.drop("rare").mapInPandas(likelihood, f"{fields}, hidden double")
    extra = F.coalesce("rare_logs", F.lit(0.0))
    end_log = math.log10(ends + 0.5)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + extra + end_log - F.col("n_tokens") * math.log10(n + 0.5 * (v + 1))).alias("base_score"),
        (F.col("hidden") + F.col("inner") + extra).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document; a fifth of them, by the checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
