"""Token counts of greedy longest-match tokenization, without building the tokens."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.llm import broadcast

WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
MAX_CACHED = 1_000_000


def byte_names() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def symbols(word: bytes) -> list[int]:
    """The bytes of a word; the last one is marked, as vocabularies tell pieces that end a word from others."""
    return [*word[:-1], word[-1] + 256] if word else []


class MatchCounter:
    """A trie of the vocabulary with failure links, each with the number of pieces cut off on taking it.

    Reading a word follows the trie; where it ends, the link leads to the rest that is still
    open, so every byte is read once however long the pieces tried are.
    """

    def __init__(self, pieces: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        final = {0: False}
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            final[node] = True
        self.link, self.cut = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            for node in level:
                for c, child in self.next[node].items():
                    if final.get(child):
                        self.link[child], self.cut[child] = 0, 1
                        continue
                    at, n = self.link[node], self.cut[node]
                    while at >= 0 and c not in self.next[at]:
                        n += self.cut[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[child], self.cut[child] = self.next[at][c], n
            level = [child for node in level for child in self.next[node].values()]

    def count(self, word: list[int]) -> int:
        """Pieces of a word; a word that the vocabulary can't spell is one unknown piece."""
        node = n = 0
        for c in word:
            while c not in self.next[node]:
                n += self.cut[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node > 0:
            n += self.cut[node]
            node = self.link[node]
        return n if node == 0 else 1


def load_counter(path: str | None = None) -> MatchCounter:
    """The counter of a byte-level vocabulary file whose pieces mark word ends."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    names, pieces = byte_names(), []
    for piece in vocabulary:
        whole = piece.removesuffix(WORD_END)
        if whole and all(c in names for c in whole):
            spelt = bytes(names[c] for c in whole)
            pieces.append(symbols(spelt) if piece != whole else list(spelt))
    return MatchCounter(pieces)


def count_tokens(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Tokens of each whole text: words, digits and runs of signs, lower-cased, each cut into longest pieces.
    Null and empty texts have none."""
    sent = broadcast(spark, load_counter(path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        word, counter = regex.compile(WORD), sent()

        class Counts(dict):
            def __missing__(self, part: str) -> int:
                if len(self) > MAX_CACHED:
                    self.clear()
                plain = unicodedata.normalize("NFC", part).lower()
                n = self[part] = sum(counter.count(symbols(w.encode())) for w in word.findall(plain))
                return n

        counts = Counts()
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, (t or "").split())) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and greedy tokens of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       count_tokens(spark, F.col("text")).alias("n_tokens"))
