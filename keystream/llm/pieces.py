"""SentencePiece encoding and decoding of merge-type (BPE) models, exact and linear in the text."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.llm import broadcast
from keystream.llm.text import with_fields

SPACE = "▁"
#: Encodings of segments kept in a task, and the longest segment kept.
MAX_CACHED, MAX_CACHED_CHARS = 1_000_000, 40
#: Documents whose ids and texts are in memory at once in a task.
SLICE = 500


class PieceTable:
    """A model's pieces that merging can reach: id, score, and the two parts that the last merge joins."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", sp.id_to_piece(i)) for i in plain):
            raise ValueError("pieces that go on after a space aren't supported")
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        self.parts = {p: self.merge(p, 2) for p in self.score}
        self.id = {sp.id_to_piece(i): i for i in plain if self.merge("".join(p := self.parts[sp.id_to_piece(i)]), 1, p) == ["".join(p)]}
        self.byte = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        self.unknown = sp.unk_id()

    def merge(self, text: str, least: int = 1, parts: list[str] | None = None) -> list[str]:
        """Merging itself: joins the best-scored neighbours, the leftmost first, until none make a piece."""
        parts = list(parts or text)
        while len(parts) > least:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score),
                       default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the two again.

        Takes back the merges beside the border, the latest first. The pieces stay apart unless two
        parts that met there at some time would have merged before the next merge on either side.
        """
        if SPACE * 2 in left + right:  # pieces of equal score: the place decides, not the score
            return self.merge(left + right) == [left, right]
        score, after, tie = self.score, -math.inf, False
        while True:
            crossing = score.get(left + right)
            if crossing is not None and (crossing > after or tie and crossing == after):
                return False
            if len(right) > 1 and (len(left) == 1 or score[right] <= score[left]):
                after, tie, right = score[right], True, self.parts[right][0]
            elif len(left) > 1:
                after, tie, left = score[left], False, self.parts[left][1]
            else:
                return True


class PieceEncoder(dict):
    """Encodes segments of text with the pieces of a model; as a dict, the bytes of their 32-bit ids.

    A tiling of a text by pieces is what merging would give exactly if every two neighbours are what
    merging gives for their joined text. So the encoder takes the longest piece at each place, falls
    back to shorter ones and then to earlier places, and notes places from which no tiling is left.
    """

    def __init__(self, table: PieceTable):
        import ahocorasick

        self.table, self.id, self.byte = table, table.id, table.byte
        self.trie = ahocorasick.Automaton()
        for p, i in self.id.items():
            self.trie.add_word(p, i)
        self.trie.make_automaton()
        self.longest = max(map(len, self.id))
        self.pairs: dict[tuple[str, str], bool] = {}

    def compatible(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > MAX_CACHED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.table.stay_apart(left, right)
        return known

    def tile(self, text: str) -> list[str]:
        n, known, pairs, reach = len(text), self.id, self.pairs, self.trie.longest_prefix
        failed = bytearray(n // 8 + 1)
        tiles: list[str] = []
        at, length = 0, 0
        while at < n:
            length = length - 1 if length else reach(text[at:at + self.longest]) or 1
            while length > 1 and text[at:at + length] not in known:
                length -= 1
            if length:  # a character without a piece stands alone; nothing merges with it
                end = at + length
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                piece = text[at:end]
                if tiles:
                    apart = pairs.get((tiles[-1], piece))
                    if not (self.compatible(tiles[-1], piece) if apart is None else apart):
                        if length > 1:
                            continue
                        length = 0
                if length:
                    tiles.append(piece)
                    at, length = end, 0
                    continue
            if not tiles:
                raise ValueError("no tiling: the model's pieces aren't closed under merging")
            failed[at >> 3] |= 1 << (at & 7)
            length = len(tiles.pop())
            at -= length
        return tiles

    def __missing__(self, segment: str) -> bytes:
        ids: list[int] = []
        for piece in self.tile(segment):
            known = self.id.get(piece)
            if known is not None:
                ids.append(known)
            elif self.byte:
                ids.extend(self.byte[b] for b in piece.encode())
            else:
                ids.append(self.table.unknown)
        packed = np.array(ids, "<i4").tobytes()
        if len(segment) <= MAX_CACHED_CHARS:
            if len(self) > MAX_CACHED:
                self.clear()
            self[segment] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. No piece spans a line end or goes on after a space, so segments are independent."""
        if not text:
            return np.empty(0, "<i4")
        marked = SPACE + text.replace(" ", SPACE)
        segments = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", marked)
        return np.frombuffer(b"".join(map(self.__getitem__, segments)), "<i4")


def piece_decoder(model: bytes) -> Callable[[np.ndarray], str]:
    """Ids to text: spaces for their marks, bytes joined to characters, and without the space put first."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    table = [b"" if sp.is_control(i) else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
             else " ⁇ ".encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()
             for i in range(sp.get_piece_size())]

    def decode(ids: np.ndarray) -> str:
        parts = list(map(table.__getitem__, ids.tolist()))
        return b"".join(parts)[bool(parts) and parts[0].startswith(b" "):].decode("utf-8", "replace")

    return decode


def read_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def with_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Adds ``piece_ids`` and ``piece_text``, the text that they decode to, in place of columns so named. Both are empty
    for null or empty text."""
    model = read_model(model_path)
    table, model = broadcast(docs.sparkSession, PieceTable(model)), docs.sparkSession.sparkContext.broadcast(model)

    # One function for both, as each function has Python processes and a copy of the tables of its own.
    @F.pandas_udf("piece_ids array<int>, piece_text string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decode = PieceEncoder(table()), piece_decoder(model.value)
        for texts in (batch.iloc[at:at + SLICE] for batch in batches for at in range(0, len(batch), SLICE)):
            ids = [encoder.encode(t or "") for t in texts]
            yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "piece_text": pd.Series(map(decode, ids), dtype=object)})

    return with_fields(docs, code("text"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the piece ids of every document and of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("piece_text", 256).alias("decoded_sha256"))
