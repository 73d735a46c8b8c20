"""Token ids in directly addressable codes: any token of a file can be read without decoding what precedes it.

An id is cut into bytes, the lowest first. Level k of a block holds the k-th byte of every id that has
one, a bitmap telling which of its ids go on, and the number of set bits before every 512th.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.session import scratch_path

END_ID = 1
#: Tokens after which a block ends; a longer document has a block of its own.
BLOCK_TOKENS = 1_000_000
MAX_CACHED = 600_000
#: Documents whose new words are encoded together.
SLICE = 500
#: Stands between parts that are encoded together.
BETWEEN = "\x01"
#: The place between an ASCII letter or digit and the mark after it, but for the bar that ends a special token's name.
BEFORE_MARK = re.compile(r"(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{}~])")
BLOCKS = "part int, block int, first long, doc_ids array<long>, lengths array<long>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), 512), dtype="<u4"))[:-1]]) if len(more) else []
        levels.append((len(rest), rest.astype("u1").tobytes(), bits.tobytes(), np.asarray(ranks, "<u4").tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    return struct.pack("<I", len(levels)) + b"".join(struct.pack("<I", n) + a + b + c for n, a, b, c in levels)


class Codes:
    """Reads packed ids: ``codes[i]`` is one of them, ``codes.all()`` all."""

    def __init__(self, packed: bytes):
        self.levels, at = [], 4
        for _ in range(struct.unpack_from("<I", packed)[0]):
            n = struct.unpack_from("<I", packed, at)[0]
            parts = []
            at += 4
            for kind, count in (("u1", n), ("u1", (n + 7) // 8), ("<u4", (n + 511) // 512)):
                parts.append(np.frombuffer(packed, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            start = i >> 9 << 6
            before = int.from_bytes(bits[start:(i >> 3) + 1].tobytes(), "little") & ((1 << i - 8 * start) - 1)
            i = int(ranks[i >> 9]) + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(len(self), "<u4")
        where = np.arange(len(self))
        for k, (chunks, bits, _) in enumerate(self.levels):
            ids[where] |= chunks.astype("<u4") << np.uint32(8 * k)
            where = where[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return ids


class WordIds(dict):
    """Ids of parts of texts as bytes. The tokenizer drops white space and splits there, and between an ASCII letter
    or digit and the ASCII mark after it, so the ids of a text are those of its parts."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.between = self.ids(BETWEEN)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts. Parts not seen before go to the tokenizer as one text, with a character between them
        whose id no other part has."""
        split = [BEFORE_MARK.sub(" ", text).replace("\n", " ").split(" ") for text in texts]
        fresh = set(chain.from_iterable(split)).difference(self)
        if len(self) + len(fresh) > MAX_CACHED:
            self.clear()
            fresh = set(chain.from_iterable(split))
        alone = [part for part in fresh if BETWEEN in part] if len(self.between) == 1 else list(fresh)
        for part in alone:
            self[part] = self.ids(part).tobytes()
        together = list(fresh.difference(alone))
        if together:
            found = self.ids(f" {BETWEEN} ".join(together))
            packed, start = found.tobytes(), 0
            for part, end in zip(together, [*(4 * np.flatnonzero(found == self.between[0])).tolist(), len(packed)], strict=True):
                self[part] = packed[start:end]
                start = end + 4
        return [b"".join(map(self.__getitem__, parts)) for parts in split]


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Writes the ids of documents (doc_id, text), each with an end id, in ascending doc_id order to ``path``.

    Every row is a block of codes with its documents' ids and lengths; ``part`` and ``block`` order the
    rows. A null text is empty; rows of one doc_id follow each other in order of their text; a null
    doc_id comes first.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordIds(tokenizer.value), TaskContext.get().partitionId()
        block = first = held = 0
        ids, names, lengths = [], [], []
        kinds = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()

        def flush() -> pa.RecordBatch:
            row = part, block, first, names, lengths, pack(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)],
                                              ["part", "block", "first", "doc_ids", "lengths", "codes"])

        for batch in batches:
            texts = (words.encode([t or "" for t in batch["text"].slice(at, SLICE).to_pylist()]) for at in range(0, len(batch), SLICE))
            for name, packed in zip(batch["doc_id"].to_pylist(), chain.from_iterable(texts)):
                ids.append(packed + end)
                names.append(name)
                lengths.append(len(ids[-1]) // 4)
                held += lengths[-1]
                if held >= BLOCK_TOKENS:
                    yield flush()
                    block, first, held, ids, names, lengths = block + 1, first + held, 0, [], [], []
        if names:
            yield flush()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written folder: doc_id, start (tokens before it), n_tokens and the crc32 of its ids."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = sorted(sizes.groupBy("part").agg(F.sum("n").alias("n")).collect())  # a row per written partition
    starts, total = [], 0
    for part, n in totals:
        starts.append((part, total))
        total += n

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = Codes(row.codes).all(), np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.base + row.first + begins, "n_tokens": row.lengths,
                                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)]})

    based = blocks.join(F.broadcast(spark.createDataFrame(starts, "part int, base long")), "part")
    return based.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokens of every document and reads their places and checksums back from the files."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_tokens(spark, path)
