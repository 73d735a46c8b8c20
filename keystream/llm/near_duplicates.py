"""N-gram Jaccard join: documents whose sets of word shingles overlap, compared along prefix trees."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.llm.components import connected_components
from keystream.session import materialize

#: Documents whose words are in memory at once in a task.
SLICE = 300
#: Slots that mark which documents are needed again. Documents that share one are read in vain.
SLOTS = 1 << 20
#: Tasks that the documents compared with one document are spread over, and how many of them form a tree.
SPREAD, TREE = 64, 500
#: Shingles compared between two looks at the bounds.
STEP = 64


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words, or of all its words if fewer."""
    split = [(t or "").encode().lower().split() for t in texts]
    flat = np.array([w for words in split for w in words] or [b""], dtype=object)
    hashes, sets, at = pd.util.hash_array(flat, categorize=False), [], 0
    for words in split:
        h = hashes[at:at + len(words)]
        at += len(words)
        n = min(width, len(h))
        mixed = np.full(len(h) - n + 1 if n else 0, n, "u8")
        for k in range(n):
            mixed = (mixed ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        sets.append(np.unique(mixed))
    return sets


def sets_by_slice(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The set of each text, with the words of a slice in memory at once."""
    for at in range(0, len(texts), SLICE):
        yield from shingle_sets(texts[at:at + SLICE], width)


def set_name(s: np.ndarray) -> int:
    """A number that equal sets share."""
    return int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)


def part_keys(s: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, at least one of which any set with a similarity of ``percent`` has too.

    The shingles are dealt to more parts by their hash than two such sets can have differences, so one part is equal in
    both. Its key is the sum of the part's mixed hashes. How many parts depends on the size, which differs a little, so a set has
    keys for its own class of sizes and for the next one. They have 48 bits: most of what a shuffle writes is keys, and
    two that are equal by chance only cost a comparison.

    Empty parts are equal in sets that have nothing in common. Two sets at the similarity have ``sure`` equal parts, so a
    set with fewer empty ones leaves those out and still meets the other.
    """
    if not len(s):
        return np.empty(0, "i8")
    growth, found = 100 / percent, []
    own = int(math.log(len(s), growth) + 1e-9) if percent < 100 else len(s)
    mixed = (s ^ s >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    top = lambda size_class: math.floor(growth ** (size_class + 1) + 1e-6) + 1 if percent < 100 else 0
    differences = lambda both: both * (100 - percent) // (100 + percent)
    for size_class in (own, own + 1):
        parts = differences(2 * top(size_class)) + 1
        sure = parts - differences(top(size_class - 1) + top(size_class))
        sums = np.zeros(parts, "u8")
        part = (s >> np.uint64(33)).astype("i8") % parts
        np.add.at(sums, part, mixed)
        empty = np.bincount(part, minlength=parts) == 0
        keys = (sums + np.arange(1, parts + 1, dtype="u8") * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(size_class)) * np.uint64(0x9FB21C651E98DF25)
        keys ^= keys >> np.uint64(32)
        found.append(keys[~empty] if empty.sum() < sure else keys)
    return (np.concatenate(found) >> np.uint64(16)).astype("i8")


def set_records(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n (size of its set) and node (the set's name)."""
    def record(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), set_name(s)) for s in sets_by_slice(batch["text"].tolist(), width)]
            yield pd.DataFrame(found, columns=["n", "node"], dtype="int64").assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInPandas(record, "doc_id long, n long, node long")


def set_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The keys of each document's set, a row each: node, key.

    They take about as much room as the texts, so they go straight to the tasks that group them and are never stored.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                sets = shingle_sets(batch["text"].iloc[at:at + SLICE].tolist(), width)
                yield pd.DataFrame({"node": [set_name(s) for s in sets], "keys": [part_keys(s, percent) for s in sets]})

    return (docs.where(F.col("doc_id").isNotNull()).select("text").mapInPandas(keys, "node long, keys array<long>")
            .select("node", F.explode("keys").alias("key")))


def tree_order(sets: list[np.ndarray]) -> list[int]:
    return sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())


def tree_overlaps(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """How many shingles of ``probe`` each set holds, or -1 if it can't reach a similarity of ``percent``.

    The sets, in the order of ``tree_order``, are the branches of a prefix tree in depth-first order. What a set shares with
    the one before it was counted there. A branch is left once too few shingles remain on either side; sets that go on
    from it are left where they begin.
    """
    found, before, counted = [-1] * len(sets), np.empty(0, "u8"), np.zeros(1, "i8")
    for i, s in enumerate(sets):
        m = min(len(s), len(before))
        differ = np.flatnonzero(s[:m] != before[:m])
        depth = min(int(differ[0]) if len(differ) else m, len(counted) - 1)
        totals, total = [counted[:depth + 1]], int(counted[depth])
        least = percent * (len(probe) + len(s)) / (100 + percent)
        while depth < len(s) and total + min(len(s) - depth, len(probe) - int(np.searchsorted(probe, s[depth]))) >= least:
            part = s[depth:depth + STEP]
            hits = probe[np.minimum(np.searchsorted(probe, part), len(probe) - 1)] == part
            totals.append(total + np.cumsum(hits))
            depth, total = depth + len(part), int(totals[-1][-1])
        counted, before = np.concatenate(totals), s
        if depth == len(s) and total >= least:
            found[i] = total
    return found


def texts_of(nodes: DataFrame, records: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """A text (node, text) for each of the named nodes, read again from the documents that have them.

    Texts travel instead of their sets, which are larger and can't be compressed.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS))
    slots = nodes.join(records.groupBy("node").agg(F.min("doc_id").alias("d")), "node").select(slot("d").alias("_slot")).distinct()
    again = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).join(F.broadcast(slots), slot("doc_id") == F.col("_slot"), "left_semi")

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": [set_name(s) for s in sets_by_slice(batch["text"].tolist(), width)], "text": batch["text"].to_numpy()})

    return materialize(again.select("text").mapInPandas(named, "node long, text string").join(nodes, "node").dropDuplicates(["node"]))


def compared(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) of nodes with their numbers of shingles and of those in both: a, b, n_a, n_b, shared."""
    spread = pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).alias("spread"))
    # The set that others are compared with comes first, as a pair with itself.
    firsts = spread.select("a", F.col("a").alias("b"), "spread").distinct()
    rows = firsts.union(spread).join(texts, F.col("b") == F.col("node")).select("a", "spread", "b", "text")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probe = np.empty(0, "u8")
        for batch in batches:
            found, members = [], []

            def flush() -> None:
                ordered = [members[i] for i in tree_order([s for _, _, s in members])]
                shared = tree_overlaps(probe, [s for _, _, s in ordered], 0)
                found.extend((a, b, len(probe), len(s), k) for (a, b, s), k in zip(ordered, shared))
                members.clear()

            for a, b, s in zip(batch["a"].tolist(), batch["b"].tolist(), sets_by_slice(batch["text"].tolist(), width)):
                if a == b or len(members) >= TREE:
                    flush()
                if a == b:
                    probe = s
                else:
                    members.append((a, b, s))
            flush()
            yield pd.DataFrame(found, columns=["a", "b", "n_a", "n_b", "shared"])

    return (rows.repartition("a", "spread").sortWithinPartitions("a", "spread", F.col("a") != F.col("b"))
            .mapInPandas(walk, "a long, b long, n_a long, n_b long, shared long"))


def open_links(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between different components, from nodes (hub, node, component, far) compared under each hub.

    ``far`` is a node's distance from the hub. Two sets are no closer to each other than their distances from the hub
    differ, which rules out most pairs; the rest are looked up in the tree of the hub's sets. The nodes of a hub with many are
    dealt to blocks, and each pair of blocks is joined by one task.
    """
    blocks = F.ceil(F.col("members") / TREE).cast("int")
    sizes = rows.groupBy("hub").agg(F.count("*").alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    dealt = (rows.join(sizes.where("lo < hi").select("hub", "members"), "hub").join(texts, "node").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("hub", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "node", "component", "far", "text"))
    place = ["hub", "first", "second"]

    def join(block: pd.DataFrame) -> list[tuple[int, int]]:
        sets = list(sets_by_slice(block["text"].tolist(), width))
        order = np.array(tree_order(sets))
        sets, block, found = [sets[i] for i in order], block.iloc[order], []
        n, component, far = np.array([len(s) for s in sets]), block["component"].to_numpy(), block["far"].to_numpy()
        # Nodes of one block are compared where the block meets itself.
        own, alone = block["own"].to_numpy(), block["first"].iat[0] == block["second"].iat[0]
        for i, node in enumerate(block["node"].tolist()):
            others = np.flatnonzero((component > component[i]) & (alone | (own != own[i])) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
                                    & ((100 + percent) * np.abs(far - far[i]) <= (100 - percent) * (n + n[i])))
            for k, shared in zip(others, tree_overlaps(sets[i], [sets[k] for k in others], percent)):
                if shared >= 0 and 100 * shared >= percent * (n[i] + n[k] - shared):
                    found.append((node, int(block["node"].iat[k])))
        return found

    def join_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # rows of the last block, which may go on in the next batch
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            group = batch.groupby(place, sort=False).ngroup().to_numpy()
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(batch) else np.zeros(1, "i8")
            found = [link for i, j in zip(starts, starts[1:]) for link in join(batch.iloc[i:j])]
            rest = batch.iloc[starts[-1]:]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if rest is not None and len(rest):
            yield pd.DataFrame(join(rest), columns=["a", "b"], dtype="int64")

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInPandas(join_all, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents (doc_id, text) by links between those whose shingle sets have a Jaccard similarity of
    ``percent`` or more: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Words are runs without white space, with A to Z lowered. Null and empty texts have no shingles and
    link with nothing; rows of one doc_id give a row each, with the links of each text; rows with a null doc_id are
    left out; other columns are ignored.

    Equal sets are one node. Nodes that may be linked share a key. Each is compared with the smallest node of its keys, which
    joins most copies with few comparisons. Then the nodes of one smallest node that are still in different components are
    joined with each other. Only links leave a task, never all pairs.
    """
    records = materialize(set_records(docs, width))
    # Dealt by key once, for both the grouping and the join.
    keyed = set_keys(docs, width, percent).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top").select("key", "hub")
    held = materialize(keyed.join(shared, "key").distinct())
    near = held.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    texts = texts_of(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), records, docs, width)
    measured = materialize(compared(near, texts, width))
    links = measured.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")
    known = connected_components(links)
    away = measured.select(F.col("a").alias("hub"), F.col("b").alias("node"), (F.col("n_a") + F.col("n_b") - 2 * F.col("shared")).alias("far"))
    placed = away.join(known, F.col("node") == F.col("id"), "left").select(
        "hub", "node", F.coalesce("component", "node").alias("component"), "far")
    more = open_links(placed, texts, width, percent)
    final = connected_components(links.union(more))
    grouped = materialize(records.select("doc_id", "n", "node").join(final, F.col("node") == F.col("id"), "left").select(
        "doc_id", "n", F.coalesce("component", "node").alias("component")))
    first = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "component", "left").select("doc_id", F.col("n").alias("n_shingles"),
                                                           F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 3, 90)
