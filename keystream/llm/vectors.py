"""Near duplicates among embeddings, found by binary codes of randomly rotated vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystream.llm.components import connected_components
from keystream.session import materialize

SIMILARITY = 0.9
#: Chance that two vectors just at the similarity share a bucket; closer ones meet almost surely.
RECALL = 0.995
#: Vectors that a bucket holds on average.
BUCKET = 16
#: Deviations of an estimated similarity that are allowed for before a pair is ruled out without its vectors.
DEVIATIONS = 5.0
#: Balls of one bucket that a task compares with each other; larger buckets are dealt out in pairs of blocks.
BLOCK = 1024
SEED = 11


def rotation(dims: int, bits: int) -> np.ndarray:
    """``bits`` rows, made of random rotations of the ``dims``-dimensional space."""
    rng = np.random.default_rng(SEED)
    turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(-(-bits // dims))]
    return np.concatenate(turns)[:bits]


def bucket_plan(n: int, similarity: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket's key and number of keys for ``n`` vectors. Two vectors at an angle agree in a bit of a random
    rotation with chance 1 - angle / pi; so many keys are taken that one is equal with chance ``recall``."""
    width = min(max(math.ceil(math.log2(max(n, 1) / BUCKET)), 4), 30)
    equal = (1 - math.acos(similarity) / math.pi) ** width
    return width, math.ceil(math.log(1 - recall) / math.log(1 - equal))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype("f8")
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small numbers would leave the range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def coded(vectors: DataFrame, dims: int, width: int, tables: int) -> DataFrame:
    """Adds to (id, vector) its ``code``, the signs of the rotated vector as bits, the bucket ``keys`` cut from it,
    ``factor``, its inner product with the direction that the code stands for, and ``coarse``, the vector in bytes."""
    turn = vectors.sparkSession.sparkContext.broadcast(rotation(dims, width * tables))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = 1 << np.arange(width, dtype="i8")
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                x = unit_rows(part["vector"])
                turned = x @ turn.value.T
                signs = turned > 0
                keys = signs.reshape(len(x), tables, width) @ place
                top = np.abs(x).max(1, keepdims=True)
                yield part.assign(code=[b.tobytes() for b in np.packbits(signs, 1)], keys=list(keys),
                                  factor=np.abs(turned).mean(1), coarse=[b.tobytes() for b in np.rint(x / top * 127).astype("i1")])

    return vectors.mapInPandas(code, "id long, vector array<float>, code binary, keys array<long>, factor double, coarse binary")


def estimates(code: pd.Series, factor: pd.Series, coarse: pd.Series, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the estimated similarities between coded vectors: rows whose inner product with the unit rows (last)
    is an unbiased estimate, and the estimate's deviation."""
    signs = np.unpackbits(np.frombuffer(b"".join(code), "u1").reshape(len(code), -1), 1, count=len(turn)) * 2.0 - 1
    meant = signs @ turn / len(turn)
    factor = factor.to_numpy()[:, None]
    # What the code adds beside the vector's own direction has no preferred direction in the rotated space.
    aside = np.sqrt(np.maximum((meant ** 2).sum(1) - factor[:, 0] ** 2, 0)) / factor[:, 0] / math.sqrt(max(turn.shape[1] - 1, 1))
    unit = np.frombuffer(b"".join(coarse), "i1").reshape(len(code), -1).astype("f8")
    return meant / factor, aside, unit / np.linalg.norm(unit, axis=1, keepdims=True)


def cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The exact cosine of each pair (a, b), in double precision, beside the pair's other columns."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cosine=(unit_rows(batch["_x"]) * unit_rows(batch["_y"])).sum(1)).drop(columns=["_x", "_y"])

    side = lambda name, x: vectors.select(F.col("id").alias(name), F.col("vector").alias(x))
    both = pairs.join(side("a", "_x"), "a").join(side("b", "_y"), "b")
    kept = ", ".join(f"{c} {t}" for c, t in both.dtypes if c not in ("_x", "_y"))
    return both.mapInPandas(compute, f"{kept}, cosine double")


def balls(codes: DataFrame, turn: np.ndarray, similarity: float) -> DataFrame:
    """Puts each vector into the ball of a centre: id, ball, angle to it.

    A centre is the smallest id of a bucket. The centre of a vector is the smallest one within half the angle of
    ``similarity``, or itself, so any two vectors of a ball are linked without being compared.
    """
    half = math.sqrt((1 + similarity) / 2) + 1e-9
    shared = codes.sparkSession.sparkContext.broadcast(turn)
    keyed = codes.select("id", "code", "factor", "coarse", F.posexplode("keys").alias("t", "key"))
    centres = keyed.groupBy("t", "key").agg(F.min("id").alias("b"))
    near = (keyed.join(centres, ["t", "key"]).where("b < id").select(F.col("id").alias("a"), "b").distinct()
            .join(codes.select(F.col("id").alias("a"), "code", "factor", "coarse"), "a")
            .join(codes.select(F.col("id").alias("b"), F.col("coarse").alias("other")), "b"))

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4000):
                part = batch.iloc[at:at + 4000]
                meant, aside, _ = estimates(part["code"], part["factor"], part["coarse"], shared.value)
                other = np.frombuffer(b"".join(part["other"]), "i1").reshape(len(part), -1).astype("f8")
                other /= np.linalg.norm(other, axis=1, keepdims=True)
                yield part.loc[(meant * other).sum(1) + DEVIATIONS * aside >= half, ["a", "b"]]

    close = cosines(near.mapInPandas(likely, "a long, b long"), codes).where(F.col("cosine") >= half)
    chosen = close.groupBy("a").agg(F.min(F.struct("b", "cosine")).alias("c"))
    return codes.join(chosen, F.col("id") == F.col("a"), "left").select(
        "id", F.coalesce("c.b", "id").alias("ball"), F.coalesce(F.acos(F.least("c.cosine", F.lit(1.0))), F.lit(0.0)).alias("angle"))


def near_balls(codes: DataFrame, members: DataFrame, sizes: DataFrame, turn: np.ndarray, similarity: float) -> DataFrame:
    """Pairs (a, b) of balls that share a bucket and may hold linked vectors, by the estimates for their centres."""
    shared, limit = codes.sparkSession.sparkContext.broadcast(turn), math.acos(similarity)
    held = materialize(codes.select("id", F.posexplode("keys").alias("t", "key")).join(members, "id").select("t", "key", "ball").distinct())
    # The balls of a large bucket are dealt to blocks, and each pair of blocks is compared by one task.
    counted = held.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("ball"), blocks).cast("int")
    dealt = (held.join(counted, ["t", "key"]).withColumn("own", own)
             .select("t", "key", "ball", "own", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("t", "key", "ball", "own", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")))
    described = codes.join(sizes, F.col("id") == F.col("ball")).select("ball", "radius", "code", "factor", "coarse")
    place = ["t", "key", "lo", "hi"]
    rows = dealt.join(described, "ball").repartition(*place).sortWithinPartitions(*place)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        meant, aside, unit = estimates(part["code"], part["factor"], part["coarse"], shared.value)
        group = part.groupby(place, sort=False).ngroup().to_numpy()
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        radius, ids, own, found = part["radius"].to_numpy(), part["ball"].to_numpy(), part["own"].to_numpy(), []
        for i, j in zip(starts, starts[1:]):
            reach = np.cos(np.minimum(limit + radius[i:j, None] + radius[None, i:j], math.pi))
            likely = meant[i:j] @ unit[i:j].T + DEVIATIONS * aside[i:j, None] >= reach
            # Pairs within one block are compared where that block meets itself.
            likely &= (own[i:j, None] != own[None, i:j]) | (part["lo"].iat[i] == part["hi"].iat[i])
            a, b = np.nonzero(likely & (ids[i:j, None] < ids[None, i:j]))
            found.append(np.stack([ids[i:j][a], ids[i:j][b]], 1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # rows of the last bucket, which may go on in the next batch
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            same = (batch[place] == batch[place].iloc[-1]).all(axis=1).to_numpy() if len(batch) else np.ones(0, bool)
            rest, ready = batch[same], batch[~same]
            if len(ready):
                yield compare(ready)
        if rest is not None and len(rest):
            yield compare(rest)

    return rows.mapInPandas(compare_all, "a long, b long").distinct()


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links vectors (vec_id, embedding) whose cosine is ``similarity`` or more: vec_id, n_links, component_id.

    Each row gives a row. Vectors that are null, zero, hold null or non-finite numbers, or are not as long as most
    link with nothing. Rows that repeat a vec_id are vectors of their own. Other columns are ignored; an empty table
    gives an empty one. No pair below the similarity is linked; a pair just at it is found with chance ``recall``
    at least, and a closer one almost surely.

    Vectors within half the angle of a common centre form a ball, all of whose members are linked. Then balls
    are compared: their centres' estimated similarity rules out most pairs, the exact one decides most others for all
    members at once, and only members near the border are compared one by one.
    """
    spark = vectors.sparkSession
    numbered = materialize(vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
                           .withColumn("id", F.monotonically_increasing_id()))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = numbered.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    common = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    dims, n = common
    width, tables = bucket_plan(n, similarity, recall)
    turn, limit = rotation(dims, width * tables), math.acos(similarity)
    codes = materialize(coded(usable.where(F.size("vector") == dims).select("id", "vector"), dims, width, tables))
    members = materialize(balls(codes, turn, similarity))
    sizes = materialize(members.groupBy("ball").agg(F.count("*").alias("size"), F.max("angle").alias("radius")))

    pairs = cosines(near_balls(codes, members, sizes, turn, similarity), codes)
    of = lambda name: sizes.select(F.col("ball").alias(name), F.col("size").alias(f"size_{name}"), F.col("radius").alias(f"radius_{name}"))
    angle, slack = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0))), F.col("radius_a") + F.col("radius_b")
    single = slack == 0
    margin = 1e-7  # angles are rounded; whoever is this close to the border is compared exactly
    met = materialize(pairs.join(of("a"), "a").join(of("b"), "b").withColumn("verdict", F.when(single, F.col("cosine") >= similarity)
                      .when(angle + slack <= limit - margin, True).when(angle - slack > limit + margin, False)))
    whole = met.where("verdict")
    # Members of undecided balls against the other ball's centre, then against its members.
    open_balls = met.where("verdict is null").select("a", "b")
    both_ways = open_balls.union(open_balls.select("b", "a")).withColumnsRenamed({"a": "own", "b": "far"})
    aimed = cosines(both_ways.join(members.select("id", F.col("ball").alias("own")), "own").select(
        F.col("id").alias("a"), F.col("far").alias("b"), "own"), codes).join(of("b"), "b")
    to_far = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0)))
    aimed = materialize(aimed.withColumn("verdict", F.when(to_far + F.col("radius_b") <= limit - margin, True)
                                         .when(to_far - F.col("radius_b") > limit + margin, False)))
    one_by_one = materialize(cosines(aimed.where("verdict is null").select("a", "own", F.col("b").alias("far")).join(
        members.select(F.col("id").alias("b"), F.col("ball").alias("far")), "far").select("a", "b", "own", "far"), codes)
        .where(F.col("cosine") >= similarity).groupBy("a", "own", "far").agg(F.count("*").alias("n")))

    per_ball = whole.select(F.col("a").alias("ball"), F.col("size_b").alias("n")).union(whole.select("b", "size_a")).groupBy("ball").agg(F.sum("n").alias("n_far"))
    per_member = (aimed.where("verdict").select(F.col("a").alias("id"), F.col("size_b").alias("n")).union(one_by_one.select("a", "n"))
                  .groupBy("id").agg(F.sum("n").alias("n_single")))
    links = whole.select("a", "b").union(aimed.where("verdict").select("own", "b")).union(one_by_one.select("own", "far"))
    joined = connected_components(links).select(F.col("id").alias("ball"), "component")
    filled = lambda c: F.coalesce(c, F.lit(0))
    found = (members.join(sizes, "ball").join(per_ball, "ball", "left").join(per_member, "id", "left").join(joined, "ball", "left")
             .select("id", (F.col("size") - 1 + filled("n_far") + filled("n_single")).alias("n_links"), F.coalesce("component", "ball").alias("component")))
    placed = materialize(numbered.select("id", "vec_id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    first = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(first, "component").select("vec_id", filled("n_links").alias("n_links"), "component_id")


def document_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the first of each group is kept."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
