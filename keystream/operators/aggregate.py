"""Keyed and windowed aggregates.

Every aggregate here is a built-in one, so Spark combines map-side before the shuffle: a hot key
costs one partial row per task, not one row per record. The windowed average is one aggregate
computing count and sum together, not a join of two aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystream.functions.codec import wrap_int32
from keystream.functions.timewin import window_start


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, key: str | Column = "key", name: str = "n") -> DataFrame:
    """Record count per key over all time; null keys are dropped."""
    k = _col(key)
    return df.where(k.isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(name))


def reduce_by_key(df: DataFrame, value: str | Column, key: str | Column = "key",
                  fn=F.sum, name: str = "total") -> DataFrame:
    """Combines each key's values with a built-in aggregate (``sum`` by default)."""
    k = _col(key)
    return df.where(k.isNotNull()).groupBy(k).agg(fn(_col(value)).alias(name))


def windowed_stats(df: DataFrame, ts: str, seconds: int, value: str = "value",
                   key: str | Column = "key") -> DataFrame:
    """Per key and epoch-aligned tumbling window: n, total (exact long sum) and avg."""
    k = _col(key)
    return (df.where(k.isNotNull())
            .groupBy(k, window_start(ts, seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_col(value)).cast("long").alias("total"))
            .withColumn("avg", F.col("total").cast("double") / F.col("n").cast("double")))


def windowed_count(df: DataFrame, ts: str, seconds: int, key: str | Column = "key") -> DataFrame:
    k = _col(key)
    return (df.where(k.isNotNull()).groupBy(k, window_start(ts, seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def windowed_sum(df: DataFrame, ts: str, seconds: int, value: str = "value",
                 key: str | Column = "key") -> DataFrame:
    k = _col(key)
    return (df.where(k.isNotNull()).groupBy(k, window_start(ts, seconds).alias("window_start"))
            .agg(F.sum(_col(value)).cast("long").alias("total")))


def key_stats(df: DataFrame, value: str = "value", ts: str = "ts", key: str | Column = "key") -> DataFrame:
    """Count, exact sum, min, max, mean and time range per key."""
    k = _col(key)
    v = _col(value)
    return (df.where(k.isNotNull()).groupBy(k)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(v).cast("long").alias("total"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
            .withColumn("avg", F.col("total").cast("double") / F.col("n").cast("double")))


def sum_with_int_wrap(df: DataFrame, value: str = "nr", key: str = "key") -> DataFrame:
    """Exact long total per key next to the 32-bit wrapped total an int reducer gives."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias("total_long"))
            .withColumn("total_int", wrap_int32("total_long")))


def double_text(avg: str | Column) -> Column:
    """A double as plain decimal text (no exponent) that parses back to the same double.

    Spark prints round-trip digits, with an exponent outside [1e-3, 1e7). The digits are kept and
    only the decimal point is moved: ``d.ddddE-k`` becomes ``0.00..dddd`` and ``d.ddE+k`` becomes
    ``ddd00.0``, so the text holds exactly the printed value.
    """
    a = _col(avg)
    plain = a.cast("string")
    sign = F.when(plain.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(plain, "^-?([0-9.]+)[eE]", 1)
    exp = F.regexp_extract(plain, "[eE]([-+]?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(mantissa, "\\.", "")
    point = exp + F.lit(1)  # digits before the decimal point
    n = F.length(digits)
    body = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                F.substring(digits, point + 1, n))))
    body = F.regexp_replace(F.regexp_replace(body, "0+$", ""), "\\.$", ".0")
    return F.when(F.lower(plain).contains("e"), F.concat(sign, body)).otherwise(plain)


def window_distinct_keys(df: DataFrame, group: list[str], ts: str, seconds: int, key: str,
                         lg_k: int = 14) -> DataFrame:
    """Exact record count and an approximate distinct key count per group and window.

    The estimate is a DataSketches HLL sketch with 2^lg_k buckets (relative standard error about
    1.04 / 2^(lg_k/2), 0.8% at the default). Small counts are kept as exact coupon lists, and
    sketches merge map-side, so a hot group costs one sketch per task.
    """
    return (df.groupBy(*[F.col(g) for g in group], window_start(ts, seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).alias("approx_keys")))


def window_quantiles(df: DataFrame, ts: str, seconds: int, value: str = "value", key: str = "key",
                     quantiles: tuple[float, ...] = (0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (Greenwald-Khanna, rank error 1/accuracy) per key and window."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    out = (df.groupBy(F.col(key), window_start(ts, seconds).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("__q")))
    return out.withColumns({f"p{int(round(p * 100))}": F.col("__q")[i] for i, p in enumerate(quantiles)}).drop("__q")


def aggregate_by_key(df: DataFrame, key: str | Column = "key", **aggs: Column) -> DataFrame:
    """Folds each key's values into named built-in aggregates (partial aggregation before the
    shuffle); order-dependent folds use the per-key state of the streaming transforms instead."""
    k = _col(key)
    return df.where(k.isNotNull()).groupBy(k).agg(*[c.alias(n) for n, c in aggs.items()])
