"""Column expressions over text that several operators share: words, shingle hashes, single evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: space and the control characters from tab to carriage return.
WHITE = " \t\n\x0b\f\r"
WHITE_RUN = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Adds the fields of a struct as columns and replaces columns of the same name.

    They pass through a one-row generator, so later filters on them aren't pushed below it, where
    they would evaluate the struct a second time.
    """
    slot = "_fields"
    while slot in df.columns:
        slot += "_"
    staged = df.select("*", F.explode(F.array(fields)).alias(slot))
    names = staged.schema[slot].dataType.names
    return staged.select(*[c for c in df.columns if c not in names], *[F.col(slot)[n].alias(n) for n in names])


def words(text: Column) -> Column:
    """Maximal runs of characters other than white space; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE_RUN))


def shingle_hashes(tokens: Column, width: int) -> Column:
    """64-bit hashes of every run of ``width`` tokens, by position; none if there are fewer tokens."""
    return let(tokens, lambda t: F.when(
        F.size(t) >= width,
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(t) - width, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(width)])),
    ).otherwise(F.array().cast("array<bigint>")))


def ascii_lower(text: Column) -> Column:
    """Lowers A to Z only and leaves other letters as they are."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def plain_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII; none for null."""
    between = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), between)
    return F.filter(parts, lambda w: w != "")
