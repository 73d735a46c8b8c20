"""Deterministic ids and draws: the same record identity and seed always give the same value.

Retries and reruns must agree, so nothing here uses a random generator. A draw is an ``md5``
prefix read as a number, which other engines can reproduce exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _identity_text(seed: str, *cols: Column | str) -> Column:
    parts = [F.lit(seed)] + [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000"))
                            for c in cols]
    return F.concat_ws("|", *parts)


def stable_uuid(seed: str, *cols: Column | str) -> Column:
    """A version-4 UUID text (RFC 4122 layout) from the md5 of the seed and the identity columns."""
    h = F.md5(_identity_text(seed, *cols))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        # RFC 4122 variant: the first digit of the fourth group is 8, 9, a or b.
        F.concat(F.substring(F.lit("89ab"), F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1,
                             F.lit(1)), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def stable_draw(seed: str, n: Column | int, *cols: Column | str) -> Column:
    """An index in [0, n) drawn from the md5 of the seed and identity; every index equally likely
    up to a bias below n / 2^32."""
    h = F.conv(F.substring(F.md5(_identity_text(seed, *cols)), 1, 8), 16, 10).cast("long")
    return F.pmod(h, n if isinstance(n, Column) else F.lit(int(n))).cast("int")
