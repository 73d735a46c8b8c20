"""Binary key and value codecs for topic records, written as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_text(col: Column | str) -> Column:
    """Key bytes read as UTF-8 text, unchanged; null stays null."""
    return _c(col).cast("string")


def long_from_bytes(col: Column | str) -> Column:
    """The big-endian signed long held in exactly 8 bytes, else null.

    ``conv`` reads the hex digits as an unsigned 64-bit number and a negative target base prints
    it as two's complement, so the sign bit comes out right.
    """
    c = _c(col)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def long_to_bytes(col: Column | str) -> Column:
    """A long written as 8 big-endian bytes (``hex`` of a negative long is its two's complement)."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("long")), 16, "0"))


def long_value_status(col: Column | str) -> Column:
    """'ok' for an 8-byte value, 'null' for a tombstone, 'bad_length' otherwise."""
    c = _c(col)
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.octet_length(c) == 8, F.lit("ok"))
            .otherwise(F.lit("bad_length")))


def wrap_int32(col: Column | str) -> Column:
    """A long reduced to the signed 32-bit value equal to it modulo 2^32 (two's complement wrap)."""
    return F.shiftright(F.shiftleft(_c(col).cast("long"), 32), 32).cast("int")
