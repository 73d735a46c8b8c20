"""Schema-registry-framed Avro record values for flat records, as built-in Spark expressions.

A framed value is one zero byte, the writer schema id as 4 big-endian bytes, then the record in
Avro's binary encoding: ``int``/``long`` as zigzag varints, ``string`` as a varint byte length and
UTF-8 bytes, ``boolean`` as one byte, and a ``["null", T]`` union as the branch index (a varint)
followed by the value. Fields follow the schema's order.

When the ``spark-avro`` package is loaded, ``pyspark.sql.avro.functions`` does the same work for
any schema; these expressions cover the flat record shapes the person topics use and need no
package. Both run in the JVM on every row of a partition.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_BYTES = 5
_MAX_VARINT_BYTES = 10


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str  # string | int | long | boolean
    nullable: bool = False  # written as the union ["null", type]


def schema_json(name: str, fields: list[AvroField]) -> str:
    """The Avro schema text of a flat record."""
    fs = []
    for f in fields:
        t = ["null", f.type] if f.nullable else f.type
        fs.append({"name": f.name, "type": t, **({"default": None} if f.nullable else {})})
    return json.dumps({"type": "record", "name": name, "fields": fs})


# --- encoding ------------------------------------------------------------------------------------

def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint(u: Column) -> Column:
    """Unsigned LEB128 bytes of a long read as unsigned 64-bit."""
    groups = []
    for i in range(_MAX_VARINT_BYTES):
        g = F.shiftrightunsigned(u, 7 * i).bitwiseAND(F.lit(127))
        if i == _MAX_VARINT_BYTES - 1:
            b = g  # the tenth byte is always the last (shifts beyond 63 bits would wrap)
        else:
            more = F.shiftrightunsigned(u, 7 * (i + 1)) != F.lit(0)
            b = F.when(more, g.bitwiseOR(F.lit(128))).otherwise(g)
        groups.append(F.lpad(F.hex(b), 2, "0"))
    count = F.lit(1)
    for i in range(1, _MAX_VARINT_BYTES):
        count = count + F.when(F.shiftrightunsigned(u, 7 * i) != F.lit(0), 1).otherwise(0)
    return F.unhex(F.array_join(F.slice(F.array(*groups), 1, count), ""))


def _encode_value(kind: str, c: Column) -> Column:
    if kind in ("int", "long"):
        return varint(_zigzag(c))
    if kind == "string":
        b = F.encode(c, "UTF-8")
        return F.concat(varint(_zigzag(F.octet_length(b))), b)
    if kind == "boolean":
        return F.unhex(F.when(c, F.lit("01")).otherwise(F.lit("00")))
    raise ValueError(f"unsupported Avro type {kind!r}")


def encode_record(fields: list[AvroField]) -> Column:
    """The Avro binary encoding of the row's columns named by ``fields``."""
    parts = []
    for f in fields:
        c = F.col(f.name)
        enc = _encode_value(f.type, c)
        if f.nullable:
            enc = F.when(c.isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), enc))
        parts.append(enc)
    return F.concat(*parts)


def frame(schema_id: Column | int, payload: Column) -> Column:
    """Registry framing: a zero byte and the schema id as 4 big-endian bytes before the payload."""
    sid = schema_id if isinstance(schema_id, Column) else F.lit(int(schema_id))
    return F.concat(F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("int")), 8, "0"))), payload)


# --- decoding ------------------------------------------------------------------------------------

def next_bytes(b: Column, pos: Column) -> Column:
    """The (up to) 10 bytes of ``b`` from 1-based ``pos``, as longs (null past the end)."""
    return F.transform(F.sequence(F.lit(0), F.lit(_MAX_VARINT_BYTES - 1)),
                       lambda i: F.conv(F.hex(F.substring(b, pos + i, F.lit(1))), 16, 10).cast("long"))


def varint_from_bytes(bs: Column) -> Column:
    """struct(v, n): the unsigned varint at the start of a byte array and its length, or null when
    no terminating byte (below 128) is there."""
    n = F.array_position(F.transform(bs, lambda x: x < F.lit(128)), True).cast("int")
    v = F.lit(0).cast("long")
    for i in range(_MAX_VARINT_BYTES):
        part = F.shiftleft(F.element_at(bs, i + 1).bitwiseAND(F.lit(127)), 7 * i)
        v = v.bitwiseOR(F.when(F.lit(i) < n, part).otherwise(F.lit(0).cast("long")))
    return F.when(n > 0, F.struct(v.alias("v"), n.alias("n")))


def _unzigzag(v: Column) -> Column:
    return F.shiftrightunsigned(v, 1).bitwiseXOR(-(v.bitwiseAND(F.lit(1))))


def schema_id_of(b: Column) -> Column:
    """The schema id of a framed value, null when the magic byte is not zero."""
    return F.when(F.substring(b, 1, 1) == F.unhex(F.lit("00")),
                  F.conv(F.hex(F.substring(b, 2, 4)), 16, 10).cast("int"))


def decode_framed(df: DataFrame, value: str, fields: list[AvroField], prefix: str = "") -> DataFrame:
    """Adds one typed column per field (``prefix + name``) decoded from the framed ``value``.

    Field positions depend on the lengths before them, so each field is one projection step that
    reads its bytes at the position the previous step left.
    """
    b = F.col(value)
    pos = "__avro_pos"
    d = df.withColumn(pos, F.lit(HEADER_BYTES + 1))

    def with_varint(frame_df: DataFrame, at: Column) -> DataFrame:
        frame_df = frame_df.withColumn("__avro_bytes", next_bytes(b, at))
        return frame_df.withColumn("__avro_vi", varint_from_bytes(F.col("__avro_bytes")))

    for f in fields:
        p = F.col(pos)
        if f.nullable:
            d = with_varint(d, p)
            d = d.withColumn("__avro_null", _unzigzag(F.col("__avro_vi.v")) == F.lit(0))
            d = d.withColumn(pos, p + F.col("__avro_vi.n"))
            p = F.col(pos)
        if f.type in ("int", "long"):
            d = with_varint(d, p)
            val = _unzigzag(F.col("__avro_vi.v")).cast(f.type)
            nxt = p + F.col("__avro_vi.n")
        elif f.type == "string":
            d = with_varint(d, p)
            length = _unzigzag(F.col("__avro_vi.v")).cast("int")
            start = p + F.col("__avro_vi.n")
            val = F.decode(F.substring(b, start, length), "UTF-8")
            nxt = start + length
        elif f.type == "boolean":
            val = F.substring(b, p, F.lit(1)) == F.unhex(F.lit("01"))
            nxt = p + 1
        else:
            raise ValueError(f"unsupported Avro type {f.type!r}")
        if f.nullable:
            d = d.withColumns({prefix + f.name: F.when(~F.col("__avro_null"), val),
                               pos: F.when(F.col("__avro_null"), p).otherwise(nxt)})
        else:
            d = d.withColumns({prefix + f.name: val, pos: nxt})
    return d.drop(pos, "__avro_vi", "__avro_null", "__avro_bytes")


def encode_framed(df: DataFrame, fields: list[AvroField], schema_id: int, out: str = "value") -> DataFrame:
    return df.withColumn(out, frame(schema_id, encode_record(fields)))
