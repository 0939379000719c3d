"""Column expressions over registry-framed message values.

A framed value is one magic byte (0), a 4-byte big-endian schema id and the Avro
body. Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5

# Reasons a message is set aside before or during decoding, in the order they are tested.
NULL_VALUE = "null_value"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
UNDECODABLE = "undecodable"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def magic_byte(value: str | Column = "value") -> Column:
    """First byte as 0-255; null for a null or empty value."""
    v = _col(value)
    return F.when(F.length(v) >= 1, F.conv(F.hex(F.substr(v, F.lit(1), F.lit(1))), 16, 10).cast("int"))


def schema_id(value: str | Column = "value") -> Column:
    """Bytes 1-4 as a big-endian signed 32-bit integer; null below 5 bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(F.substr(v, F.lit(2), F.lit(4))), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.length(v) >= HEADER_BYTES, signed.cast("int"))


def body_length(value: str | Column = "value") -> Column:
    """Length of the Avro body; null below 5 bytes."""
    v = _col(value)
    return F.when(F.length(v) >= HEADER_BYTES, (F.length(v) - HEADER_BYTES).cast("int"))


def body(value: str | Column = "value") -> Column:
    """The Avro body after the 5-byte header; null below 5 bytes."""
    v = _col(value)
    return F.when(F.length(v) >= HEADER_BYTES, F.substr(v, F.lit(HEADER_BYTES + 1)))


def frame_reason(registered_ids: list[int], value: str | Column = "value") -> Column:
    """The first framing defect of a message, or null when it may be decoded."""
    v = _col(value)
    sid = schema_id(v)
    return (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(F.length(v) < HEADER_BYTES, F.lit(TOO_SHORT))
        .when(magic_byte(v) != 0, F.lit(BAD_MAGIC))
        .when(~sid.isin(list(registered_ids)) if registered_ids else F.lit(True), F.lit(UNKNOWN_SCHEMA))
    )


def frame_value(schema_id_: int, body_col: str | Column) -> Column:
    """Prefix an Avro body with the registry frame of ``schema_id_``."""
    header = bytes([0]) + int(schema_id_).to_bytes(4, "big", signed=True)
    return F.concat(F.lit(header), _col(body_col))
