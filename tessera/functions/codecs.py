"""Typed values in cell bytes, as Column expressions.

Numbers are big-endian two's complement; a value decodes only when its width is exact,
otherwise the result is null.  All conversions stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_long(col: str | Column) -> Column:
    """8 bytes → BIGINT, else null."""
    v = _c(col)
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def decode_int(col: str | Column) -> Column:
    """4 bytes → INT, else null."""
    v = _c(col)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.shiftright(F.shiftleft(unsigned, 32), 32)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def decode_float(col: str | Column) -> Column:
    """4 bytes → FLOAT (IEEE 754 single), else null."""
    bits = decode_int(col)
    return F.when(bits.isNotNull(), F.reflect(F.lit("java.lang.Float"), F.lit("intBitsToFloat"), bits)
                  .cast("float"))


def decode_bool(col: str | Column) -> Column:
    """One byte: 00 is false, any other byte true; other widths null."""
    v = _c(col)
    return F.when(F.octet_length(v) == 1, v != F.lit(bytearray(b"\x00")))


def decode_text(col: str | Column) -> Column:
    """UTF-8 text; invalid byte sequences give null."""
    return F.try_validate_utf8(_c(col).cast("string"))


def decode_text_lenient(col: str | Column) -> Column:
    """UTF-8 text with invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def encode_long(col: str | Column) -> Column:
    """BIGINT → 8 bytes."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def encode_int(col: str | Column) -> Column:
    """INT → 4 bytes (the low half of the 8-byte form)."""
    return F.unhex(F.substring(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"), 9, 8))


def encode_text(col: str | Column) -> Column:
    return _c(col).cast("binary")


def encode_bool(col: str | Column) -> Column:
    """true → FF, false → 00."""
    c = _c(col)
    return F.when(c.isNotNull(), F.when(c, F.lit(bytearray(b"\xff"))).otherwise(F.lit(bytearray(b"\x00"))))


def encode_float(col: str | Column) -> Column:
    """FLOAT → its 4 IEEE 754 bytes."""
    c = _c(col).cast("float")
    bits = F.reflect(F.lit("java.lang.Float"), F.lit("floatToIntBits"), c).cast("int")
    return F.when(c.isNotNull(), encode_int(bits))


def lit_bytes(b: bytes | str) -> Column:
    """A BINARY literal."""
    if isinstance(b, str):
        b = b.encode("utf-8")
    return F.lit(bytearray(b))


def prefix_successor(prefix: bytes) -> bytes | None:
    """Smallest byte string greater than every string starting with ``prefix``.

    Trailing FF bytes cannot be incremented and are dropped; None when nothing is left,
    meaning the range has no upper bound.
    """
    p = bytearray(prefix)
    while p and p[-1] == 0xFF:
        p.pop()
    if not p:
        return None
    p[-1] += 1
    return bytes(p)
