"""Pseudonymising and integer-id hashes as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_hash(value: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the salt followed by the value; null stays null."""
    v = _col(value).cast("string")
    return F.when(v.isNotNull(), F.sha2(F.concat(F.lit(salt), v), 256))


def string_to_int(value: Column | str) -> Column:
    """The signed 32-bit string hash ``h = 31 * h + unit`` over UTF-16 code units.

    Starts at 0 and wraps at 32 bits, which is the hash Java gives strings. A
    character beyond the first 65,536 counts as its two surrogates. Null gives
    null.
    """
    v = _col(value).cast("string")

    def add(h: Column, character: Column) -> Column:
        point = F.ascii(character).cast("bigint")
        high, low = F.shiftright(point - 0x10000, 10) + 0xD800, (point - 0x10000).bitwiseAND(F.lit(0x3FF)) + 0xDC00
        longer = F.when(point < 0x10000, h * 31 + point).otherwise((h * 31 + high) * 31 + low)
        return longer.bitwiseAND(F.lit(0xFFFFFFFF))

    folded = F.aggregate(F.split(v, ""), F.lit(0).cast("bigint"), add)
    return ((folded + 0x80000000).bitwiseAND(F.lit(0xFFFFFFFF)) - 0x80000000).cast("int")
