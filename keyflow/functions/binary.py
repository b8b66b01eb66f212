"""Binary key/value encodings used when a table is exported as log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a string (an empty string gives zero bytes)."""
    return F.encode(text, "UTF-8")


def long_big_endian(n: Column) -> Column:
    """A 64-bit integer as exactly 8 bytes, signed big-endian.

    ``hex`` of a long prints its two's-complement form, so padding to 16 hex digits
    and un-hexing gives the wire form for negative numbers too.
    """
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


# Constants of the 32-bit MurmurHash2 as producers use it to place keys.
MURMUR_SEED = 0x9747B28C
MURMUR_FACTOR = 0x5BD1E995


def murmur2(text: Column) -> Column:
    """Unsigned 32-bit MurmurHash2 of a text's UTF-8 bytes, as a bigint.

    Both factors of a product are below 2^32 and 2^31, so it fits a bigint and is then cut to 32 bits.
    """
    def times(number: Column) -> Column:
        return (number * F.lit(MURMUR_FACTOR).cast("long")).bitwiseAND(F.lit(0xFFFFFFFF))

    def folded(number: Column, places: int) -> Column:
        return number.bitwiseXOR(F.shiftrightunsigned(number, places))

    def little_endian(digits: Column) -> Column:
        return F.conv(F.concat(*[F.substring(digits, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("long")

    digits = F.hex(utf8_bytes(text))
    blocks = F.regexp_extract_all(digits, F.lit("(.{8})"), F.lit(1))
    start = F.octet_length(text).cast("long").bitwiseXOR(F.lit(MURMUR_SEED))
    whole = F.aggregate(blocks, start, lambda h, block: times(h).bitwiseXOR(times(folded(times(little_endian(block)), 24))))
    rest = F.substr(digits, F.size(blocks) * 8 + 1)
    h = F.when(F.length(rest) > 0, times(whole.bitwiseXOR(little_endian(F.rpad(rest, 8, "0"))))).otherwise(whole)
    return folded(times(folded(h, 13)), 15)
