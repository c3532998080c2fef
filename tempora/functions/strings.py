"""String expressions: code-point length, word splitting and the 32-bit
string hash used by JVM programs, all as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_points(col) -> Column:
    """Length in Unicode code points (a character outside the Basic
    Multilingual Plane counts once)."""
    return F.char_length(_c(col)).cast("int")


def split_words(col) -> Column:
    """Words of a text split at every single space, as an array.

    Trailing U+0020 spaces are removed first; leading and doubled spaces
    give empty words and tabs stay inside words. An empty string gives one
    empty word, a non-empty all-space string gives none and null gives
    null.
    """
    s = _c(col)
    trimmed = F.rtrim(s)
    return (F.when(s.isNull(), F.lit(None))
            .when((trimmed == F.lit("")) & (s != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


# The JVM's String.hashCode: h = 31 * h + unit over the UTF-16 code units,
# wrapped to 32 bits. Characters are taken as code points; one outside the
# Basic Multilingual Plane contributes its two surrogate units (high
# 0xD800 + (c - 0x10000) >> 10, then low 0xDC00 + (c - 0x10000) & 0x3FF).
# The fold runs in 64-bit arithmetic modulo 2^32 and is read back as signed.
_HASH_BODY = """
CASE WHEN s IS NULL THEN NULL ELSE CAST(
  (aggregate(transform(sequence(1, char_length(s)), i -> ascii(substring(s, i, 1))),
     CAST(0 AS BIGINT),
     (h, c) -> CASE WHEN c < 65536 THEN pmod(h * 31 + c, 4294967296)
                    ELSE pmod(pmod(h * 31 + 55296 + shiftright(c - 65536, 10), 4294967296) * 31
                              + 56320 + ((c - 65536) & 1023), 4294967296) END)
   + 2147483648) % 4294967296 - 2147483648 AS INT) END
"""


def java_string_hash(col) -> Column:
    """32-bit ``String.hashCode`` of a string column (null stays null); the
    Column form of the SQL function registered by :func:`register_string_hash`."""
    s = _c(col)
    units = F.transform(F.sequence(F.lit(1), F.char_length(s)),
                        lambda i: F.ascii(F.substring(s, i, 1)).cast("bigint"))
    m = F.lit(4294967296)

    def step(h, c):
        off = c - F.lit(65536)
        high = F.lit(55296) + F.shiftright(off, 10)
        low = F.lit(56320) + off.bitwiseAND(F.lit(1023))
        return (F.when(c < F.lit(65536), F.pmod(h * 31 + c, m))
                .otherwise(F.pmod(F.pmod(h * 31 + high, m) * 31 + low, m)))

    folded = F.aggregate(units, F.lit(0).cast("bigint"), step)
    signed = F.pmod(folded + F.lit(2147483648), m) - F.lit(2147483648)
    return F.when(s.isNull(), F.lit(None)).otherwise(signed).cast("int")


def register_string_hash(spark: SparkSession, name: str = "user_hash") -> None:
    """Register the hash as a SQL function ``name(s STRING) RETURNS INT``.

    It is a SQL-bodied function, so queries that call it stay in the JVM,
    with no Python worker.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
              f"RETURNS INT RETURN {_HASH_BODY}")
