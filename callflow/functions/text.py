"""String expressions shared by the decoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_META = set(".$|()[]{}^?*+\\")


def quote_regex(literal: str) -> str:
    """A Java regex matching ``literal`` exactly.

    Single characters stay plain (or backslash-escaped) so that the JVM's
    one-character split fast path applies.
    """
    if len(literal) == 1:
        return "\\" + literal if literal in _REGEX_META else literal
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_literal(c: str | Column, delimiter: str) -> Column:
    """Split on a literal delimiter of any length, keeping trailing empty fields."""
    return F.split(_col(c), quote_regex(delimiter), -1)


def split_drop_trailing(c: str | Column, delimiter: str) -> Column:
    """Split on a literal delimiter, dropping trailing empty fields but keeping inner ones."""
    trimmed = F.regexp_replace(_col(c), "(" + quote_regex(delimiter) + ")+$", "")
    return split_literal(trimmed, delimiter)


def number(c: str | Column, kind: str) -> Column:
    """Text as a number of type ``kind``; null for all else, also for ``NaN``, ``Infinity`` and ``5d``."""
    plain = _col(c).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(plain, _col(c).try_cast(kind))


def java_string_hash(c: str | Column) -> Column:
    """The 32-bit signed ``String.hashCode`` of a string: sum of c_i * 31^(n-1-i) over UTF-16 units.

    The string is encoded as UTF-16BE and folded unit by unit with ``aggregate``,
    so it stays a JVM-side expression.
    """
    units = F.hex(F.encode(_col(c), "UTF-16BE"))
    n = F.length(units) / F.lit(4)
    idx = F.sequence(F.lit(0), (n - 1).cast("int"))
    two32 = F.lit(4294967296)

    def step(acc: Column, i: Column) -> Column:
        unit = F.conv(F.substring(units, i * 4 + 1, 4), 16, 10).cast("bigint")
        return F.pmod(acc * 31 + unit, two32)

    folded = F.when(F.length(units) == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(idx, F.lit(0).cast("bigint"), step)
    )
    return F.when(folded >= F.lit(2147483648), folded - two32).otherwise(folded).cast("int")


def salt_prefix(key: str | Column, salt_count: int) -> Column:
    """``abs(hash % n)`` zero-padded to the digit count of ``n``; empty when ``n <= 1``."""
    if salt_count <= 1:
        return F.lit("")
    width = len(str(salt_count))
    h = java_string_hash(key).cast("bigint")
    # Remainder takes the sign of the dividend, as in Java.
    rem = h - (h / F.lit(salt_count)).cast("bigint") * salt_count
    return F.format_string(f"%0{width}d", F.abs(rem))


def btrim_control(c: str | Column) -> Column:
    """Trim characters up to U+0020 from both ends (Java ``String.trim``)."""
    return F.regexp_replace(_col(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")
