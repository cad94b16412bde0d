"""Delimited text lines turned into cells of a keyed table.

Each parser is a ``DataFrame -> DataFrame`` function from a line table
(``file_name, line_no, line``) to cells (``row_key, family, qualifier, value``)
plus an ``error`` column for lines it rejects. They are the pluggable parsers
of the bulk-load jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callflow.functions.text import salt_prefix, split_literal

# The 16 hotel registration fields of the delimited form, in order.
HOTEL_LINE_COLUMNS = [
    "LKDJXM", "XBDM", "LKDJCSRQ", "GJDM", "RYLXDM", "MZDM", "ZJLXDM", "LKDJZJHM", "DZQHDM",
    "LKDJZJXZ", "LKDJRZSJ", "LKDJRZFH", "LKDJCSSJ", "LKDJTFSJ", "GABMDM", "GABM_CLASS_LINK_MIXED_BM",
]


def _unpivot(parts: Column, columns: Sequence[str]) -> Column:
    return F.posexplode(F.arrays_zip(F.array(*[F.lit(c) for c in columns]).alias("q"),
                                     F.slice(parts, 1, len(columns)).alias("v")))


def with_fields(lines: DataFrame, delimiter: str, line_col: str = "line") -> DataFrame:
    return lines.withColumn("_f", split_literal(F.col(line_col), delimiter))


def salted_cells_error(lines: DataFrame, columns: Sequence[str], delimiter: str = "|",
                       line_col: str = "line") -> DataFrame:
    """Lines with an ``error`` reason: too few fields for the column list."""
    df = with_fields(lines, delimiter, line_col)
    err = F.when(F.col(line_col).isNull(), F.lit("null line")) \
        .when(F.size("_f") < len(columns), F.lit("too few fields"))
    return df.withColumn("error", err)


def salted_cells(lines: DataFrame, columns: Sequence[str], family: str, key_index: int = 0,
                 salt_count: int = 0, delimiter: str = "|", key_delimiter: str | None = None,
                 keep: Sequence[str] = ("file_name", "line_no"), line_col: str = "line") -> DataFrame:
    """One cell per named column under ``salt + delimiter + key``.

    Fields past the column list are ignored; lines with too few fields are left
    out (see :func:`salted_cells_error`). The salt is ``abs(hash(key) % n)``
    zero-padded to the digit count of ``n``, empty when ``n <= 1``.
    """
    df = salted_cells_error(lines, columns, delimiter, line_col).where(F.col("error").isNull())
    key = F.get(F.col("_f"), key_index)
    row_key = F.concat(salt_prefix(key, salt_count), F.lit(key_delimiter if key_delimiter is not None else delimiter), key)
    out = df.select(*keep, row_key.alias("row_key"), _unpivot(F.col("_f"), columns).alias("_i", "_c"))
    return out.select(*keep, "row_key", F.lit(family).alias("family"), F.col("_c.q").alias("qualifier"),
                      F.col("_c.v").alias("value"))


def strict_cells_error(lines: DataFrame, n_fields: int, delimiter: str = "|", line_col: str = "line") -> DataFrame:
    df = with_fields(lines, delimiter, line_col)
    err = F.when(F.col(line_col).isNull(), F.lit("null line")) \
        .when(F.size("_f") != n_fields, F.format_string("expected %d fields, got %d", F.lit(n_fields), F.size("_f")))
    return df.withColumn("error", err)


def strict_cells(lines: DataFrame, columns: Sequence[str], family: str = "common", delimiter: str = "|",
                 keep: Sequence[str] = ("file_name", "line_no"), line_col: str = "line") -> DataFrame:
    """Lines with exactly ``len(columns)`` fields become one cell per field, keyed by field 0."""
    df = strict_cells_error(lines, len(columns), delimiter, line_col).where(F.col("error").isNull())
    out = df.select(*keep, F.get(F.col("_f"), 0).alias("row_key"), _unpivot(F.col("_f"), columns).alias("_i", "_c"))
    return out.select(*keep, "row_key", F.lit(family).alias("family"), F.col("_c.q").alias("qualifier"),
                      F.col("_c.v").alias("value"))


def line_cells(lines: DataFrame, key: Column, value: Column, family: str, qualifier: str,
               keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """One cell per line with caller-given key and value expressions."""
    return lines.select(*keep, key.alias("row_key"), F.lit(family).alias("family"),
                        F.lit(qualifier).alias("qualifier"), value.alias("value"))


def first_field_key(line_col: str = "line", delimiter: str = ",") -> Column:
    """Text before the first delimiter (the whole line when there is none)."""
    return F.substring_index(F.col(line_col), delimiter, 1)


def call_pairs(lines: DataFrame, delimiter: str = ",", line_col: str = "line") -> DataFrame:
    """(caller, callee) from fields 0 and 1; lines with fewer fields or an empty end are dropped."""
    f = split_literal(F.col(line_col), delimiter)
    df = lines.select(F.get(f, 0).alias("caller"), F.get(f, 1).alias("callee"))
    return df.where((F.col("caller") != "") & (F.col("callee") != ""))
