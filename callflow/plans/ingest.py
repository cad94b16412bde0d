"""Ingest jobs: JSON upsert envelopes, delimited lines and bulk loads into cell tables.

Each ``job(spark, base)`` returns the cells (or rows) it produces. The bulk
loads also take an output ``path`` and then write load-ready files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.operators import bulkload as bl
from callflow.operators import delimited as dl
from callflow.operators import envelopes as env
from callflow.plans.outputs import output_path, side_output
from callflow.sources.tables import read_lines, read_table, spread

HOTEL_SALT_COUNT = 10
HOTEL_FAMILY = "common"
# Start keys of the salted hotel table: one range per two-digit salt.
HOTEL_START_KEYS = [""] + [f"{i:02d}" for i in range(1, HOTEL_SALT_COUNT)]
# Start keys of the call-line table (subscriber number prefixes).
CALL_START_KEYS = ["", "136", "139", "150", "152"]

LINES_TO_CELLS_SQL = """
SELECT file_name, line_no, CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) ELSE line END AS row_key,
       'f' AS family, 'c' AS qualifier, line AS value
FROM call_lines
"""

SIMPLE_BULK_LOAD_SQL = """
SELECT CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) ELSE line END AS row_key,
       'f' AS family, 'c' AS qualifier, arg_max(line, (file_name, line_no)) AS value
FROM call_lines GROUP BY 1
"""

_HOTEL_COLS_SQL = ", ".join(f"'{c}'" for c in dl.HOTEL_LINE_COLUMNS)

DELIMITED_STRICT_CELLS_SQL = f"""
WITH s AS (SELECT file_name, line_no, string_split(line, '|') AS f FROM hotel_lines WHERE line IS NOT NULL),
ok AS (SELECT * FROM s WHERE len(f) = 16)
SELECT file_name, line_no, f[1] AS row_key, 'common' AS family, q.qualifier, f[q.i] AS value
FROM ok, (SELECT unnest([{_HOTEL_COLS_SQL}]) AS qualifier, unnest(range(1, 17)) AS i) q
"""


def _hotel_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "hotel_lines")


def json_upsert_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every valid upsert envelope; a message with any fault gives nothing."""
    messages = spread(read_table(spark, base, "upsert_messages"))
    side_output(env.rejected_count(messages), "upsert-rejected")
    cells = env.upsert_cells(messages)
    return cells.select("topic", "kpartition", "koffset", "kv_index", "table_name", "row_key", "family",
                        "qualifier", "value")


def upsert_rejects(spark: SparkSession, base: str) -> DataFrame:
    """How many upsert messages were rejected."""
    return env.rejected_count(spread(read_table(spark, base, "upsert_messages")))


def json_upsert_rows(spark: SparkSession, base: str) -> DataFrame:
    """18-column hotel records of every valid envelope; a missing column rejects the message."""
    messages = spread(read_table(spark, base, "upsert_messages"))
    side_output(env.rejected_count(messages), "hotel-rejected")
    rows = env.upsert_rows(messages)
    return rows.select("topic", "kpartition", "koffset", "kv_index", "table_name", *env.HOTEL_COLUMNS)


def csv_salted_cells(spark: SparkSession, base: str) -> DataFrame:
    """One cell per hotel field under ``salt|guest name`` (salt count 10); short lines are quarantined."""
    side_output(csv_salted_rejects(spark, base), "hotel-short-lines")
    return dl.salted_cells(_hotel_lines(spark, base), dl.HOTEL_LINE_COLUMNS, HOTEL_FAMILY, key_index=0,
                           salt_count=HOTEL_SALT_COUNT, delimiter="|")


def csv_salted_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Hotel lines with too few fields, with the reason."""
    df = dl.salted_cells_error(_hotel_lines(spark, base), dl.HOTEL_LINE_COLUMNS)
    return df.where(F.col("error").isNotNull()).drop("_f")


def lines_to_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each call line as one cell ``f:c`` keyed by its first comma field."""
    lines = read_lines(spark, base, "call_lines")
    return dl.line_cells(lines, dl.first_field_key(), F.col("line"), "f", "c")


def delimited_strict_cells(spark: SparkSession, base: str) -> DataFrame:
    """Hotel lines with exactly 16 fields as 16 cells keyed by the first field; others are quarantined."""
    side_output(delimited_strict_rejects(spark, base), "hotel-bad-lines")
    return dl.strict_cells(_hotel_lines(spark, base), dl.HOTEL_LINE_COLUMNS, HOTEL_FAMILY)


def delimited_strict_rejects(spark: SparkSession, base: str) -> DataFrame:
    df = dl.strict_cells_error(_hotel_lines(spark, base), len(dl.HOTEL_LINE_COLUMNS))
    return df.where(F.col("error").isNotNull()).drop("_f")


def csv_bulk_load(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Salted hotel cells, last line wins per cell, range-partitioned and sorted for loading."""
    cells = dl.salted_cells(_hotel_lines(spark, base), dl.HOTEL_LINE_COLUMNS, HOTEL_FAMILY,
                            salt_count=HOTEL_SALT_COUNT, delimiter="|")
    side_output(csv_salted_rejects(spark, base), "hotel-short-lines")
    final = bl.last_per_cell(cells)
    return bl.bulk_load(final, HOTEL_START_KEYS, output_path(final, "hotel-load", path)).select("row_key", "family", "qualifier", "value")


def simple_bulk_load(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Call lines as ``f:c`` cells keyed by the first field, last line wins, range-partitioned and sorted."""
    cells = dl.line_cells(read_lines(spark, base, "call_lines"), dl.first_field_key(), F.col("line"), "f", "c")
    final = bl.last_per_cell(cells)
    return bl.bulk_load(final, CALL_START_KEYS, output_path(final, "call-load", path)).select("row_key", "family", "qualifier", "value")
