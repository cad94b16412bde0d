"""Source and sink jobs: dated Parquet, text output, text projections and per-partition connections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.operators import connection as cx
from callflow.operators.delimited import call_pairs
from callflow.session import work_path
from callflow.sources import io
from callflow.sources.tables import read_lines, read_table

# Clock value of the dated sink (2026-03-05 00:00:00 UTC) and its file count.
SINK_CLOCK = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
SINK_FILES = 4
PROJECTED_COLUMNS = ["seq", "op", "row_key", "family", "qualifier", "ts", "value", "delta", "expected"]
# Start keys used by the range-locating connection.
LOCATOR_START_KEYS = ["", "136", "139", "150", "152"]

PARQUET_DATED_SINK_SQL = "SELECT file_name, line_no, line, '20260305' AS dt FROM hotel_lines"

TEXT_SINK_SQL = """
WITH s AS (SELECT string_split(line, ',') AS f FROM call_lines WHERE line IS NOT NULL)
SELECT f[1] || '|' || f[2] AS value FROM s WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
"""

PARQUET_PROJECT_STRINGS_SQL = """
SELECT seq::VARCHAR AS seq, op, row_key, coalesce(family, '') AS family, coalesce(qualifier, '') AS qualifier,
       coalesce(ts::VARCHAR, '') AS ts, coalesce(decode(value), '') AS value,
       coalesce(delta::VARCHAR, '') AS delta, coalesce(decode(expected), '') AS expected
FROM kv_changes
"""


def parquet_dated_sink(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Hotel lines appended as 4 Parquet files under prefix + the clock's date, read back with ``dt``."""
    lines = read_lines(spark, base, "hotel_lines")
    target = io.write_dated_parquet(lines, prefix or work_path(spark, "dated") + "/hotel_", SINK_CLOCK, SINK_FILES)
    written = spark.read.schema(lines.schema).parquet(target)
    return io.with_date(written, SINK_CLOCK)


def text_sink(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Call pairs written as ``caller|callee`` text lines, one per call, and read back."""
    pairs = call_pairs(read_lines(spark, base, "call_lines"))
    out = pairs.select(F.concat_ws("|", "caller", "callee").alias("value"))
    target = path or work_path(spark, "call-pairs-text")
    io.write_text(out, target)
    return spark.read.text(target)


def parquet_project_strings(spark: SparkSession, base: str) -> DataFrame:
    """The change log's columns as text: nulls empty, numbers decimal, bytes decoded."""
    return io.as_text(read_table(spark, base, "kv_changes"), PROJECTED_COLUMNS)


def map_with_connection(spark: SparkSession, base: str) -> DataFrame:
    """Each call line's caller located to its table range by a range client opened once per partition."""
    lines = read_lines(spark, base, "call_lines")
    pairs = lines.select("file_name", "line_no", F.substring_index("line", ",", 1).alias("caller"))

    def locate(conn: cx.RangeLocator, batches):
        for b in batches:
            yield b.assign(range_id=conn.locate(b["caller"]).astype("Int32"))

    return cx.map_with_connection(pairs, lambda: cx.RangeLocator(LOCATOR_START_KEYS), locate,
                                  "file_name string, line_no bigint, caller string, range_id int")


def foreach_with_connection(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every hotel line through a per-partition file connection, then read back what landed.

    ``folder`` must be visible to every executor; by default a new folder under
    the session's checkpoint folder.
    """
    target = folder or work_path(spark, "foreach")
    lines = read_lines(spark, base, "hotel_lines")

    def write_rows(conn: cx.PartitionFileWriter, rows) -> None:
        for r in rows:
            conn.write({"file_name": r["file_name"], "line_no": r["line_no"], "line": r["line"]})

    cx.foreach_with_connection(lines, lambda: cx.PartitionFileWriter(target), per_partition=write_rows)
    return spark.read.schema("file_name string, line_no bigint, line string").json(target)
