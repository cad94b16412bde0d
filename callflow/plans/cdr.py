"""Billing record (CDR) jobs over ``boss_cdr``, ``cdr_messages`` and ``watch_numbers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.operators import cdr
from callflow.plans.outputs import side_output, write_and_read
from callflow.sources.tables import read_table

TEXT_SCAN_LOCATED_SQL = """
SELECT file_name,
       coalesce(sum(octet_length(record) + 1) OVER (PARTITION BY file_name ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset,
       record AS raw
FROM boss_cdr
"""

CDR_MONTH_ROUTING_SQL = """
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(split_part(file_name, '.', 6), '\\d{6}')
            THEN 'cdr_' || split_part(file_name, '.', 6) END AS table_name
FROM boss_cdr
"""

CDR_NUMBER_FILTER_SQL = r"""
WITH w AS (SELECT DISTINCT number, hex(number) AS hx FROM watch_numbers),
r AS (SELECT file_name, line_no, record,
             substring(hex(record), 43, 128) AS a, substring(hex(record), 361, 64) AS b
      FROM boss_cdr)
SELECT file_name, line_no, record FROM r
WHERE EXISTS (SELECT 1 FROM w WHERE
  regexp_full_match(r.a, '(?:[01][0-9A-F]|20)*' || w.hx || '(?:[01][0-9A-F]|20)*')
  OR regexp_full_match(r.b, '(?:[01][0-9A-F]|20)*' || w.hx || '(?:[01][0-9A-F]|20)*'))
"""

DELIMITED_CDR_FILTER_SQL = """
WITH w AS (SELECT DISTINCT number FROM watch_numbers),
m AS (SELECT topic, kpartition, koffset, msg_key, msg_value, string_split(msg_value, '&') AS f
      FROM cdr_messages WHERE msg_value IS NOT NULL)
SELECT topic, kpartition, koffset, f[5] || '&' || f[13] || f[14] || '&' || coalesce(msg_key, '') AS row_key,
       msg_value AS value
FROM m WHERE len(f) >= 25 AND f[25] IN (SELECT number FROM w)
"""


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "boss_cdr").select("file_name", "line_no", "record")


def _watch(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watch_numbers")


def text_scan_located(spark: SparkSession, base: str) -> DataFrame:
    """Each record line with its file name, byte offset in the file and raw bytes."""
    located = cdr.line_offsets(_records(spark, base))
    return located.select("file_name", "byte_offset", F.col("record").alias("raw"))


def cdr_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable record as its tag and a map of field name to text; the rest are quarantined."""
    side_output(cdr.rejected(_records(spark, base)).select("file_name", "line_no", "tag", "error"), "cdr-quarantine")
    return cdr.decode(_records(spark, base))


def cdr_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records with an unknown tag or too few bytes, with the reason (the quarantine)."""
    return cdr.rejected(_records(spark, base))


def _cells(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    located = cdr.line_offsets(records)
    decoded = cdr.decode_values(located, keep=("file_name", "line_no", "byte_offset", *keep))
    return cdr.to_cells(decoded, keep=keep)


def cdr_to_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every decodable record under caller|start|callee|tag|file|offset keys; the rest are quarantined."""
    side_output(cdr.rejected(_records(spark, base)).select("file_name", "line_no", "tag", "error"), "cdr-quarantine")
    return _cells(_records(spark, base))


def cdr_month_routing(spark: SparkSession, base: str) -> DataFrame:
    """Each record with its monthly table name ``cdr_<yyyymm>`` from the file name."""
    return _records(spark, base).select("file_name", "line_no", cdr.month_table("file_name").alias("table_name"))


def cdr_month_table_load(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Cells of every decodable record, written to one table per billing month (read back as written)."""
    side_output(cdr.rejected(_records(spark, base)).select("file_name", "line_no", "tag", "error"), "cdr-quarantine")
    recs = _records(spark, base).withColumn("table_name", cdr.month_table("file_name"))
    cells = _cells(recs, keep=("table_name",)).select("table_name", "row_key", "family", "qualifier", "value")
    return write_and_read(cells, "cdr-months", path, partition_by=["table_name"])


def write_month_tables(cells: DataFrame, path: str) -> None:
    """One Parquet table per month: a single write partitioned by ``table_name``."""
    cells.write.mode("overwrite").partitionBy("table_name").parquet(path)


def cdr_number_filter(spark: SparkSession, base: str) -> DataFrame:
    """Raw records whose caller or callee is on the watch list."""
    return cdr.number_filter(_records(spark, base), _watch(spark, base))


def delimited_cdr_filter(spark: SparkSession, base: str) -> DataFrame:
    """Delimited CDR messages to watched callees, re-keyed."""
    msgs = read_table(spark, base, "cdr_messages")
    out = cdr.delimited_filter(msgs, _watch(spark, base))
    return out.select("topic", "kpartition", "koffset", "row_key", F.col("msg_value").alias("value"))


def cdr_duplicate_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Per-file and per-run numbering of decodable records, keying repeated records apart."""
    decoded = cdr.decode_values(_records(spark, base))
    return cdr.duplicate_sequence(decoded)


def cdr_decode_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Records of older-layout files (24-byte numbers, one header line a file) with the file id from the name."""
    return cdr.decode_legacy(read_table(spark, base, "boss_cdr_legacy"))


def monthly_usage_statement(spark: SparkSession, base: str) -> DataFrame:
    """Each subscriber's month: talk time, messages, data volume, charges and people called; bad records are quarantined."""
    side_output(cdr.rejected(_records(spark, base)).select("file_name", "line_no", "tag", "error"), "cdr-quarantine")
    return cdr.monthly_usage(_records(spark, base))
