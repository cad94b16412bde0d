"""Sources and sinks: located text files, JDBC tables, text projections, dated Parquet and text output."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callflow.sources.tables import IN_PROGRESS_SUFFIX


def read_located_lines(spark: SparkSession, path: str, line_sep: str = "\n", path_glob: str | None = None,
                       skip_in_progress: bool = True) -> DataFrame:
    """Lines of text files with their file name, line number and byte offset; raw bytes kept.

    Lines come from the text source with an explicit separator, so each line's
    size is its bytes plus the separator's bytes. Line order inside a file is
    recovered from the split start and the row order within a split; offsets are
    a running sum per file. Invalid UTF-8 (e.g. GBK) bytes survive the cast to
    binary unchanged.
    """
    reader = spark.read.option("lineSep", line_sep)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.text(path).select(
        F.col("value").cast("binary").alias("raw"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    if skip_in_progress:
        df = df.where(~F.col("file_name").endswith(IN_PROGRESS_SUFFIX))
    return locate_lines(df, "raw", len(line_sep.encode("utf-8")))


def locate_lines(lines: DataFrame, raw_col: str = "raw", separator_bytes: int = 1) -> DataFrame:
    """Add ``line_no`` and ``byte_offset`` to lines read straight from text files.

    ``lines`` carries ``file_name``, ``_path``, the split start ``_block`` and the raw line;
    files of one name in different folders are different files. The lines
    must come straight from the file scan (a batch read or a micro-batch), so
    that row order inside each split is the file's line order.
    """
    df = lines.withColumn("_row", F.monotonically_increasing_id())
    w = Window.partitionBy("_path").orderBy("_block", "_row")
    size = F.octet_length(raw_col) + F.lit(separator_bytes)
    df = df.withColumn("line_no", (F.row_number().over(w) - 1).cast("bigint")) \
        .withColumn("byte_offset", F.coalesce(F.sum(size).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)).cast("bigint"))
    return df.select("file_name", "line_no", "byte_offset", raw_col)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A database table over JDBC, split into ``num_partitions`` range reads on ``partition_column``.

    Without a partition column the table is read by one task.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                      f"FROM {table}) b", properties=props).first()
        lower_bound, upper_bound = bounds["lo"] or 0, bounds["hi"] or 0
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower_bound),
                           upperBound=int(upper_bound) + 1, numPartitions=num_partitions, properties=props)


def join_in_sql(spark: SparkSession, left: DataFrame, left_view: str, right_table: str, sql: str) -> DataFrame:
    """Register ``left`` as a view and run ``sql`` joining it to a catalog table."""
    left.createOrReplaceTempView(left_view)
    spark.table(right_table)  # fail early when the catalog table is missing
    return spark.sql(sql)


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chosen columns as text: null -> empty, numbers in plain decimal, bytes decoded as UTF-8
    (invalid bytes become U+FFFD), strings unchanged."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.BinaryType):
            text = F.make_valid_utf8(c.cast("string"))
        elif isinstance(dtype, T.StringType):
            text = c
        else:
            text = c.cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(name))
    return df.select(*out)


def dated_path(prefix: str, clock: dt.datetime, date_format: str = "%Y%m%d") -> str:
    """``prefix`` suffixed with the clock's date in UTC."""
    when = clock.astimezone(dt.timezone.utc) if clock.tzinfo else clock
    return prefix + when.strftime(date_format)


def with_date(df: DataFrame, clock: dt.datetime, date_format: str = "%Y%m%d", column: str = "dt") -> DataFrame:
    when = clock.astimezone(dt.timezone.utc) if clock.tzinfo else clock
    return df.withColumn(column, F.lit(when.strftime(date_format)))


def write_dated_parquet(df: DataFrame, prefix: str, clock: dt.datetime, n_files: int,
                        date_format: str = "%Y%m%d") -> str:
    """Append ``df`` as exactly ``n_files`` Parquet files under ``prefix + date``; never overwrites."""
    path = dated_path(prefix, clock, date_format)
    df.repartition(n_files).write.mode("append").parquet(path)
    return path


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one string column as plain text lines."""
    df.select(column).write.mode(mode).text(path)
