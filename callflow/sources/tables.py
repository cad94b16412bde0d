"""Reading the raw feed tables.

Every feed lives as one Parquet table per name under a base folder. Line
tables carry ``file_name, line_no, arrived_at`` and a payload column; the
readers here only select and filter, so Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IN_PROGRESS_SUFFIX = "_COPYING_"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One feed table by name under ``base``."""
    return spark.read.parquet(table_path(base, name))


def finished_file(name_col: str | Column = "file_name") -> Column:
    """True for files whose upload has completed (name not ending in ``_COPYING_``)."""
    col = F.col(name_col) if isinstance(name_col, str) else name_col
    return ~col.endswith(IN_PROGRESS_SUFFIX)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer splits than cores.

    Decoders are CPU-bound per row; a feed that arrives as one large file (or one
    row group) would otherwise be parsed by a single task. Inputs that already
    have enough splits are returned unchanged, so large inputs pay no shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_lines(spark: SparkSession, base: str, name: str, *, finished_only: bool = False,
               columns: tuple[str, ...] = ("file_name", "line_no", "line"), spread_rows: bool = False) -> DataFrame:
    """The lines of a line table; optionally only files whose upload finished.

    Columns and the file filter reach the scan; with ``spread_rows`` the rows are
    then spread over the cores when the table has fewer splits than cores (see
    :func:`spread`).
    """
    df = read_table(spark, base, name).select(*columns)
    if finished_only:
        df = df.where(finished_file("file_name"))
    return spread(df) if spread_rows else df
