"""Where whole jobs put what they write when the caller gives no path.

Every output goes to a new folder under the shared work folder (the session's
checkpoint folder), so repeated runs never overwrite each other and every
executor can reach it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callflow.session import work_path


def output_path(df: DataFrame, name: str, path: str | None = None) -> str:
    return path or work_path(df.sparkSession, name)


def write_and_read(df: DataFrame, name: str, path: str | None = None,
                   partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the rows as written (read back from the files)."""
    target = output_path(df, name, path)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    back = df.sparkSession.read.schema(df.schema).parquet(target)
    return back.select(*df.columns)


def side_output(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write a side table (quarantine, decisions, counts) and return where it went."""
    target = output_path(df, name, path)
    df.write.mode("overwrite").parquet(target)
    return target
