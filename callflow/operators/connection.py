"""User code with one managed connection per partition.

``map_with_connection`` runs a caller's batch transform inside
``mapInPandas``; ``foreach_with_connection`` runs side effects with
``foreachPartition``. Either way the caller's ``connect()`` context manager is
entered once per partition and exited after the last row has been consumed,
never before a lazy result is drained. Streams use the same functions inside
``foreachBatch``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

Connect = Callable[[], AbstractContextManager]


def map_with_connection(df: DataFrame, connect: Connect,
                        fn: Callable[[Any, Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
                        schema: str) -> DataFrame:
    """Transform each partition's Arrow batches with ``fn(conn, batches)``, one connection per partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with connect() as conn:
            yield from fn(conn, batches)

    return df.mapInPandas(run, schema)


def foreach_with_connection(df: DataFrame, connect: Connect,
                            per_partition: Callable[[Any, Iterator], None] | None = None,
                            per_row: Callable[[Any, Any], None] | None = None) -> None:
    """Run side effects per partition (``per_partition(conn, rows)``) or per row (``per_row(conn, row)``)."""
    if (per_partition is None) == (per_row is None):
        raise ValueError("give exactly one of per_partition or per_row")

    def run(rows: Iterator) -> None:
        with connect() as conn:
            if per_partition is not None:
                per_partition(conn, rows)
            else:
                for row in rows:
                    per_row(conn, row)

    df.foreachPartition(run)


class RangeLocator:
    """A client that locates the range (region) of a key by the table's start keys.

    It stands in for a connection to a keyed store: opened once per partition,
    it answers lookups for every batch, and it counts what it served.
    """

    def __init__(self, start_keys: list[str]):
        self.start_keys = sorted(start_keys, key=lambda s: s.encode("utf-8"))
        self._encoded = [s.encode("utf-8") for s in self.start_keys]
        self.lookups = 0
        self.closed = False

    def __enter__(self) -> RangeLocator:
        return self

    def __exit__(self, *exc) -> None:
        self.closed = True

    def locate(self, keys: pd.Series) -> pd.Series:
        import bisect

        if self.closed:
            raise RuntimeError("connection used after close")
        self.lookups += len(keys)
        enc = self._encoded
        return keys.map(lambda k: None if k is None else bisect.bisect_right(enc, k.encode("utf-8")) - 1)


class PartitionFileWriter:
    """A connection that writes the rows of one partition to a file of its own in a shared folder.

    ``folder`` is a path or URI of any file system that Arrow opens (``file:``, ``hdfs:``, object stores).
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __enter__(self) -> PartitionFileWriter:
        from pyarrow import fs
        from pyspark import TaskContext

        self.files, folder = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", self.folder))
        self.files.create_dir(folder, recursive=True)
        task = TaskContext.get()
        # Write under a name of this attempt and publish on success: a retried task replaces, never duplicates.
        self.final = f"{folder}/part-{task.partitionId():05d}.jsonl"
        self.own = f"{folder}/.part-{task.partitionId():05d}-{task.taskAttemptId()}.tmp"
        self.handle = self.files.open_output_stream(self.own)
        return self

    def __exit__(self, exc_type, *exc) -> None:
        self.handle.close()
        if exc_type is None:
            self.files.move(self.own, self.final)

    def write(self, record: dict) -> None:
        self.handle.write((json.dumps(record, ensure_ascii=False) + "\n").encode())
