"""Building blocks of the streaming jobs.

Sources: a file stream over a landing folder (only finished uploads), or a
message stream from Kafka. Sinks: a :class:`BatchTable`, a folder written one
micro-batch at a time as ``batch_id=N`` sub-folders in overwrite mode. A
replayed batch (same id after a restart) rewrites exactly its own folder, so
output is idempotent; readers take what they need from ``batch_id <= N``.
The final state of a keyed table is a latest-per-key read over the batches, which
the table merges as it grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callflow.sources.tables import IN_PROGRESS_SUFFIX


def file_stream(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, name_col: str | None = "file_name") -> DataFrame:
    """New files of a landing folder as a stream; rows of unfinished uploads are skipped.

    The source remembers the files it has read in the query's checkpoint, so a
    restarted query reads only files it has not seen.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path).where(~F.col("_metadata.file_name").endswith(IN_PROGRESS_SUFFIX))
    names = schema.fieldNames() if isinstance(schema, StructType) else [f.split()[0] for f in schema.split(",")]
    if name_col and name_col in names:
        df = df.where(~F.col(name_col).endswith(IN_PROGRESS_SUFFIX))
    return df


def text_file_stream(spark: SparkSession, path: str, line_sep: str = "\n",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files with their file name; names ending in ``_COPYING_`` are skipped."""
    reader = spark.readStream.format("text").option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    df = df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"))
    return df.where(~F.col("file_name").endswith(IN_PROGRESS_SUFFIX))


def message_stream(spark: SparkSession, brokers: str, topics: Sequence[str], starting_offsets: str = "latest",
                   extra: dict[str, str] | None = None) -> DataFrame:
    """Messages from Kafka as (topic, kpartition, koffset, msg_key, msg_value, msg_time) strings.

    ``starting_offsets`` takes ``earliest``/``latest`` (the older ``smallest``/
    ``largest`` are accepted). Needs the Kafka connector on the classpath.
    """
    start = {"smallest": "earliest", "largest": "latest"}.get(starting_offsets, starting_offsets)
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers) \
        .option("subscribe", ",".join(topics)).option("startingOffsets", start)
    for k, v in (extra or {}).items():
        reader = reader.option(k if k.startswith("kafka.") else "kafka." + k, v)
    df = reader.load()
    return df.select("topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
                     F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                     F.col("timestamp").alias("msg_time"))


class BatchTable:
    """A table written one micro-batch at a time under ``root/batch_id=N``.

    With ``merge``, batches are also merged into longer and longer runs: every fourth batch merges the last four,
    every eighth the last eight, and so on, each from the runs before it. A read takes the longest runs and so
    opens a number of folders that grows with the logarithm of the number of batches. ``merge`` reduces the rows of a
    run (the latest per key, a sum); reads over runs must give the same as over batches. Batches stay
    as they are: a replayed batch reads the table as it was before it.
    """

    def __init__(self, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def run_path(self, first: int, last: int) -> str:
        return f"{self.root}_merged/{first}-{last}"

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(batch_id))
        length = (batch_id + 1) & -(batch_id + 1)  # the greatest power of two that divides the number of batches
        if self.merge and length >= SHORTEST_RUN:
            spark, first = df.sparkSession, batch_id + 1 - length
            rows = self._read(spark, self._pieces(spark, batch_id, first, length // 2))
            if rows is not None:
                columns = [f.name for f in rows.schema]
                self.merge(rows).select(*columns).write.mode("overwrite").partitionBy(*partition_by).parquet(
                    self.run_path(first, batch_id))

    def _pieces(self, spark: SparkSession, upto: int | None, first: int = 0, longest: int | None = None) -> list[tuple[int, int]]:
        """Runs and single batches (first, last) that hold the batches from ``first`` to ``upto``, the longest runs first."""
        batches = sorted(int(n.split("=")[1]) for n in _names(spark, self.root) if n.startswith("batch_id="))
        runs: dict[int, list[int]] = {}
        for name in _names(spark, self.root + "_merged") if self.merge else []:
            begin, end = map(int, name.split("-"))
            if (upto is None or end <= upto) and (longest is None or end - begin < longest):
                runs.setdefault(begin, []).append(end)
        out: list[tuple[int, int]] = []
        for n in batches:
            if n < first or (upto is not None and n > upto) or (out and n <= out[-1][1]):
                continue
            done = [end for end in sorted(runs.get(n, []), reverse=True) if _names(spark, self.run_path(n, end), "_SUCCESS")]
            out.append((n, done[0] if done else n))
        return out

    def _read(self, spark: SparkSession, pieces: list[tuple[int, int]]) -> DataFrame | None:
        reader = spark.read.schema(self.schema + ", batch_id int")
        single = [self.path(a) for a, b in pieces if a == b]
        parts = [reader.option("basePath", self.root).parquet(*single)] if single else []
        for a, b in pieces:
            if a < b:
                parts.append(spark.read.schema(self.schema + ", batch_id int").parquet(self.run_path(a, b)))
        out = None
        for part in parts:
            out = part if out is None else out.unionByName(part)
        return out

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The rows of batches ``<= upto`` (all batches when None), with ``batch_id``."""
        found = self._read(spark, self._pieces(spark, upto))
        return spark.createDataFrame([], self.schema + ", batch_id int") if found is None else found

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, as written."""
        return self._read(spark, [(batch_id, batch_id)])


#: Fewer batches than this are not merged.
SHORTEST_RUN = 4


def _names(spark: SparkSession, path: str, only: str | None = None) -> list[str]:
    """Names in a folder (any file system, through Hadoop's API); empty if there is no such folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if only is not None:
        return [only] if fs.exists(jvm.org.apache.hadoop.fs.Path(path, only)) else []
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def sum_by(key: Sequence[str], sums: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that adds up ``sums`` for each ``key``."""
    return lambda df: df.groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums], F.max("batch_id").alias("batch_id"))


def latest_by(key: Sequence[str], order: Sequence[Column | str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps the row with the greatest ``order`` per ``key``."""
    return lambda df: latest(df, key, order)


def every_row(df: DataFrame) -> DataFrame:
    """A merge that keeps all rows, in fewer files."""
    return df


def latest(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``."""
    o = [F.col(c).desc() if isinstance(c, str) else c.desc() for c in order]
    w = Window.partitionBy(*key).orderBy(*o)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint; ``trigger`` as in ``DataStreamWriter.trigger``."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
