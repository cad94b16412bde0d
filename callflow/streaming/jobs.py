"""Streaming jobs: KPI load, message ingest, CDR loads and cell-table streams (sessions: ``callflow.streaming.sessions``).

Every job is a small class with ``handle(batch, batch_id)`` (the
``foreachBatch`` body), ``start(stream, checkpoint, trigger)`` and
``result(spark)`` (the final table). Each batch writes only its own
``batch_id=N`` folders, so a replayed batch after a restart rewrites the same
output, and the file or message source resumes from the checkpointed offsets.
Results are latest-per-key reads over all batches, so a stream gives the same
table as the batch job over the same input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callflow.functions.timefmt import format_utc
from callflow.operators import cdr, envelopes
from callflow.operators import cells as kv
from callflow.operators import traffic as tr
from callflow.sources.io import locate_lines
from callflow.streaming.common import BatchTable, every_row, latest, latest_by, run_batches, sum_by


class _Job:
    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return run_batches(stream, self.handle, checkpoint, trigger, name=None)

    def handle(self, batch: DataFrame, batch_id: int) -> None:  # pragma: no cover - overridden
        raise NotImplementedError


# ---------------------------------------------------------------------------
# Five-minute traffic KPIs
# ---------------------------------------------------------------------------

_FINE = ("bucket timestamp, lac string, service_group string, sub string, su bigint, sd bigint, stt double, "
         "day string")
KPI_COLUMNS = ["row_key", "bucket", "lac", "service_group", "up_bytes", "down_bytes", "trans_time", "up_speed",
               "down_speed", "total_bytes", "share", "subscribers"]
_KPI = ("row_key string, bucket timestamp, lac string, service_group string, up_bytes bigint, down_bytes bigint, "
        "trans_time double, up_speed double, down_speed double, total_bytes bigint, share double, "
        "subscribers bigint, family string, qualifier string, value string")


class TrafficKpiLoad(_Job):
    """Area and service KPIs per five-minute bucket, upserted as ``f:c`` cells.

    Each batch stores its partial sums per (bucket, lac, group, subscriber),
    partitioned by day, then recomputes the KPIs of the buckets it touched from
    the stored sums: late lines update their bucket, and shares always sum to one
    per bucket. Batches are merged into one sum per key as they add up, so a
    batch reads what its days hold, not every batch there was.
    """

    def __init__(self, root: str):
        self.fine = BatchTable(root + "/partials", _FINE,
                               sum_by(["day", "bucket", "lac", "service_group", "sub"], ["su", "sd", "stt"]))
        self.cells = BatchTable(root + "/kpi_cells", _KPI, latest_by(["row_key"], ["batch_id"]))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        m = tr.measures(batch.where(~F.col("file_name").endswith("_COPYING_")).select("file_name", "line_no", "line"),
                        {"lac": 9, "service_group": 19, "imsi": 4})
        sub = F.when(F.col("imsi") != "", F.col("imsi"))
        fine = m.groupBy("bucket", "lac", "service_group", sub.alias("sub")).agg(
            F.sum("up").alias("su"), F.sum("down").alias("sd"), F.sum("tt").alias("stt"))
        fine = fine.withColumn("day", format_utc("bucket", "yyyy-MM-dd"))
        self.fine.write(fine, batch_id, partition_by=["day"])
        mine = self.fine.batch(spark, batch_id)
        days = [r["day"] for r in mine.select("day").distinct().collect()]
        if not days:
            return
        touched = mine.select("bucket").distinct()
        parts = self.fine.read(spark, upto=batch_id).where(F.col("day").isin(days)).join(touched, "bucket", "left_semi")
        area = tr.rate_aggregate(parts.select("bucket", "lac", F.col("su").alias("up"), F.col("sd").alias("down"),
                                               F.col("stt").alias("tt")), ["bucket", "lac"])
        per_sub = parts.groupBy("bucket", "lac", "service_group", "sub").agg(F.sum("su").alias("u"), F.sum("sd").alias("d"))
        svc = per_sub.groupBy("bucket", "lac", "service_group").agg(
            F.sum("u").alias("u"), F.sum("d").alias("d"), F.count("sub").alias("subscribers"))
        svc = svc.select("bucket", "lac", "service_group", "subscribers",
                         (F.coalesce("u", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("bytes"))
        total = F.sum("bytes").over(Window.partitionBy("bucket"))
        svc = svc.withColumn("share", F.try_divide(F.col("bytes").cast("double"), F.when(total != 0, total)))
        none = lambda kind, *names: [F.lit(None).cast(kind).alias(n) for n in names]
        area_rows = area.select(
            *tr.area_kpi_cell(), "bucket", "lac", *none("string", "service_group"), "up_bytes", "down_bytes", "trans_time",
            "up_speed", "down_speed", "total_bytes", *none("double", "share"), *none("bigint", "subscribers"))
        svc_rows = svc.select(
            *tr.service_kpi_cell(), "bucket", "lac", "service_group", *none("bigint", "up_bytes", "down_bytes"),
            *none("double", "trans_time", "up_speed", "down_speed"), F.col("bytes").alias("total_bytes"), "share", "subscribers")
        rows = area_rows.unionByName(svc_rows)
        self.cells.write(rows, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest(self.cells.read(spark), ["row_key"], ["batch_id"]).select(*KPI_COLUMNS)

    def cell_table(self, spark: SparkSession) -> DataFrame:
        """The KPI table as cells (row_key, family, qualifier, value)."""
        return latest(self.cells.read(spark), ["row_key"], ["batch_id"]).select("row_key", "family", "qualifier", "value")


_CELLS4 = "row_key string, family string, qualifier string, value string"


# ---------------------------------------------------------------------------
# Upsert messages
# ---------------------------------------------------------------------------

_MSG_CELLS = ("table_name string, row_key string, family string, qualifier string, value string, "
              "msg_time timestamp, topic string, kpartition int, koffset bigint, kv_index int, value_index int, "
              "content string")


class UpsertCells(_Job):
    """Cells of valid upsert envelopes, upserted into one configured table or into each named table.

    With ``routed=False`` every cell goes to ``table`` whatever the envelope
    names, and a redelivered message (same topic and content) keeps the place of
    its first delivery, so it changes nothing. The latest value per cell follows
    msg_time, topic, partition, offset, then position in kvs and values.
    """

    def __init__(self, root: str, routed: bool, table: str = "profile"):
        place = F.struct("msg_time", "topic", "kpartition", "koffset")
        if routed:
            merge = latest_by(["table_name", "row_key", "family", "qualifier"], [place, "kv_index", "value_index"])
        else:  # the first delivery of every message stays, so that a later one is known
            merge = lambda df: df.withColumn("_first", F.min(place).over(Window.partitionBy("content"))) \
                .where(place == F.col("_first")).drop("_first")
        self.cells = BatchTable(root + "/cells", _MSG_CELLS, merge)
        self.rejects = BatchTable(root + "/rejected", "rejected bigint", every_row)
        self.routed, self.table = routed, table

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        cells = envelopes.upsert_cells(batch, keep=("topic", "kpartition", "koffset", "msg_time", "msg_value"))
        cells = cells.withColumn("content", F.sha2(F.to_json(F.struct("topic", "msg_value")), 256)).drop("msg_value")
        if not self.routed:
            cells = cells.withColumn("table_name", F.lit(self.table))
        self.cells.write(cells, batch_id)
        self.rejects.write(envelopes.rejected_count(batch), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        c = self.cells.read(spark)
        order = F.struct("msg_time", "topic", "kpartition", "koffset")
        if not self.routed:
            order = F.min(order).over(Window.partitionBy("content"))
        c = c.withColumn("_o", F.struct(order.alias("m"), F.col("kv_index"), F.col("value_index")))
        key = ["table_name", "row_key", "family", "qualifier"] if self.routed else ["row_key", "family", "qualifier"]
        return latest(c, key, ["_o"]).select(*key, "value")

    def rejected(self, spark: SparkSession) -> DataFrame:
        return self.rejects.read(spark).agg(F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"))


class HotelParquet(_Job):
    """Hotel check-in envelopes flattened to 18-column records, appended as dated Parquet.

    Rows go under ``root/<prefix><yyyyMMdd>/batch_id=N`` as ``n_files`` files per
    date and batch; run with a processing-time trigger of the flush window.
    """

    def __init__(self, root: str, prefix: str = "hotel_", n_files: int = 1, topic: str = "hotel_checkin",
                 window: str = "1 hour"):
        self.root, self.prefix, self.n_files, self.topic = root.rstrip("/"), prefix, n_files, topic
        self.window = window

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Flush once per window by default (a processing-time trigger of the window)."""
        return run_batches(stream, self.handle, checkpoint, trigger or {"processingTime": self.window})

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = envelopes.upsert_rows(batch.where(F.col("topic") == self.topic))
        rows = rows.select(*envelopes.HOTEL_COLUMNS, format_utc("msg_time", "yyyyMMdd").alias("dt")).persist()
        for r in rows.select("dt").distinct().collect():  # a batch holds few dates; each is written from the parsed rows
            part = rows.where(F.col("dt") == r["dt"])
            part.repartition(self.n_files).write.mode("overwrite").parquet(
                f"{self.root}/{self.prefix}{r['dt']}/batch_id={batch_id}")
        rows.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        schema = ", ".join(f"{c} string" for c in envelopes.HOTEL_COLUMNS) + ", dt string"
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{self.prefix}*/batch_id=*")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":  # no batch has been written yet
                raise
            return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# CDR loads
# ---------------------------------------------------------------------------

class CdrFilterLoad(_Job):
    """New CDR files: keep watched callers or callees (before decoding), decode, store cells."""

    def __init__(self, root: str, numbers: DataFrame):
        self.cells = BatchTable(root + "/cells", _CELLS4, latest_by(["row_key", "family", "qualifier"], ["batch_id"]))
        self.rejects = BatchTable(root + "/rejected", "file_name string, line_no bigint, error string", every_row)
        self.numbers = numbers

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if "line" in batch.columns:  # raw text files from text_file_stream
            lines = batch.select("file_name", "_path", "_block", F.col("line").cast("binary").alias("record"))
            kept = cdr.number_filter(locate_lines(lines, "record"), self.numbers)
        else:
            lines = batch.select("file_name", "line_no", "record")
            kept = cdr.with_offsets(cdr.number_filter(lines, self.numbers), lines)
        self.rejects.write(cdr.rejected(kept).select("file_name", "line_no", "error"), batch_id)
        decoded = cdr.decode_values(kept, keep=("file_name", "line_no", "byte_offset"))
        self.cells.write(cdr.to_cells(decoded), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest(self.cells.read(spark), ["row_key", "family", "qualifier"], ["batch_id"]).select(
            "row_key", "family", "qualifier", "value")


class DelimitedCdrLoad(_Job):
    """Delimited CDR messages to watched callees, re-keyed and stored whole as ``info:common``.

    Of several values for a key, the one with the greatest (msg_time, kpartition, koffset, topic) counts.
    """

    ORDER = ["msg_time", "kpartition", "koffset", "topic"]

    def __init__(self, root: str, numbers: DataFrame):
        self.cells = BatchTable(root + "/cells", _CELLS4 + ", msg_time timestamp, kpartition int, koffset bigint, topic string",
                                latest_by(["row_key"], self.ORDER))
        self.numbers = numbers

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        kept = cdr.delimited_filter(batch, self.numbers)
        self.cells.write(kept.select("row_key", F.lit("info").alias("family"), F.lit("common").alias("qualifier"),
                                     F.col("msg_value").alias("value"), *self.ORDER), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest(self.cells.read(spark), ["row_key"], self.ORDER).select(
            "row_key", "family", "qualifier", "value")


# ---------------------------------------------------------------------------
# Cell-table streams
# ---------------------------------------------------------------------------

_CHANGES = ("seq bigint, op string, row_key string, family string, qualifier string, ts bigint, value binary, "
            "delta bigint, check_family string, check_qualifier string, expected binary")


class ChangeStream(_Job):
    """Puts, increments or deletes applied batch by batch; each batch stores its changes.

    The table after batch N is the mutation applied to the stored table and the
    changes of batches ``<= N``; replaying a batch rewrites the same changes, so
    nothing is counted twice.
    """

    def __init__(self, root: str, cells: DataFrame, kind: str, write_ts: int):
        self.changes = BatchTable(root + "/changes", _CHANGES, every_row)
        self.base, self.kind, self.write_ts = cells, kind, write_ts

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch.select(*kv.CHANGE_COLUMNS), batch_id)

    def result(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        ch = self.changes.read(spark, upto).drop("batch_id")
        if self.kind == "put":
            return kv.put(self.base, ch, self.write_ts)
        if self.kind == "increment":
            return kv.increment(self.base, ch)
        return kv.newest(kv.delete(self.base, ch))


_ROWSTATE = "row_key string, cells array<struct<family:string,qualifier:string,ts:bigint,value:binary>>"


class GuardedStream(_Job):
    """Guarded puts or deletes decided in seq order, batch by batch.

    Each batch reads the current state of the rows it touches (the latest stored
    row state, else the base table), folds its changes per row and writes the
    new state of those rows and its decisions.
    """

    def __init__(self, root: str, cells: DataFrame, write_ts: int):
        self.rows = BatchTable(root + "/rows", _ROWSTATE, latest_by(["row_key"], ["batch_id"]))
        self.decisions = BatchTable(root + "/decisions", "seq bigint, applied boolean", every_row)
        self.base, self.write_ts = kv.newest(cells), write_ts

    def _current(self, spark: SparkSession, keys: DataFrame, before: int) -> DataFrame:
        stored = self.rows.read(spark, before - 1).join(keys, "row_key", "left_semi")
        stored = latest(stored, ["row_key"], ["batch_id"])
        from_state = stored.select("row_key", F.explode("cells").alias("c")).select("row_key", "c.*")
        from_base = self.base.join(keys, "row_key", "left_semi").join(stored.select("row_key"), "row_key", "left_anti")
        return from_state.unionByName(from_base)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.select(*kv.CHANGE_COLUMNS)
        keys = changes.select("row_key").distinct()
        current = self._current(spark, keys, batch_id)
        new_cells, decisions = kv.fold_changes(current, changes, self.write_ts)
        state = keys.join(kv.assemble_rows(new_cells), "row_key", "left").select(
            "row_key", F.coalesce("cells", F.array().cast(kv.CELL_STRUCT)).alias("cells"))
        self.rows.write(state, batch_id)
        self.decisions.write(decisions, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest(self.decisions.read(spark), ["seq"], ["batch_id"]).select("seq", "applied")

    def table(self, spark: SparkSession) -> DataFrame:
        """Current cells: the latest state of touched rows, the base table for the rest."""
        stored = latest(self.rows.read(spark), ["row_key"], ["batch_id"])
        touched = stored.select("row_key", F.explode("cells").alias("c")).select("row_key", "c.*")
        return touched.unionByName(self.base.join(stored.select("row_key"), "row_key", "left_anti"))


_GET = "seq bigint, row_key string, found boolean, cells " + kv.CELL_STRUCT


class BulkGetStream(_Job):
    """Each request enriched with the current row of a (static) cell table."""

    def __init__(self, root: str, cells: DataFrame):
        self.out = BatchTable(root + "/results", _GET, every_row)
        self.cells = cells

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.out.write(kv.bulk_get(self.cells, batch.select("seq", "row_key")), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest(self.out.read(spark), ["seq"], ["batch_id"]).drop("batch_id")


class RangeScanStream(_Job):
    """A key-range scan of a table replayed as a stream; rows assembled from all batches."""

    def __init__(self, root: str, start: str | None, stop: str | None):
        self.out = BatchTable(root + "/cells", kv.CELL_SCHEMA, every_row)
        self.start_key, self.stop_key = start, stop

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.out.write(batch.where(kv.key_range(self.start_key, self.stop_key)).select(*kv.CELL_COLUMNS), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return kv.range_scan(self.out.read(spark).drop("batch_id"), self.start_key, self.stop_key)
