"""Jobs on the subscriber cell table (``kv_cells``) and its change log (``kv_changes``).

Each ``job(spark, base)`` returns the resulting table as a DataFrame; the
``write_*`` helpers persist results as Parquet. ``*_SQL`` constants restate
the relational results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.operators import cells as kv
from callflow.operators import envelopes as env
from callflow.plans.outputs import output_path, side_output, write_and_read
from callflow.sources.tables import read_table, spread

# Writes without their own timestamp use this clock value (2026-03-05 00:00:00 UTC, epoch ms).
WRITE_TS = 1772668800000
SCAN_START, SCAN_STOP = "135", "137"
# Start keys of the table's ranges, in order.
RANGE_START_KEYS = ["", "136", "139", "150", "152"]
# Key prefixes pre-split into four ranges each.
SPLIT_PREFIXES = ["134", "135", "136", "137", "138", "139", "147", "150", "151", "152"]
SPLIT_RANGES = 4
PROFILE_TABLE = "subscriber_profile"
MAX_VERSIONS = 3

_V = """
WITH v AS (SELECT row_key, family, qualifier, ts, max(value) AS value FROM kv_cells GROUP BY ALL),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1)
"""

TABLE_RANGE_SCAN_SQL = _V + """
SELECT row_key, list({'family': family, 'qualifier': qualifier, 'ts': ts, 'value': value}
                     ORDER BY family, qualifier) AS cells
FROM n WHERE row_key >= '135' AND row_key < '137' GROUP BY row_key
"""

TABLE_BULK_GET_SQL = _V + """
, r AS (SELECT row_key, list({'family': family, 'qualifier': qualifier, 'ts': ts, 'value': value}
                            ORDER BY family, qualifier) AS cells FROM n GROUP BY row_key)
SELECT g.seq, g.row_key, r.cells IS NOT NULL AS found, r.cells
FROM kv_changes g LEFT JOIN r USING (row_key) WHERE g.op = 'get'
"""

SNAPSHOT_SQL_VIEW_SQL = _V + """
SELECT row_key, qualifier, string_split(decode(value), '&') AS fields FROM n WHERE family = 'info'
"""

TABLE_PUT_SQL = """
WITH u AS (
  SELECT row_key, family, qualifier, ts, max(value) AS value, 0 AS src, -1 AS seq FROM kv_cells GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT row_key, family, qualifier, coalesce(ts, 1772668800000), value, 1, seq FROM kv_changes WHERE op = 'put'
)
SELECT row_key, family, qualifier, ts, value FROM u
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, src DESC, seq DESC) = 1
"""

TABLE_PUT_ROUTED_SQL = """
WITH u AS (
  SELECT 'subscriber_profile' AS table_name, row_key, family, qualifier, ts, max(value) AS value, 0 AS src, -1 AS seq
  FROM kv_cells GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT target_table, row_key, family, qualifier, coalesce(ts, 1772668800000), value, 1, seq
  FROM kv_changes WHERE op = 'put'
)
SELECT table_name, row_key, family, qualifier, ts, value FROM u
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                           ORDER BY ts DESC, src DESC, seq DESC) = 1
"""

TABLE_PUT_VERSIONED_SQL = """
WITH u AS (
  SELECT row_key, family, qualifier, ts, max(value) AS value, 0 AS src, -1 AS seq FROM kv_cells GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT row_key, family, qualifier, ts, value, 1, seq FROM kv_changes WHERE op = 'put' AND ts IS NOT NULL
), one AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                             ORDER BY src DESC, seq DESC) = 1
)
SELECT row_key, family, qualifier, ts, value FROM one
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 3
"""

TABLE_INCREMENT_SQL = """
WITH v AS (SELECT row_key, qualifier, ts, max(value) AS value FROM kv_cells WHERE family = 'n' GROUP BY ALL),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC) = 1),
s AS (SELECT row_key, qualifier,
             CASE WHEN octet_length(value) = 8 THEN
               CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
                    THEN (('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616)
                    ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END
             ELSE 0 END AS base FROM n),
d AS (SELECT row_key, qualifier, sum(delta)::HUGEINT AS d FROM kv_changes
      WHERE op = 'increment' AND family = 'n' GROUP BY ALL),
t AS (SELECT row_key, qualifier, coalesce(base, 0) + coalesce(d, 0) AS x FROM s FULL JOIN d USING (row_key, qualifier)),
m AS (SELECT row_key, qualifier, ((x % 18446744073709551616) + 18446744073709551616) % 18446744073709551616 AS u FROM t)
SELECT row_key, qualifier,
       (CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END)::BIGINT AS value FROM m
"""

TABLE_DELETE_SQL = """
WITH v AS (SELECT row_key, family, qualifier, ts, max(value) AS value FROM kv_cells GROUP BY ALL),
d AS (SELECT row_key, family, qualifier FROM kv_changes WHERE op = 'delete'),
k AS (SELECT * FROM v WHERE NOT EXISTS (
        SELECT 1 FROM d WHERE d.row_key = v.row_key
          AND (d.family IS NULL OR (d.family = v.family AND (d.qualifier IS NULL OR d.qualifier = v.qualifier)))))
SELECT row_key, family, qualifier, ts, value FROM k
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
"""

SORT_DEDUP_CELLS_SQL = """
SELECT row_key, family, qualifier, ts, max(value) AS value FROM kv_cells GROUP BY ALL
"""

KEY_RANGE_PARTITION_SQL = """
SELECT row_key, (CASE WHEN row_key >= '152' THEN 4 WHEN row_key >= '150' THEN 3 WHEN row_key >= '139' THEN 2
                      WHEN row_key >= '136' THEN 1 ELSE 0 END)::INTEGER AS range_id
FROM (SELECT DISTINCT row_key FROM kv_cells)
"""

PREFIX_RANGE_PARTITION_SQL = """
WITH p AS (SELECT unnest(['134', '135', '136', '137', '138', '139', '147', '150', '151', '152']) AS prefix),
s AS (SELECT '' AS start_key UNION ALL SELECT prefix || x FROM p, (SELECT unnest(['0', '2', '5', '7']) AS x)),
r AS (SELECT (row_number() OVER (ORDER BY start_key) - 1)::INTEGER AS range_id, start_key FROM s),
k AS (SELECT DISTINCT row_key FROM kv_cells),
a AS (SELECT (SELECT max(range_id) FROM r WHERE r.start_key <= k.row_key) AS range_id FROM k)
SELECT r.range_id, r.start_key, count(a.range_id) AS n_keys
FROM r LEFT JOIN a ON a.range_id = r.range_id GROUP BY r.range_id, r.start_key
"""


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "kv_cells").select(*kv.CELL_COLUMNS)


def _changes(spark: SparkSession, base: str, *ops: str) -> DataFrame:
    df = read_table(spark, base, "kv_changes")
    return df.where(F.col("op").isin(list(ops))) if ops else df


def table_range_scan(spark: SparkSession, base: str) -> DataFrame:
    """Rows with keys in [135, 137), each with its current cells sorted by family and qualifier."""
    return kv.range_scan(_cells(spark, base), SCAN_START, SCAN_STOP)


def table_bulk_get(spark: SparkSession, base: str) -> DataFrame:
    """One lookup result per ``get`` request in the change log, misses and repeats included."""
    requests = _changes(spark, base, "get").select("seq", "row_key")
    return kv.bulk_get(_cells(spark, base), requests)


def snapshot_sql_view(spark: SparkSession, base: str, view: str = "subscriber_snapshot",
                      count_path: str | None = None) -> DataFrame:
    """Current text cells of family ``info`` split on ``&``, as a temporary view whose row count is written too."""
    current = kv.newest(_cells(spark, base).where(F.col("family") == "info"))
    rows = current.select("row_key", "qualifier",
                          F.split(F.decode("value", "UTF-8"), "&", -1).alias("fields"))
    rows.createOrReplaceTempView(view)
    side_output(spark.sql(f"SELECT count(*) AS n_rows FROM {view}"), "snapshot-view-count", count_path)
    return spark.table(view)


def table_put(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The cell table after every ``put`` of the change log (current version per cell), as written."""
    puts = _changes(spark, base, "put")
    return write_and_read(kv.put(_cells(spark, base), puts, WRITE_TS), "table-put", path)


def table_put_many(spark: SparkSession, base: str) -> DataFrame:
    """The cell table after the puts carried by valid ``subscriber_profile`` upsert messages."""
    messages = spread(read_table(spark, base, "upsert_messages"))
    cells = env.upsert_cells(messages).where(F.col("table_name") == PROFILE_TABLE)
    puts = cells.select("row_key", "family", "qualifier",
                        F.unix_millis("msg_time").alias("ts"), F.encode("value", "UTF-8").alias("value"),
                        F.struct(F.col("kpartition").cast("bigint").alias("a"), F.col("koffset").alias("b"),
                                 F.col("kv_index").cast("bigint").alias("c")).alias("_order"))
    return kv.put(_cells(spark, base), puts, WRITE_TS, order=F.col("_order"))


def table_put_routed(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every target table after puts that name their table, written in one pass partitioned by table."""
    tables = _cells(spark, base).withColumn("table_name", F.lit(PROFILE_TABLE))
    puts = _changes(spark, base, "put").withColumnRenamed("target_table", "table_name")
    out = kv.put_routed(tables, puts, WRITE_TS)
    return write_and_read(out, "tables-routed", path, partition_by=["table_name"])


def table_put_versioned(spark: SparkSession, base: str) -> DataFrame:
    """Stored versions plus explicit-timestamp puts, keeping the three newest versions per cell."""
    return kv.put_versioned(_cells(spark, base), _changes(spark, base, "put"), MAX_VERSIONS)


def table_increment(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Counters of family ``n`` after adding every ``increment`` delta; stored back as 8-byte cells."""
    counters = write_and_read(kv.increment(_cells(spark, base), _changes(spark, base, "increment")),
                              "counters", None)
    side_output(kv.counters_as_cells(counters, WRITE_TS), "counter-cells", path)
    return counters


def table_delete(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Current cells after every row, family and cell ``delete``, as written."""
    return write_and_read(kv.newest(kv.delete(_cells(spark, base), _changes(spark, base, "delete"))),
                          "table-deleted", path)


def _apply(cells: DataFrame, changes: DataFrame, name: str, path: str | None) -> tuple[DataFrame, DataFrame]:
    """Fold the changes once, write the resulting table and return (table, decisions)."""
    new_cells, decisions = kv.apply_ordered(cells, changes, WRITE_TS,
                                            materialize=lambda df: write_and_read(df, name + "-fold"))
    return write_and_read(new_cells, name, path), decisions


def table_check_and_put(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Whether each guarded put applied, deciding in seq order per row; the resulting table is written."""
    return _apply(_cells(spark, base), _changes(spark, base, "check_put"), "checked-puts", path)[1]


def table_check_and_delete(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Whether each guarded delete applied, deciding in seq order per row; the resulting table is written."""
    return _apply(_cells(spark, base), _changes(spark, base, "check_delete"), "checked-deletes", path)[1]


def apply_change_log(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Current cells after the whole profile-table change log, applied in seq order, as written.

    Whether each guarded change applied is written beside the table.
    """
    changes = _changes(spark, base).where(F.col("target_table") == PROFILE_TABLE).where(F.col("op") != "get")
    table, decisions = _apply(_cells(spark, base), changes, "change-log", path)
    side_output(decisions, "change-log-decisions")
    return table


def key_range_partition(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct row key with the index of its range; rows of one range placed together."""
    keys = _cells(spark, base).select("row_key").distinct()
    out = keys.select("row_key", kv.range_index("row_key", RANGE_START_KEYS).alias("range_id"))
    return out.repartitionById(len(RANGE_START_KEYS), F.col("range_id"))


def prefix_range_partition(spark: SparkSession, base: str) -> DataFrame:
    """Distinct row keys per pre-split range, empty ranges included."""
    starts = sorted([""] + kv.prefix_split_keys(SPLIT_PREFIXES, SPLIT_RANGES), key=lambda s: s.encode("utf-8"))
    bounds = spark.createDataFrame(list(enumerate(starts)), "range_id int, start_key string")
    keys = _cells(spark, base).select("row_key").distinct()
    counts = keys.groupBy(kv.range_index("row_key", starts).alias("range_id")).agg(F.count(F.lit(1)).alias("n_keys"))
    return bounds.join(counts, "range_id", "left").select(
        "range_id", "start_key", F.coalesce("n_keys", F.lit(0)).alias("n_keys"))


def sort_dedup_cells(spark: SparkSession, base: str) -> DataFrame:
    """Distinct versions sorted by row, family, qualifier and newest first."""
    return kv.sort_dedup(_cells(spark, base))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Persist a cell table (or routed tables, partitioned by ``table_name``) as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


#: Columns of the subscriber text export, in the order of each line.
EXPORT_COLUMNS = [("info", "brand"), ("info", "city"), ("n", "calls")]
#: The table that profile messages are loaded into.
PROFILE_TABLE = "subscriber_profile"


def subscriber_text_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Brand, city and calls of each subscriber as one line of text; the lines are written as text files to ``path``."""
    rows = write_and_read(kv.row_text(_cells(spark, base), EXPORT_COLUMNS), "subscriber-lines")
    rows.select("line").write.text(output_path(rows, "subscriber-text", path))
    return rows


def upsert_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """The last value that the upsert messages sent for each subscriber cell beside the value that the cell table holds."""
    sent = env.upsert_cells(read_table(spark, base, "upsert_messages")).where(F.col("table_name") == PROFILE_TABLE)
    return kv.reconcile(sent, _cells(spark, base), ["msg_time", "topic", "kpartition", "koffset", "kv_index", "value_index"])
