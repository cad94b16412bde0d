"""Traffic KPI jobs over the mobile data feed (``traffic_feed``).

Each ``job(spark, base)`` reads the feed under ``base``, skips files still
being uploaded and returns the KPI table. The ``*_SQL`` constants state the
same results in plain SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callflow.operators import subscribers
from callflow.operators import traffic as tr
from callflow.plans.outputs import side_output
from callflow.sources.tables import read_lines, read_table

# Shared SQL prelude: good lines of finished files, split, with their bucket.
_TRAFFIC_CTE = r"""
WITH t AS (
  SELECT file_name, line_no, string_split(line, ',') AS f
  FROM traffic_feed
  WHERE line IS NOT NULL AND NOT ends_with(file_name, '_COPYING_')
), ok AS (
  SELECT file_name, line_no, f,
         try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS first_ts
  FROM t
  WHERE len(f) >= 36 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), g AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, first_ts) AS bucket,
         TRY_CAST(f[23] AS BIGINT) AS up, TRY_CAST(f[24] AS BIGINT) AS down,
         TRY_CAST(f[27] AS DOUBLE) AS tt
  FROM ok WHERE first_ts IS NOT NULL
)
"""

TRAFFIC_BY_AREA_SQL = _TRAFFIC_CTE + r"""
SELECT bucket, lac, up_bytes, down_bytes, trans_time,
       coalesce(up_bytes, 0) + coalesce(down_bytes, 0) AS total_bytes,
       CASE WHEN trans_time <> 0 THEN up_bytes / trans_time END AS up_speed,
       CASE WHEN trans_time <> 0 THEN down_bytes / trans_time END AS down_speed
FROM (SELECT bucket, f[10] AS lac, sum(up) AS up_bytes, sum(down) AS down_bytes,
             sum(tt) / 100000.0 AS trans_time
      FROM g GROUP BY 1, 2)
"""

TRAFFIC_BY_RADIO_TYPE_SQL = _TRAFFIC_CTE + r"""
SELECT bucket, rat, up_bytes, down_bytes, trans_time,
       coalesce(up_bytes, 0) + coalesce(down_bytes, 0) AS total_bytes,
       CASE WHEN trans_time <> 0 THEN up_bytes / trans_time END AS up_speed,
       CASE WHEN trans_time <> 0 THEN down_bytes / trans_time END AS down_speed
FROM (SELECT bucket, f[18] AS rat, sum(up) AS up_bytes, sum(down) AS down_bytes,
             sum(tt) / 100000.0 AS trans_time
      FROM g GROUP BY 1, 2)
"""

TRAFFIC_BY_SERVICE_SQL = _TRAFFIC_CTE + r"""
SELECT bucket, f[10] AS lac, f[20] AS service_group,
       coalesce(sum(up), 0) + coalesce(sum(down), 0) AS bytes
FROM g GROUP BY 1, 2, 3
"""

DISTINCT_SUBSCRIBERS_SQL = _TRAFFIC_CTE + r"""
SELECT bucket, f[10] AS lac, f[20] AS service_group,
       count(DISTINCT CASE WHEN f[5] <> '' THEN f[5] END) AS subscribers
FROM g GROUP BY 1, 2, 3
"""

SERVICE_TRAFFIC_SHARE_SQL = _TRAFFIC_CTE + r"""
, s AS (
  SELECT bucket, f[10] AS lac, f[20] AS service_group,
         coalesce(sum(up), 0) + coalesce(sum(down), 0) AS bytes,
         count(DISTINCT CASE WHEN f[5] <> '' THEN f[5] END) AS subscribers
  FROM g GROUP BY 1, 2, 3
)
SELECT bucket, lac, service_group, bytes,
       CASE WHEN sum(bytes) OVER (PARTITION BY bucket) <> 0
            THEN bytes / sum(bytes) OVER (PARTITION BY bucket) END AS share,
       subscribers
FROM s
"""

CONFIGURED_AGGREGATE_SQL = _TRAFFIC_CTE + r"""
SELECT f[18] AS rat, f[17] AS apn, count(*) AS records,
       sum(up) AS up_bytes, sum(tt) AS trans_time
FROM g GROUP BY 1, 2
"""

TRAFFIC_RECORDS_SQL = _TRAFFIC_CTE + r"""
SELECT file_name, line_no,
       try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS create_time, first_ts AS first_time,
       try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS end_time,
       f[4] AS calling, f[5] AS imsi, f[6] AS user_ip, f[7] AS imei, f[8] AS mcc, f[9] AS mnc,
       f[10] AS lac, f[11] AS rac, f[12] AS cell_id, f[13] AS sgsn_sg_ip, f[14] AS ggsn_sg_ip,
       f[15] AS sgsn_data_ip, f[16] AS ggsn_data_ip, f[17] AS apn, f[18] AS rat,
       f[19] AS service_type, f[20] AS service_group,
       TRY_CAST(f[21] AS BIGINT) AS up_packets, TRY_CAST(f[22] AS BIGINT) AS down_packets,
       up AS up_bytes, down AS down_bytes,
       TRY_CAST(f[25] AS DOUBLE) AS up_speed, TRY_CAST(f[26] AS DOUBLE) AS down_speed,
       tt / 100000.0 AS trans_time, f[28] AS is_end, f[29] AS user_port, f[30] AS proto_type,
       f[31] AS dest_ip, f[32] AS dest_port, f[33] AS cdr_id, f[34] AS service_type_sdk,
       f[35] AS service_group_sdk, f[36] AS is_http, bucket
FROM g
"""


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base, "traffic_feed", finished_only=True)


def traffic_records(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Typed 36-field records of the finished feed files, with their five-minute bucket.

    Rejected lines, with the reason, are written to ``quarantine`` (a new work folder by default).
    """
    side_output(tr.rejected(_feed(spark, base)), "traffic-quarantine", quarantine)
    return tr.decode(_feed(spark, base))


def traffic_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The feed lines that ``traffic_records`` rejects, with the reason."""
    return tr.rejected(_feed(spark, base))


def traffic_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per five-minute bucket and location area: bytes, transfer time and speeds."""
    return tr.traffic_by_area(_feed(spark, base))


def traffic_by_radio_type(spark: SparkSession, base: str) -> DataFrame:
    """Per five-minute bucket and radio access type: bytes, transfer time and speeds."""
    return tr.traffic_by_radio_type(_feed(spark, base))


def traffic_by_service(spark: SparkSession, base: str) -> DataFrame:
    """Per five-minute bucket, area and service group: bytes moved."""
    return tr.traffic_by_service(_feed(spark, base))


def distinct_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """Per five-minute bucket, area and service group: exact distinct subscribers."""
    return tr.distinct_subscribers(_feed(spark, base))


def service_traffic_share(spark: SparkSession, base: str) -> DataFrame:
    """Per bucket, area and service group: bytes, share of the bucket and distinct subscribers."""
    return tr.service_traffic_share(_feed(spark, base))


def kpi_cells(spark: SparkSession, base: str) -> DataFrame:
    """Area and service KPIs of the whole feed as ``f:c`` cells of the KPI table."""
    lines = _feed(spark, base)
    return tr.area_kpi_cells(tr.traffic_by_area(lines)).unionByName(
        tr.service_kpi_cells(tr.service_traffic_share(lines)))


def configured_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Records, uplink bytes and raw transfer time grouped by radio type and APN."""
    return tr.configured_aggregate(_feed(spark, base), keys=[("rat", 17), ("apn", 16)])


def area_busy_hour(spark: SparkSession, base: str) -> DataFrame:
    """Each location area's busiest hour of every day, for capacity planning."""
    return tr.busy_hours(_feed(spark, base))


def area_transition_report(spark: SparkSession, base: str) -> DataFrame:
    """How often subscribers move from one location area to another each day, for drawing area borders."""
    return subscribers.area_moves(_feed(spark, base))


def plan_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """Each day's traffic by the tariff plan that every subscriber had at that moment."""
    versions = subscribers.plan_versions(read_table(spark, base, "kv_cells"), read_table(spark, base, "kv_changes"))
    return subscribers.traffic_by_plan(_feed(spark, base), versions)
