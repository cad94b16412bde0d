"""Web access-log session jobs over ``web_log``.

The ``*_SQL`` constants state each result in plain SQL over the raw table,
sessionizing with one window per client; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callflow.operators import sessions as ss
from callflow.sources.tables import read_lines

_EVENTS_CTE = r"""
WITH e AS (
  SELECT file_name, line_no, line, split_part(line, ' ', 1) AS ip,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y %H:%M:%S %z') AS tz_ts
  FROM web_log WHERE line IS NOT NULL AND strpos(line, ' ') > 0
), q AS (
  SELECT file_name, line_no, line, ip, epoch_us(tz_ts) AS us FROM e WHERE tz_ts IS NOT NULL
), b AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w >= 30000000 THEN 1 ELSE 0 END AS brk
  FROM q WINDOW w AS (PARTITION BY ip ORDER BY us)
), g AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM b
), sess AS (
  SELECT ip, sid, min(us) AS s, max(us) AS e, count(*) AS n FROM g GROUP BY ip, sid
)
"""

WEBLOG_EVENTS_SQL = _EVENTS_CTE + """
SELECT file_name, line_no, ip, make_timestamp(us) AS ts, line FROM q
"""

SESSIONIZE_SQL = _EVENTS_CTE + """
SELECT ip, make_timestamp(s) AS session_start, make_timestamp(e) AS session_end, n AS events FROM sess
"""

SESSION_DURATION_HISTOGRAM_SQL = _EVENTS_CTE + """
SELECT count(*) AS sessions, coalesce(sum((e - s) // 1000), 0)::BIGINT AS total_ms,
       count(*) FILTER (WHERE e - s < 60000000) AS under_1_min,
       count(*) FILTER (WHERE e - s >= 60000000 AND e - s < 600000000) AS one_to_ten_min,
       count(*) FILTER (WHERE e - s >= 600000000) AS over_10_min
FROM sess
"""

SESSION_TAG_EVENTS_SQL = _EVENTS_CTE + """
SELECT g.file_name, g.line_no, make_timestamp(sess.s) AS session_start,
       strftime(make_timestamp(sess.s), '%d/%b/%Y %H:%M:%S') || ' +0000' || chr(9) || g.line AS text
FROM g JOIN sess USING (ip, sid)
"""

SESSION_ACTIVITY_METRICS_SQL = _EVENTS_CTE + """
, ticks AS (
  SELECT range AS t FROM range((SELECT (min(us) // 10000000) * 10000000 FROM q),
                               (SELECT max(us) FROM q) + 50000000, 10000000)
), act AS (
  SELECT ticks.t, sess.ip, sess.sid, sess.s FROM sess JOIN ticks ON sess.s < ticks.t AND ticks.t < sess.e + 30000000
), ae AS (
  SELECT act.t, act.ip, act.sid, any_value(act.s) AS s, count(*) AS n, max(g.us) AS lastb
  FROM act JOIN g ON g.ip = act.ip AND g.sid = act.sid AND g.us < act.t GROUP BY 1, 2, 3
), a AS (
  SELECT t, count(*) AS active_sessions, count(*) FILTER (WHERE s >= t - 10000000) AS new_sessions,
         sum(n) AS session_events
  FROM ae GROUP BY t
), x AS (
  SELECT ((e + 30000000 + 9999999) // 10000000) * 10000000 AS t, count(*) AS expired_sessions FROM sess GROUP BY 1
), te AS (
  SELECT (us // 10000000) * 10000000 + 10000000 AS t, count(*) AS tick_events FROM q GROUP BY 1
)
SELECT make_timestamp(coalesce(a.t, x.t)) AS tick,
       coalesce(active_sessions, 0) AS active_sessions, coalesce(new_sessions, 0) AS new_sessions,
       coalesce(expired_sessions, 0) AS expired_sessions, coalesce(tick_events, 0) AS tick_events,
       coalesce(session_events, 0)::BIGINT AS session_events
FROM a FULL JOIN x ON a.t = x.t LEFT JOIN te ON te.t = coalesce(a.t, x.t)
"""


def _events(spark: SparkSession, base: str) -> DataFrame:
    return ss.log_events(read_lines(spark, base, "web_log"))


def weblog_events(spark: SparkSession, base: str) -> DataFrame:
    """Client IP and UTC request time of every readable access-log line, line kept."""
    return _events(spark, base)


def sessionize(spark: SparkSession, base: str) -> DataFrame:
    """One row per client session (gaps of 30 s or more split sessions)."""
    return ss.sessionize(_events(spark, base))


def session_duration_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Total session time and session counts by duration band."""
    return ss.duration_histogram(ss.sessionize(_events(spark, base)))


def session_activity_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Active, new and expired sessions and event counts per ten-second tick."""
    return ss.tick_metrics(_events(spark, base))


def session_tag_events(spark: SparkSession, base: str) -> DataFrame:
    """Every event tagged with its session start, also as a tab-separated line."""
    return ss.tag_events(_events(spark, base))
