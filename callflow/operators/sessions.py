"""Web access-log sessionization and session metrics.

An event is one access-log line: client IP and request time. A client's
events form a session while consecutive gaps stay strictly under the timeout
(30 s by default); equal times stay together.

Skew: one client (a crawler) may own a large share of all events. Instead of
one window over each client's whole history, events are first sessionized
inside (ip, chunk) groups, chunk = a fixed slice of time (one hour by
default), and the much smaller table of chunk-local sessions is then stitched
across chunk boundaries. Every window partition is bounded by what one client
does in one chunk, or by its number of local sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callflow.functions.timefmt import format_utc

LOG_TIME_FORMAT = "dd/MMM/yyyy HH:mm:ss Z"
TIMEOUT_SECONDS = 30
CHUNK_SECONDS = 3600
TICK_SECONDS = 10
_US = 1_000_000


def log_events(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no"),
               time_format: str = LOG_TIME_FORMAT) -> DataFrame:
    """ip (text before the first space) and ts (text in the first [...]) of every readable line.

    Lines with no space, no bracketed part or an unreadable time are dropped;
    the line itself is kept unchanged.
    """
    line = F.col(line_col)
    ip = F.substring_index(line, " ", 1)
    inside = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    ts = F.try_to_timestamp(inside, F.lit(time_format))
    df = lines.select(*keep, ip.alias("ip"), ts.alias("ts"), line.alias("line"),
                      (F.instr(line, " ") > 0).alias("_has_space"))
    return df.where(F.col("_has_space") & F.col("ts").isNotNull()).drop("_has_space")


def _chunk_local(events: DataFrame, timeout_s: int, chunk_s: int) -> DataFrame:
    """Events with their chunk and chunk-local session number."""
    us = F.unix_micros("ts")
    ev = events.withColumn("_us", us).withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_s * _US)))
    w = Window.partitionBy("ip", "_chunk").orderBy("_us")
    prev = F.lag("_us").over(w)
    brk = F.when(prev.isNull() | (F.col("_us") - prev >= F.lit(timeout_s * _US)), 1).otherwise(0)
    ev = ev.withColumn("_brk", brk)
    return ev.withColumn("_local", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_brk")


def _stitched(local_events: DataFrame, timeout_s: int) -> DataFrame:
    """One row per chunk-local session with the start of the global session it belongs to."""
    local = local_events.groupBy("ip", "_chunk", "_local").agg(
        F.min("_us").alias("_s"), F.max("_us").alias("_e"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("ip").orderBy("_chunk", "_local")
    prev_end = F.lag("_e").over(w)
    new = F.when(prev_end.isNull() | (F.col("_s") - prev_end >= F.lit(timeout_s * _US)), 1).otherwise(0)
    local = local.withColumn("_new", new)
    local = local.withColumn("_gid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.min("_s").over(Window.partitionBy("ip", "_gid"))
    return local.withColumn("_gs", start)


def sessionize(events: DataFrame, timeout_s: int = TIMEOUT_SECONDS, chunk_s: int = CHUNK_SECONDS) -> DataFrame:
    """One row per session: ip, session_start, session_end, events (repeats included)."""
    local = _stitched(_chunk_local(events, timeout_s, chunk_s), timeout_s)
    g = local.groupBy("ip", "_gs").agg(F.max("_e").alias("_ge"), F.sum("_n").alias("events"))
    return g.select("ip", F.timestamp_micros("_gs").alias("session_start"),
                    F.timestamp_micros("_ge").alias("session_end"), F.col("events").cast("bigint"))


def tag_events(events: DataFrame, timeout_s: int = TIMEOUT_SECONDS, chunk_s: int = CHUNK_SECONDS,
               keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every event with the start of its session, and ``text`` = start (UTC), tab, original line."""
    local_events = _chunk_local(events, timeout_s, chunk_s)
    starts = _stitched(local_events, timeout_s).select("ip", "_chunk", "_local", "_gs")
    tagged = local_events.join(starts, ["ip", "_chunk", "_local"])
    start = F.timestamp_micros("_gs")
    text = F.concat(format_utc(start, "dd/MMM/yyyy HH:mm:ss"), F.lit(" +0000\t"), F.col("line"))
    return tagged.select(*keep, start.alias("session_start"), text.alias("text"))


def duration_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions, total duration and counts under 1 min, 1 to 10 min and 10 min or more."""
    d = (F.unix_millis("session_end") - F.unix_millis("session_start"))
    return sessions.select(d.alias("d")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("total_ms"),
        F.count_if(F.col("d") < 60000).alias("under_1_min"),
        F.count_if((F.col("d") >= 60000) & (F.col("d") < 600000)).alias("one_to_ten_min"),
        F.count_if(F.col("d") >= 600000).alias("over_10_min"),
    )


def _first_tick_after(us: Column, tick_us: int) -> Column:
    """Smallest multiple of the tick strictly greater than ``us``."""
    return (F.floor(us / F.lit(tick_us)) + 1) * F.lit(tick_us)


def tick_metrics(events: DataFrame, timeout_s: int = TIMEOUT_SECONDS, tick_s: int = TICK_SECONDS,
                 chunk_s: int = CHUNK_SECONDS, with_spans: bool = False, by_ip: bool = False) -> DataFrame:
    """Session counters per tick, computed on event time.

    At tick T only events before T count. A session is active at T when T minus
    its last event before T is under the timeout, new when also begun in
    [T - tick, T), and expired at the first tick at least one timeout after its
    last event. One row per tick with an active or expired session.

    All counters are sums over sessions, so with ``by_ip`` the result is kept per
    (ip, tick) and per-client parts can be recomputed and summed independently.
    """
    keys = ["ip", "_t"] if by_ip else ["_t"]
    tick_us = tick_s * _US
    timeout_us = timeout_s * _US
    local_events = _chunk_local(events, timeout_s, chunk_s)
    starts = _stitched(local_events, timeout_s).select("ip", "_chunk", "_local", "_gs")
    ev = local_events.join(starts, ["ip", "_chunk", "_local"]).select(
        "ip", "_gs", "_us", _first_tick_after(F.col("_us"), tick_us).alias("_t"))

    # Per session and tick bin: events that first count at that tick, and the latest of them.
    bins = ev.groupBy("ip", "_gs", "_t").agg(F.count(F.lit(1)).alias("_n"), F.max("_us").alias("_last"))
    sess = bins.groupBy("ip", "_gs").agg(F.min("_t").alias("_t0"), F.max("_last").alias("_e"))
    # Active ticks run from the first tick after the start to the last tick before end + timeout.
    last_active = F.ceil((F.col("_e") + F.lit(timeout_us)) / F.lit(tick_us)) * F.lit(tick_us) - F.lit(tick_us)
    ticks = sess.select("ip", "_gs", "_e", F.explode(F.sequence(F.col("_t0"), last_active, F.lit(tick_us))).alias("_t"))
    per = ticks.join(bins, ["ip", "_gs", "_t"], "left")
    w = Window.partitionBy("ip", "_gs").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    per = per.select(
        "ip", "_t", "_gs",
        F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("_cum"),
        F.max("_last").over(w).alias("_lastb"),
    )
    span = F.floor((F.col("_lastb") - F.col("_gs")) / F.lit(1000))
    aggs = [
        F.count(F.lit(1)).alias("active_sessions"),
        F.count_if(F.col("_gs") >= F.col("_t") - F.lit(tick_us)).alias("new_sessions"),
        F.sum("_cum").alias("session_events"),
    ]
    if with_spans:
        aggs += [
            F.sum(span).cast("bigint").alias("total_session_ms"),
            F.count_if(span < 60000).alias("under_1_min"),
            F.count_if((span >= 60000) & (span < 600000)).alias("one_to_ten_min"),
            F.count_if(span >= 600000).alias("over_10_min"),
        ]
    active = per.groupBy(*keys).agg(*aggs)
    expiry = (F.ceil((F.col("_e") + F.lit(timeout_us)) / F.lit(tick_us)) * F.lit(tick_us)).alias("_t")
    expired = sess.select("ip", expiry).groupBy(*keys).agg(F.count(F.lit(1)).alias("expired_sessions"))
    tick_events = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("tick_events"))
    out = active.join(expired, keys, "full").join(tick_events, keys, "left")
    cols = (["ip"] if by_ip else []) + [
        F.timestamp_micros("_t").alias("tick"),
        F.coalesce("active_sessions", F.lit(0)).cast("bigint").alias("active_sessions"),
        F.coalesce("new_sessions", F.lit(0)).cast("bigint").alias("new_sessions"),
        F.coalesce("expired_sessions", F.lit(0)).cast("bigint").alias("expired_sessions"),
        F.coalesce("tick_events", F.lit(0)).cast("bigint").alias("tick_events"),
        F.coalesce("session_events", F.lit(0)).cast("bigint").alias("session_events"),
    ]
    if with_spans:
        cols += [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                 for c in ("total_session_ms", "under_1_min", "one_to_ten_min", "over_10_min")]
    return out.select(*cols)


def newest_first_key(tick: str | Column, prefix: str = "C.") -> Column:
    """Row key ``C.<Long.MAX - epoch ms>``: the first keys in byte order are the latest ticks."""
    t = F.col(tick) if isinstance(tick, str) else tick
    return F.concat(F.lit(prefix), (F.lit(9223372036854775807) - F.unix_millis(t)).cast("string"))


# The nine counter names published per tick, in the order they are reported.
COUNTER_NAMES = [
    ("total_session_ms", "TOTAL_SESSION_TIME"),
    ("under_1_min", "UNDER_A_MINUTE_COUNT"),
    ("one_to_ten_min", "ONE_TO_TEN_MINUTE_COUNT"),
    ("over_10_min", "OVER_TEN_MINUTES_COUNT"),
    ("new_sessions", "NEW_SESSION_COUNTS"),
    ("active_sessions", "TOTAL_SESSION_COUNTS"),
    ("tick_events", "EVENT_COUNTS"),
    ("expired_sessions", "DEAD_SESSION_COUNTS"),
    ("session_events", "TOTAL_SESSION_EVENT_COUNTS"),
]


def counter_cells(report: DataFrame, family: str = "c") -> DataFrame:
    """The nine counters of each tick as cells under the newest-first row key."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("qualifier"), F.col(col).cast("string").alias("value"))
        for col, name in COUNTER_NAMES
    ])).alias("kv")
    return report.select(newest_first_key("tick").alias("row_key"), stack).select(
        "row_key", F.lit(family).alias("family"), "kv.qualifier", "kv.value")
