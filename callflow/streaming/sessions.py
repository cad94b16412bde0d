"""Client sessions on a stream of access-log lines, with the open sessions kept as Spark's state.

A batch reads its own events and the state of their clients, however many batches came before, and a restarted query goes
on from the state of its checkpoint.

* :class:`SessionReport` publishes nine counters per ten-second tick. Spark hands a batch's events of a client to one function
  together with what that client's earlier events left behind: one entry for each tick that
  has any; from them follow the counters of the sessions that new events touch, and the difference to what these sessions
  counted before is published. Late events so correct the ticks they belong to.
* :class:`ClosedSessions` publishes each session once, when no event can extend it any more. Its sessions are Spark's session windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from callflow.functions.timefmt import format_utc
from callflow.operators import sessions
from callflow.streaming.common import BatchTable, latest, run_batches, sum_by

REPORT_COUNTERS = ["active_sessions", "new_sessions", "expired_sessions", "tick_events", "session_events",
                   "total_session_ms", "under_1_min", "one_to_ten_min", "over_10_min"]
_COUNTERS = ", ".join(f"{c} bigint" for c in REPORT_COUNTERS)
_UPDATES = f"kind string, tick_us bigint, {_COUNTERS}, file_name string, line_no bigint, session_us bigint, line string"

#: What a client did in one tick: the tick's number, events, first and last event (microseconds).
SLOT = np.dtype([("tick", "<i8"), ("n", "<i8"), ("first", "<i8"), ("last", "<i8")])


def slots_of(us: np.ndarray, tick_us: int) -> np.ndarray:
    """Sorted slots of events at the given times."""
    us = np.sort(us)
    ticks, begin, n = np.unique(us // tick_us, return_index=True, return_counts=True)
    out = np.empty(len(ticks), SLOT)
    out["tick"], out["n"], out["first"], out["last"] = ticks, n, us[begin], us[begin + n - 1]
    return out


def merged_slots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = np.concatenate([a, b])
    both = both[np.argsort(both["tick"], kind="stable")]
    begin = np.flatnonzero(np.diff(both["tick"], prepend=both["tick"][:1] - 1))
    out = both[begin].copy()
    if len(out):
        out["n"] = np.add.reduceat(both["n"], begin)
        out["first"] = np.minimum.reduceat(both["first"], begin)
        out["last"] = np.maximum.reduceat(both["last"], begin)
    return out


def session_numbers(slots: np.ndarray, timeout_us: int) -> np.ndarray:
    """Which session each slot belongs to; events of one tick are never a timeout apart."""
    return np.cumsum(np.concatenate([[0], slots["first"][1:] - slots["last"][:-1] >= timeout_us]))[:len(slots)]


def tick_counters(slots: np.ndarray, tick_us: int, timeout_us: int) -> dict[int, np.ndarray]:
    """The counters, in the order of ``REPORT_COUNTERS``, that one client's sessions add to each tick."""
    if not len(slots):
        return {}
    session = session_numbers(slots, timeout_us)
    opens = np.flatnonzero(np.diff(session, prepend=-1))
    start = slots["first"][opens][session]
    total = np.cumsum(slots["n"])
    events = total - (total - slots["n"])[opens][session]
    over = -(-(slots["last"] + timeout_us) // tick_us)  # first tick at which the session has expired if no event follows
    closes = np.append(opens[1:], len(slots)) - 1
    until = np.append(slots["tick"][1:] + 1, 0)
    until[closes] = over[closes]
    # a slot holds the latest event before the ticks from the next one to ``until``
    lasts = until - slots["tick"] - 1
    of = np.repeat(np.arange(len(slots)), lasts)
    step = np.arange(len(of)) - np.repeat(np.cumsum(lasts) - lasts, lasts)
    span = (slots["last"] - start)[of] // 1000
    opened = np.isin(of, opens)
    rows = np.stack([np.ones(len(of), np.int64), (step == 0) & opened, np.zeros(len(of), np.int64), np.where(step == 0, slots["n"][of], 0),
                     events[of], span, span < 60_000, (span >= 60_000) & (span < 600_000), span >= 600_000], axis=1).astype(np.int64)
    expired = np.zeros((len(closes), len(REPORT_COUNTERS)), np.int64)
    expired[:, 2] = 1
    ticks, place = np.unique(np.concatenate([slots["tick"][of] + 1 + step, over[closes]]), return_inverse=True)
    out = np.zeros((len(ticks), len(REPORT_COUNTERS)), np.int64)
    np.add.at(out, place, np.concatenate([rows, expired]))
    return dict(zip(ticks.tolist(), out, strict=True))


def follow(old: np.ndarray, us: np.ndarray, tick_us: int, timeout_us: int) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray]:
    """Add events to a client's slots: the new slots, the change of each tick's counters, and each event's session start."""
    new = slots_of(us, tick_us)
    slots = merged_slots(old, new)
    session = session_numbers(slots, timeout_us)
    start = slots["first"][np.flatnonzero(np.diff(session, prepend=-1))]
    touched = np.unique(session[np.searchsorted(slots["tick"], new["tick"])])
    change = tick_counters(slots[np.isin(session, touched)], tick_us, timeout_us)
    of_old = session[np.searchsorted(slots["tick"], old["tick"])]
    for tick, counters in tick_counters(old[np.isin(of_old, touched)], tick_us, timeout_us).items():
        change[tick] = change.get(tick, 0) - counters
    return slots, {t: c for t, c in change.items() if c.any()}, start[session[np.searchsorted(slots["tick"], us // tick_us)]]


class SessionReport:
    """Nine session counters per tick, and every event as text behind the start of its session.

    By default a client's slots are kept for ever, so however late an event comes, the counters are those
    of a batch job over all events. With ``forget_after`` seconds, slots of sessions that ended so long before the newest events are dropped; events
    older than that are then left out. The text of an event names its session's start as known when it was read.
    """

    def __init__(self, root: str, timeout_s: int = sessions.TIMEOUT_SECONDS, tick_s: int = sessions.TICK_SECONDS,
                 forget_after: int | None = None):
        if tick_s > timeout_s:
            raise ValueError("a tick may not be longer than the timeout")
        self.updates = BatchTable(root + "/updates", _UPDATES)
        self.ticks = BatchTable(root + "/ticks", f"tick timestamp, {_COUNTERS}", merge=sum_by(["tick"], REPORT_COUNTERS))
        self.cells = BatchTable(root + "/counter_cells", "row_key string, family string, qualifier string, value string",
                                merge=lambda df: latest(df, ["row_key", "qualifier"], ["batch_id"]))
        self.timeout_us, self.tick_us, self.forget_after = timeout_s * 1_000_000, tick_s * 1_000_000, forget_after

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        tick_us, timeout_us, forget = self.tick_us, self.timeout_us, self.forget_after

        def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            if state.hasTimedOut:
                state.remove()
                return
            slots = np.frombuffer(bytes(state.get[0]), SLOT) if state.exists else np.empty(0, SLOT)
            changes: dict[int, np.ndarray] = {}
            for events in frames:
                slots, change, start = follow(slots, events["us"].to_numpy(), tick_us, timeout_us)
                for tick, counters in change.items():
                    changes[tick] = changes.get(tick, 0) + counters
                yield _rows(len(events), kind="event", file_name=events["file_name"], line_no=events["line_no"], session_us=start, line=events["line"])
            if forget is not None:
                slots = slots[slots["last"] // 1000 + timeout_us // 1000 > state.getCurrentWatermarkMs()]
                newest = int(slots["last"].max(initial=0)) // 1000
                state.setTimeoutTimestamp(max(newest + timeout_us // 1000 + forget * 1000, state.getCurrentWatermarkMs() + 1))
            state.update((slots.tobytes(),))
            if changes:
                yield _rows(len(changes), kind="tick", tick_us=np.array(list(changes)) * tick_us,
                            **dict(zip(REPORT_COUNTERS, np.stack(list(changes.values())).T, strict=True)))

        events = sessions.log_events(stream.select("file_name", "line_no", "line")).withColumn("us", F.unix_micros("ts"))
        events = events.drop("ts") if forget is None else events.withWatermark("ts", f"{forget} seconds")
        rows = events.groupBy("ip").applyInPandasWithState(
            update, _UPDATES, "slots binary", "append",
            GroupStateTimeout.NoTimeout if forget is None else GroupStateTimeout.EventTimeTimeout)
        return run_batches(rows, self.handle, checkpoint, trigger)

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        """Store a batch's rows once, then publish the counters of every tick that it changed."""
        spark = updates.sparkSession
        self.updates.write(updates, batch_id, partition_by=["kind"])
        changed = self.updates.batch(spark, batch_id).where("kind = 'tick'").groupBy(F.timestamp_micros("tick_us").alias("tick"))
        self.ticks.write(changed.agg(*[F.sum(c).alias(c) for c in REPORT_COUNTERS]), batch_id)
        mine = self.ticks.batch(spark, batch_id).select("tick")
        self.cells.write(sessions.counter_cells(self._report(spark, batch_id).join(mine, "tick", "left_semi")), batch_id)

    def _report(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        report = self.ticks.read(spark, upto).groupBy("tick").agg(*[F.sum(c).cast("bigint").alias(c) for c in REPORT_COUNTERS])
        return report.where((F.col("active_sessions") > 0) | (F.col("expired_sessions") > 0))

    def result(self, spark: SparkSession) -> DataFrame:
        return self._report(spark)

    def counter_cells(self, spark: SparkSession) -> DataFrame:
        """The counter table as written: latest cell per (row key, counter)."""
        return latest(self.cells.read(spark), ["row_key", "qualifier"], ["batch_id"]).select("row_key", "family", "qualifier", "value")

    def tagged_text(self, spark: SparkSession) -> DataFrame:
        """Every event as a line of text: the start of its session, a tab, the original line."""
        start = format_utc(F.timestamp_micros("session_us"), "dd/MMM/yyyy HH:mm:ss")
        return self.updates.read(spark).where("kind = 'event'").select(F.concat(start, F.lit(" +0000\t"), "line").alias("text"))


def _rows(n: int, **columns) -> pd.DataFrame:
    """``n`` rows of the updates table; columns that are not given are null."""
    no_number = pd.arrays.IntegerArray(np.zeros(n, np.int64), np.ones(n, bool))
    fields = (f.split() for f in _UPDATES.split(", "))
    # made in one step: adding a column to a frame takes longer than a client's counters
    return pd.DataFrame({name: columns.get(name, no_number if kind == "bigint" else None) for name, kind in fields}, copy=False)


_CLOSED = "kind string, start_us bigint, end_us bigint, events bigint, file_name string, line_no bigint, line string, ip string"


class ClosedSessions:
    """Each client session published once, when it is over; late events are set aside with their lines.

    An event is late if its file arrived more than ``late_after`` seconds after it. Files are read in order of arrival, so once one has
    arrived ``late_after`` plus the timeout after a session's last event, no event in time can extend the session: it is
    published and forgotten. How files fall into batches makes no difference.
    If a file comes after a batch of newer ones all the same, its events count unless their session would be over by then.
    """

    def __init__(self, root: str, timeout_s: int = sessions.TIMEOUT_SECONDS, late_after: int = 7200):
        self.rows = BatchTable(root + "/sessions", _CLOSED)
        self.timeout_us, self.late_after = timeout_s * 1_000_000, late_after

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """``stream`` has file_name, line_no, line and arrived_at."""
        events = sessions.log_events(stream.select("file_name", "line_no", "line", "arrived_at"), keep=("file_name", "line_no", "arrived_at"))
        us = F.unix_micros("ts")
        is_late = F.coalesce(F.unix_micros("arrived_at") - us > self.late_after * 1_000_000, F.lit(False))
        late = events.where(is_late).select(F.lit("late").alias("kind"), "ip", "file_name", "line_no", "line")

        in_time = events.where(~is_late).withWatermark("arrived_at", f"{self.late_after} seconds")
        # Windows on ts close by the watermark of the arrivals: a client's clock that runs ahead must not close sessions.
        ts = F.col("ts").alias("ts", metadata=in_time.schema["arrived_at"].metadata)
        # session_window also joins events exactly a gap apart, which here are two sessions.
        session = F.session_window("ts", f"{self.timeout_us - 1} microseconds").alias("session")
        over = in_time.select("ip", ts).groupBy("ip", session).agg(F.max(us).alias("end_us"), F.count(F.lit(1)).alias("events")) \
            .select(F.lit("session").alias("kind"), "ip", F.unix_micros("session.start").alias("start_us"), "end_us", "events")
        return run_batches(over.unionByName(late, allowMissingColumns=True), self.handle, checkpoint, trigger)

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        self.rows.write(rows, batch_id, partition_by=["kind"])

    def result(self, spark: SparkSession) -> DataFrame:
        """Sessions that are over: ip, session_start, session_end, events."""
        return self.rows.read(spark).where("kind = 'session'").select(
            "ip", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"), "events")

    def late_events(self, spark: SparkSession) -> DataFrame:
        """Late events as they came: file_name, line_no, line."""
        return self.rows.read(spark).where("kind = 'late'").select("file_name", "line_no", "line")
