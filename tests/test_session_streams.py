"""Sessions on streams: equal to plain Python and to the batch job, whatever the batches are."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from callflow.operators import sessions as ss
from callflow.streaming.common import file_stream
from callflow.streaming.sessions import REPORT_COUNTERS, ClosedSessions, SessionReport
from support import spark_rows

SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_log(seed: int):
    """Files of a made-up access log as (arrival second, [(ip, event second)]): bursts, exact gaps, late and very late events."""
    rng = random.Random(seed)
    files, arrived = [], 0
    for _ in range(14):
        arrived += rng.choice([0, 60, 900, 4000, 7230, 9000])
        events = []
        for _ in range(rng.randrange(1, 12)):
            at = arrived - rng.choice([0, 1, 29, 30, 31, 100, 3000, 7199, 7200, 7201, 20000])
            ip = f"10.0.0.{rng.randrange(3)}"
            for _ in range(rng.randrange(1, 4)):
                events.append((ip, at))
                at += rng.choice([0, 10, 29, 30])
        files.append((arrived, events))
    return files


def land(spark, folder, files, numbers):
    rows = []
    for k in numbers:
        arrived, events = files[k]
        for n, (ip, at) in enumerate(events):
            time = (EPOCH + dt.timedelta(seconds=at)).strftime("%d/%b/%Y %H:%M:%S +0000")
            rows.append((f"f{k}", n, EPOCH + dt.timedelta(seconds=arrived), f'{ip} - - [{time}] "GET /"'))
        rows.append((f"f{k}", 99, EPOCH + dt.timedelta(seconds=arrived), "no event"))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def replay(spark, job, scratch, files, groups):
    os.makedirs(scratch + "/in", exist_ok=True)
    for numbers in groups:
        land(spark, scratch + "/in", files, numbers)
        stream = file_stream(spark, scratch + "/in", SCHEMA)
        job.start(stream, scratch + "/checkpoint").awaitTermination()  # every start but the first is a restart


def plain_closed(files):
    newest = max(a for a, _ in files)
    out, late = [], 0
    for ip in {ip for _, events in files for ip, _ in events}:
        times = sorted(t for a, events in files for i, t in events if i == ip and a - t <= 7200)
        late += sum(a - t > 7200 for a, events in files for i, t in events if i == ip)
        sessions = []
        for t in times:
            if sessions and t - sessions[-1][1] < 30:
                sessions[-1][1:] = [t, sessions[-1][2] + 1]
            else:
                sessions.append([t, t, 1])
        out += [(ip, s, e, n) for s, e, n in sessions if newest - e >= 7230]
    return sorted(out), late


@pytest.mark.parametrize("seed,groups", [(1, [range(14)]), (1, [range(5), range(5, 6), range(6, 14)]), (2, [range(3), range(3, 14)])])
def test_closed_sessions(spark, scratch, seed, groups):
    files = made_up_log(seed)
    job = ClosedSessions(scratch + "/out")
    replay(spark, job, scratch, files, groups)
    want, late = plain_closed(files)
    second = lambda c: F.unix_seconds(c) - int(EPOCH.timestamp())
    got = job.result(spark).select("ip", second("session_start"), second("session_end"), "events")
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 5
    assert job.late_events(spark).count() == late > 0


def test_closed_sessions_of_odd_rows(spark, scratch):
    """Made-up rows: repeats, no client, no time, no line, no arrival, and a client whose clock runs days ahead."""
    line = lambda ip, s: f'{ip} - - [{(EPOCH + dt.timedelta(seconds=s)).strftime("%d/%b/%Y %H:%M:%S +0000")}] "GET /"'
    at = lambda s: EPOCH + dt.timedelta(seconds=s)
    job, ahead = ClosedSessions(scratch + "/out"), 300_000
    arrivals = [
        [("f0", 0, at(60), line("a", 0)), ("f0", 0, at(60), line("a", 0)), ("f0", 1, at(60), line("a", 29)), ("f0", 2, at(60), line("a", 59)),
         ("f0", 3, at(60), line("", 5)), ("f0", 4, at(60), None), ("f0", 5, at(60), ""), ("f0", 6, at(60), "a - - [yesterday]"),
         ("f0", 7, None, line("b", 7)), ("f0", 8, at(60), line("c", ahead))],
        [("f1", 0, at(7000), line("a", 80)), ("f1", 1, at(7000), line("d", 7000))],
        [("f2", 0, at(7310), line("d", 7310)), ("f2", 1, at(7310), line("d", 1)), ("f2", 1, at(7310), line("d", 1))]]
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/in")
        query = job.start(file_stream(spark, scratch + "/in", SCHEMA), scratch + "/checkpoint")
        query.awaitTermination()
        assert "Python" not in (plan := query._jsq.explainInternal(False)) and "Pandas" not in plan
    second = lambda c: F.unix_seconds(c) - int(EPOCH.timestamp())
    got = job.result(spark).select("ip", second("session_start"), second("session_end"), "events").collect()
    assert sorted(map(tuple, got)) == [("", 5, 5, 1), ("a", 0, 29, 3), ("a", 59, 80, 2), ("b", 7, 7, 1)]
    assert job.late_events(spark).collect() == [("f2", 1, line("d", 1))] * 2


def test_report_with_late_events_equals_batch(spark, scratch):
    files = made_up_log(3)
    job = SessionReport(scratch + "/out")
    replay(spark, job, scratch, files, [range(4), range(4, 9), range(9, 14)])
    events = ss.log_events(spark.read.parquet(scratch + "/in"))
    want = ss.tick_metrics(events, with_spans=True).select("tick", *REPORT_COUNTERS)
    assert sorted(spark_rows(job.result(spark).select("tick", *REPORT_COUNTERS))) == sorted(spark_rows(want))
    cells = job.counter_cells(spark)
    assert sorted(spark_rows(cells)) == sorted(spark_rows(ss.counter_cells(job.result(spark))))
    assert job.tagged_text(spark).count() == events.count()


def test_report_of_odd_rows(spark, scratch):
    """Made-up rows: repeats, no client, no time, no line and no line number."""
    line = lambda ip, s: f'{ip} - - [{(EPOCH + dt.timedelta(seconds=s)).strftime("%d/%b/%Y %H:%M:%S +0000")}] "GET /"'
    job = SessionReport(scratch + "/out")
    for rows in ([("f0", 0, EPOCH, line("a", 0)), ("f0", 0, EPOCH, line("a", 0)), ("f0", None, EPOCH, line("a", 29)), ("f0", 3, EPOCH, line("", 5))],
                 [("f1", 0, EPOCH, None), ("f1", 1, EPOCH, ""), ("f1", 2, EPOCH, "a - - [yesterday]"), ("f1", None, None, line("a", 59))]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/in")
        query = job.start(file_stream(spark, scratch + "/in", SCHEMA), scratch + "/checkpoint")
        query.awaitTermination()
    taken = query._jsq.explainInternal(False).partition("FlatMapGroupsInPandasWithState update(")[2].partition(")")[0]
    assert {c.split("#")[0] for c in taken.split(", ")} == {"ip", "us", "file_name", "line_no", "line"}  # only what the function uses
    want = ss.tick_metrics(ss.log_events(spark.read.parquet(scratch + "/in")), with_spans=True).select("tick", *REPORT_COUNTERS)
    assert sorted(spark_rows(job.result(spark).select("tick", *REPORT_COUNTERS))) == sorted(spark_rows(want))
    rows = job.updates.read(spark)
    assert sorted(spark_rows(rows.where("kind = 'event'").select(F.coalesce("line_no", F.lit(-1)), "line"))) == [
        (-1, line("a", 29)), (-1, line("a", 59)), (0, line("a", 0)), (0, line("a", 0)), (3, line("", 5))]
    assert rows.where("(kind = 'event') = (tick_us IS NOT NULL) OR (kind = 'tick') = (session_us IS NOT NULL)").count() == 0


def test_old_sessions_are_forgotten(spark, scratch):
    job = SessionReport(scratch + "/out", forget_after=3600)
    files = [(0, [("a", 0), ("a", 10)]), (9000, [("a", 9000)]), (9001, [("a", 5), ("b", 9001)])]
    replay(spark, job, scratch, files, [[0], [1], [2]])
    assert job.result(spark).agg(F.sum("tick_events"), F.sum("new_sessions")).first()[:] == (4, 3)  # without the event at 5
