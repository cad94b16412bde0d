import datetime as dt

import pytest

from callflow.operators import sessions as ss
from callflow.plans import sessions as jobs
from support import assert_same_as_sql, table_dir

T0 = dt.datetime(2015, 3, 5, 2, 0, 0)


def _log(ip, seconds, zone="+0000"):
    t = T0 + dt.timedelta(seconds=seconds)
    return f'{ip} - - [{t.strftime("%d/%b/%Y %H:%M:%S")} {zone}] "GET / HTTP/1.1" 200 1 "-" "agent"'


def _events(spark, lines):
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    return ss.log_events(df)


def test_parse_line_with_offset(spark):
    line = '192.0.2.7 - - [05/Mar/2015 10:00:00 +0800] "GET /home.html HTTP/1.1" 200 512 "-" "agent"'
    bad = ["", "nospace", "1.2.3.4 no brackets", "1.2.3.4 - - [05/Xyz/2015 10:00:00 +0800] x"]
    rows = _events(spark, [line] + bad).collect()
    assert [(r.ip, r.ts) for r in rows] == [("192.0.2.7", dt.datetime(2015, 3, 5, 2, 0, 0))]


def test_gap_rule(spark):
    ev = _events(spark, [_log("a", s) for s in (0, 29, 59, 60)])
    got = sorted((r.session_start.second, r.session_end.second, r.events) for r in ss.sessionize(ev).collect())
    assert got == [(0, 29, 2), (59, 0, 2)] or got == [(0, 29, 2), (59, 0, 2)]


@pytest.mark.parametrize("chunk", [1, 7, 3600])
def test_chunking_does_not_change_sessions(spark, chunk):
    secs = [0, 3, 3, 20, 49, 80, 81, 100, 129, 158, 200, 3599, 3600, 3620, 7300]
    ev = _events(spark, [_log("a", s) for s in secs] + [_log("b", s) for s in (1, 31, 60)])
    got = sorted((r.ip, r.session_start, r.session_end, r.events) for r in ss.sessionize(ev, chunk_s=chunk).collect())
    want = sorted((r.ip, r.session_start, r.session_end, r.events) for r in ss.sessionize(ev, chunk_s=10 ** 6).collect())
    assert got == want
    assert len([g for g in got if g[0] == "a"]) == 5


def test_histogram_bands(spark):
    # Sessions of 59.999 s are impossible with second times; use 59, 60, 599, 600 s.
    lines = []
    for n, d in enumerate((59, 60, 599, 600)):
        lines += [_log(f"ip{n}", s) for s in range(0, d + 1, 20)] + [_log(f"ip{n}", d)]
    r = ss.duration_histogram(ss.sessionize(_events(spark, lines))).collect()[0]
    assert (r.sessions, r.under_1_min, r.one_to_ten_min, r.over_10_min) == (4, 1, 2, 1)
    assert r.total_ms == (59 + 60 + 599 + 600) * 1000


def test_one_event_ticks(spark):
    rows = ss.tick_metrics(_events(spark, [_log("a", 5)])).collect()
    got = {(r.tick - T0).seconds: (r.active_sessions, r.new_sessions, r.expired_sessions, r.tick_events) for r in rows}
    assert got == {10: (1, 1, 0, 1), 20: (1, 0, 0, 0), 30: (1, 0, 0, 0), 40: (0, 0, 1, 0)}


def test_span_counters(spark):
    rows = ss.tick_metrics(_events(spark, [_log("a", 5), _log("a", 25)]), with_spans=True).collect()
    got = {(r.tick - T0).seconds: (r.active_sessions, r.total_session_ms, r.under_1_min, r.expired_sessions,
                                   r.session_events) for r in rows}
    assert got == {10: (1, 0, 1, 0, 1), 20: (1, 0, 1, 0, 1), 30: (1, 20000, 1, 0, 2), 40: (1, 20000, 1, 0, 2),
                   50: (1, 20000, 1, 0, 2), 60: (0, 0, 0, 1, 0)}


def test_tag_text(spark):
    rows = ss.tag_events(_events(spark, [_log("a", 0), _log("a", 10)])).collect()
    assert {r.text.split("\t")[0] for r in rows} == {"05/Mar/2015 02:00:00 +0000"}


@pytest.mark.parametrize("name", ["weblog_events", "sessionize", "session_duration_histogram",
                                  "session_activity_metrics", "session_tag_events"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0
