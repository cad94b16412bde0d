"""Reports on subscribers' moves, plans, contacts and churn risk against plain Python over the same rows."""

import datetime as dt
import itertools
import re
from collections import Counter, defaultdict

from callflow.operators import graph as g
from callflow.operators import ml as ops
from callflow.operators import subscribers
from callflow.plans import graph, ml, traffic
from support import table_dir

BASE = "sf0.01"
EPOCH = dt.datetime(1970, 1, 1)


def rows(spark, name):
    return spark.read.parquet(f"{table_dir(BASE)}/{name}.parquet").collect()


def records(lines):
    """(time, fields, row) of every good line of a finished file."""
    for r in lines:
        f = (r.line or "").split(",")
        if r.file_name.endswith("_COPYING_") or len(f) < 36 or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", f[1], re.ASCII):
            continue
        try:
            yield dt.datetime.strptime(f[1], "%Y-%m-%d %H:%M:%S"), f, r
        except ValueError:
            pass


def moves_by_hand(lines):
    ways = defaultdict(list)
    for at, f, r in records(lines):
        if f[4] and f[9]:
            ways[f[4]].append((at, r.file_name, r.line_no, f[9]))
    moves, who = Counter(), defaultdict(set)
    for imsi, way in ways.items():
        for before, after in itertools.pairwise(sorted(way)):
            if before[3] != after[3]:
                key = (after[0].date(), before[3], after[3])
                moves[key] += 1
                who[key].add(imsi)
    return {k: (n, len(who[k])) for k, n in moves.items()}


def plans_by_hand(lines, cells, changes):
    versions = defaultdict(list)
    for c in cells:
        if (c.family, c.qualifier) == ("info", "plan"):
            versions[c.row_key].append((c.ts, 0, 0, bytes(c.value).decode()))
    for c in changes:
        if (c.op, c.target_table, c.family, c.qualifier) == ("put", "subscriber_profile", "info", "plan") and None not in (c.ts, c.value):
            versions[c.row_key].append((c.ts, 1, c.seq, bytes(c.value).decode()))
    out = defaultdict(lambda: [set(), 0, 0])
    for at, f, _ in records(lines):
        ms = (at - EPOCH) // dt.timedelta(milliseconds=1)
        plan = max((v for v in versions[f[3]] if v[0] <= ms), default=(None,))[-1]
        row = out[at.date(), plan]
        row[0] |= {f[3]} - {""}
        row[1] += 1
        row[2] += sum(int(x) for x in f[22:24] if re.fullmatch("[0-9]{1,18}", x))
    return {k: (len(who), n, size) for k, (who, n, size) in out.items()}


def test_area_transitions(spark):
    got = {(r.day, r.from_lac, r.to_lac): (r.moves, r.subscribers) for r in traffic.area_transition_report(spark, table_dir(BASE)).collect()}
    assert got == moves_by_hand(rows(spark, "traffic_feed")) and len(got) > 20


def test_plan_traffic(spark):
    got = {(r.day, r.plan): (r.subscribers, r.lines, r.bytes) for r in traffic.plan_traffic_report(spark, table_dir(BASE)).collect()}
    assert got == plans_by_hand(*(rows(spark, t) for t in ("traffic_feed", "kv_cells", "kv_changes"))) and len(got) > 5


def made_up_feed(spark, found):
    """Made-up records (time, number, imsi, area, bytes), one file, in the given order."""
    def line(time, number, imsi, lac, size):
        f = ["x"] * 36
        f[1], f[3], f[4], f[9], f[22], f[23] = time, number, imsi, lac, size, ""
        return ",".join(f)

    return spark.createDataFrame([("f", k, line(*r)) for k, r in enumerate(found)], "file_name string, line_no bigint, line string")


def test_moves_over_midnight_gaps_and_ties(spark):
    lines = made_up_feed(spark, [
        ("2026-03-01 23:59:59", "", "i", "A", ""), ("2026-03-02 00:00:00", "", "i", "B", ""), ("2026-03-02 00:00:00", "", "i", "A", ""),
        ("2026-03-05 10:00:00", "", "i", "a", ""), ("2026-03-05 10:00:00", "", "i", "", ""), ("2026-03-05 11:00:00", "", "", "B", "")])
    got = {(r.day, r.from_lac, r.to_lac): (r.moves, r.subscribers) for r in subscribers.area_moves(lines).collect()}
    assert got == moves_by_hand(lines.collect()) and len(got) == 3


def test_plans_at_equal_times_and_from_earlier_hours(spark):
    ms = lambda text: (dt.datetime.fromisoformat(text) - EPOCH) // dt.timedelta(milliseconds=1)
    lines = made_up_feed(spark, [
        ("2026-03-01 00:00:00", "1", "", "", "5"), ("2026-03-01 10:00:00", "1", "", "", "7"), ("2026-03-03 10:00:00", "1", "", "", "-1"),
        ("2026-03-03 10:30:00", "1", "", "", "9"), ("2026-03-03 10:30:00", "", "", "", "1"), ("2026-03-03 10:30:00", "2", "", "", "2")])
    cells = spark.createDataFrame([("1", "info", "plan", ms("2026-03-01 10:00:00"), b"old"), ("1", "info", "city", 0, b"x")],
                                  "row_key string, family string, qualifier string, ts bigint, value binary")
    changes = spark.createDataFrame(
        [(s, "put", "subscriber_profile", "1", "info", "plan", t, v) for s, t, v in [
            (2, ms("2026-03-01 10:00:00"), b"newer"), (1, ms("2026-03-01 10:00:00"), b"new"), (3, ms("2026-03-03 10:20:00"), b""), (4, None, b"never")]],
        "seq bigint, op string, target_table string, row_key string, family string, qualifier string, ts bigint, value binary")
    got = {(r.day, r.plan): (r.subscribers, r.lines, r.bytes)
           for r in subscribers.traffic_by_plan(lines, subscribers.plan_versions(cells, changes)).collect()}
    assert got == plans_by_hand(lines.collect(), cells.collect(), changes.collect())
    assert {plan for _, plan in got} == {None, "newer", ""}


def circles_by_hand(calls):
    near = defaultdict(set)
    for a, b in calls:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    calls, out = set(calls), {}
    for a, own in near.items():
        n, known = len(own), sum(len(near[b] & own) for b in own) // 2
        out[a] = (n, sum((a, b) in calls and (b, a) in calls for b in own), known, known / (n * (n - 1) / 2) if n > 1 else None)
    return out


def test_call_circles(spark):
    calls = [tuple(f[:2]) for r in rows(spark, "call_lines") if len(f := (r.line or "").split(",")) > 1 and f[0] and f[1]]
    got = {r.subscriber: tuple(r[1:]) for r in graph.call_circle_report(spark, table_dir(BASE)).collect()}
    assert got == circles_by_hand(calls) and any(r[2] for r in got.values())


def test_circles_of_a_ring_a_hub_and_a_loner(spark):
    calls = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "a"), ("me", "me"), *((f"n{k}", "hub") for k in range(300)), ("hub", "n1"), ("n1", "n2")]
    got = {r.subscriber: tuple(r[1:]) for r in g.contact_circles(spark.createDataFrame(calls, "src string, dst string")).collect()}
    assert got == circles_by_hand(calls)
    assert got["a"] == (2, 0, 1, 1.0) and got["me"] == (0, 0, 0, None) and got["hub"][:3] == (300, 1, 1)


def test_churn_ranking(spark):
    got = ml.churn_risk_ranking(spark, table_dir("sf0.1")).toPandas()
    assert len(got) == ml.labeled_points(spark, table_dir("sf0.1")).count() and got.risk.between(0, 1).all()
    sizes = got.tenth.value_counts()
    assert sorted(sizes.index) == list(range(1, 11)) and sizes.max() - sizes.min() <= 1
    spans = got.groupby("tenth").risk.agg(["min", "max"])
    assert (spans["min"].to_numpy()[:-1] >= spans["max"].to_numpy()[1:]).all()
    assert (got[got.tenth == 1].label == 1).sum() >= 0.4 * (got.label == 1).sum()


def test_churn_ranking_of_few_equal_points(spark):
    """Made-up points: all texts equal, so nothing may be learned and every risk is the same."""
    pts = spark.createDataFrame([("f", k, 1.0, [2.0], "1 2") for k in range(13)],
                                "file_name string, line_no bigint, label double, features array<double>, line string")
    got = ops.with_tenth(ops.unseen_risk(pts)).collect()
    assert {r.risk for r in got} == {0.0} and sorted(Counter(r.tenth for r in got).values()) == [1] * 7 + [2] * 3
    assert ops.with_tenth(ops.unseen_risk(pts.where("false"))).count() == 0
