"""Reports over whole feeds against plain Python over the same rows."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from callflow.operators import cdr as cdr_ops
from callflow.operators import cells as kv
from callflow.operators import graph as g
from callflow.operators import traffic as tr
from callflow.plans import cdr, cells, graph, intake, traffic
from support import table_dir

BASE = "sf0.01"


def rows(spark, name):
    return spark.read.parquet(f"{table_dir(BASE)}/{name}.parquet").collect()


def valid_time(text, pattern="%Y-%m-%d %H:%M:%S", shape=r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"):
    if not re.fullmatch(shape, text or "", re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, pattern)
    except ValueError:
        return None


def test_busy_hours(spark):
    hours = defaultdict(Counter)
    for r in rows(spark, "traffic_feed"):
        f = r.line.split(",")
        at = valid_time(f[1]) if len(f) >= 36 else None
        if at and not r.file_name.endswith("_COPYING_"):
            size = sum(int(x) for x in f[22:24] if re.fullmatch("[0-9]{1,18}", x))
            hours[at.date(), f[9]][at.replace(minute=0, second=0)] += size
    want = {}
    for key, sums in hours.items():
        hour = min(sums, key=lambda h: (-sums[h], h))
        day = sum(sums.values())
        want[key] = (hour, sums[hour], day, sums[hour] / day if day else None)
    got = {(r.day, r.lac): tuple(r[2:]) for r in traffic.area_busy_hour(spark, table_dir(BASE)).collect()}
    assert got == want and len(want) > 20


def test_busy_hours_with_ties_and_empty_days(spark):
    def line(time, lac, up, down):
        f = ["x"] * 36
        f[1], f[9], f[22], f[23] = time, lac, up, down
        return (",".join(f),)

    made_up = [line("2026-03-01 05:59:59", "a", "5", ""), line("2026-03-01 04:00:00", "a", "2", "3"), line("2026-03-01 23:00:00", "", "-1", "\\N"),
               line("2026-03-02 00:00:00", "a", "0", "0"), line("2026-02-30 00:00:00", "a", "9", "9"), (None,)]
    got = tr.busy_hours(spark.createDataFrame(made_up, "line string")).collect()
    assert sorted((r.day.day, r.lac, r.busy_hour.hour, r.busy_bytes, r.day_bytes, r.share) for r in got) == [
        (1, "", 23, 0, 0, None), (1, "a", 4, 5, 10, 0.5), (2, "a", 0, 0, 0, None)]


def plain_fields(record, legacy=False):
    tag = bytes(record[:2]).decode("latin-1")
    if tag not in cdr_ops.TAGS:
        return None, {}
    names, offs, widths, _, total = cdr_ops.layout(tag, legacy)
    trim = "".join(map(chr, range(33)))
    text = lambda o, w: bytes(record[o:o + w]).decode("gbk", "replace").strip(trim)
    return (tag, {n: text(o, w) for n, o, w in zip(names, offs, widths)}) if len(record) >= total else (None, {})


def test_monthly_usage(spark):
    want, people = defaultdict(Counter), defaultdict(set)
    whole = lambda f, *names: sum(int(f[n]) for n in names if re.fullmatch("-?[0-9]+", f.get(n, "")))
    for r in rows(spark, "boss_cdr"):
        tag, f = plain_fields(r.record)
        month = (f.get("Show_time") if tag in ("06", "07") else f.get("start_time", ""))[:6] if tag else ""
        if tag and f["subno"] and re.fullmatch("[0-9]{6}", month):
            w = want[f["subno"], month]
            w.update(records=1, voice=whole(f, "duration") * (tag in ("01", "11")), messages=tag in ("02", "12"),
                     data=whole(f, "up_volume", "down_volume") * (tag in ("03", "13")), charges=whole(f, "Mob_fee", "Toll_fee", "Inf_fee", "fee"))
            if tag in ("01", "11") and f["B_subno"]:
                people[f["subno"], month].add(f["B_subno"])
    got = {(r.subscriber, r.month): tuple(r[2:]) for r in cdr.monthly_usage_statement(spark, table_dir(BASE)).collect()}
    assert got == {k: (w["records"], w["voice"], w["messages"], w["data"], w["charges"], len(people[k])) for k, w in want.items()}


def test_older_layout(spark):
    want = {}
    for r in rows(spark, "boss_cdr_legacy"):
        tag, fields = plain_fields(r.record, legacy=True)
        if r.line_no and tag:
            want[r.file_name, r.line_no] = (r.file_name.split(".")[2], tag, fields)
    got = cdr.cdr_decode_legacy(spark, table_dir(BASE)).collect()
    trim = "".join(map(chr, range(33)))
    same = {(r.file_name, r.line_no): (r.file_id, r.tag, {k: v.strip(trim) for k, v in r.fields.items()}) for r in got}
    assert same.keys() == want.keys() and len(want) > 300
    numbers = ("subno", "B_subno", "start_time", "duration", "fee", "Show_time")
    for key, (file_id, tag, fields) in want.items():
        assert same[key][:2] == (file_id, tag) and all(same[key][2].get(n) == fields.get(n) for n in numbers)


def test_influence_report(spark):
    calls = Counter()
    for r in rows(spark, "boss_cdr_legacy"):
        if r.line_no and bytes(r.record[:2]) in (b"01", b"02", b"03", b"04", b"05") and len(r.record) >= 164:
            a, b = (bytes(r.record[o:o + 24]).decode("gbk", "replace").strip("".join(map(chr, range(33)))) for o in (21, 140))
            if a and b:
                calls[a, b] += 1
    out, into, near = defaultdict(set), defaultdict(set), defaultdict(list)
    for a, b in calls:
        out[a].add(b), into[b].add(a), near[a].append(b), near[b].append(a)
    rank = dict.fromkeys(near, 1.0)
    for _ in range(300):
        rank = {v: 0.15 + 0.85 * sum(rank[u] / len(out[u]) for u in into[v]) if into[v] else 1.0 for v in rank}
    degree, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while degree:
        v = min(degree, key=degree.get)
        k = max(k, degree.pop(v))
        core[v] = k
        for u in near[v]:
            if u in degree:
                degree[u] -= 1
    got = graph.cdr_influence_report(spark, table_dir(BASE)).collect()
    assert {r.subscriber: (r.calls_out, r.calls_in, r.core) for r in got} == {
        v: (sum(n for (a, _), n in calls.items() if a == v), sum(n for (_, b), n in calls.items() if b == v), core[v]) for v in near}
    assert {r.subscriber: r.page_rank for r in got} == pytest.approx(rank, rel=1e-9)


def test_rank_of_a_vertex_nobody_calls(spark):
    edge = spark.createDataFrame([("a", "b", 1)], "src string, dst string, weight bigint")
    assert {r.vertex: r.page_rank for r in g.pagerank(edge, 10, unreached=1.0).collect()} == {"a": 1.0, "b": 1.0}
    assert {r.vertex: r.page_rank for r in g.pagerank(edge, 10).collect()} == pytest.approx({"a": 0.15, "b": 0.2775})


def test_text_export(spark, scratch):
    newest = {}
    for r in rows(spark, "kv_cells"):
        newest[r.row_key, r.family, r.qualifier] = max(newest.get((r.row_key, r.family, r.qualifier), (-1, b"")), (r.ts, bytes(r.value)))
    want = {}
    for key in {k for k, *_ in newest}:
        line = ""
        for family, name in cells.EXPORT_COLUMNS:
            if (key, family, name) in newest:
                value = newest[key, family, name][1]
                text = value.decode() if family == "info" else str(int.from_bytes(value, "big", signed=True)) if len(value) == 8 else ""
                line += f"({name},{text})"
        if line:
            want[key] = f"{key}:{line}"
    got = cells.subscriber_text_export(spark, table_dir(BASE), scratch + "/text")
    assert {r.row_key: r.line for r in got.collect()} == want
    assert sorted(r.value for r in spark.read.text(scratch + "/text").collect()) == sorted("\n".join(want.values()).split("\n"))


def test_text_of_counters_and_odd_values(spark):
    made_up = [("k", "n", "calls", 1, (-3).to_bytes(8, "big", signed=True)), ("k", "info", "city", 2, "Zürich,(x)".encode()),
               ("k", "info", "city", 1, b"old"), ("m", "n", "calls", 1, b"12"), ("m", "info", "brand", 1, b""), ("z", "info", "name", 1, b"n")]
    got = kv.row_text(spark.createDataFrame(made_up, kv.CELL_SCHEMA), cells.EXPORT_COLUMNS).collect()
    assert {r.line for r in got} == {"k:(city,Zürich,(x))(calls,-3)", "m:(brand,)(calls,)"}
    scanned = kv.range_scan(spark.createDataFrame(made_up, kv.CELL_SCHEMA), "k", "z", columns=[("info", "city")]).collect()
    assert [(r.row_key, len(r.cells)) for r in scanned] == [("k", 1)]


def test_reconciliation(spark):
    """Made-up values that differ in a blank, in case, by an invalid byte, or not at all."""
    sent = [("a", "f", "q", "x", 1), ("a", "f", "q", "y", 2), ("b", "f", "q", "Y ", 1), ("c", "f", "q", "é", 1), ("d", "f", "q", "", 1), ("e", "f", "q", "z", 1)]
    held = [("a", "f", "q", 5, b"y"), ("a", "f", "q", 4, b"x"), ("b", "f", "q", 1, b"Y"), ("c", "f", "q", 1, b"\xe9"), ("d", "f", "q", 1, b""), ("g", "f", "q", 1, b"")]
    got = kv.reconcile(spark.createDataFrame(sent, "row_key string, family string, qualifier string, value string, at int"),
                       spark.createDataFrame(held, kv.CELL_SCHEMA), ["at"])
    assert {r.row_key: r.state for r in got.collect()} == {"a": "same", "b": "different", "c": "different", "d": "same", "e": "missing"}


def test_reconciliation_of_the_feeds(spark):
    last, held = {}, {}
    for r in rows(spark, "upsert_messages"):
        try:
            u = json.loads(r.msg_value, parse_int=str, parse_float=str)["upsert"]
            ok = isinstance(u["table"], str) and isinstance(u["cf"], str) and isinstance(u["kvs"], list) and all(
                isinstance(e["key"], str) and isinstance(e["values"], dict) and all(v is None or isinstance(v, str) for v in e["values"].values())
                for e in u["kvs"])
        except (TypeError, ValueError, KeyError):
            continue
        if ok and u["table"] == cells.PROFILE_TABLE:
            for k, e in enumerate(u["kvs"]):
                for name, v in e["values"].items():
                    if v is not None:
                        at = (r.msg_time, r.topic, r.kpartition, r.koffset, k)
                        last[e["key"], u["cf"], name] = max(last.get((e["key"], u["cf"], name), (at, v)), (at, v))
    for r in rows(spark, "kv_cells"):
        held[r.row_key, r.family, r.qualifier] = max(held.get((r.row_key, r.family, r.qualifier), (-1, b"")), (r.ts, bytes(r.value)))
    got = {tuple(r[:3]): (r.sent, None if r.held is None else bytes(r.held), r.state) for r in cells.upsert_reconciliation(spark, table_dir(BASE)).collect()}
    want = {}
    for c, (_, v) in last.items():
        value = held[c][1] if c in held else None
        want[c] = (v, value, "missing" if value is None else "same" if value == v.encode() else "different")
    assert got == want and len(want) > 100


def test_intake(spark, scratch):
    base = table_dir(BASE)
    got = {(r.feed, r.file_name): tuple(r[2:]) for r in intake.feed_intake_report(spark, base, scratch + "/all").collect()}
    log_time = lambda t: valid_time(t, "%d/%b/%Y %H:%M:%S %z", r"\d\d/[A-Z][a-z]{2}/\d{4} \d\d:\d\d:\d\d [+-]\d{4}")
    inside = lambda line: (re.search(r"\[([^\]]*)\]", line) or [None, ""])[1]
    good = {"traffic_feed": lambda r: r.line.count(",") >= 35 and valid_time(r.line.split(",")[1]), "web_log": lambda r: log_time(inside(r.line)),
            "call_lines": lambda r: len(r.line.split(",")) >= 2 and all(r.line.split(",")[:2]), "hotel_lines": lambda r: r.line.count("|") >= 15,
            "boss_cdr": lambda r: plain_fields(r.record)[0]}
    want = {}
    for feed, check in good.items():
        for r in rows(spark, feed):
            n = want.setdefault((feed, r.file_name), [r.file_name.endswith("_COPYING_"), 0, 0, 0, None])
            n[1] += 1
            if check(r):
                n[2] += 1
            else:
                n[3], n[4] = n[3] + 1, min(r.line_no, r.line_no if n[4] is None else n[4])
    assert got == {k: tuple(v) for k, v in want.items()}
    bad = spark.read.parquet(scratch + "/all/bad=true")
    assert bad.count() == sum(v[3] for v in want.values()) == bad.where("error IS NOT NULL AND record IS NOT NULL").count() > 0
    assert intake.feed_intake_report(spark, base, on_error="drop").where("bad > 0").count() == 0
    with pytest.raises(PySparkException, match="bad record"):
        intake.feed_intake_report(spark, base, on_error="fail").collect()


def test_decoders_take_a_policy(spark):
    lines = spark.read.parquet(f"{table_dir('sf0.001')}/traffic_feed.parquet")
    good, bad = tr.decode(lines).count(), tr.rejected(lines).count()
    kept = tr.decode(lines, on_error="keep")
    assert kept.count() == good + bad and kept.where("error IS NOT NULL").count() == bad > 0
    records = spark.read.parquet(f"{table_dir('sf0.001')}/boss_cdr.parquet")
    assert cdr_ops.decode_values(records, on_error="keep").count() == records.count()
    with pytest.raises(PySparkException, match="bad record"):
        tr.decode(lines, on_error="fail").collect()
    with pytest.raises(ValueError, match="on_error"):
        tr.decode(lines, on_error="ignore")
