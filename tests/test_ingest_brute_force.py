"""Envelope flattening and salted cells against plain-Python versions of the same rules."""

import json

from callflow.operators.envelopes import HOTEL_COLUMNS
from callflow.operators.delimited import HOTEL_LINE_COLUMNS
from callflow.plans import ingest as jobs
from support import table_dir


def _scalar_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def _envelope(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    u = doc.get("upsert") if isinstance(doc, dict) else None
    if not (isinstance(u, dict) and isinstance(u.get("table"), str) and isinstance(u.get("cf"), str)
            and isinstance(u.get("kvs"), list)):
        return None
    return u


def python_cells(rows):
    out = []
    for r in rows:
        u = _envelope(r.msg_value)
        if u is None:
            continue
        entries = u["kvs"]
        ok = all(isinstance(e, dict) and isinstance(e.get("key"), str) and isinstance(e.get("values"), dict)
                 and all(v is None or _scalar_text(v) is not None for v in e["values"].values()) for e in entries)
        if not ok:
            continue
        for i, e in enumerate(entries):
            for q, v in e["values"].items():
                if v is not None:
                    out.append((r.topic, r.kpartition, r.koffset, i, u["table"], e["key"], u["cf"], q, _scalar_text(v)))
    return sorted(out)


def python_rows(rows):
    out = []
    for r in rows:
        u = _envelope(r.msg_value)
        if u is None:
            continue
        entries = u["kvs"]
        ok = all(isinstance(e, dict) and isinstance(e.get("values"), dict)
                 and all(_scalar_text(e["values"].get(c)) is not None for c in HOTEL_COLUMNS) for e in entries)
        if not ok:
            continue
        for i, e in enumerate(entries):
            out.append((r.topic, r.kpartition, r.koffset, i, u["table"],
                        *[_scalar_text(e["values"][c]) for c in HOTEL_COLUMNS]))
    return sorted(out)


def test_envelopes_match_python(spark):
    base = table_dir("sf0.01")
    msgs = spark.read.parquet(base + "/upsert_messages.parquet").collect()
    got = sorted(tuple(r) for r in jobs.json_upsert_cells(spark, base).collect())
    want = python_cells(msgs)
    assert len(want) > 1000 and got == want
    got_rows = sorted(tuple(r) for r in jobs.json_upsert_rows(spark, base).collect())
    want_rows = python_rows(msgs)
    assert len(want_rows) > 100 and got_rows == want_rows


def _java_hash(s):
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_salted_cells_match_python(spark):
    base = table_dir("sf0.01")
    want = set()
    for r in spark.read.parquet(base + "/hotel_lines.parquet").collect():
        f = r.line.split("|")
        if len(f) < 16:
            continue
        h = _java_hash(f[0])
        salt = f"{abs(int(h - int(h / 10) * 10)):02d}"
        for q, v in zip(HOTEL_LINE_COLUMNS, f):
            want.add((r.file_name, r.line_no, f"{salt}|{f[0]}", "common", q, v))
    got = {tuple(r) for r in jobs.csv_salted_cells(spark, base).collect()}
    assert len(want) > 1000 and got == want
