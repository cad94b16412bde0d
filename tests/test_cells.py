import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from callflow.operators import cells as kv
from callflow.plans import cells as jobs
from support import assert_same_as_sql, table_dir

W = 1000


def _cells(spark, rows):
    return spark.createDataFrame([(k, f, q, t, v.encode() if isinstance(v, str) else v) for k, f, q, t, v in rows],
                                 kv.CELL_SCHEMA)


def _changes(spark, rows):
    full = []
    for r in rows:
        d = dict(seq=None, op=None, row_key=None, family=None, qualifier=None, ts=None, value=None, delta=None,
                 check_family=None, check_qualifier=None, expected=None)
        d.update(r)
        for k in ("value", "expected"):
            if isinstance(d[k], str):
                d[k] = d[k].encode()
        full.append(tuple(d[c] for c in kv.CHANGE_COLUMNS))
    schema = ("seq bigint, op string, row_key string, family string, qualifier string, ts bigint, value binary, "
              "delta bigint, check_family string, check_qualifier string, expected binary")
    return spark.createDataFrame(full, schema)


def test_put_five_values(spark):
    base = _cells(spark, [])
    puts = _changes(spark, [dict(seq=i, op="put", row_key=str(i), family="c", qualifier=q, value=v)
                            for i, (q, v) in enumerate(zip("abcde", ["foo1", "foo2", "foo3", "foo", "bar"]), 1)])
    got = sorted((r.row_key, r.qualifier, bytes(r.value)) for r in kv.put(base, puts, W).collect())
    assert got == [("1", "a", b"foo1"), ("2", "b", b"foo2"), ("3", "c", b"foo3"), ("4", "d", b"foo"), ("5", "e", b"bar")]


def test_put_keeps_other_cells_and_orders_ties(spark):
    base = _cells(spark, [("r", "c", "a", 5, "old"), ("r", "c", "b", 5, "keep"), ("r", "c", "a", 5, "old")])
    puts = _changes(spark, [dict(seq=2, op="put", row_key="r", family="c", qualifier="a", ts=5, value="x2"),
                            dict(seq=1, op="put", row_key="r", family="c", qualifier="a", ts=5, value="x1")])
    got = {r.qualifier: bytes(r.value) for r in kv.put(base, puts, W).collect()}
    assert got == {"a": b"x2", "b": b"keep"}


def test_increment_twice(spark):
    inc = [dict(seq=i, op="increment", row_key=str(i), family="n", qualifier="counter", delta=i) for i in range(1, 6)]
    inc += [dict(seq=10 + i, op="increment", row_key=str(i), family="n", qualifier="counter", delta=i) for i in range(1, 6)]
    got = sorted((r.row_key, r.value) for r in kv.increment(_cells(spark, []), _changes(spark, inc)).collect())
    assert got == [("1", 2), ("2", 4), ("3", 6), ("4", 8), ("5", 10)]


def test_counter_bytes_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, -1, 2 ** 63 - 1, -(2 ** 63))], "n bigint")
    back = df.select(kv.decode_long(kv.encode_long("n")).alias("m"), "n").collect()
    assert all(r.m == r.n for r in back)
    assert df.select(kv.encode_long("n").alias("b")).collect()[1].b == b"\x00" * 7 + b"\x01"


def test_increment_wraps_at_64_bits(spark):
    cells = _cells(spark, [("r", "n", "c", 1, (2 ** 63 - 1).to_bytes(8, "big", signed=True))])
    inc = _changes(spark, [dict(seq=1, op="increment", row_key="r", family="n", qualifier="c", delta=1)])
    assert kv.increment(cells, inc).collect()[0].value == -(2 ** 63)


def test_delete_rows(spark):
    cells = _cells(spark, [(f"delete{i}", "c", "a", 1, f"foo{i}") for i in (1, 2, 3)] + [("delete2", "d", "x", 1, "y")])
    dels = _changes(spark, [dict(seq=1, op="delete", row_key="delete1"), dict(seq=2, op="delete", row_key="delete3"),
                            dict(seq=3, op="delete", row_key="delete2", family="d"),
                            dict(seq=4, op="delete", row_key="absent", family="c", qualifier="a")])
    got = [(r.row_key, r.family, bytes(r.value)) for r in kv.delete(cells, dels).collect()]
    assert got == [("delete2", "c", b"foo2")]


def test_bulk_get_hits_and_miss(spark):
    cells = _cells(spark, [(f"get{i}", "c", "a", 1, f"foo{i}") for i in (1, 2, 3)])
    req = spark.createDataFrame([(i, f"get{i}") for i in (1, 2, 3, 4)] + [(5, "get1")], "seq long, row_key string")
    got = {r.seq: (r.found, [bytes(c.value) for c in r.cells] if r.cells else None)
           for r in kv.bulk_get(cells, req).collect()}
    assert got == {1: (True, [b"foo1"]), 2: (True, [b"foo2"]), 3: (True, [b"foo3"]), 4: (False, None), 5: (True, [b"foo1"])}


def test_scan_range(spark):
    cells = _cells(spark, [(f"scan{i}", "c", "a", 1, "v") for i in range(1, 6)])
    assert sorted(r.row_key for r in kv.range_scan(cells, "scan2", "scan4_").collect()) == ["scan2", "scan3", "scan4"]


def test_check_and_put_sequence(spark):
    ch = _changes(spark, [
        dict(seq=1, op="check_put", row_key="r", family="f", qualifier="q", value="a", check_family="f", check_qualifier="q"),
        dict(seq=2, op="check_put", row_key="r", family="f", qualifier="q", value="b", check_family="f",
             check_qualifier="q", expected="a"),
        dict(seq=3, op="check_put", row_key="r", family="f", qualifier="q", value="c", check_family="f",
             check_qualifier="q", expected="a"),
    ])
    new, decisions = kv.apply_ordered(_cells(spark, [("other", "f", "q", 1, "z")]), ch, W)
    assert sorted((r.seq, r.applied) for r in decisions.collect()) == [(1, True), (2, True), (3, False)]
    assert {r.row_key: bytes(r.value) for r in new.collect()} == {"r": b"b", "other": b"z"}


def test_fold_mixed_log():
    cells = [("n", "c", 10, (5).to_bytes(8, "big", signed=True)), ("i", "p", 10, b"plan_0")]
    changes = [
        dict(seq=1, op="increment", family="n", qualifier="c", delta=3, ts=None, value=None),
        dict(seq=2, op="check_delete", family="i", qualifier=None, check_family="i", check_qualifier="p",
             expected=b"plan_1", ts=None, value=None, delta=None),
        dict(seq=3, op="check_delete", family="i", qualifier=None, check_family="i", check_qualifier="p",
             expected=b"plan_0", ts=None, value=None, delta=None),
        dict(seq=4, op="put", family="i", qualifier="p", ts=5, value=b"old", delta=None),
        dict(seq=5, op="delete", family="x", qualifier=None, ts=None, value=None, delta=None),
    ]
    for c in changes:
        for k in ("check_family", "check_qualifier", "expected"):
            c.setdefault(k, None)
    state, decisions = kv.fold_row(cells, changes, W)
    assert decisions == [(2, False), (3, True)]
    assert state == {("n", "c"): (W, (8).to_bytes(8, "big", signed=True)), ("i", "p"): (5, b"old")}


def test_range_index_and_prefix_split(spark):
    df = spark.createDataFrame([("01",), ("03",), ("05",), ("99",)], "k string")
    got = [r.r for r in df.select(kv.range_index("k", ["", "03", "09"]).alias("r")).collect()]
    assert got == [0, 1, 1, 2]
    assert kv.prefix_split_keys(["139"], 4) == ["1390", "1392", "1395", "1397"]
    assert kv.prefix_split_keys(["139"], 1) == ["139"]


def test_sort_dedup_order(spark):
    cells = _cells(spark, [("b", "f", "q", 1, "x"), ("a", "f", "q", 1, "x"), ("a", "f", "q", 3, "y"),
                           ("a", "f", "q", 3, "y"), ("a", "e", "q", 2, "z")])
    rows = [(r.row_key, r.family, r.ts) for r in kv.sort_dedup(cells, 2).collect()]
    assert rows == [("a", "e", 2), ("a", "f", 3), ("a", "f", 1), ("b", "f", 1)]


@pytest.mark.parametrize("name", ["table_range_scan", "table_bulk_get", "snapshot_sql_view", "table_put",
                                  "table_put_routed", "table_put_versioned", "table_increment", "table_delete",
                                  "sort_dedup_cells", "key_range_partition", "prefix_range_partition"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0


def test_guarded_jobs_run(spark):
    base = table_dir("sf0.01")
    d = jobs.table_check_and_put(spark, base)
    n = d.count()
    assert n == d.select("seq").distinct().count() and n > 0
    assert jobs.apply_change_log(spark, base).groupBy(*kv.CELL).count().where(F.col("count") > 1).count() == 0


def test_null_value_stays_null_in_the_change_log(spark):
    changes = _changes(spark, [dict(seq=1, op="put", row_key="r", family="c", qualifier="a", value=None),
                               dict(seq=2, op="put", row_key="r", family="n", qualifier="k", value=None),
                               dict(seq=3, op="increment", row_key="r", family="n", qualifier="k", delta=5)])
    got, _ = kv.apply_ordered(_cells(spark, []), changes, W)
    assert {r.qualifier: r.value and bytes(r.value) for r in got.collect()} == {"a": None, "k": (5).to_bytes(8, "big")}


def test_put_many_takes_the_latest_message_value(spark):
    """Every profile cell holds the value of its last valid message, if no stored version is newer."""
    base = table_dir("sf0.001")
    got = {(r.row_key, r.family, r.qualifier): r for r in jobs.table_put_many(spark, base).collect()}
    assert len(got) == jobs.table_put_many(spark, base).count()
    newest = {}
    for m in spark.read.parquet(base + "/upsert_messages.parquet").orderBy("kpartition", "koffset").collect():
        try:
            u = json.loads(m.msg_value or "")["upsert"]
            ok = u["table"] == "subscriber_profile" and all(isinstance(k["key"], str) and isinstance(k["values"], dict)
                                                            for k in u["kvs"]) and isinstance(u["cf"], str)
        except (ValueError, KeyError, TypeError):
            continue
        for k in u["kvs"] if ok else []:
            for q, v in k["values"].items():
                if isinstance(v, str):
                    ts = round(m.msg_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
                    old = newest.get((k["key"], u["cf"], q))
                    if old is None or ts >= old[0]:
                        newest[k["key"], u["cf"], q] = (ts, v)
    assert newest
    for key, (ts, v) in newest.items():
        assert got[key].ts > ts or bytes(got[key].value).decode() == v
