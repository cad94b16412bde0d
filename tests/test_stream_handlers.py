"""foreachBatch bodies are idempotent per batch id: a replayed batch changes nothing."""

import json

from callflow.operators import cells as kv
from callflow.operators import graph as g
from callflow.streaming.jobs import ChangeStream, GuardedStream, UpsertCells

W = 1000
SCHEMA = ("seq bigint, op string, row_key string, family string, qualifier string, ts bigint, value binary, "
          "delta bigint, check_family string, check_qualifier string, expected binary")


def _changes(spark, rows):
    full = []
    for r in rows:
        d = dict(seq=None, op=None, row_key=None, family=None, qualifier=None, ts=None, value=None, delta=None,
                 check_family=None, check_qualifier=None, expected=None)
        d.update(r)
        full.append(tuple(d[c] for c in kv.CHANGE_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)


def test_increment_batches_replayed(spark, scratch):
    cells = spark.createDataFrame([("r", "n", "c", 1, (10).to_bytes(8, "big", signed=True))], kv.CELL_SCHEMA)
    job = ChangeStream(scratch, cells, "increment", W)
    b0 = _changes(spark, [dict(seq=1, op="increment", row_key="r", family="n", qualifier="c", delta=5)])
    b1 = _changes(spark, [dict(seq=2, op="increment", row_key="r", family="n", qualifier="c", delta=7)])
    job.handle(b0, 0)
    job.handle(b0, 0)  # the same batch again after a restart
    job.handle(b1, 1)
    assert [(r.row_key, r.value) for r in job.result(spark).collect()] == [("r", 22)]


def test_guarded_batches_replayed(spark, scratch):
    cells = spark.createDataFrame([("r", "f", "q", 1, b"a")], kv.CELL_SCHEMA)
    job = GuardedStream(scratch, cells, W)
    b0 = _changes(spark, [dict(seq=1, op="check_put", row_key="r", family="f", qualifier="q", value=b"b",
                               check_family="f", check_qualifier="q", expected=b"a")])
    b1 = _changes(spark, [dict(seq=2, op="check_put", row_key="r", family="f", qualifier="q", value=b"c",
                               check_family="f", check_qualifier="q", expected=b"a")])
    job.handle(b0, 0)
    job.handle(b1, 1)
    job.handle(b1, 1)
    assert sorted((r.seq, r.applied) for r in job.result(spark).collect()) == [(1, True), (2, False)]
    assert [bytes(r.value) for r in job.table(spark).collect()] == [b"b"]


def test_redelivery_changes_nothing(spark, scratch):
    # Messages made up for the test: v1, then v2, then v1 redelivered at a later offset.
    def msg(offset, value, minute):
        body = json.dumps({"upsert": {"table": "t", "cf": "c", "kvs": [{"key": "k", "values": {"q": value}}]}})
        return ("topic", 0, offset, None, body, f"2026-03-01 00:{minute:02d}:00")
    rows = [msg(0, "v1", 1), msg(1, "v2", 2), msg(2, "v1", 3)]
    df = spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, msg_key string, msg_value string, "
                                     "t string").selectExpr("*", "to_timestamp(t) AS msg_time").drop("t")
    one = UpsertCells(scratch + "/one", routed=False)
    routed = UpsertCells(scratch + "/routed", routed=True)
    for job in (one, routed):
        job.handle(df.where("koffset < 2"), 0)
        job.handle(df.where("koffset = 2"), 1)
    assert [r.value for r in one.result(spark).collect()] == ["v2"]
    assert [r.value for r in routed.result(spark).collect()] == ["v1"]


def test_random_graph_is_deterministic(spark):
    a = g.random_edges(spark, 200, 4, 2, 3, seed=9)
    b = g.random_edges(spark, 200, 4, 2, 3, seed=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where("cast(dst as bigint) < 0 or cast(dst as bigint) >= 200").count() == 0
    per = {r.src: r["count"] for r in a.groupBy("src").count().collect()}
    assert all(n % (3 * 3) == 0 for n in per.values())
