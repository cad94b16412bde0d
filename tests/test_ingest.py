import glob
import itertools
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from callflow.functions.text import java_string_hash, salt_prefix
from callflow.operators import bulkload as bl
from callflow.operators import delimited as dl
from callflow.operators import envelopes as env
from callflow.plans import ingest as jobs
from support import assert_same_as_sql, table_dir

GOOD = {"upsert": {"table": "t1", "cf": "c", "kvs": [
    {"key": "r1", "values": {"a": "1", "b": "2"}}, {"key": "r2", "values": {"a": "3"}}]}}


def _messages(spark, values):
    rows = [("t", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, msg_key string, msg_value string")


def test_cells_and_rejections(spark):
    # Envelopes made up for the test, including deliberately broken ones.
    bad = [
        '{"upsert": {"table": "t1", "cf": "c", "kvs": [{"key": "r1", "values": {"a": "1"}}',  # truncated
        None,
        json.dumps({"upsert": {"cf": "c", "kvs": []}}),
        json.dumps({"upsert": {"table": 5, "cf": "c", "kvs": []}}),
        json.dumps({"upsert": {"table": "t", "cf": "c", "kvs": [{"values": {"a": "1"}}]}}),
        json.dumps({"upsert": {"table": "t", "cf": "c", "kvs": [{"key": "k", "values": "x"}]}}),
        json.dumps({"upsert": {"table": "t", "cf": "c", "kvs": [{"key": "k", "values": {"a": {"n": 1}}}]}}),
        json.dumps({"upsret": {"table": "t", "cf": "c", "kvs": []}}),
    ]
    ok = [json.dumps(GOOD), json.dumps({"upsert": {"table": "t", "cf": "c", "kvs": [
        {"key": "k", "values": {"n": 12, "z": None, "s": " Zürich "}}]}}),
        json.dumps({"upsert": {"table": "t", "cf": "c", "kvs": []}})]
    msgs = _messages(spark, ok + bad)
    cells = sorted((r.koffset, r.kv_index, r.row_key, r.qualifier, r.value) for r in env.upsert_cells(msgs).collect())
    assert cells == [(0, 0, "r1", "a", "1"), (0, 0, "r1", "b", "2"), (0, 1, "r2", "a", "3"),
                     (1, 0, "k", "n", "12"), (1, 0, "k", "s", " Zürich ")]
    assert env.rejected_count(msgs).collect()[0].rejected == len(bad)


def test_rows_need_every_column(spark):
    msgs = _messages(spark, [json.dumps(GOOD)])
    assert len(env.upsert_rows(msgs, columns=["a"]).collect()) == 2
    assert env.upsert_rows(msgs, columns=["a", "b"]).count() == 0


def test_java_hash_and_salt(spark):
    df = spark.createDataFrame([("abc",), ("polygenelubricants",), ("",), ("韩安瀚",)], "k string")
    got = df.select(java_string_hash("k").alias("h"), salt_prefix("k", 100).alias("s100"),
                    salt_prefix("k", 10).alias("s10"), salt_prefix("k", 1).alias("s1")).collect()

    def jhash(s):
        b = s.encode("utf-16-be")
        h = 0
        for i in range(0, len(b), 2):
            h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    assert [r.h for r in got] == [jhash(s) for s in ("abc", "polygenelubricants", "", "韩安瀚")]
    assert got[0].h == 96354 and got[0].s100 == "054" and got[0].s1 == ""
    assert got[1].h == -2147483648 and got[1].s10 == "08"


def test_salted_cells_quarantine(spark):
    lines = spark.createDataFrame([("f", 0, "|".join(["abc"] + [str(i) for i in range(15)])),
                                   ("f", 1, "a|b"), ("f", 2, "|".join(["x"] * 17))],
                                  "file_name string, line_no bigint, line string")
    cells = dl.salted_cells(lines, dl.HOTEL_LINE_COLUMNS, "common", salt_count=10)
    assert cells.where("line_no = 0").select("row_key").distinct().collect()[0].row_key == "04|abc"
    assert cells.count() == 32
    errs = dl.salted_cells_error(lines, dl.HOTEL_LINE_COLUMNS).where(F.col("error").isNotNull()).collect()
    assert [e.line_no for e in errs] == [1]


@pytest.mark.parametrize("name", ["lines_to_cells", "simple_bulk_load", "delimited_strict_cells"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0


def test_bulk_load_writes_sorted_files(spark, scratch):
    keys = [f"{(i * 7919) % 4000:04d}" for i in range(4000)]
    cells = spark.createDataFrame([(k, f, q, b"v") for k in keys for f, q in (("a", "x"), ("a", "y"), ("b", "x"))],
                                  "row_key string, family string, qualifier string, value binary").repartition(16)
    out = scratch + "/load"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else these few rows are one partition
    try:
        written = bl.bulk_load(cells, ["", "1000"], out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert written.count() == 12_000
    files = glob.glob(out + "/family=*/range_id=*/*.parquet")
    spans = []
    for file in files:
        rows = [(r["row_key"], r["qualifier"]) for r in pq.read_table(file, partitioning=None).to_pylist()]
        assert rows == sorted(rows)
        spans.append((file.split("/")[-3], rows[0], rows[-1]))
    spans.sort()
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in itertools.pairwise(spans))
    assert len(files) > 4  # more than one file for the large range
    with pytest.raises(AnalysisException):
        bl.bulk_load(cells, ["", "1000"], out)
    assert spark.read.parquet(out).count() == 12_000


def test_numbers_keep_their_json_text(spark):
    # An envelope made up for the test; strings hold digits, quotes and backslashes.
    text = r'{"upsert": {"table": "t", "cf": "c", "kvs": [{"key": "5", "values": {"a": 1.50, "b":1e5, "c": -0, "d": 100.0,' \
           r' "e": "x\\\" 7, 8", "f": "12"}}]}}'
    want = {"a": "1.50", "b": "1e5", "c": "-0", "d": "100.0", "e": 'x\\" 7, 8', "f": "12"}
    assert {r.qualifier: r.value for r in env.upsert_cells(_messages(spark, [text])).collect()} == want
    assert env.upsert_rows(_messages(spark, [text]), columns=list("abcdef")).select(*"abcdef").first().asDict() == want


def test_json_jobs_run(spark):
    base = table_dir("sf0.01")
    cells = jobs.json_upsert_cells(spark, base)
    assert cells.count() > 0
    assert jobs.json_upsert_rows(spark, base).where(F.col("LKDJBM").isNull()).count() == 0
