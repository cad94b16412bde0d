import datetime as dt

import pytest

from callflow.functions.text import number
from callflow.operators import traffic as tr
from callflow.plans import traffic as jobs
from support import assert_same_as_sql, table_dir

# 36-field lines built for the test: (first_time, lac, group, imsi, up, down, trans_time).
CASES = [
    ("2026-02-26 10:00:00", "A", "web", "u1", "100", "300", "100000"),
    ("2026-02-26 10:04:59", "A", "web", "u2", "100", "100", "300000"),
    ("2026-02-26 10:02:00", "B", "video", "u1", "100", "300", "0"),
    ("2026-02-26 10:05:00", "A", "web", "u1", "10", "10", "100000"),
]


def _line(first, lac, group, imsi, up, down, tt, rat="6"):
    f = [""] * 36
    f[1], f[9], f[19], f[4], f[22], f[23], f[26], f[17] = first, lac, group, imsi, up, down, tt, rat
    f[0] = f[2] = first
    return ",".join(f)


@pytest.fixture()
def feed(spark):
    rows = [("f1.csv", i, _line(*c)) for i, c in enumerate(CASES)]
    rows += [
        ("f1.csv", 10, "too,short"),
        ("f1.csv", 11, _line("2026/02/26 10:00:00", "A", "web", "u9", "1", "1", "1")),
        ("f1.csv", 12, None),
        ("f1.csv", 13, _line("2026-02-26 10:01:00", "A", "web", "", "\\N", "", "x")),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_area_worked_case(feed):
    rows = {(r.bucket.strftime("%H:%M"), r.lac): r for r in tr.traffic_by_area(feed).collect()}
    a = rows[("10:00", "A")]
    assert (a.up_bytes, a.down_bytes, a.trans_time, a.up_speed, a.down_speed) == (200, 400, 4.0, 50.0, 100.0)
    b = rows[("10:00", "B")]
    assert b.up_speed is None and b.down_speed is None


def test_share_worked_case(feed):
    got = {(r.bucket.strftime("%H:%M"), r.lac, r.service_group): (r.bytes, round(r.share, 9), r.subscribers)
           for r in tr.service_traffic_share(feed).collect()}
    assert got[("10:00", "A", "web")] == (600, 0.6, 2)
    assert got[("10:00", "B", "video")] == (400, 0.4, 1)
    assert got[("10:05", "A", "web")] == (20, 1.0, 1)


def test_rejects_have_reasons(feed):
    reasons = {r.line_no: r.error for r in tr.rejected(feed).collect()}
    assert reasons == {10: "too few fields", 11: "bad first_time", 12: "null line"}


def test_kpi_cell_values(feed):
    cells = {r.row_key: r.value for r in tr.area_kpi_cells(tr.traffic_by_area(feed)).collect()}
    assert cells["netLAC_2026-02-26 10:00_A"] == "2026-02-26 10:00,A,200,400,4.0,100.0,50.0"


@pytest.mark.parametrize("name", ["traffic_by_area", "traffic_by_radio_type", "traffic_by_service",
                                  "distinct_subscribers", "service_traffic_share", "configured_aggregate",
                                  "traffic_records"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    df = getattr(jobs, name)(spark, base)
    n = assert_same_as_sql(df, getattr(jobs, name.upper() + "_SQL"), base)
    assert n > 0


def test_plan_prunes_scan(spark):
    df = jobs.service_traffic_share(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_kpi_cells_keep_empty_fields(spark):
    area = spark.createDataFrame([(dt.datetime(2026, 3, 1), "7", 5, 6, 0.0, 11, None, None)],
                                 "bucket timestamp, lac string, up_bytes bigint, down_bytes bigint, trans_time double, "
                                 "total_bytes bigint, up_speed double, down_speed double")
    assert tr.area_kpi_cells(area).first().value == "2026-03-01 00:00,7,5,6,0.0,,"


def test_only_plain_numbers_count(spark):
    texts = ["1.5", " 2 ", "-3e2", ".5", "NaN", "Infinity", "5d", "1f", "", "0x1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number("t", "double").alias("n")).collect()
    assert [r.n for r in rows] == [1.5, 2.0, -300.0, 0.5] + [None] * 7
