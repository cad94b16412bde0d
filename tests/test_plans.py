"""Physical plans keep the work JVM-side, push filters into scans and avoid pair-producing joins."""

from callflow.plans import cdr, cells, sessions, traffic
from support import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_stays_in_the_jvm(spark):
    base = table_dir("sf0.001")
    for df in (cdr.cdr_decode(spark, base), cdr.cdr_to_cells(spark, base), traffic.traffic_records(spark, base),
               sessions.session_activity_metrics(spark, base)):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES), plan


def test_key_range_reaches_the_scan(spark):
    plan = _plan(cells.table_range_scan(spark, table_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(row_key,135)" in scan and "LessThan(row_key,137)" in scan


def test_watch_filter_uses_equi_joins(spark):
    plan = _plan(cdr.cdr_number_filter(spark, table_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark):
    plan = _plan(traffic.service_traffic_share(spark, table_dir("sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "arrived_at" not in schema and "line_no" not in schema
