import pytest
from pyspark.sql import functions as F

from callflow.operators import graph as g
from callflow.operators import vertex_rounds
from callflow.plans import graph as jobs
from support import assert_same_as_sql, table_dir


def _edges(spark, pairs):
    rows = [(a, b, w) for a, b, w in ((p + (1,)) if len(p) == 2 else p for p in pairs)]
    return spark.createDataFrame(rows, "src string, dst string, weight bigint")


def _peel_python(edges, k):
    edges = set(edges)
    while True:
        deg = {}
        for a, b in edges:
            deg[a] = deg.get(a, 0) + 1
            deg[b] = deg.get(b, 0) + 1
        keep = {v for v, d in deg.items() if d >= k}
        nxt = {(a, b) for a, b in edges if a in keep and b in keep}
        if nxt == edges:
            return deg, keep
        edges = nxt


def test_clique_and_tail(spark):
    e = _edges(spark, [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d"), ("a", "e")])
    assert {r.vertex for r in g.kcore(e, 3).collect()} == {"a", "b", "c", "d"}


def test_star_and_two_way(spark):
    assert g.kcore(_edges(spark, [("h", "x"), ("h", "y"), ("h", "z")]), 2).count() == 0
    got = {(r.vertex, r.core_degree) for r in g.kcore(_edges(spark, [("a", "b"), ("b", "a")]), 2).collect()}
    assert got == {("a", 2), ("b", 2)}


def test_weighted_core_threshold(spark):
    e = _edges(spark, [("a", "b", 3)])
    assert {(r.vertex, r.score) for r in g.weighted_kcore(e, 2).collect()} == {("a", 4), ("b", 4)}
    assert g.weighted_kcore(e, 3).count() == 0


def test_kcore_matches_plain_peeling(spark):
    base = table_dir("sf0.001")
    edges = jobs.call_graph(spark, base)
    pairs = [(r.src, r.dst) for r in edges.collect()]
    cores = g.core_numbers(edges)
    for k in (2, 3):
        _, keep = _peel_python(pairs, k)
        assert {r.vertex for r in g.kcore(edges, k).collect()} == keep
        got = {(r.vertex, r.core_degree) for r in g.core_members(edges, cores, k).collect()}
        assert got == {(r.vertex, r.core_degree) for r in g.kcore(edges, k).collect()}


def test_pagerank_goldens(spark):
    one = {r.vertex: r.page_rank for r in g.pagerank(_edges(spark, [("a", "b")]), 1).collect()}
    assert one == pytest.approx({"a": 0.15, "b": 1.0})
    w = {r.vertex: r.page_rank for r in
         g.pagerank(_edges(spark, [("a", "b", 3), ("a", "c", 1)]), 1, start=0.15, weighted=True).collect()}
    assert w["b"] == pytest.approx(0.245625) and w["c"] == pytest.approx(0.181875)
    conv = {r.vertex: r.page_rank for r in
            g.pagerank_until_converged(_edges(spark, [("a", "b"), ("b", "c")]), 0.001).collect()}
    assert conv == pytest.approx({"a": 0.15, "b": 0.2775, "c": 0.385875})


def test_pagerank_early_stop_is_exact(spark):
    e = _edges(spark, [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "b", 3), ("d", "a", 1)])
    full = {r.vertex: r.page_rank for r in g.pagerank(e, 120, start=0.15, weighted=True, checkpoint_every=20).collect()}
    fast = {r.vertex: r.page_rank for r in
            g.pagerank(e, 120, start=0.15, weighted=True, checkpoint_every=10, tolerance=1e-10).collect()}
    assert fast == pytest.approx(full, abs=1e-9)


@pytest.mark.parametrize("name", ["call_graph", "graph_degrees"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0


def test_core_sizes_match_peeling_levels(spark):
    base = table_dir("sf0.001")
    edges = jobs.call_graph(spark, base)
    got = [(r.k, r.vertices, r.edges) for r in jobs.kcore_report(spark, base).orderBy("k").collect()]
    levels, last, prev = g.kcore_levels(edges, 1, 10)
    assert got == levels
    assert last is not None and prev is not None


def test_report_levels_nested(spark):
    rows = jobs.kcore_report(spark, table_dir("sf0.001")).orderBy("k").collect()
    assert rows[0].k == 1
    assert all(a.vertices >= b.vertices and a.edges >= b.edges for a, b in zip(rows, rows[1:]))


def _rank_python(edges, rounds, start, weighted):
    total, into = {}, {}
    for a, b, w in edges:
        total[a] = total.get(a, 0) + (w if weighted else 1)
        into.setdefault(b, []).append((a, w if weighted else 1))
    r = {v: start for a, b, _ in edges for v in (a, b)}
    for _ in range(rounds):
        r = {v: 0.15 + 0.85 * sum(r[a] * w / total[a] for a, w in into.get(v, ())) for v in r}
    return r


def test_rank_jobs_match_plain_python(spark):
    base = table_dir("sf0.001")
    edges = [tuple(r) for r in jobs.call_graph(spark, base).select("src", "dst", "weight").collect()]
    ranks = lambda df: {r.vertex: r.page_rank for r in df.collect()}
    assert ranks(jobs.weighted_pagerank(spark, base)) == pytest.approx(_rank_python(edges, 20, 0.15, True))
    assert ranks(jobs.pagerank_report(spark, base, rounds=30)) == pytest.approx(_rank_python(edges, 30, 0.15, True))
    for weighted, job in ((False, jobs.pagerank_converged), (True, jobs.weighted_pagerank_converged)):
        assert ranks(job(spark, base)) == pytest.approx(_rank_python(edges, 200, 0.15, weighted), abs=0.01)


def test_rounds_do_not_move_the_edges(spark):
    edges = g._kept_by(_edges(spark, [(str(i), str(i + 1)) for i in range(50)]).select("src", "dst", F.lit(1.0).alias("c")), "src")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranks = spark.range(50).select(F.col("id").cast("string").alias("vertex"), F.lit(1.0).alias("r"))
        plan = edges.join(ranks.withColumnRenamed("vertex", "src"), "src")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        edges.unpersist()
    above_cache = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in plan and "Exchange" not in above_cache


def test_random_call_graph_has_vertices_that_call_and_are_called(spark):
    calls = jobs.random_call_graph(spark, table_dir("sf0.001"), n_vertices=60)
    callers, callees = ({r[0] for r in calls.select(c).distinct().collect()} for c in ("src", "dst"))
    assert callers & callees and callers | callees <= {str(i) for i in range(60)}


def test_ranks_end_when_a_round_changes_nothing(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "b", 3), ("d", "a", 1), ("c", "c", 1)]
    ranks = {r.vertex: r.page_rank for r in g.pagerank(_edges(spark, edges), 1_000_000, start=0.15, weighted=True).collect()}
    assert ranks == pytest.approx(_rank_python(edges, 1000, 0.15, True), rel=1e-14)


def test_many_blocks_give_the_same_ranks_and_cores(spark, monkeypatch):
    monkeypatch.setattr(vertex_rounds, "BLOCK_LINKS", 9)
    edges = [(str(i), str(i * j % 41), j) for i in range(40) for j in (1, 2, 7)]
    edges = [(a, b, w) for (a, b), w in {(a, b): w for a, b, w in edges}.items()]
    ranks = {r.vertex: r.page_rank for r in g.pagerank(_edges(spark, edges), 7, weighted=True).collect()}
    assert ranks == pytest.approx(_rank_python(edges, 7, 1.0, True))
    cores = {r.vertex: r.core for r in g.core_numbers(_edges(spark, edges)).collect()}
    for k in range(1, max(cores.values()) + 2):
        assert {v for v, core in cores.items() if core >= k} == _peel_python([(a, b) for a, b, _ in edges], k)[1]


def test_cores_up_to_a_level(spark):
    edges = _edges(spark, [(a, b) for a in "abcde" for b in "abcde" if a < b] + [("e", "f"), ("f", "g"), ("g", "e"), ("g", "h")])
    assert {r.vertex: r.core for r in g.core_numbers(edges, most=3).collect()} == dict.fromkeys("abcde", 3) | {"f": 2, "g": 2, "h": 1}


def test_ranks_at_rest_where_nobody_calls_some(spark):
    edges = _edges(spark, [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "b")])
    ranks = {r.vertex: r.page_rank for r in g.pagerank(edges, 1_000_000, unreached=1.0).collect()}
    assert ranks["a"] == 1.0 and ranks["c"] == pytest.approx(0.15 + 0.85 * ranks["b"], rel=1e-14)
