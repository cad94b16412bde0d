"""Call-graph jobs over ``call_lines``: the weighted graph, degrees, cores and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.operators import cdr
from callflow.operators import graph as g
from callflow.plans.outputs import side_output, write_and_read
from callflow.sources.tables import read_lines, read_table

CORE_K = 3
WEIGHTED_CORE_K = 4
PAGERANK_ROUNDS = 20
REPORT_ROUNDS = 1000
REPORT_LEVELS = 10
CONVERGENCE_TOLERANCE = 0.0001

_EDGES_CTE = """
WITH s AS (SELECT string_split(line, ',') AS f FROM call_lines WHERE line IS NOT NULL),
p AS (SELECT f[1] AS src, f[2] AS dst FROM s WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
e AS (SELECT src, dst, count(*) AS weight FROM p GROUP BY 1, 2)
"""

CALL_GRAPH_SQL = _EDGES_CTE + "SELECT src, dst, weight FROM e"

GRAPH_DEGREES_SQL = _EDGES_CTE + """
, i AS (SELECT src AS vertex, 1 AS o, 0 AS n, weight FROM e UNION ALL SELECT dst, 0, 1, weight FROM e)
SELECT vertex, sum(o)::BIGINT AS out_degree, sum(n)::BIGINT AS in_degree, count(*) AS degree,
       sum(weight)::BIGINT AS strength, (count(*) * (sum(weight) + 1))::BIGINT AS score
FROM i GROUP BY vertex
"""


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return g.call_graph(read_lines(spark, base, "call_lines"))


def call_graph(spark: SparkSession, base: str) -> DataFrame:
    """Directed caller -> callee edges weighted by call count."""
    return _edges(spark, base)


def graph_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex: out, in and total degree, weighted strength and degree * (strength + 1)."""
    return g.degrees(_edges(spark, base))


def kcore(spark: SparkSession, base: str) -> DataFrame:
    """The 3-core of the call graph with each vertex's degree inside it."""
    return g.kcore(_edges(spark, base), CORE_K)


def weighted_kcore(spark: SparkSession, base: str) -> DataFrame:
    """The weighted 4-core: peel vertices whose degree * (strength + 1) is below 16."""
    return g.weighted_kcore(_edges(spark, base), WEIGHTED_CORE_K)


def kcore_report(spark: SparkSession, base: str) -> DataFrame:
    """Vertices and edges of each k-core for k = 1..10, ending after the first empty core."""
    edges = write_and_read(_edges(spark, base), "call-graph")
    cores = g.core_numbers(edges, most=REPORT_LEVELS)
    report = write_and_read(g.core_sizes(edges, cores, REPORT_LEVELS), "core-levels")
    # Keep the vertex sets of the last two non-empty cores.
    top = report.where(F.col("vertices") > 0).agg(F.max("k")).first()[0]
    for k in ([top, top - 1] if top else []):
        if k >= 1:
            side_output(cores.where(F.col("core") >= k).select("vertex"), f"core-{k}-vertices")
    return report


def pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted, unnormalized PageRank after 20 rounds from rank 1."""
    return g.pagerank(_edges(spark, base), PAGERANK_ROUNDS, start=1.0)


def weighted_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Call-count weighted PageRank after 20 rounds from rank 0.15."""
    return g.pagerank(_edges(spark, base), PAGERANK_ROUNDS, start=g.RESET, weighted=True)


def pagerank_converged(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted delta PageRank until no change above 0.0001 is left to send."""
    return g.pagerank_until_converged(_edges(spark, base), CONVERGENCE_TOLERANCE)


def weighted_pagerank_converged(spark: SparkSession, base: str) -> DataFrame:
    """Weighted delta PageRank until no change above 0.0001 is left to send."""
    return g.pagerank_until_converged(_edges(spark, base), CONVERGENCE_TOLERANCE, weighted=True)


def pagerank_report(spark: SparkSession, base: str, path: str | None = None, rounds: int = REPORT_ROUNDS,
                    tolerance: float | None = None) -> DataFrame:
    """Weighted PageRank over 1000 rounds, written and read back; ``tolerance`` ends it early within that bound."""
    ranks = g.pagerank(_edges(spark, base), rounds, start=g.RESET, weighted=True, tolerance=tolerance)
    return write_and_read(ranks, "pagerank-report", path)


def random_call_graph(spark: SparkSession, base: str, n_vertices: int | None = None, max_degree: int = 5,
                      rounds: int = 2, per_round: int = 2) -> DataFrame:
    """A random call graph; by default with as many vertices as the cell table has subscribers."""
    if n_vertices is None:
        n_vertices = read_table(spark, base, "kv_cells").select("row_key").distinct().count()
    return g.random_edges(spark, n_vertices, max_degree, rounds, per_round)


def cdr_influence_report(spark: SparkSession, base: str) -> DataFrame:
    """Calls made and taken, core number and PageRank of every subscriber in the older billing files.

    Ranks are those of 1000 rounds; rounds that can no longer move a rank by 1e-12 are not run.
    """
    calls = cdr.call_pairs(read_table(spark, base, "boss_cdr_legacy"))
    edges = write_and_read(calls.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")), "influence-graph")
    made = edges.select(F.col("src").alias("vertex"), F.col("weight").alias("o"), F.lit(0).cast("bigint").alias("i"))
    taken = edges.select(F.col("dst").alias("vertex"), F.lit(0).cast("bigint").alias("o"), F.col("weight").alias("i"))
    counts = made.union(taken).groupBy("vertex").agg(F.sum("o").alias("calls_out"), F.sum("i").alias("calls_in"))
    ranks = g.pagerank(edges, REPORT_ROUNDS, tolerance=1e-12, unreached=1.0)
    return counts.join(g.core_numbers(edges), "vertex").join(ranks, "vertex").select(
        F.col("vertex").alias("subscriber"), "calls_out", "calls_in", F.col("core").cast("int").alias("core"), "page_rank")


def call_circle_report(spark: SparkSession, base: str) -> DataFrame:
    """Contacts of every subscriber, how many call both ways, and how many know each other."""
    return g.contact_circles(_edges(spark, base))
