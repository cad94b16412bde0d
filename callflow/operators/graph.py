"""Call-graph analytics as DataFrame iterations.

The graph is an edge table ``(src, dst, weight)`` on the natural vertex keys
(phone numbers); vertices are all endpoints. Peeling and delta PageRank are
driver loops of joins and aggregates; core numbers and fixed-round PageRank run in
blocks (:mod:`callflow.operators.vertex_rounds`). Only counts and convergence norms
reach the driver. Every few rounds are materialized as Parquet in the session's shared
checkpoint folder (:class:`callflow.session.StepStore`): lineage stays short and a lost
executor costs at most the rounds since then.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callflow.operators.delimited import call_pairs
from callflow.operators.vertex_rounds import Update, run_rounds
from callflow.session import StepStore

RESET = 0.15


def call_graph(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """One directed edge per (caller, callee) pair, weighted by the number of calls."""
    pairs = call_pairs(lines, delimiter)
    return pairs.groupBy(F.col("caller").alias("src"), F.col("callee").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))


def vertices(edges: DataFrame) -> DataFrame:
    """All endpoints, once each."""
    return edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex"))).distinct()


def _incidences(edges: DataFrame) -> DataFrame:
    """Each edge as two incidences: (vertex, is_out, weight). A self-loop gives two."""
    return edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("vertex"), F.lit(True).alias("out"), F.col("weight").alias("w")),
        F.struct(F.col("dst").alias("vertex"), F.lit(False).alias("out"), F.col("weight").alias("w")),
    )).alias("i")).select("i.*")


def degrees(edges: DataFrame) -> DataFrame:
    """out_degree, in_degree, degree = in + out, strength = incident weight, score = degree * (strength + 1)."""
    g = _incidences(edges).groupBy("vertex").agg(
        F.count_if(F.col("out")).alias("out_degree"),
        F.count_if(~F.col("out")).alias("in_degree"),
        F.sum("w").alias("strength"),
    )
    deg = F.col("out_degree") + F.col("in_degree")
    return g.select("vertex", "out_degree", "in_degree", deg.alias("degree"), F.col("strength").cast("bigint"),
                    (deg * (F.col("strength") + 1)).cast("bigint").alias("score"))


def _peel(edges: DataFrame, keep: Callable[[DataFrame], DataFrame], max_rounds: int,
          check_every: int = 1) -> tuple[DataFrame, int]:
    """Remove vertices failing ``keep`` until none fails; returns surviving edges and rounds used.

    Edges only ever leave and a round that removes nothing changes nothing, so
    the edge count is checked every ``check_every`` rounds: an equal count over
    that span means the core is reached.
    """
    store = StepStore(edges.sparkSession, "peel")
    current = store(edges.select("src", "dst", "weight"))
    n_edges = current.count()
    for rounds in range(1, max_rounds + 1):
        survivors = keep(degrees(current)).select("vertex")
        current = current.join(survivors.withColumnRenamed("vertex", "src"), "src", "left_semi") \
            .join(survivors.withColumnRenamed("vertex", "dst"), "dst", "left_semi").select("src", "dst", "weight")
        if rounds % check_every == 0:
            current = store(current)
            n_next = current.count()
            if n_next == n_edges:
                return current, rounds
            n_edges = n_next
    raise RuntimeError(f"peeling did not converge within {max_rounds} rounds")


def kcore_edges(edges: DataFrame, k: int, max_rounds: int = 10_000) -> DataFrame:
    """Edges of the k-core: repeatedly remove vertices whose degree (in + out) is below k."""
    core, _ = _peel(edges, lambda d: d.where(F.col("degree") >= k), max_rounds)
    return core


def kcore(edges: DataFrame, k: int, max_rounds: int = 10_000) -> DataFrame:
    """Vertices of the k-core with their degree inside the core.

    One level is peeled directly (few rounds); for all levels at once use
    :func:`core_numbers` and :func:`core_sizes`.
    """
    core = kcore_edges(edges, k, max_rounds)
    return degrees(core).select("vertex", F.col("degree").alias("core_degree"))


def weighted_kcore(edges: DataFrame, k: int, max_rounds: int = 10_000) -> DataFrame:
    """Survivors of peeling vertices whose degree * (strength + 1) is below k squared, with that score."""
    core, _ = _peel(edges, lambda d: d.where(F.col("score") >= k * k), max_rounds)
    return degrees(core).select("vertex", "score")


def kcore_levels(edges: DataFrame, kmin: int = 1, kmax: int = 10, max_rounds: int = 10_000, top: int = -1
                 ) -> tuple[list[tuple[int, int, int]], DataFrame | None, DataFrame | None]:
    """Sizes of the k-cores for k = kmin..kmax, each peeled from the previous core.

    Stops after the first empty core, or once at most ``top`` vertices remain
    (``top`` < 0: no early stop). Returns (k, vertices, edges) rows and the
    vertex sets of the last two non-empty cores.
    """
    levels: list[tuple[int, int, int]] = []
    last = prev = None
    store = StepStore(edges.sparkSession, "core-levels", keep=2)
    current = edges.select("src", "dst", "weight")
    for k in range(kmin, kmax + 1):
        current = kcore_edges(current, k, max_rounds)
        verts = store(vertices(current))
        nv, ne = verts.count(), current.count()
        levels.append((k, nv, ne))
        if nv == 0:
            break
        prev, last = last, verts
        if 0 <= top and nv <= top:
            break
    return levels, last, prev


def _edge_ends(edges: DataFrame) -> DataFrame:
    """Each edge seen from both ends as (v, u): v's incident edge to neighbour u. A self-loop gives two."""
    return edges.select(F.col("src").alias("v"), F.col("dst").alias("u")).unionAll(
        edges.select(F.col("dst").alias("v"), F.col("src").alias("u")))


def _fitting_cores(own: np.ndarray, seen: np.ndarray, to: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For each vertex the largest x, at most its old estimate, such that x edge ends lead to estimates of x or more."""
    degree = np.bincount(to, minlength=len(own))
    first = np.cumsum(degree + 1) - degree - 1  # each vertex has a counter for every x from 0 to its degree
    most = np.minimum(own, degree).astype(np.int64)
    counts = np.bincount(first[to] + np.minimum(seen.astype(np.int64), most[to]), minlength=len(to) + len(own))
    above = np.cumsum(counts[::-1])[::-1]
    after = np.append(above, 0)[first + degree + 1]
    x = np.arange(len(counts)) - np.repeat(first, degree + 1)
    fits = above - np.repeat(after, degree + 1) >= x
    return np.add.reduceat(fits, first, dtype=np.int64) - 1.0


def core_numbers(edges: DataFrame, max_rounds: int = 10_000, check_every: int = 10, most: int | None = None) -> DataFrame:
    """Core number of every vertex (largest k whose k-core holds it), degree = in + out.

    Distributed h-index iteration: start from the degree; each round a vertex's
    estimate becomes the largest x such that at least x of its incident edge ends
    lead to neighbours with estimate >= x. Estimates only fall and stop at the core
    numbers. Whether any still falls is looked at every ``check_every`` rounds.
    With ``most``, higher core numbers count as ``most``, which takes fewer rounds.
    """
    ends = StepStore(edges.sparkSession, "core-ends", keep=1)(
        _edge_ends(edges.select("src", "dst")).select(F.col("u").alias("src"), F.col("v").alias("dst"), F.lit(1.0).alias("share")))
    cores, final = run_rounds(ends, ends.select(F.col("dst").alias("vertex")).distinct(), _fitting_cores,
                              float(1 << 53 if most is None else most), max_rounds, check_every, lambda change: change == 0)
    if not final:
        raise RuntimeError(f"core numbers did not converge within {max_rounds} rounds")
    return cores.select("vertex", F.col("value").cast("bigint").alias("core"))


def core_sizes(edges: DataFrame, cores: DataFrame, kmax: int) -> DataFrame:
    """Vertices and edges of the k-core for k = 1..kmax, ending after the first empty core.

    The k-core holds the vertices with core >= k and the edges with both ends in
    it, so each count is a conditional count in one partially aggregated pass
    (one column per k), unpivoted to one row per k.
    """
    c = cores.select("vertex", "core")
    level = edges.select("src", "dst").join(c.select(F.col("vertex").alias("src"), F.col("core").alias("cs")), "src") \
        .join(c.select(F.col("vertex").alias("dst"), F.col("core").alias("cd")), "dst") \
        .select(F.least("cs", "cd").alias("level"), F.lit(False).alias("is_vertex"))
    rows = c.select(F.col("core").alias("level"), F.lit(True).alias("is_vertex")).unionByName(level)
    counts = rows.agg(*[
        F.struct(F.lit(k).alias("k"),
                 F.count_if(F.col("is_vertex") & (F.col("level") >= k)).alias("vertices"),
                 F.count_if(~F.col("is_vertex") & (F.col("level") >= k)).alias("edges")).alias(f"k{k}")
        for k in range(1, kmax + 1)
    ])
    per_k = counts.select(F.explode(F.array(*[F.col(f"k{k}") for k in range(1, kmax + 1)])).alias("r")).select("r.*")
    prev = F.lag("vertices").over(Window.partitionBy(F.lit(1)).orderBy("k"))
    out = per_k.withColumn("_prev", prev).where((F.col("k") == 1) | (F.col("_prev") > 0))
    return out.select(F.col("k").cast("int"), F.col("vertices").cast("bigint"), F.col("edges").cast("bigint"))


def core_members(edges: DataFrame, cores: DataFrame, k: int) -> DataFrame:
    """Vertices of the k-core with their degree inside it."""
    inside = cores.where(F.col("core") >= k).select("vertex")
    ends = _edge_ends(edges.select("src", "dst")) \
        .join(inside.withColumnRenamed("vertex", "v"), "v", "left_semi") \
        .join(inside.withColumnRenamed("vertex", "u"), "u", "left_semi")
    return ends.groupBy(F.col("v").alias("vertex")).agg(F.count(F.lit(1)).alias("core_degree"))


def _kept_by(edges: DataFrame, key: str) -> DataFrame:
    """``edges`` dealt out and sorted by ``key`` once, for joins in many rounds that then move only the other side."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = edges.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # Spark knows how kept rows are dealt out only once they are there
    return kept


def _factors(edges: DataFrame, weighted: bool) -> DataFrame:
    """Edges with the share of the source's rank each one carries: w / W(src) or 1 / outdeg(src)."""
    num = F.col("weight").cast("double") if weighted else F.lit(1.0)
    total = edges.groupBy("src").agg(F.sum(num).alias("total"))
    return edges.join(total, "src").select("src", "dst", (num / F.col("total")).alias("c"))


def _received_rank(reset: float, unreached: float) -> Update:
    """One round: what every vertex receives, with ``unreached`` for vertices nobody links to."""
    def update(own: np.ndarray, seen: np.ndarray, to: np.ndarray, share: np.ndarray) -> np.ndarray:
        new = reset + (1 - reset) * np.bincount(to, seen * share, len(own))
        new[np.bincount(to, minlength=len(own)) == 0] = unreached
        return new
    return update


def pagerank(edges: DataFrame, rounds: int, reset: float = RESET, start: float = 1.0, weighted: bool = False,
             checkpoint_every: int = 25, tolerance: float | None = None, unreached: float | None = None) -> DataFrame:
    """Fixed-round PageRank, unnormalized; sinks do not pass rank on.

    r(v) = reset + (1 - reset) * sum over u->v of r(u) * c(u, v), with c = 1/outdeg
    (or w/W(u) when ``weighted``), for all vertices at once, from r = ``start``.
    Vertices without in-edges have rank ``unreached`` after every round, ``reset`` by default.

    A round that leaves every rank as it was, to the last bit, ends the loop: all later rounds would do the same.
    With ``tolerance``, the loop ends early once the last round's total change
    (L1 norm) proves that no rank can move by more than ``tolerance`` in the
    remaining rounds: each round shrinks the L1 change by at least (1 - reset),
    so the rest is bounded by norm * (1 - reset) / reset.
    """
    links = StepStore(edges.sparkSession, "pagerank-edges")(_factors(edges, weighted).withColumnRenamed("c", "share"))
    ranks, _ = run_rounds(links, vertices(edges), _received_rank(reset, reset if unreached is None else unreached), start, rounds,
                          checkpoint_every, lambda change: change * (1 - reset) / reset <= (tolerance or 0.0))
    return ranks.withColumnRenamed("value", "page_rank")


def pagerank_until_converged(edges: DataFrame, tolerance: float, reset: float = RESET, weighted: bool = False,
                             max_rounds: int = 10_000, check_every: int = 2) -> DataFrame:
    """Delta PageRank: only vertices just updated with delta > tolerance send, until nothing is sent.

    Start r = d = reset everywhere. Senders pass d(u) * c(u, v); each receiver sets
    d = (1 - reset) * received, adds it to r and is just updated. The loop ends
    when no vertex is left to send; since such rounds change nothing, the state
    is stored and checked every ``check_every`` rounds.
    """
    store = StepStore(edges.sparkSession, "delta-pagerank")
    verts = StepStore(edges.sparkSession, "delta-pagerank-graph", keep=2)(vertices(edges))
    factors = _kept_by(StepStore(edges.sparkSession, "delta-pagerank-edges", keep=2)(_factors(edges, weighted)), "src")
    state = verts.select("vertex", F.lit(reset).alias("r"), F.lit(reset).alias("d"),
                         F.lit(reset > tolerance).alias("send"))
    for i in range(1, max_rounds + 1):
        senders = state.where("send").select(F.col("vertex").alias("src"), "d")
        msgs = factors.join(senders, "src").select(
            F.col("dst").alias("vertex"), F.lit(None).cast("double").alias("r"), F.lit(None).cast("double").alias("d"),
            (F.col("d") * F.col("c")).alias("m"))
        rows = state.select("vertex", "r", "d", F.lit(None).cast("double").alias("m")).unionByName(msgs)
        # One sum per vertex: its old state and what it received (null when nothing arrived).
        g = rows.groupBy("vertex").agg(F.max("r").alias("r"), F.max("d").alias("d"), F.sum("m").alias("m"))
        nd = F.lit(1 - reset) * F.col("m")
        state = g.select(
            "vertex",
            (F.col("r") + F.coalesce(nd, F.lit(0.0))).alias("r"),
            F.coalesce(nd, F.col("d")).alias("d"),
            (F.col("m").isNotNull() & (nd > tolerance)).alias("send"),
        )
        if i % check_every == 0:
            state = store(state)
            if state.where("send").isEmpty():
                factors.unpersist()
                return state.select("vertex", F.col("r").alias("page_rank"))
    raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")


def random_edges(spark: SparkSession, n_vertices: int, max_degree: int, rounds: int, per_round: int,
                 seed: int = 7) -> DataFrame:
    """A random call-edge table over the vertices 0..n-1, generated on the executors.

    Each vertex v draws d in [0, max_degree) from a hash of (seed, v) and makes
    d * per_round * (rounds + 1) calls, each to a target drawn uniformly from all
    vertices by hashing (seed, v, call number). Deterministic for a seed.
    """
    d = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(max_degree))
    calls = d * F.lit(per_round * (rounds + 1))
    df = spark.range(n_vertices).select("id", calls.alias("n")).where(F.col("n") > 0)
    df = df.select("id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("call"))
    target = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("call")), F.lit(n_vertices))
    return df.select(F.col("id").cast("string").alias("src"), target.cast("string").alias("dst"), "call")


def contact_circles(calls: DataFrame) -> DataFrame:
    """Each subscriber's contacts, two-way contacts, and pairs of contacts that are contacts of each other.

    ``calls`` has ``src`` and ``dst``. Every contact pair is looked at from its end with fewer contacts, so a number that
    everybody calls starts no pairs, and no subscriber starts more than the root of twice the number of contact pairs.
    """
    store = StepStore(calls.sparkSession, "circles")
    pairs = store(calls.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                  .agg((F.bool_or(F.col("src") < F.col("dst")) & F.bool_or(F.col("src") > F.col("dst"))).alias("both")))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("subscriber"), "both")
    circles = store(ends.groupBy("subscriber").agg(F.count(F.lit(1)).alias("contacts"), F.count_if("both").alias("mutual")))
    size = lambda end: circles.select(F.col("subscriber").alias(end), F.col("contacts").alias(f"size_{end}"))
    first = F.struct("size_a", "a") < F.struct("size_b", "b")
    rays = store(pairs.join(size("a"), "a").join(size("b"), "b").select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("hub"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("far")))
    corners = rays.withColumnRenamed("far", "a").join(rays.withColumnRenamed("far", "b"), "hub").where("a < b") \
        .join(pairs.select("a", "b"), ["a", "b"]).select(F.explode(F.array("hub", "a", "b")).alias("subscriber")) \
        .groupBy("subscriber").agg(F.count(F.lit(1)).alias("triangles"))
    n = F.coalesce("contacts", F.lit(0))
    triangles = F.coalesce("triangles", F.lit(0))
    return vertices(calls).withColumnRenamed("vertex", "subscriber").join(circles, "subscriber", "left") \
        .join(corners, "subscriber", "left").select(
            "subscriber", n.cast("bigint").alias("contacts"), F.coalesce("mutual", F.lit(0)).cast("bigint").alias("mutual"),
            triangles.cast("bigint").alias("triangles"), F.when(n >= 2, triangles / (n * (n - 1) / 2)).alias("clustering"))
