"""Near-duplicate join: MinHash candidates, Bayesian pruning, exact Jaccard on word shingles.

1. Every text gets a MinHash signature over its shingles of five words. Texts with equal shingle
   sets form one class of copies, and only one text of each class goes on.
2. Texts that share a band of the signature are linked to the least of them, and connected
   components of these links hold all candidate pairs.
3. Within a component, pairs compare their MinHash values a few at a time. A pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold is below ``TOLERANCE``; all
   others are verified exactly. A large component is cut into blocks and every pair of blocks is a
   task of its own, so no task holds more than two blocks and no pair becomes a row: tasks return, for
   each text, its number of links and the least text that a chain of the task's links reaches, so what
   is linked stays connected.

A pair at similarity 0.8 shares no band with probability (1 - 0.8^4)^24 = 3e-6, and less above.

Null texts count as empty. Empty texts have no shingles and are similar to nothing; a text of fewer
than five words is one shingle. Rows with a null id are left out of the result. Rows that repeat an id
count as one document, which has the links of each of its texts. Other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import WORD_TABLE, Memo, hash_memo, kept_by_worker, map_texts, stored, texts, windows, word_hashes
from callflow.session import StepStore

WIDTH = 5
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
TOLERANCE = 1e-6
#: A block of a component holds about this many texts, and about this many bytes of them.
BLOCK_TEXTS, BLOCK_BYTES = 256, 8 << 20

_MASK, _ODD = (np.array([xxhash.xxh3_64_intdigest(b"%d" % k, seed=seed) & 0xFFFFFFFF | odd for k in range(HASHES)],
                        dtype=np.uint32) for seed, odd in ((1, 0), (2, 1)))


def shingles(text: bytes, memo: Memo) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(windows(word_hashes(text.translate(WORD_TABLE).split(), memo), WIDTH))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets: for each hash function, the least value over the shingles."""
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    part = np.cumsum(sizes) >> 16  # about 65,000 shingles at a time stay in the processor's cache
    for group in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(part)) + 1):
        if len(group):
            x = (np.concatenate([sets[i] for i in group]) >> np.uint64(32)).astype(np.uint32)
            starts = np.cumsum(sizes[group]) - sizes[group]
            for k in range(HASHES):
                out[group, k] = np.minimum.reduceat((x ^ _MASK[k]) * _ODD[k], starts)
    return out


def least_matches(n: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Least number of equal values among ``n`` with which a pair is kept.

    With a uniform prior, the posterior of the similarity after m of n matches is Beta(m+1, n-m+1), and
    it is at least t with the probability that a binomial(n+1, t) variable is at most m.
    """
    total = 0.0
    for m in range(n + 1):
        total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        if total >= tolerance:
            return m
    return n


def pruning(threshold: float, step: int = 16) -> list[tuple[int, int]]:
    """(values compared, least matches) at which pairs are checked."""
    return [(k, least_matches(k, threshold)) for k in range(step, HASHES + 1, step)]


def candidates(a: np.ndarray, b: np.ndarray, checks: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs of signatures survive the incremental comparison."""
    alive = np.ones((len(a), len(b)), dtype=bool)
    same, before = np.zeros((len(a), len(b)), dtype=np.int64), 0
    for n, least in checks:
        same += (a[:, None, before:n] == b[None, :, before:n]).sum(axis=2)
        alive &= same >= least
        before = n
        if not alive.any():
            break
    return alive


def similar(a: list[np.ndarray], b: list[np.ndarray], alive: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the surviving pairs have an exact Jaccard similarity of ``threshold`` or more."""
    if not alive.any():
        return alive
    use_a, use_b = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    left, right = [a[i] for i in use_a], [b[j] for j in use_b]
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    both = np.zeros((len(left), len(right)), dtype=np.float64)
    wide = 4096  # shingles at a time: 0/1 matrices whose product counts common shingles
    places = [[np.flatnonzero(np.isin(common, s, assume_unique=True)) for s in side] for side in (left, right)]
    for at in range(0, len(common), wide):
        sides = []
        for side in places:
            m = np.zeros((len(side), min(wide, len(common) - at)), dtype=np.float32)
            for i, place in enumerate(side):
                m[i, place[np.searchsorted(place, at):np.searchsorted(place, at + wide)] - at] = 1
            sides.append(m)
        both += sides[0] @ sides[1].T
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :] - both
    out = np.zeros_like(alive)
    out[np.ix_(use_a, use_b)] = both >= threshold * sizes - 1e-9
    return out & alive


def least_reached(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that a chain of links reaches."""
    first = np.full(len(link), -1)
    for k in range(len(link)):
        if first[k] < 0:
            reached = front = np.arange(len(link)) == k
            while front.any():
                front = link[front].any(axis=0) & ~reached
                reached = reached | front
            first[reached] = k
    return first


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b); root is the least node of its component.

    Rounds of large-star and small-star steps, each stored, until no edge changes.
    """
    step = StepStore(edges.sparkSession, name)
    both = lambda e: e.union(e.select("b", "a"))
    edges = step(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        # large star: every neighbour greater than a node goes to the node's least neighbour
        near = both(edges).toDF("u", "v")
        least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = near.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # small star: a node and its smaller neighbours go to the least of them
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = step(moved.union(least.toDF("a", "b")).distinct())
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select("b", "b").distinct())


def _signed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, content, size, bands) of every text; ``content`` identifies the shingle set."""
    def rows(batch, memo):
        memo.trim()
        found = texts(batch)
        sets = [shingles(t, memo) for t in found]
        marks = iter(signatures([s for s in sets if len(s)]))
        return {"id": batch.column("id"), "size": list(map(len, found)),
                "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [_bands(next(marks)) if len(s) else None for s in sets]}

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.where(F.col(id_column).isNotNull()), {"id": id_column, "text": text_column},
                     f"id {kind}, content binary, size bigint, bands array<bigint>", rows,
                     lambda: (kept_by_worker(("words",), hash_memo),))


def _bands(values: np.ndarray) -> list[int]:
    raw = values.tobytes()
    width = 4 * ROWS
    return [xxhash.xxh3_64_intdigest(raw[k * width:(k + 1) * width], seed=k) - (1 << 63) for k in range(BANDS)]


def _compare(threshold: float):
    """Compare the texts of one pair of blocks (``i`` <= ``j``) of a component."""
    checks = pruning(threshold)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        memo = kept_by_worker(("words",), hash_memo)
        memo.trim()
        i, j = key[1].as_py(), key[2].as_py()
        table = table.sort_by("id")
        seen = set()  # repeated rows count once
        table = table.filter(pa.array([not (row in seen or seen.add(row)) for row in zip(
            table.column("id").to_pylist(), table.column("text").to_pylist(), strict=True)], pa.bool_()))
        ids, own, copies = (table.column(c).to_numpy() for c in ("id", "own", "copies"))
        sets = [shingles(t, memo) for t in table.column("text").cast(pa.binary()).to_pylist()]
        marks = signatures(sets)
        left = np.flatnonzero(own == i)
        right = np.flatnonzero(own == j)
        alive = candidates(marks[left], marks[right], checks)
        if i == j:
            alive = np.triu(alive, 1)
        link = similar([sets[k] for k in left], [sets[k] for k in right], alive, threshold)
        both = np.zeros((len(ids), len(ids)), dtype=bool)
        both[np.ix_(left, right)] = link
        both |= both.T
        both &= ids[:, None] != ids[None, :]
        return pa.table({"id": ids, "partner": ids[least_reached(both)], "links": both @ copies})

    return run


def similar_texts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.8) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row for each id: ``class_id``, the least id that a chain of links reaches, and
    ``n_links``, the number of other documents linked to this one directly, copies included.
    """
    signed = stored(_signed(docs, id_column, text_column), "signatures")
    classes = stored(signed.where("content is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.count_distinct("id").alias("copies")), "copies")
    chosen = signed.join(classes, ["content", "id"]).dropDuplicates(["id", "content"])
    bands = stored(chosen.select("id", F.explode("bands").alias("band")), "bands")
    buckets = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")) \
        .where("first <> last").groupBy("members", "first").agg(F.min("band").alias("band"))  # one of equal buckets
    near = components(bands.join(buckets, "band").select(F.col("id").alias("a"), F.col("first").alias("b")), "candidates")

    near = near.join(classes.join(signed.select("id", "content", "size"), ["id", "content"]).dropDuplicates(["id"])
                     .select(F.col("id").alias("node"), "copies", "size"), "node")
    blocks = near.groupBy("root").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
                                                 F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks")).cast("int")
    members = near.join(blocks, "root").select(F.col("node").alias("id"), "root", "copies", "blocks", own.alias("own"))
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    pairs = source.join(members, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("id", "text", "copies", "root", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    kind = docs.schema[id_column].dataType.simpleString()
    links = stored(pairs.groupBy("root", "i", "j").applyInArrow(
        _compare(threshold), f"id {kind}, partner {kind}, links bigint"), "links")

    roots = components(links.where("links > 0").select(F.col("id").alias("a"), F.col("partner").alias("b")), "classes")
    found = classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .join(roots.withColumnRenamed("node", "id"), "id", "left") \
        .select("content", F.coalesce("root", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = signed.select("id", "content").distinct()
    return rows.join(found, "content", "left").groupBy("id").agg(
        F.least(F.min("class_id"), F.first("id")).alias("class_id"), F.max(F.coalesce("n_links", F.lit(0))).alias("n_links")) \
        .withColumnRenamed("id", id_column)


def keep_one(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the least id stays."""
    found = similar_texts(docs, id_column=id_column, text_column=text_column, threshold=threshold)
    spare = found.where(F.col("class_id") < F.col(id_column)).select(id_column)
    return docs.join(spare, id_column, "left_anti").select(*docs.columns)
