"""Rounds over all vertices of a graph: each vertex's new value from its neighbours' old ones.

Vertices are dealt into blocks. A block keeps the links that lead to its vertices and knows which of its values each other
block has links from. In a round, every block computes all its values at once from what arrived and sends each other
block the values it needs, once each: one shuffle of plain numbers, while the links stay where they are. Sums are
taken in the same order in every round, so a round that changes no value shows that all later ones would not either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callflow.session import StepStore

#: Links in a block, on average; small graphs have ``LEAST_BLOCKS`` blocks.
BLOCK_LINKS = 500_000
LEAST_BLOCKS = 4
OWN = -1  # sender of a block's own values

#: ``update(own, seen, to, share)``: new values of a block from its old ones and, for each link, the value at its
#: other end, the place of the vertex it leads to and its share.
Update = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _pack(links: pa.Table) -> pa.Table:
    """One block's links as arrays (sender ``OWN``), and for each block that they come from the places it has to send."""
    block, place, to, share = (links.column(c).to_numpy() for c in ("from_block", "from_place", "to_place", "share"))
    order = np.lexsort((place, block, to))
    ends, slot = np.unique((block.astype(np.int64) << 32 | place)[order], return_inverse=True)
    me = links.column("to_block")[0].as_py()
    rows = [(me, OWN, slot.astype(np.int32).tobytes(), to[order].tobytes(), share[order].tobytes())]
    senders, starts = np.unique(ends >> 32, return_index=True)
    for sender, places in zip(senders.tolist(), np.split((ends & 0xFFFFFFFF).astype(np.int32), starts[1:]), strict=True):
        rows.append((sender, me, places.tobytes(), b"", b""))
    return pa.table(dict(zip(("block", "peer", "places", "to", "share"), map(list, zip(*rows, strict=True)), strict=True)),
                    schema=pa.schema([("block", pa.int32()), ("peer", pa.int32()), ("places", pa.binary()), ("to", pa.binary()),
                                      ("share", pa.binary())]))


def _turn(update: Update | None, last: bool) -> Callable[[Iterator], Iterator]:
    """What a task does in a round with the links and values of its blocks; without ``update`` it only sends."""
    def run(rows: Iterator) -> Iterator:
        links, wanted, values = {}, defaultdict(list), defaultdict(dict)
        for block, (kind, peer, data) in rows:
            if kind == "values":
                values[block][peer] = data
            elif peer == OWN:
                links[block] = data
            else:
                wanted[block].append((peer, data))
        for block, arrived in values.items():
            own = new = arrived.pop(OWN)
            if update is not None:
                seen = np.concatenate([arrived[k] for k in sorted(arrived)]) if arrived else np.zeros(0)
                slot, to, share = links.get(block, (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0)))
                new = update(own, seen[slot], to, share)
            if last:
                yield block, new.tolist(), float(np.abs(new - own).sum())
                continue
            yield block, ("values", OWN, new)
            for peer, places in wanted[block]:
                yield peer, ("values", block, new[places])
    return run


def _kept(row) -> tuple:
    places = np.frombuffer(row.places, np.int32)
    data = places if row.peer != OWN else (places, np.frombuffer(row.to, np.int32), np.frombuffer(row.share))
    return row.block, ("links", row.peer, data)


def run_rounds(links: DataFrame, verts: DataFrame, update: Update, start: float, rounds: int, every: int,
               done: Callable[[float], bool]) -> tuple[DataFrame, bool]:
    """Values of all vertices after ``rounds`` rounds from ``start``, as (vertex, value), and whether they are final.

    ``links`` has ``src``, ``dst`` and ``share``; ``verts`` has each ``vertex`` once. Every ``every`` rounds the values are stored,
    and the loop ends early if ``done`` accepts the sum of all changes in the last round.
    """
    spark = links.sparkSession
    blocks = max(LEAST_BLOCKS, -(-links.count() // BLOCK_LINKS))
    places = StepStore(spark, "vertex-places")(
        verts.withColumn("block", F.pmod(F.xxhash64("vertex"), F.lit(blocks)).cast("int"))
        .withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("vertex")) - 1))
    end = lambda key, name: places.select(F.col("vertex").alias(key), F.col("block").alias(f"{name}_block"), F.col("place").alias(f"{name}_place"))
    packed = links.join(end("src", "from"), "src").join(end("dst", "to"), "dst") \
        .select("from_block", "from_place", "to_block", "to_place", F.coalesce("share", F.lit(0.0)).alias("share")) \
        .groupBy("to_block").applyInArrow(_pack, "block int, peer int, places binary, to binary, share binary")
    kept = packed.rdd.map(_kept).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)

    def turn(arrived: RDD, how: Update | None, last: bool = False) -> RDD:
        return kept.union(arrived).mapPartitions(_turn(how, last))

    store = StepStore(spark, "vertex-values")
    values = places.groupBy("block").agg(F.array_repeat(F.lit(float(start)), F.count(F.lit(1)).cast("int")).alias("values"))
    final, at = False, 0
    while at < rounds and not final:
        span = min(every, rounds - at)
        arrived = values.select("block", "values").rdd.map(lambda r: (r[0], ("values", OWN, np.array(r[1])))).partitionBy(blocks)
        for how in [None] + [update] * (span - 1):
            arrived = turn(arrived, how).partitionBy(blocks)
        values = store(spark.createDataFrame(turn(arrived, update, last=True), "block int, values array<double>, change double"))
        at += span
        final = done(values.agg(F.sum("change")).first()[0] or 0.0)
    kept.unpersist()
    found = values.select("block", F.posexplode("values").alias("place", "value"))
    return places.join(found, ["block", "place"]).select("vertex", "value"), final
