"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes of the text's word
shingles. To find fingerprints within ``DISTANCE`` = 2 bits without comparing all pairs, each becomes a point
whose coordinates are the numbers of set bits in segments of four bits. A flipped bit moves one coordinate by one, so the Manhattan distance
of two points is at most the number of bits in which their fingerprints differ. Two points within
distance 2 always have a grid cell between them at distance 1 or less from both: every point enters its own
cell and those one step away, cells are equi-joined, and only pairs that truly differ in few enough
bits stay.

A cell crowded with more than ``CROWD`` fingerprints is not joined; its fingerprints meet again on a finer grid, at last
with one bit for each segment, where a cell holds at most 65 fingerprints. So no pair is lost and no
cell is compared all against all.

Null and empty texts have fingerprint zero, which is linked like any other. A text with fewer words than a
shingle is one shingle. Each row of the input gives a row, repeated ids too; rows with a null id are left
out. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import map_texts, stored, texts
from callflow.llm.jaccard import components

WIDTH = 3
SEED = 42
DISTANCE = 2
CROWD = 2048
#: Words whose shingles are hashed at a time, which bounds the memory that a very long text takes.
PIECE = 1 << 16


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The SimHash of a text's ``width``-word shingles, repeats included; zero if it has no words."""
    words = text.lower().split()
    n = max(1, len(words) - width + 1) if words else 0
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, PIECE):
        piece = words[at:min(at + PIECE, n) + width - 1]
        joined = map(b" ".join, zip(*(piece[k:] for k in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH) -> DataFrame:
    """(id, fingerprint) of each text; the 64 bits are held in a signed long."""
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batch):
        found = np.array([fingerprint(t, width) for t in texts(batch)], dtype=np.uint64)
        return {"id": batch.column("id"), "fingerprint": found.view(np.int64)}

    return map_texts(docs.where(F.col(id_column).isNotNull()), {"id": id_column, "text": text_column},
                     f"id {kind}, fingerprint bigint", rows)


def bit_counts(x: np.ndarray, segment: int) -> np.ndarray:
    """Number of set bits in each segment of 1, 2 or 4 bits, written in place of the segment."""
    if segment >= 2:
        x = x - (x >> np.uint64(1) & np.uint64(0x5555555555555555))
    if segment == 4:
        x = (x & np.uint64(0x3333333333333333)) + (x >> np.uint64(2) & np.uint64(0x3333333333333333))
    return x


def cells(x: np.ndarray, segment: int) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``x``, cell): each point's own cell and all cells one step away."""
    point = bit_counts(x, segment)
    owner, cell = [np.arange(len(x))], [point]
    for at in range(0, 64, segment):
        count = point >> np.uint64(at) & np.uint64((1 << segment) - 1)
        for near, fits in ((point + np.uint64(1 << at), count < segment), (point - np.uint64(1 << at), count > 0)):
            owner.append(np.flatnonzero(fits))
            cell.append(near[fits])
    return np.concatenate(owner), np.concatenate(cell)


def near_fingerprints(points: DataFrame, segment: int = 4) -> DataFrame:
    """(a, b) for all pairs a < b of the distinct longs ``fingerprint`` that differ in at most ``DISTANCE`` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(x), 1 << 14):
                part = x[at:at + (1 << 14)]
                owner, cell = cells(part.view(np.uint64), segment)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(part[owner])], names=["cell", "fingerprint"])

    placed = stored(points.select("fingerprint").mapInArrow(run, "cell bigint, fingerprint bigint"), f"grid-{segment}")
    crowded = None
    if segment > 1:  # one-bit segments have no crowded cells
        crowded = stored(placed.groupBy("cell").count().where(F.col("count") > CROWD).select("cell"), "crowded-cells")
        crowded = None if crowded.isEmpty() else crowded
    open_cells = placed if crowded is None else placed.join(crowded, "cell", "left_anti")
    pairs = open_cells.withColumnRenamed("fingerprint", "a").join(open_cells.withColumnRenamed("fingerprint", "b"), "cell") \
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)).select("a", "b")
    if crowded is not None:
        again = stored(placed.join(crowded, "cell", "left_semi").select("fingerprint").distinct(), "crowded-fingerprints")
        pairs = pairs.union(near_fingerprints(again, segment // 2))
    return pairs.distinct()


def fingerprint_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH) -> DataFrame:
    """Each document's fingerprint, as 16 hexadecimal digits, and ``component_id``: the least id that a chain of links reaches."""
    marks = stored(fingerprints(docs, id_column=id_column, text_column=text_column, width=width), "fingerprints")
    known = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = components(near_fingerprints(known), "fingerprint-groups")
    joined = stored(known.join(roots, known["fingerprint"] == roots["node"]).select("fingerprint", "root", "least"), "linked")
    linked = joined.join(joined.groupBy("root").agg(F.min("least").alias("component")), "root").select("fingerprint", "component")
    found = known.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    return marks.join(found, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
