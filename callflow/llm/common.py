"""Helpers shared by the text operators: rows as Arrow batches, words, hashes, training samples."""

from __future__ import annotations

import itertools
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callflow.session import work_path

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Cuts lineage: what was computed survives a lost executor and is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column, null as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def ended_words(texts: pa.Array) -> pa.ListArray:
    """What stands between ASCII white space in each text, then an empty word: the end. Null texts count as empty."""
    words = pc.ascii_trim_whitespace(texts.fill_null(""))
    ended = pc.binary_join_element_wise(words, "", " ")  # a space at the end splits off an empty word
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(words, ""), words, ended))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a piece holds about ``most_bytes`` of the column (one row at least)."""
    for batch in batches:
        size = np.array([len(t) for t in texts(batch, column)], dtype=np.int64)
        part = np.cumsum(size) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows] if len(size) else [0]
        for a, b in itertools.pairwise(edges):
            yield batch.slice(a, b - a)


def map_texts(df: DataFrame, columns: dict[str, str | Column], schema: str,
              rows: Callable[[pa.RecordBatch], dict], setup: Callable[[], tuple] = tuple) -> DataFrame:
    """Apply ``rows(batch, *setup())`` to Arrow batches of the chosen columns.

    ``columns`` names what each batch holds (so other columns of ``df`` cannot clash);
    ``rows`` returns one list or array for each field of ``schema``; ``setup`` runs once
    in each task, for caches and matchers.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType, _parse_datatype_string

    kind = _parse_datatype_string(schema)
    fields = to_arrow_schema(kind if isinstance(kind, StructType) else StructType([kind]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = setup()
        for batch in slices(batches):
            out = rows(batch, *tools)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    chosen = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return df.select(*chosen).mapInArrow(run, schema)


def kept_by_worker(key: tuple, make: Callable):
    """``make()``, kept under ``key`` for later tasks: Spark reuses its Python workers.

    A worker keeps one such thing at a time, so the steps of a long job don't add up in its memory.
    """
    store = sys.modules.setdefault("callflow_worker_store", types.ModuleType("callflow_worker_store"))
    found = store.__dict__
    if key not in found:
        for old in [k for k in found if isinstance(k, tuple)]:
            del found[old]
        found[key] = make()
    return found[key]


class Memo(dict):
    """A dictionary that computes what it lacks; :meth:`trim` keeps its size bounded."""

    def __init__(self, make: Callable, most: int = 250_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


def word_hashes(words: list[bytes], memo: Memo) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def hash_memo() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def windows(h: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` consecutive word hashes; a shorter text is one window."""
    if len(h) == 0:
        return h
    width = min(width, len(h))
    n = len(h) - width + 1
    out = h[:n].copy()
    for j in range(1, width):
        out = mix(out) + h[j:j + n]
    return mix(out)


def remainder_of_id(id_column: str | Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: how rows are dealt into training and held-out parts."""
    c = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")) % divisor


def training_sample(labels: DataFrame, id_column: str, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids, chosen by a hash of the id, as (id, label)."""
    rows = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    rows = rows.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    return rows.orderBy(F.xxhash64("id", F.lit(7)), "id", "label").limit(most)
