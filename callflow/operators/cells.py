"""Keyed wide-column tables kept as Parquet *cell tables*.

A cell table has one row per version: ``row_key, family, qualifier, ts, value``.
The current value of a cell is its version with the greatest ``ts``. Every
mutation here is a function from (cell table, change table) to a new cell
table, written as joins and aggregates:

* put / put_many / put_routed / put_versioned -- union the new versions and
  keep the winner per cell (one shuffle on the cell key);
* increment -- sum deltas per counter, full outer join to the stored counters;
* delete -- one join on ``row_key`` to a per-row delete spec (no pair blow-up
  for rows with many deletes);
* guarded puts and deletes, and the whole mixed change log -- decided in
  ``seq`` order per row (the unit of atomicity of a keyed table). Only rows
  that have such changes go through the per-row fold; all other rows stay
  relational.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["ts", "value"]
CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value binary"
CELL_STRUCT = "array<struct<family:string,qualifier:string,ts:bigint,value:binary>>"


# ---------------------------------------------------------------------------
# Reading a cell table
# ---------------------------------------------------------------------------

def distinct_versions(cells: DataFrame) -> DataFrame:
    """Collapse identical versions: one row per (row_key, family, qualifier, ts)."""
    return cells.groupBy(*CELL, "ts").agg(F.max("value").alias("value"))


def newest(cells: DataFrame) -> DataFrame:
    """The current version of every cell (greatest ts; equal ts hold equal values)."""
    g = cells.groupBy(*CELL).agg(F.max(F.struct("ts", "value")).alias("_v"))
    return g.select(*CELL, "_v.ts", "_v.value")


def assemble_rows(current: DataFrame) -> DataFrame:
    """One row per key: ``cells`` = (family, qualifier, ts, value) sorted by family then qualifier."""
    return current.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("family", "qualifier", "ts", "value"))).alias("cells"))


def key_range(start: str | None, stop: str | None, col: str = "row_key") -> Column:
    """``start <= key < stop`` in unsigned byte order; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(col) < F.lit(stop))
    return cond


def chosen_columns(columns: Sequence[tuple[str, str]]) -> Column:
    """Whether a cell is in one of the (family, qualifier) columns; plain comparisons, so that they reach the scan."""
    found = F.lit(False)
    for family, qualifier in columns:
        found = found | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return found


def range_scan(cells: DataFrame, start: str | None, stop: str | None, families: Sequence[str] | None = None,
               columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rows with keys in [start, stop), each with its current cells.

    The key range is a plain filter, so it reaches the Parquet scan as a pushed
    predicate and prunes row groups of a key-sorted table.
    """
    df = cells.where(key_range(start, stop))
    if families:
        df = df.where(F.col("family").isin(list(families)))
    if columns:
        df = df.where(chosen_columns(columns))
    return assemble_rows(newest(df))


def counter_text(value: Column) -> Column:
    """An 8-byte big-endian counter in decimal; empty for values of another length."""
    return F.when(F.octet_length(value) == 8, F.conv(F.hex(value), 16, -10)).otherwise("")


def row_text(cells: DataFrame, columns: Sequence[tuple[str, str]], counters: Sequence[str] = ("n",)) -> DataFrame:
    """(row_key, line): each row as ``key:(qualifier,value)(qualifier,value)...`` with its chosen cells in the given order.

    Values are UTF-8 text, in the ``counters`` families numbers. Rows without a chosen cell are left out.
    """
    current = newest(cells.where(chosen_columns(columns)))
    text = F.when(F.col("family").isin(list(counters)), counter_text(F.col("value"))).otherwise(F.col("value").cast("string"))
    shown = F.concat(F.lit("("), "qualifier", F.lit(","), text, F.lit(")"))
    parts = [F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), shown)).alias(f"_{k}") for k, (f, q) in enumerate(columns)]
    return current.groupBy("row_key").agg(*parts).select(
        "row_key", F.concat("row_key", F.lit(":"), *[F.coalesce(f"_{k}", F.lit("")) for k in range(len(columns))]).alias("line"))


def reconcile(sent: DataFrame, cells: DataFrame, order: Sequence[str]) -> DataFrame:
    """Compare the last value sent for each cell with what the table holds: ``missing``, ``same`` or ``different``.

    ``sent`` has row_key, family, qualifier and text ``value``; the greatest ``order`` is the last.
    Bytes are compared, so case and blanks count.
    """
    last = sent.groupBy(*CELL).agg(F.max(F.struct(*order, "value")).alias("_s")).select(*CELL, F.col("_s.value").alias("sent"))
    held = newest(cells).select(*CELL, F.col("value").alias("held"))
    state = F.when(F.col("held").isNull(), "missing").when(F.col("held") == F.col("sent").cast("binary"), "same").otherwise("different")
    return last.join(held, CELL, "left").select(*CELL, "sent", "held", state.alias("state"))


def bulk_get(cells: DataFrame, requests: DataFrame, key_col: str = "row_key") -> DataFrame:
    """One result per request row (misses and repeats included): found flag and sorted cells."""
    wanted = requests.select(F.col(key_col).alias("row_key")).distinct()
    rows = assemble_rows(newest(cells.join(wanted, "row_key", "left_semi")))
    out = requests.join(rows, requests[key_col] == rows["row_key"], "left")
    return out.select(requests["*"], rows["cells"].isNotNull().alias("found"), rows["cells"])


# ---------------------------------------------------------------------------
# Puts
# ---------------------------------------------------------------------------

def _stored_versions(cells: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    versions = cells.groupBy(*extra, *CELL, "ts").agg(F.max("value").alias("value"))
    return versions.select(
        *extra, *CELL_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("struct<a:bigint,b:bigint,c:bigint>").alias("_ord"))


def _change_versions(puts: DataFrame, write_ts: int, order: Column, extra: Sequence[str] = ()) -> DataFrame:
    return puts.select(
        *extra, *CELL, F.coalesce(F.col("ts"), F.lit(write_ts)).alias("ts"), "value",
        F.lit(1).alias("_src"), order.alias("_ord"))


def _winners(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per cell, the version with the greatest (ts, change over stored, order)."""
    g = versions.groupBy(*keys).agg(F.max(F.struct("ts", "_src", "_ord", "value")).alias("_w"))
    return g.select(*keys, "_w.ts", "_w.value")


def _seq_order(seq: str = "seq") -> Column:
    return F.struct(F.col(seq).alias("a"), F.lit(0).cast("bigint").alias("b"), F.lit(0).cast("bigint").alias("c"))


def put(cells: DataFrame, puts: DataFrame, write_ts: int, order: Column | None = None) -> DataFrame:
    """Upsert cells; untouched cells and other qualifiers of touched rows survive.

    ``puts`` has row_key, family, qualifier, ts (null = ``write_ts``), value and
    an order (``seq`` by default): at equal ts a change beats a stored version and
    a later change beats an earlier one.
    """
    order = order if order is not None else _seq_order()
    versions = _stored_versions(cells).unionByName(_change_versions(puts, write_ts, order))
    return _winners(versions, CELL)


def put_routed(tables: DataFrame, puts: DataFrame, write_ts: int) -> DataFrame:
    """Puts that each name a target table. ``tables`` and ``puts`` carry ``table_name``;
    every target table is produced (one write partitioned by table)."""
    stored = _stored_versions(tables, extra=["table_name"])
    versions = stored.unionByName(_change_versions(puts, write_ts, _seq_order(), extra=["table_name"]))
    return _winners(versions, ["table_name", *CELL])


def put_versioned(cells: DataFrame, puts: DataFrame, max_versions: int = 3) -> DataFrame:
    """Explicit-timestamp puts; keep the ``max_versions`` newest versions per cell.

    At equal (cell, ts) one version survives: a change beats a stored version,
    a higher seq a lower one. Arrival order does not matter.
    """
    versions = _stored_versions(cells).unionByName(
        _change_versions(puts.where(F.col("ts").isNotNull()), 0, _seq_order()))
    one = versions.groupBy(*CELL, "ts").agg(F.max(F.struct("_src", "_ord", "value")).alias("_w"))
    one = one.select(*CELL, "ts", "_w.value")
    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.col("ts").desc()))
    return one.withColumn("_r", rank).where(F.col("_r") <= max_versions).drop("_r")


# ---------------------------------------------------------------------------
# Counters
# ---------------------------------------------------------------------------

def decode_long(value: str | Column) -> Column:
    """An 8-byte big-endian signed counter value as bigint (null for other lengths)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def encode_long(n: str | Column) -> Column:
    """A bigint as 8 big-endian bytes (two's complement)."""
    c = F.col(n) if isinstance(n, str) else n
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


_TWO64 = "18446744073709551616"
_TWO63 = "9223372036854775808"


def _wrap64(x: Column) -> Column:
    """Reduce an exact decimal sum to 64-bit two's-complement arithmetic."""
    m = F.pmod(x, F.lit(_TWO64).cast("decimal(38,0)"))
    return F.when(m >= F.lit(_TWO63).cast("decimal(38,0)"), m - F.lit(_TWO64).cast("decimal(38,0)")).otherwise(m).cast("bigint")


def increment(cells: DataFrame, increments: DataFrame, family: str = "n") -> DataFrame:
    """Counters after adding deltas: stored value (0 if absent) plus the sum of deltas, wrapping at 64 bits.

    Returns one row per counter stored or incremented: row_key, qualifier, value.
    """
    stored = newest(cells.where(F.col("family") == family)).select(
        "row_key", "qualifier", F.coalesce(decode_long("value"), F.lit(0)).alias("_base"))
    deltas = increments.where(F.col("family") == family).groupBy("row_key", "qualifier").agg(
        F.sum(F.col("delta").cast("decimal(38,0)")).alias("_d"))
    j = stored.join(deltas, ["row_key", "qualifier"], "full")
    total = F.coalesce(F.col("_base"), F.lit(0)).cast("decimal(38,0)") + F.coalesce(F.col("_d"), F.lit(0))
    return j.select("row_key", "qualifier", _wrap64(total).alias("value"))


def counters_as_cells(counters: DataFrame, write_ts: int, family: str = "n") -> DataFrame:
    """Counters back as cells holding 8-byte big-endian values."""
    return counters.select("row_key", F.lit(family).alias("family"), "qualifier",
                           F.lit(write_ts).cast("bigint").alias("ts"), encode_long("value").alias("value"))


# ---------------------------------------------------------------------------
# Deletes
# ---------------------------------------------------------------------------

def delete(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove whole rows (null family), families (null qualifier) or single cells, all versions.

    Returns the remaining versions (not only the newest). Absent targets are ignored.
    """
    whole = F.col("family").isNull()
    family = F.col("family").isNotNull() & F.col("qualifier").isNull()
    return cells.join(deletes.where(whole).select("row_key"), "row_key", "left_anti") \
        .join(deletes.where(family).select("row_key", "family"), ["row_key", "family"], "left_anti") \
        .join(deletes.where(~whole & ~family).select(*CELL), CELL, "left_anti").select(*CELL_COLUMNS)


# ---------------------------------------------------------------------------
# Ordered per-row changes: guarded puts and deletes, the mixed change log
# ---------------------------------------------------------------------------

CHANGE_COLUMNS = ["seq", "op", "row_key", "family", "qualifier", "ts", "value", "delta",
                  "check_family", "check_qualifier", "expected"]
_FOLD_SCHEMA = ("row_key string, kind string, family string, qualifier string, ts bigint, value binary, "
                "seq bigint, applied boolean")


def _to_long(b: bytes | None) -> int:
    if b is None or len(b) != 8:
        return 0
    return int.from_bytes(b, "big", signed=True)


def _wrap(n: int) -> int:
    n &= (1 << 64) - 1
    return n - (1 << 64) if n >= (1 << 63) else n


def fold_row(cells: list[tuple], changes: list[dict], write_ts: int) -> tuple[dict, list[tuple[int, bool]]]:
    """Apply one row's changes in seq order to its current cells.

    ``cells`` holds (family, qualifier, ts, value) current versions; the result
    maps (family, qualifier) -> (ts, value) after the changes, plus (seq,
    applied) for every guarded change. Only the newest version of a cell can
    ever become visible again, so it is the whole state.
    """
    state: dict[tuple[str, str], tuple[int, bytes]] = {(f, q): (t, v) for f, q, t, v in cells}
    decisions: list[tuple[int, bool]] = []

    def add_version(fam, qual, ts, value):
        cur = state.get((fam, qual))
        if cur is None or ts >= cur[0]:
            state[(fam, qual)] = (ts, value)

    def remove(fam, qual):
        if fam is None:
            state.clear()
        elif qual is None:
            for k in [k for k in state if k[0] == fam]:
                del state[k]
        else:
            state.pop((fam, qual), None)

    for ch in sorted(changes, key=lambda c: c["seq"]):
        op = ch["op"]
        ts = ch["ts"] if ch["ts"] is not None else write_ts
        if op in ("check_put", "check_delete"):
            cur = state.get((ch["check_family"], ch["check_qualifier"]))
            expected = ch["expected"]
            ok = cur is None if expected is None else (cur is not None and cur[1] is not None and cur[1] == bytes(expected))
            decisions.append((ch["seq"], ok))
            if not ok:
                continue
            op = "put" if op == "check_put" else "delete"
        if op == "put":
            add_version(ch["family"], ch["qualifier"], ts, bytes(ch["value"]) if ch["value"] is not None else None)
        elif op == "delete":
            remove(ch["family"], ch["qualifier"])
        elif op == "increment":
            cur = state.get((ch["family"], ch["qualifier"]))
            base = _to_long(cur[1]) if cur is not None else 0
            new = _wrap(base + int(ch["delta"] or 0))
            add_version(ch["family"], ch["qualifier"], write_ts, new.to_bytes(8, "big", signed=True))
    return state, decisions


def _clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return v


def _fold_partition(write_ts: int):
    """Fold every group of a partition sorted by ``_group``; a group may span Arrow batches."""
    out_cols = ["row_key", "kind", "family", "qualifier", "ts", "value", "seq", "applied"]

    def emit(key, cells, changes):
        state, decisions = fold_row(cells, changes, write_ts)
        rows = [(key, "cell", f, q, t, v, None, None) for (f, q), (t, v) in state.items()]
        rows += [(key, "decision", None, None, None, None, s, a) for s, a in decisions]
        return rows

    def run(batches):
        key, row, cells, changes, pending = None, None, [], [], []
        for pdf in batches:
            for r in pdf.to_dict("records"):
                if r["_group"] != key:
                    if key is not None:
                        pending += emit(row, cells, changes)
                    key, row, cells, changes = r["_group"], r["row_key"], [], []
                if r["_kind"] == "cell":
                    cells.append((r["family"], r["qualifier"], int(r["ts"]), r["value"]))
                else:
                    c = {k: _clean(r[k]) for k in CHANGE_COLUMNS}
                    for k in ("seq", "ts", "delta"):
                        if c[k] is not None:
                            c[k] = int(c[k])
                    changes.append(c)
            if len(pending) >= 10_000:
                yield pd.DataFrame(pending, columns=out_cols)
                pending = []
        if key is not None:
            pending += emit(row, cells, changes)
        if pending:
            yield pd.DataFrame(pending, columns=out_cols)
    return run


def fold_changes(current: DataFrame, changes: DataFrame, write_ts: int,
                 materialize=None) -> tuple[DataFrame, DataFrame]:
    """Apply changes in seq order to the current cells of the rows they touch.

    ``current`` holds current versions (row_key, family, qualifier, ts, value) of
    at least the touched rows. Returns (cells of the touched rows afterwards,
    decisions (seq, applied) of the guarded changes). Rows with guards or row or
    family deletes are folded whole; the others cell by cell, since their cells
    cannot affect each other. Groups are hash-partitioned and sorted, and each
    partition is folded in one streaming pass over its Arrow batches. ``materialize`` (DataFrame -> DataFrame), when given,
    stores the fold output once so that cells and decisions do not each run it.
    """
    chg = changes.select(*[F.col(c) if c in changes.columns else F.lit(None).alias(c) for c in CHANGE_COLUMNS])
    # A row's cells depend on each other only through guards and row or family deletes.
    entangling = F.col("op").isin("check_put", "check_delete") | (
        (F.col("op") == "delete") & (F.col("family").isNull() | F.col("qualifier").isNull()))
    rows = chg.groupBy("row_key").agg(F.max(entangling).alias("_whole_row"))
    touched = current.join(rows, "row_key")
    both = touched.select(
        F.lit("cell").alias("_kind"), "row_key", "family", "qualifier", "ts", "value",
        *[F.lit(None).cast(t).alias(c) for c, t in (("seq", "bigint"), ("op", "string"), ("delta", "bigint"),
                                                     ("check_family", "string"), ("check_qualifier", "string"),
                                                     ("expected", "binary"))], "_whole_row"
    ).unionByName(chg.join(rows, "row_key").withColumn("_kind", F.lit("change")))
    # Entangled rows fold whole; other rows fold cell by cell, so a hot row's plain
    # puts, increments and cell deletes spread over many tasks.
    group = F.when(F.col("_whole_row"), F.to_json(F.array("row_key"))).otherwise(
        F.to_json(F.array("row_key", "family", "qualifier")))
    both = both.withColumn("_group", group).drop("_whole_row")
    parts = int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = both.repartition(parts, "_group").sortWithinPartitions("_group")
    folded = ordered.mapInPandas(_fold_partition(write_ts), _FOLD_SCHEMA)
    if materialize is not None:
        folded = materialize(folded)
    cells = folded.where(F.col("kind") == "cell").select(*CELL_COLUMNS)
    decisions = folded.where(F.col("kind") == "decision").select("seq", "applied")
    return cells, decisions


def apply_ordered(cells: DataFrame, changes: DataFrame, write_ts: int,
                  materialize=None) -> tuple[DataFrame, DataFrame]:
    """Apply changes in seq order, per row, to a whole cell table.

    Returns (current cells after the changes, decisions of the guarded changes).
    Rows without changes keep their current cells without entering the fold
    (see :func:`fold_changes`).
    """
    current = newest(cells)
    untouched = current.join(changes.select("row_key").distinct(), "row_key", "left_anti")
    new_cells, decisions = fold_changes(current, changes, write_ts, materialize)
    return new_cells.unionByName(untouched), decisions


# ---------------------------------------------------------------------------
# Key ranges
# ---------------------------------------------------------------------------

def range_index(key: str | Column, starts: Sequence[str]) -> Column:
    """Index of the greatest start key <= key (starts sorted ascending in byte order).

    Built as a balanced comparison tree: O(log n) comparisons per row.
    """
    k = F.col(key) if isinstance(key, str) else key
    ordered = sorted(starts, key=lambda s: s.encode("utf-8"))

    def build(lo: int, hi: int) -> Column:  # answer lies in [lo, hi]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(k >= F.lit(ordered[mid]), build(mid, hi)).otherwise(build(lo, mid - 1))

    below_all = k < F.lit(ordered[0]) if ordered and ordered[0] != "" else F.lit(False)
    return F.when(below_all, F.lit(-1)).otherwise(build(0, len(ordered) - 1)).cast("int")


def prefix_split_keys(prefixes: Sequence[str], n: int) -> list[str]:
    """Evenly spaced start keys per prefix: suffix i = floor(i * 10^w / n) padded to w digits."""
    if n <= 1:
        return list(prefixes)
    w = 1
    while 10 ** w < n:
        w += 1
    return [p + str(i * 10 ** w // n).zfill(w) for p in prefixes for i in range(n)]


def sort_dedup(cells: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Distinct versions ordered by row, family, qualifier ascending and ts descending.

    One range shuffle: rows are range-partitioned on the sort key, duplicates are
    collapsed inside each range and every range is sorted, so the partitions are
    in global order.
    """
    order = [F.col("row_key"), F.col("family"), F.col("qualifier"), F.col("ts").desc()]
    parts = num_ranges or cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = cells.repartitionByRange(int(parts), *order)
    return distinct_versions(ranged).sortWithinPartitions(*order).select(*CELL_COLUMNS)
