"""Benchmark questions in documents, also with other numbers and names.

Words become a template: numbers, names (capitalised within a sentence) and units turn into typed
placeholders, all others into lower case without the marks around them. A capitalised word that begins a
sentence may be a name or not, so its windows have two forms, one for each reading. Windows of eight template
words are hash-joined between benchmark and documents, and an item's window counts as found in either form. Windows that
stand as far apart in the document as in the item form a passage; so that words put in between don't hide a copy, the first
occurrences of all windows in the document are looked at together as well. A passage that covers an item is then checked
for consistent slots: wherever the item repeats a number or name, the passage must repeat its own one.

Only windows that a bit map of fixed size finds in the benchmark leave the tasks that read the documents,
so the join moves leaks and few others, however large the corpus or the benchmark is.

Null and empty texts hold no question. An item of fewer than eight words is one window. Repeated items
and documents are reported alike; rows with a null id are not reported. Other columns are not read.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import ended_words, map_texts, mix, stored

WIDTH = 8
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs ms inch inches foot feet yard yards "
                  "mile miles meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram "
                  "kilograms ounce ounces pound pounds ton tons liter liters litre litres gallon gallons second seconds "
                  "minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro "
                  "euros percent degree degrees kb mb gb tb w kw v hz".split())
MARKS = "!?.,;:()[]{}\"'“”‘’«»*$%&#|<>-"
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
MEASURE = re.compile(r"[+-]?\d[\d.,]*([a-z]{1,3})")
LITERAL, NAME, SLOT = 0, 1, 2  # NAME where a sentence begins: both readings
BIT_MAP = 24  # 2^24 bits: 2 MB
ANYWHERE = -(1 << 31)  # the passage of all first occurrences
PIECE = 1 << 15  # words whose windows are hashed together: few enough for the processor's cache
TEMPLATE = np.dtype([("kind", "i1"), ("low", "u8"), ("place", "u8"), ("ends", "?"), ("empty", "?")])


def _template(word: str) -> tuple[int, int, int, bool, bool]:
    """What a word stands for: kind, hash of the lower-case word, hash of its placeholder; if it ends a sentence, and if it is all marks."""
    letters = word.isalpha()
    if letters and word.islower() and word not in UNITS:
        code = xxhash.xxh3_64_intdigest(word)
        return LITERAL, code, code, False, False
    bare = word if letters else word.strip(MARKS)
    low = bare.lower()
    kind, shown = LITERAL, low
    if not bare.isalpha() and (NUMBER.fullmatch(low) or (measure := MEASURE.fullmatch(low)) and measure[1] in UNITS):
        kind, shown = SLOT, "\0number"
    elif low in UNITS:
        kind, shown = SLOT, "\0unit"
    elif len(bare) > 1 and bare[0].isupper() and not bare[1:].isupper():
        kind, shown = NAME, "\0name"
    ends = not letters and word.rstrip("\"'”’)»*$%&#|<>")[-1:] in (".", "!", "?", ":")
    code = xxhash.xxh3_64_intdigest(low)
    return kind, code, code if shown is low else xxhash.xxh3_64_intdigest(shown), ends, not bare


def _windows(places: np.ndarray, widths: list[int]) -> dict[int, np.ndarray]:
    """For each width, the hash of the window that begins at each place; the width is part of the hash."""
    out, h = {}, places
    for width in range(1, min(max(widths, default=0), len(places)) + 1):
        if width > 1:
            h = h[:-1] * np.uint64(0x9E3779B97F4A7C15)
            h += places[width - 1:]
        if width in widths:
            out[width] = mix(h + np.uint64(width))
    return out


def _in_bit_map(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BIT_MAP)
    return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _hits(df: DataFrame, id_column: str, text_column: str, widths: list[int] | None, known: np.ndarray | None) -> DataFrame:
    """(id, window, plain, width, place, first, slots) of each window; of documents, only windows in the ``known`` bit map.

    ``place`` is where the window begins, and ``first`` whether it is the first of its kind in the text.
    ``plain`` is the window's hash in the form in which words that begin a sentence are no names.
    Without ``widths``, a text is cut into windows of ``WIDTH`` words, or is one window if shorter.
    """
    def rows(batch):
        split = ended_words(batch.column("text"))
        found = split.flatten().dictionary_encode()
        codes, edges = found.indices.to_numpy(), split.offsets.to_numpy()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        table = np.array(list(map(_template, words)), dtype=TEMPLATE)
        kinds, lows, names, ends, empty = (np.ascontiguousarray(table[c]) for c in TEMPLATE.names)
        owners, hits, slots = [], {c: [] for c in ("window", "plain", "width", "place", "first")}, []
        cuts = np.unique([*np.searchsorted(edges, np.arange(0, edges[-1], PIECE)), len(edges) - 1])
        for a, b in itertools.pairwise(cuts.tolist()):  # whole texts, with about PIECE words
            code = codes[edges[a]:edges[b]]
            begins = np.append(True, ends[code[:-1]])
            begins[edges[a:b] - edges[a]] = True
            used = ~empty[code]
            sizes = np.add.reduceat(used, edges[a:b] - edges[a], dtype=np.int64)
            code, begins = code[used], begins[used]
            owner, size, stop = (np.repeat(x, sizes) for x in (np.arange(a, b), sizes, np.cumsum(sizes)))
            kind, low, name = kinds[code], lows[code], names[code]
            first = None
            for slot in ((kind == SLOT) | (kind == NAME) & ~begins, kind != LITERAL):
                form = _windows(np.where(slot, name, low), widths or list(range(1, WIDTH + 1)))
                first = first or form
                for width, hashes in form.items():
                    at = np.arange(len(hashes)) if known is None else np.flatnonzero(_in_bit_map(hashes, known))
                    at = at[at + width <= stop[at]]
                    if not widths:
                        at = at[np.minimum(size[at], WIDTH) == width]
                    if form is not first:
                        at = at[hashes[at] != first[width][at]]
                    if not len(at):
                        continue
                    new = np.zeros(len(at), dtype=bool)
                    new[np.unique(np.stack([owner[at].astype(np.uint64), hashes[at]], axis=1), axis=0, return_index=True)[1]] = True
                    owners.append(owner[at])
                    for c, x in zip(hits, (hashes[at].view(np.int64), first[width][at].view(np.int64), np.full(len(at), width),
                                           at - stop[at] + size[at], new), strict=True):
                        hits[c].append(x)
                    slots += [[words[c].strip(MARKS).lower() for c in code[i:i + width][slot[i:i + width]].tolist()] for i in at.tolist()]
        ids = batch.column("id").take(pa.array(np.concatenate([np.zeros(0, np.int64), *owners])))
        return {"id": ids, "slots": slots} | {c: np.concatenate(x) if x else [] for c, x in hits.items()}

    kind = df.schema[id_column].dataType.simpleString()
    return map_texts(df.where(F.col(id_column).isNotNull()), {"id": id_column, "text": text_column},
                     f"id {kind}, window bigint, plain bigint, width int, place int, first boolean, slots array<string>", rows)


def _bit_map(items: DataFrame) -> np.ndarray:
    """Which leading bits the benchmark's windows have: at most 2^21 bytes, whatever its size."""
    lead = F.shiftrightunsigned("window", 64 - BIT_MAP)
    bit = F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (lead % 8 + 1).cast("int"))
    parts = items.groupBy(F.shiftright(lead, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (BIT_MAP - 3), dtype=np.uint8)
    out[parts["byte"].to_numpy(dtype=np.int64)] = parts["bits"].to_numpy(dtype=np.uint8)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", least_coverage: float = 0.5,
               least_consistency: float = 0.8) -> DataFrame:
    """Benchmark items that documents hold.

    Returns one row for each document and item, for the passage that covers most of the item: ``coverage``, the share of the
    item's windows that it has, ``consistency``, the share of slots that agree with the most frequent replacement of
    their value, and ``changed``, the number of slots with another value than the item's.
    """
    items = stored(_hits(benchmark, item_column, item_text, None, None).distinct(), "benchmark-windows")
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())  # at most WIDTH values
    hits = stored(_hits(docs, id_column, text_column, widths, _bit_map(items)), "document-windows")
    sizes = items.groupBy("id").agg(F.count_distinct("plain").alias("size"))
    both = hits.select("id", "window", "slots", "place", "first").join(
        items.select(F.col("id").alias("item"), "window", "plain", F.col("slots").alias("item_slots"), F.col("place").alias("item_place"),
                     F.col("first").alias("item_first")), "window")
    apart = F.col("place") - F.col("item_place")
    passages = F.array_compact(F.array(apart, F.when(F.col("first") & F.col("item_first"), ANYWHERE)))
    passage = ["id", "item", "passage"]
    both = both.withColumn("passage", F.explode(passages)).groupBy(*passage, "plain").agg(F.min(F.struct(
        (F.col("window") != F.col("plain")).alias("read_as_name"), "item_slots", "slots")).alias("best")) \
        .select(*passage, "plain", "best.*")  # one form of each window: the plain one if it fits
    covered = both.groupBy(*passage).agg(F.count(F.lit(1)).alias("n")) \
        .join(sizes.select(F.col("id").alias("item"), "size"), "item") \
        .select(*passage, (F.col("n") / F.col("size")).alias("coverage")).where(F.col("coverage") >= least_coverage)
    slots = both.select(*passage, F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).select(*passage, "s.*") \
        .groupBy(*passage, "item_slots", "slots").count() \
        .groupBy(*passage, "item_slots").agg(
            F.max("count").alias("agree"), F.sum("count").alias("all"),
            F.coalesce(F.sum(F.when(~F.col("item_slots").eqNullSafe(F.col("slots")), F.col("count"))), F.lit(0)).alias("changed")) \
        .groupBy(*passage).agg((F.sum("agree") / F.sum("all")).alias("consistency"), F.sum("changed").alias("changed"))
    found = covered.join(slots, passage, "left").select(
        "id", "item", "coverage", F.coalesce("consistency", F.lit(1.0)).alias("consistency"), F.coalesce("changed", F.lit(0)).alias("changed")) \
        .where(F.col("consistency") >= least_consistency)
    best = F.max(F.struct("coverage", "consistency", (-F.col("changed")).alias("same"))).alias("best")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "best.coverage", "best.consistency", (-F.col("best.same")).alias("changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, id_column=id_column, **options).select(id_column).distinct()
    return docs.join(leaks, id_column, "left_anti").select(*docs.columns)
