"""Groups of spelling variants: words one letter apart, found by PartEnum signatures.

A word's letters form a binary vector: one place for each letter and each of its repeats. One inserted, deleted or
replaced letter changes at most two places. The places are dealt into three parts by letter, so two words one letter apart
agree in at least one part, and each part alone is a signature. A signature is completed by what an edit at a
given place of the word leaves alone: the word is cut at four places, and the letters before and after the
edited stretch must be the same. Words are equi-joined on signatures and every pair is verified.

A word's *form* is the much more frequent word (``LEAD`` times at least) it is probably a misspelling of, and its *root* is what
the forms lead to in the end.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Null and empty texts hold none. Repeated rows count
each time. Other columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import slices, stored
from callflow.session import StepStore

#: Latin-1 bytes: lower-cases A-Z, keeps letters, turns all others into spaces.
LETTER_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
SHORTEST, FEWEST, LEAD = 7, 2, 10
PARTS, CUTS = 3, 4
#: Different words that a task counts before it hands them on.
HELD_WORDS = 300_000
#: Letters by falling frequency in European languages; dealt out in turn, the parts are about equally full.
COMMON = "eainrtoslcudmpghbvfywkzqxj"
PART_OF = {**{chr(c): c % PARTS for c in range(0xC0, 0x100)}, **{c: k % PARTS for k, c in enumerate(COMMON)}}


def count_words(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """(word, n) over all texts; tasks add up their own texts before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(list(total.values()), pa.int64())],
                names=["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                total.update((text or "").encode("latin-1", "replace").translate(LETTER_TABLE).split())
                if len(total) > HELD_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    return docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> list[tuple[int, bool]]:
    """Signatures of a word, and whether each is one that the word has as the longer of two only.

    Cuts depend on the length, rounded down to an even number, so that most words a letter longer have
    the same ones. A word of even length also gets those of words two letters shorter, for its odd neighbours.
    """
    parts = [""] * PARTS
    for c in sorted(word):
        parts[PART_OF.get(c, 0)] += c
    even = len(word) // 2 * 2
    out = []
    for size in (even,) if len(word) > even else (even, even - 2):
        for k in range(CUTS):
            begin, end = k * size // CUTS, (k + 1) * size // CUTS
            # an edit in letters begin..end of a word leaves what comes before, and the last size - end letters
            rest = size - end if k < CUTS - 1 else 0
            kept = f"{size} {k} {word[:begin]} {word[len(word) - rest:]} "
            out += [(xxhash.xxh3_64_intdigest(f"{kept}{p} {parts[p]}".encode()) - (1 << 63), size != even) for p in range(PARTS)]
    return out


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of the distinct ``word`` that are one inserted, deleted or replaced letter apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(w) for w in batch.column("word").to_pylist()]
            each = pa.array(np.repeat(np.arange(len(found)), [len(s) for s in found]))
            keys, longer = zip(*(s for one in found for s in one), strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(longer, pa.bool_()), batch.column("word").take(each), batch.column("n").take(each)],
                names=["signature", "longer", "word", "n"])

    signed = words.select("word", "n").mapInArrow(run, "signature bigint, longer boolean, word string, n bigint")
    other = signed.select("signature", F.col("longer").alias("other_longer"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return signed.join(other, "signature").where(
        (F.col("word") != F.col("other")) & ~(F.col("longer") & F.col("other_longer"))
        & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame, most: int, lead: int) -> DataFrame:
    """(word, root) for the words of ``forms`` (word, form): each round doubles the length of the chains followed."""
    step = StepStore(forms.sparkSession, "word-roots")
    out = step(forms.select("word", F.col("form").alias("root")))
    longest = math.log(max(most, lead), lead)  # each form is ``lead`` times as frequent as its word
    for _ in range(math.ceil(math.log2(longest + 1))):
        on = out.select(F.col("word").alias("root"), F.col("root").alias("next"))
        out = step(out.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return out


def spelling_variants(counts: DataFrame, *, shortest: int = SHORTEST, fewest: int = FEWEST, lead: int = LEAD) -> DataFrame:
    """Variants among the (word, n) of at least ``shortest`` letters and ``fewest`` occurrences.

    ``n_near``: number of words one letter apart; ``form``: the most frequent of them, the first in code-point order among equals, if it
    occurs at least ``lead`` times as often, and ``form_n`` its occurrences; ``root``: the end of the chain of forms.
    """
    words = stored(counts.where((F.length("word") >= shortest) & (F.col("n") >= fewest)), "words")
    near = near_words(words).repartition("word").distinct().groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    best = (-F.col("best.n")).alias("form_n")
    near = stored(near.select("word", "n_near", F.col("best.other").alias("form"), best), "near-words")
    found = stored(words.join(near, "word", "left").withColumn("_led", F.col("form_n") >= lead * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("_led"), F.col("form")).alias("form"),
        F.when(F.col("_led"), F.col("form_n")).alias("form_n")), "forms")
    forms = found.where("form is not null")
    most = forms.agg(F.max("form_n")).first()[0] or 0
    return found.join(_roots(forms, most, lead), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
