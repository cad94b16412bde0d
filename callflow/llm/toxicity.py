"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more.

Both dictionaries hold windows of labelled text, a word or its beginning behind a fixed frame: the ordinary
one those that most ordinary documents share, the toxic one these and, nearest, those that toxic passages use
much more often than ordinary ones. The frame makes zstandard begin every window with a match, which
runs on through the word as far as the dictionary has it. A window's distance is the number of
bytes that the toxic dictionary saves. A document's words are counted by distance, and a logistic
curve, calibrated on labelled documents that filled no dictionary, turns the counts into a probability.

Null texts count as empty, and texts without words have no distance. Rows are scored one by one, so
repeated rows get equal scores; labels and other columns are never read when scoring. Without labels of
both kinds, all texts get the rate of toxic labels as their score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import Memo, kept_by_worker, map_texts, slices, stored, texts, training_sample

FRAME = bytes([1, 2, 3, 4, 5, 6, 7, 8, 14, 15, 16, 17])
LEVEL = 16  # the first level whose matches of a few bytes are found in any order of the dictionary
MARKS = b"!?.,;:*$%&#()\"'|<>=-"
TOXIC_WORDS, ORDINARY_WORDS = 4000, 10_000
#: Beginnings of words that count as words of their own, in bytes: they also tell inflected and rare forms.
BEGINNINGS = (5, 6, 7)
#: Words are counted once in each passage of so many words, so a long document weighs by its length.
PASSAGE = 100
#: Log-likelihood ratio from which a word's count in toxic passages is no chance.
LEAST_EVIDENCE = 9.0
#: Distances are counted from each of these up to the next.
STEPS = np.array([1, 2, 3, 4, 6])


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without the marks around them."""
    return [w for w in (x.strip(MARKS) for x in text.decode().lower().encode().split()) if w]


def with_beginnings(words: set[bytes]) -> set[bytes]:
    """Whole words end in a blank, beginnings don't."""
    return {w + b" " for w in words} | {w[:n] for n in BEGINNINGS for w in words if len(w) > n}


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    parameters = zstd.ZstdCompressionParameters.from_level(
        LEVEL, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, write_checksum=False)
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstd.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()  # of the features, then the constant

    def distances(self) -> Memo:
        """Bytes that the toxic dictionary saves, by word."""
        toxic, ordinary = _compressor(self.ordinary + self.toxic), _compressor(self.ordinary)
        saved = lambda window: len(ordinary.compress(window)) - len(toxic.compress(window))
        return Memo(lambda word: saved(FRAME + word + b" "))


def features(text: bytes, distances: Memo) -> list[float]:
    """For each step of distance, the number of words at it: as a share and as a logarithm."""
    words = words_of(text)
    saved = np.fromiter(map(distances.__getitem__, words), np.int64)
    n = np.bincount(np.searchsorted(STEPS, saved, side="right"), minlength=len(STEPS) + 1)[1:]
    return [*(n / max(1, len(words)) ** 0.5), *np.log1p(n)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> tuple[float, ...]:
    """Weights and constant of a logistic curve, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return tuple(map(float, w))


def _word_counts(sample: DataFrame) -> DataFrame:
    """(word, toxic, ordinary, holders): passages of either kind that have the word, and toxic documents that do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ordinary, toxic, holders = Counter(), Counter(), Counter()
            for text, label in zip(texts(batch), batch.column("label").to_pylist(), strict=True):
                words, seen = words_of(text), set()
                for at in range(0, len(words), PASSAGE):
                    found = with_beginnings(set(words[at:at + PASSAGE]))
                    (toxic if label == 1 else ordinary).update(found)
                    seen |= found if label == 1 else set()
                holders.update(seen)
            words = list(ordinary.keys() | toxic.keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *[
                pa.array([c[w] for w in words], pa.int64()) for c in (toxic, ordinary, holders)]],
                names=["word", "toxic", "ordinary", "holders"])

    return sample.select("text", "label").mapInArrow(run, "word binary, toxic bigint, ordinary bigint, holders bigint") \
        .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "holders")])


def train(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", id_column: str = "doc_id",
          text_column: str = "text", most_labels: int = 20_000) -> Model:
    """Fill the dictionaries from one half of at most ``most_labels`` labelled documents, calibrate on the other."""
    chosen = training_sample(labels, id_column, label, most_labels)
    sample = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                    .join(F.broadcast(chosen), "id"), "toxicity-sample")  # at most most_labels ids
    half = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(2))
    first = sample.where(half == 0)
    passages = F.ceil((F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")) + 1) / PASSAGE)
    n = {r["label"] == 1: r["n"] for r in first.groupBy("label").agg(F.sum(passages).alias("n")).collect()}
    counts = stored(_word_counts(first), "toxicity-words")
    toxic, ordinary = n.get(True, 0), n.get(False, 0)
    share = (toxic + 1) / (toxic + ordinary + 2)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5)) - float(np.log(share / (1 - share)))
    both = F.col("toxic") + F.col("ordinary")
    evidence = F.col("toxic") * F.log(F.greatest("toxic", F.lit(1)) / (both * share)) \
        + F.col("ordinary") * F.log(F.greatest("ordinary", F.lit(1)) / (both * (1 - share)))
    telling = [bytes(r["word"]) for r in counts.where((F.col("holders") >= 3) & (odds > 2.0)).withColumn("evidence", evidence)
               .where(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(TOXIC_WORDS).collect()]
    common = [bytes(r["word"]) for r in counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word")
              .limit(ORDINARY_WORDS).collect()]
    toxic_words = set(telling)
    common = [w for w in common if toxic_words.isdisjoint([w, *[w[:n] for n in BEGINNINGS]])]
    model = Model(b"".join(FRAME + w for w in reversed(telling)) or FRAME, b"".join(FRAME + w for w in reversed(common)) or FRAME)
    rows = _features(sample.where(half == 1), model, "label int").toPandas()
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, 2 * len(STEPS))
    return Model(model.toxic, model.ordinary, fit_logistic(x, rows["label"].to_numpy(dtype=float)))


def _features(docs: DataFrame, model: Model, field: str) -> DataFrame:
    def rows(batch, distances):
        distances.trim()
        return {name: batch.column(name), "features": [features(t, distances) for t in texts(batch)]}

    name = field.split()[0]
    return map_texts(docs, {name: name, "text": "text"}, f"{field}, features array<double>", rows,
                     lambda: (kept_by_worker(("distances", model.toxic, model.ordinary), model.distances),))


def score(docs: DataFrame, model: Model, *, id_column: str = "doc_id", text_column: str = "text",
          threshold: float = 0.7) -> DataFrame:
    """(id, score, predicted): the probability that a document is toxic, and whether it reaches ``threshold``."""
    kind = docs.schema[id_column].dataType.simpleString()
    found = _features(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), model, f"id {kind}")
    total = F.lit(model.weights[-1])
    for k, w in enumerate(model.weights[:-1]):
        total = total + F.col("features")[k] * w
    return found.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-total))).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
