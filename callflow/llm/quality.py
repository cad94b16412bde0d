"""Quality rules: fixed limits first, then gradient-boosted trees over document statistics.

The trees are fitted on the driver from a bounded sample of labelled documents (their
statistics only, a few numbers each), flattened into numpy node arrays, and applied to
every document in Arrow batches. Chosen statistics are monotonic: more repetition or more
symbols can only lower a document's score.

Null texts count as empty; an empty text has no words and fails the fixed rules. Rows are
judged one by one, so repeated rows get equal results, and other columns don't matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import Memo, hash_memo, map_texts, texts, training_sample, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
FEATURES = ("words", "word_length", "symbols", "duplicate_lines", "repeated_words", "distinct_words",
            "capitals", "digits", "punctuation", "line_words", "ended_lines", "common_words")
#: -1: a higher value never raises the score; 0: free.
MONOTONIC = (0, 0, -1, -1, -1, 0, 0, 0, 0, 0, 0, 0)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)
NOT_DIGIT = bytes(c for c in range(256) if not 48 <= c <= 57)
NOT_MARK = bytes(c for c in range(256) if chr(c) not in "!?;:|")
CONTINUATION = bytes(range(128, 192))
BLANKS = b" \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes], memo: Memo, width: int = 5) -> int:
    """Words that lie in a window of ``width`` words which the text holds twice or more."""
    if len(words) <= width:
        return 0
    w = windows(word_hashes(words, memo), width)
    order = np.argsort(w, kind="stable")
    same = w[order[1:]] == w[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(w), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, dtype=np.int32)
    edge[:len(w)] += twice
    edge[width:width + len(w)] -= twice
    return int((np.cumsum(edge) > 0).sum())


def document_statistics(text: bytes, memo: Memo) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts that rules use and the statistics that trees use."""
    words = text.split()
    n = len(words)
    bare = text.translate(None, CONTINUATION + BLANKS)
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    chars = len(bare)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeated = repeated_words(words, memo)
    duplicates = len(lines) - len(set(lines))
    if not n:
        return (0, 0, symbols, 0, 0), (0.0,) * len(FEATURES)
    kinds = len(set(words))
    per_char = lambda drop: len(text.translate(None, drop)) / chars
    stats = (np.log1p(n), chars / n, symbols / n, duplicates / len(lines), repeated / n, kinds / n ** 0.8,
             per_char(NOT_CAPITAL), per_char(NOT_DIGIT), len(text.translate(None, NOT_MARK)) / n,
             np.log1p(n / len(lines)), sum(x.rstrip(BLANKS)[-1:] in b".!?" for x in lines) / len(lines),
             sum(map(words.count, (b"the", b"de", b"und", b"of", b"la"))) / n if n < 200 else
             len(re.findall(rb"(?<!\S)(?:the|de|und|of|la)(?!\S)", text)) / n)
    return (n, chars, symbols, duplicates, repeated), tuple(map(float, stats))


@dataclass
class Trees:
    """Boosted trees of equal depth as arrays: node ``i`` has children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; go right if the value is greater
    leaf: np.ndarray       # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a good document for each row of statistics."""
        depth = int(np.log2(self.leaf.shape[1]))
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: tuple[int, ...] = MONOTONIC, trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 5.0) -> Trees:
    """Fit log-loss boosted trees with histogram splits.

    A monotonic statistic splits only where the side that must not score higher doesn't, and
    both children inherit bounds from the middle of the split, so no later split breaks the order.
    With one label only, or no rows, every tree is flat and the score is the labels' rate.
    """
    inner, leaves = 2 ** depth - 1, 2 ** depth
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    code = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            at, (low, high), best = np.flatnonzero(node == i), bounds[i], (1e-9, None)
            g, h = slope[at], curve[at]
            value = lambda a, b: np.clip(a / (b + 1.0), low, high)
            gain = lambda a, b: 2 * a * value(a, b) - (b + 1.0) * value(a, b) ** 2
            for f, cut in enumerate(cuts):
                if not len(cut) or len(at) < 2 * least:
                    continue
                sums = [np.cumsum(np.bincount(code[f, at], weights=w, minlength=len(cut) + 1))[:-1]
                        for w in (g, h, np.ones(len(at)))]
                left, right = value(sums[0], sums[1]), value(g.sum() - sums[0], h.sum() - sums[1])
                ok = (sums[2] >= least) & (len(at) - sums[2] >= least) & (monotonic[f] * (right - left) >= 0)
                gains = np.where(ok, gain(sums[0], sums[1]) + gain(g.sum() - sums[0], h.sum() - sums[1])
                                 - gain(g.sum(), h.sum()), -np.inf)
                k = int(np.argmax(gains))
                if gains[k] > best[0]:
                    best = (gains[k], (f, k, (left[k] + right[k]) / 2))
            lower = upper = (low, high)
            if best[1]:
                f, k, middle = best[1]
                model.feature[t, i], model.threshold[t, i] = f, cuts[f][k]
                if monotonic[f]:
                    lower, upper = ((middle, high), (low, middle)) if monotonic[f] < 0 else ((low, middle), (middle, high))
            node[at] = 2 * i + 1 + (x[at, model.feature[t, i]] > model.threshold[t, i])
            bounds[2 * i + 1], bounds[2 * i + 2] = lower, upper
        for k in range(leaves):
            at = node == inner + k
            low, high = bounds[inner + k]
            model.leaf[t, k] = rate * np.clip(slope[at].sum() / (curve[at].sum() + 1.0), low, high)
        total += model.leaf[t, node - inner]
    return model


def _measured(docs: DataFrame, id_column: str, text_column: str, model: Trees | None, threshold: float) -> DataFrame:
    def rows(batch, memo):
        memo.trim()
        found = [document_statistics(t, memo) for t in texts(batch)]
        counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, len(COUNTS))
        x = np.array([s for _, s in found]).reshape(-1, len(FEATURES))
        out = {"id": batch.column("id"), **dict(zip(COUNTS, counts.T, strict=True))}
        if model is None:
            return out | {"statistics": list(x)}
        failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
        score = model.score(x)
        return out | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}

    kind = docs.schema[id_column].dataType.simpleString()
    more = "statistics array<double>" if model is None else "base_failed boolean, kept boolean, score double"
    schema = f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", " + more
    return map_texts(docs, {"id": id_column, "text": text_column}, schema, rows, lambda: (hash_memo(),)) \
        .withColumnRenamed("id", id_column)


def train(docs: DataFrame, labels: DataFrame, *, label: str = "quality", id_column: str = "doc_id",
          text_column: str = "text", most_labels: int = 20_000) -> Trees:
    """Fit the trees on at most ``most_labels`` labelled documents (1: good)."""
    sample = training_sample(labels, id_column, label, most_labels)
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(sample), "id")  # at most most_labels rows
    rows = _measured(known.select(F.struct("id", "label").alias("row"), "text"), "row", "text", None, 0.0).select("row.label", "statistics").toPandas()
    x = np.array(rows["statistics"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_trees(x, rows["label"].to_numpy(dtype=float))


def judge(docs: DataFrame, model: Trees, *, id_column: str = "doc_id", text_column: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """Counts, the fixed rules' verdict and the final one for every document.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated 5-word windows.
    ``kept``: false if ``base_failed``, else whether the trees' score reaches ``threshold``.
    """
    return _measured(docs, id_column, text_column, model, threshold)


def keep_good(docs: DataFrame, model: Trees, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns and without a shuffle."""
    import pyarrow as pa

    from callflow.llm.common import slices

    def run(batches):
        memo = hash_memo()
        for batch in slices(batches, text_column):
            memo.trim()
            found = [document_statistics(t, memo) for t in texts(batch, text_column)]
            good = model.score(np.array([s for _, s in found]).reshape(-1, len(FEATURES))) >= threshold
            failed = np.array([c[0] < 10 or 100 * c[4] > 20 * c[0] for c, _ in found], dtype=bool)
            yield batch.filter(pa.array(good & ~failed))

    return docs.mapInArrow(run, docs.schema)
