"""Log-probability of whole texts under a gated recurrent language model.

Tokens are lower-case words and an end for each document. Texts are first turned into blocks: word
codes and the block's own list of distinct words. Counting words and looking up their counts then moves
each word once for a block, not once for each use, so no word is hot however common it is.

The network (one GRU layer, numpy) predicts the most frequent tokens through a class-factored softmax of
``side`` classes with ``side`` members each; both grow with the corpus's distinct words (:func:`side_for`). One
output stands for all other words, which share its probability by their counts, unseen ones included. It is trained by truncated backpropagation through time: in each
round, every task runs through its own documents, all of them over the rounds, carrying the state from window to window, and the
tasks' weights are averaged. When scoring, the state likewise runs from the first word to the end.

Null texts count as empty: one token, the end. Repeated rows are scored alike. Without training
documents all counts are 0. Other columns are not read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import ended_words, slices, stored

HIDDEN = 16
END, RARE = 0, 1  # ids in the vocabulary; the most frequent words follow
WINDOW, LANES = 16, 256
LOG10 = float(np.log(10))


def side_for(kinds: int) -> int:
    """Classes, and members of each, for a corpus with so many distinct words: outputs grow with the root of their number."""
    return max(8, round(1.5 * kinds ** 0.25))


class Gru:
    """Weights of the network as one flat array, with a view for each part.

    States are arrays of lanes x ``HIDDEN``. They lie in memory feature by feature, and so do gates and logits: numpy
    then works on long runs, which takes a fraction of the time. In ``classes`` and ``members`` the last row is the bias.
    """

    def __init__(self, side: int, flat: np.ndarray | None = None):
        self.side = side
        shapes = {"inputs": (side * side, 3 * HIDDEN), "states": (HIDDEN, 3 * HIDDEN),
                  "classes": (HIDDEN + 1, side), "members": (side, HIDDEN + 1, side)}
        sizes = [int(np.prod(s)) for s in shapes.values()]
        self.flat = np.zeros(sum(sizes), dtype=np.float32) if flat is None else flat
        for (name, shape), part in zip(shapes.items(), np.split(self.flat, np.cumsum(sizes)[:-1]), strict=True):
            setattr(self, name, part.reshape(shape))

    @classmethod
    def start(cls, counts: np.ndarray) -> Gru:
        """Small random weights, and biases that give each token its frequency."""
        side = round(len(counts) ** 0.5)
        net, rng = cls(side), np.random.default_rng(17)
        net.inputs[:] = rng.normal(0, 0.3, net.inputs.shape)
        net.states[:] = rng.normal(0, 0.25, net.states.shape)
        share = (counts + 0.5).reshape(side, side)
        net.classes[-1] = np.log(share.sum(axis=1) / share.sum())
        net.members[:, -1] = np.log(share / share.sum(axis=1, keepdims=True))
        return net

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after tokens ``x``, and what the way back needs."""
        a, b = np.asfortranarray(self.inputs.take(x, axis=0)), (self.states.T @ h.T).T
        gates = a[:, :2 * HIDDEN]
        gates += b[:, :2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        old, new = b[:, 2 * HIDDEN:], a[:, 2 * HIDDEN:]
        new += reset * old
        np.tanh(new, out=new)
        return new + keep * (h - new), (h, reset, keep, old, new)

    def log_probability(self, h: np.ndarray, y: np.ndarray, grad: Gru | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of tokens ``y`` after states ``h``; with ``grad``, also its slope by ``h``.

        Where ``y`` is -1 there is no token, and both are 0.
        """
        kind = y // self.side
        order = np.argsort(kind.astype(np.uint16), kind="stable")  # by radix, since short; -1 comes last
        order = order[:np.count_nonzero(kind >= 0)]
        kind, member = kind[order], (y - kind * self.side)[order]
        edges = np.searchsorted(kind, np.arange(self.side + 1)).tolist()
        runs = [(k, slice(a, b)) for k, (a, b) in enumerate(itertools.pairwise(edges)) if a < b]
        own = np.ones((HIDDEN + 1, len(order)), dtype=h.dtype)
        own[:-1] = h.T.take(order, axis=1)
        by_class, by_member = self.classes.T @ own, np.empty((self.side, len(order)), dtype=h.dtype)
        for k, at in runs:
            np.matmul(self.members[k].T, own[:, at], out=by_member[:, at])
        out = np.zeros(len(y), dtype=h.dtype)
        out[order] = _log_softmax(by_class, kind, grad is not None) + _log_softmax(by_member, member, grad is not None)
        if grad is None:
            return out, None
        grad.classes += own @ by_class.T
        slope = self.classes[:-1] @ by_class
        for k, at in runs:
            grad.members[k] += own[:, at] @ by_member[:, at].T
            slope[:, at] += self.members[k, :-1] @ by_member[:, at]
        slopes = np.zeros((HIDDEN, len(y)), dtype=h.dtype)
        slopes[:, order] = slope
        return out, slopes.T

    def learn(self, x: np.ndarray, y: np.ndarray, h: np.ndarray, used: np.ndarray, grad: Gru) -> np.ndarray:
        """Add the slopes of one window (time x lanes) to ``grad`` and return the last state."""
        states, memory = [], []
        for t in range(len(x)):
            h, back = self.step(x[t], h)
            states.append(h.T)
            memory.append([m.T for m in back])
        flat = np.stack(states, axis=1).reshape(HIDDEN, -1).T
        slopes = self.log_probability(flat, np.where(used, y, -1).reshape(-1), grad)[1]
        slopes = np.ascontiguousarray(slopes.T.reshape(HIDDEN, *x.shape).transpose(1, 0, 2))  # time x features x lanes
        before, reset, keep, old, new = (np.stack(m) for m in zip(*memory, strict=True))
        by_new = (1 - keep) * (1 - new * new)
        by_old = by_new * reset
        back = np.concatenate([by_old * old * (1 - reset), (before - new) * keep * (1 - keep), by_old], axis=1)
        down = np.zeros_like(slopes[0])
        for slope, part, kept in zip(slopes[::-1], back[::-1], keep[::-1], strict=True):
            slope += down
            part.reshape(3, *slope.shape)[:] *= slope
            down = slope * kept + self.states @ part
        grad.states += (before @ back.transpose(0, 2, 1)).sum(axis=0)
        back[:, 2 * HIDDEN:] = by_new * slopes
        order = np.argsort(x.reshape(-1), kind="stable")
        tokens, parts = x.reshape(-1)[order], back.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order]
        first = np.flatnonzero(np.diff(tokens, prepend=-1))
        grad.inputs[tokens[first]] += np.add.reduceat(parts, first)
        return h


def _log_softmax(logits: np.ndarray, chosen: np.ndarray, slopes: bool) -> np.ndarray:
    """Log-probability of the chosen row in each column; with ``slopes``, ``logits`` then hold its slope by each of them."""
    columns = np.arange(len(chosen))
    logits -= logits.max(axis=0)
    out = logits[chosen, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if slopes:
        logits *= -1 / total
        logits[chosen, columns] += 1
    return out - np.log(total)


def train_on(net: Gru, stream: np.ndarray, rate: float = 0.01) -> None:
    """One pass over documents in a row (each ends with ``END``), in ``LANES`` lanes side by side."""
    length = -(-len(stream) // LANES)
    y = np.full(length * LANES, -1, dtype=np.int64)
    y[:len(stream)] = stream
    y = y.reshape(LANES, length).T
    x = np.concatenate([np.full((1, LANES), END), y[:-1]])  # a document begins after the end of another
    h = np.zeros((LANES, HIDDEN), dtype=np.float32, order="F")
    first, second, change, grad = np.zeros_like(net.flat), np.zeros_like(net.flat), np.empty_like(net.flat), Gru(net.side)
    for k, at in enumerate(range(0, length, WINDOW), 1):
        g, used = grad.flat, y[at:at + WINDOW] >= 0
        g[:] = 0
        h = net.learn(np.maximum(x[at:at + WINDOW], 0), np.maximum(y[at:at + WINDOW], 0), h, used, grad)
        g /= max(1, int(used.sum()))
        first += np.multiply(0.1, np.subtract(g, first, out=change), out=change)
        g *= g
        g -= second
        g *= 0.01
        second += g
        np.sqrt(np.divide(second, 1 - 0.99 ** k, out=change), out=change)
        change += 1e-6
        np.divide(first, change, out=change)
        change *= rate / (1 - 0.9 ** k)
        net.flat += change


def score_documents(net: Gru, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each document; ``tokens`` holds them in a row, ``sizes`` their lengths."""
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    out = np.zeros(len(sizes))
    for group in np.split(order, range(1024, len(order), 1024)):
        begin, length = starts[group], sizes[group]
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")  # documents longer than t
        h, x = np.zeros((len(group), HIDDEN), dtype=np.float32, order="F"), np.full(len(group), END)
        states, wanted, whose, held = [], [], [], 0
        for t, n in enumerate(active.tolist()):
            h, _ = net.step(x[:n], h[:n])
            x = tokens[begin[:n] + t]
            states.append(h)
            wanted.append(x)
            whose.append(group[:n])
            held += n
            if held >= 1 << 15 or t + 1 == len(active):
                found, _ = net.log_probability(np.concatenate(states), np.concatenate(wanted))
                out += np.bincount(np.concatenate(whose), weights=found, minlength=len(out))
                states, wanted, whose, held = [], [], [], 0
    return out


def _tokens(texts: pa.Array) -> pa.ListArray:
    """The lower-case words of each text, then an empty one: the end."""
    return ended_words(pc.ascii_lower(texts))


def _split_codes(codes: np.ndarray) -> bytes:
    """Low halves, then high halves: the latter are mostly 0 and compress to little."""
    return codes.astype("<u2").tobytes() + (codes >> 16).astype("<u2").tobytes()


def _join_codes(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(data, dtype="<u2").reshape(2, -1).astype(np.int64)
    return low + (high << 16)


def blocks_of(docs: DataFrame, id_column: str, text_column: str, held_out: Column) -> DataFrame:
    """Blocks of documents: codes of their tokens, and each distinct word with its count in training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            split = _tokens(batch.column("text"))
            found, sizes = split.flatten().dictionary_encode(), split.value_lengths().to_numpy()
            tokens, words = found.indices.to_numpy(), found.dictionary.cast(pa.binary())
            learned = ~np.array(batch.column("held_out").to_pylist(), dtype=bool)
            counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(words))
            row = {"block": [number], "learned": [learned], "sizes": [sizes],
                   "codes": [_split_codes(tokens)], "counts": [counts]}
            lists = {"ids": batch.column("id"), "words": words}
            yield pa.RecordBatch.from_arrays([pa.array(row[f.name], f.type) if f.name in row else pa.ListArray.from_arrays(
                [0, len(lists[f.name])], lists[f.name]).cast(f.type) for f in fields], schema=fields)
            number += 1

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"block bigint, ids array<{kind}>, learned array<boolean>, sizes array<bigint>, codes binary, "
              "words array<binary>, counts array<bigint>")
    fields = to_arrow_schema(_parse_datatype_string(schema))
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out")) \
        .mapInArrow(run, schema)


def train(blocks: DataFrame, top: list[tuple[bytes, int]], rest: int, side: int, *, rounds: int = 3) -> Gru:
    """Train on all training documents, whole, in ``rounds`` parts.

    ``top`` holds the vocabulary's words and their counts, ``rest`` is the count of all other words.
    """
    vocabulary = [b"", None, *[w for w, _ in top if w]]
    known, counts = dict(top), np.zeros(side * side)
    counts[:len(vocabulary)] = [known.get(word, 0) for word in vocabulary]
    counts[RARE] = rest

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array(vocabulary, pa.binary())
        for batch in batches:
            for row in range(batch.num_rows):
                learned, sizes, codes = (batch.column(c)[row].as_py() for c in ("learned", "sizes", "codes"))
                learned = np.array(learned)
                turn = np.cumsum(learned) - 1
                own = pc.index_in(batch.column("words")[row].values, ids).fill_null(RARE)
                tokens = own.to_numpy()[_join_codes(codes)]
                owner = np.repeat(np.where(learned, turn % rounds, -1), sizes)
                for k in range(rounds):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k]), pa.array([_split_codes(tokens[owner == k])])], names=["round", "tokens"])

    streams = stored(blocks.select("words", "learned", "sizes", "codes").mapInArrow(sample, "round bigint, tokens binary"),
                     "gru-training")
    net = Gru.start(counts)
    for k in range(rounds):
        weights = net.flat

        def fit(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, seen = Gru(side, weights.copy()), 0
            for batch in batches:
                for tokens in batch.column("tokens").to_pylist():
                    stream = _join_codes(tokens)
                    if len(stream):
                        train_on(own, stream)
                        seen += len(stream)
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(own.flat * np.float32(seen)).tobytes()])],
                                             names=["seen", "weights"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, total = 0, np.zeros_like(Gru(side).flat)
            for batch in batches:
                for n, part in zip(*(batch.column(c).to_pylist() for c in ("seen", "weights")), strict=True):
                    seen, total = seen + n, total + np.frombuffer(part, dtype=np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([total.tobytes()])], names=["seen", "weights"])

        schema = "seen bigint, weights binary"
        parts = streams.where(F.col("round") == k).mapInArrow(fit, schema).repartition(8).mapInArrow(add, schema).collect()
        seen = sum(p["seen"] for p in parts)  # eight sums, however many tasks trained
        if seen:
            total = sum(np.frombuffer(p["weights"], dtype=np.float32).astype(float) for p in parts)
            net = Gru(side, (total / seen).astype(np.float32))
    return net


def score_texts(docs: DataFrame, held_out: Column, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10-probability of each text; documents for which ``held_out`` holds are scored but not learned from.

    Returns the id, ``n_tokens`` (with the end), ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (under smoothed word frequencies) and ``score`` (under the network).
    """
    blocks = stored(blocks_of(docs, id_column, text_column, F.coalesce(held_out, F.lit(False))), "gru-blocks")
    counts = stored(blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.*").where("counts > 0")
                    .groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")), "gru-words")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    side = side_for(kinds)
    top = [(bytes(r["word"]), r["n"]) for r in counts.orderBy(F.desc(F.col("word") == F.lit(b"")), F.desc("n"), "word")
           .limit(side * side - 1).collect()]
    rest = total - sum(n for _, n in top)
    rest_kinds = kinds - len(top)
    weights = train(blocks, top, rest, side).flat
    ids = {word: k for k, word in enumerate([b"", None, *[w for w, _ in top if w]]) if word is not None}

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        net, row = Gru(side, weights), {c: left.column(c)[0] for c in ("codes", "sizes")}
        place, found = (right.column(c).to_numpy() for c in ("place", "n"))
        n = np.zeros(len(place), dtype=np.int64)
        n[place] = found
        known = np.full(len(place), RARE)
        known[place] = right.column("id").to_numpy()
        codes, sizes = _join_codes(row["codes"].as_py()), np.array(row["sizes"].as_py())
        starts = np.cumsum(sizes) - sizes
        base = np.log10(n + 1.0)
        own = np.where(known == RARE, np.log((n + 1.0) / (rest + rest_kinds + 1.0)), 0.0)
        sums = [np.add.reduceat(v[codes], starts) for v in (base, own, (n > 0).astype(np.int64))]
        return pa.table({
            "id": pa.concat_arrays([c.flatten() for c in left.column("ids").chunks]), "n_tokens": sizes, "n_known": sums[2],
            "train_tokens": np.full(len(sizes), total), "base_score": sums[0] - sizes * np.log10(total + kinds + 1.0),
            "score": (score_documents(net, known[codes], sizes) + sums[1]) / LOG10})

    words = blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("place", "word"))
    vocabulary = docs.sparkSession.createDataFrame([(bytearray(w), k) for w, k in ids.items()], "word binary, id int")
    looked_up = words.join(counts.join(F.broadcast(vocabulary), "word", "left"), "word", "left") \
        .select("of", "place", F.coalesce("n", F.lit(0)).alias("n"),  # some thousand words: the vocabulary grows with the root of their number
                F.when(F.col("word") == F.lit(b""), END).otherwise(F.coalesce("id", F.lit(RARE))).alias("id"))
    kind = docs.schema[id_column].dataType.simpleString()
    return blocks.select("block", "ids", "sizes", "codes").groupBy("block").cogroup(looked_up.groupBy("of")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double") \
        .withColumnRenamed("id", id_column)
