import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from callflow.llm import gru, jobs
from support import table_dir

SIDE = 12
VOCABULARY = SIDE * SIDE


def test_scores(spark):
    folder = table_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in tokens.items() if not held_out[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = jobs.text_log_probability(spark, folder).toPandas()
    assert len(rows) == len(texts)
    for r in rows.itertuples():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    fresh = rows[rows.held_out]
    assert fresh.score.sum() > fresh.base_score.sum()


def test_slopes_and_probabilities():
    rng = np.random.default_rng(0)
    net = gru.Gru(SIDE, gru.Gru.start(np.ones(VOCABULARY)).flat.astype(float))
    every = np.arange(VOCABULARY)
    state = np.repeat(rng.normal(size=(1, gru.HIDDEN)), VOCABULARY, axis=0)
    assert math.isclose(np.exp(net.log_probability(state, every)[0]).sum(), 1, rel_tol=1e-6)
    x, y = rng.integers(0, VOCABULARY, (2, 5, 4))
    used, h = rng.random((5, 4)) > 0.2, rng.normal(size=(4, gru.HIDDEN))

    def total(flat):
        own, state, out = gru.Gru(SIDE, flat), h, 0
        for t in range(5):
            state, _ = own.step(x[t], state)
            out += own.log_probability(state, y[t])[0][used[t]].sum()
        return out

    grad = gru.Gru(SIDE, np.zeros_like(net.flat))
    net.learn(x, y, h, used, grad)
    for k in rng.choice(np.flatnonzero(grad.flat), 100):
        step = np.zeros_like(net.flat)
        step[k] = 1e-5
        slope = (total(net.flat + step) - total(net.flat - step)) / 2e-5
        assert abs(slope - grad.flat[k]) < 1e-5 * max(1, abs(slope))


def test_states_lie_in_memory_feature_by_feature():
    """Training and scoring take far longer when numpy has to work on short rows."""
    net = gru.Gru.start(np.ones(VOCABULARY))
    h, back = net.step(np.arange(50), np.zeros((50, gru.HIDDEN), dtype=np.float32, order="F"))
    assert all(a.T.flags.c_contiguous for a in (h, *back))
    slopes = net.log_probability(h, np.arange(50), gru.Gru(SIDE))[1]
    assert slopes.T.flags.c_contiguous


def test_no_token_has_no_part():
    """Where a lane has no token, nothing is scored or learned."""
    net, h = gru.Gru.start(np.ones(VOCABULARY)), np.random.default_rng(2).normal(size=(6, gru.HIDDEN))
    y, live = np.array([5, -1, 40, 7, -1, 5]), [0, 2, 3, 5]
    all_of, some = gru.Gru(SIDE), gru.Gru(SIDE)
    (found, slopes), (wanted, wanted_slopes) = net.log_probability(h, y, all_of), net.log_probability(h[live], y[live], some)
    assert np.allclose(found[live], wanted) and np.allclose(slopes[live], wanted_slopes) and np.allclose(all_of.flat, some.flat)
    assert not found[[1, 4]].any() and not slopes[[1, 4]].any()


def test_white_space_and_case(spark):
    docs = spark.createDataFrame([(1, " A\u000bb\t\n"), (2, None), (3, " \r\n"), (4, "\u00c0\u00a0X\fa")], "doc_id int, text string")
    row = gru.blocks_of(docs.coalesce(1), "doc_id", "text", F.lit(False)).collect()
    words = [bytes(r.words[c]).decode() for r in row for c in gru._join_codes(bytes(r.codes))]
    assert words == ["a", "b", "", "", "", "\u00c0\u00a0x", "a", ""] and [n for r in row for n in r.sizes] == [3, 1, 1, 3]


def test_documents_scored_together_or_alone():
    rng = np.random.default_rng(1)
    net, sizes = gru.Gru.start(np.ones(VOCABULARY)), rng.integers(1, 60, 40)
    tokens = rng.integers(0, VOCABULARY, sizes.sum())
    alone = [gru.score_documents(net, t, np.array([len(t)]))[0] for t in np.split(tokens, np.cumsum(sizes)[:-1])]
    assert np.allclose(gru.score_documents(net, tokens, sizes), alone, rtol=1e-4)


def test_all_training_documents_are_learned_from(spark, monkeypatch):
    """Every word of every training document goes through training once; the vocabulary grows with the corpus."""
    seen = []
    rows = [(i, f"alpha beta w{i} gamma") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    blocks = gru.blocks_of(docs, "doc_id", "text", F.col("doc_id") % 5 == 0)
    monkeypatch.setattr(gru, "stored", lambda df, name: seen.append(df) or df)
    gru.train(blocks, [(b"", 40), (b"alpha", 40), (b"beta", 40), (b"gamma", 40)], 40, 8)
    parts = seen[0].collect()
    assert sum(len(p.tokens) for p in parts) == 4 * 40 * 5 and {p.round for p in parts} == {0, 1, 2}
    assert gru.side_for(10_000_000) > 2 * gru.side_for(100_000)


def test_odd_rows(odd_docs, no_docs):
    for held_out in (F.lit(False), F.lit(True), F.col("doc_id") > 5):
        rows = gru.score_texts(odd_docs, held_out).collect()
        assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    assert gru.score_texts(no_docs, F.lit(False)).count() == 0
