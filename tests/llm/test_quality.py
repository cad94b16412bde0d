import re
from collections import Counter

import numpy as np
import pytest

from callflow.llm import jobs, quality
from callflow.llm.common import hash_memo
from support import table_dir


def counts(text):
    """The rules' counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    base = table_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = jobs.quality_rules(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_labels_of_documents_not_trained_on(spark):
    base = table_dir("sf0.1")
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.judge(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "kept").toPandas()
    good, bad = rows[rows.quality == 1].kept, rows[rows.quality == 0].kept
    assert good.mean() > 0.97 and bad.mean() < 0.15, (good.mean(), bad.mean())


def test_scores_are_monotonic():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.2 * rng.normal(size=3000) < 0.6).astype(float)
    model = quality.fit_trees(x, y, monotonic=(-1, 0, -1))
    grid = np.tile(rng.random((50, 1, 3)), (1, 40, 1))
    for f in (0, 2):
        probe = grid.copy()
        probe[:, :, f] = np.linspace(0, 1, 40)
        assert (np.diff(model.score(probe.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()
    assert ((model.score(x) > 0.5) == y).mean() > 0.85


@pytest.mark.parametrize("labels", ["true", "false", "quality = 1"])
def test_odd_rows(spark, odd_docs, no_docs, labels):
    known = spark.createDataFrame([(3, 1), (4, 0), (7, 1), (None, 1), (5, None)], "doc_id bigint, quality int").where(labels)
    model = quality.train(odd_docs, known)
    assert quality.judge(odd_docs, model).count() == odd_docs.count()
    assert quality.judge(no_docs, model).count() == 0
    kept = quality.keep_good(odd_docs, model)
    assert kept.columns == odd_docs.columns
    assert kept.count() == quality.judge(odd_docs, model).where("kept").count()


def test_windows_of_exactly_the_width():
    assert quality.document_statistics(b"a b c d e", hash_memo())[0][4] == 0
    assert quality.document_statistics(b"a a a a a a", hash_memo())[0][4] == 6
