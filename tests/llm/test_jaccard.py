import random
import re

import numpy as np
import pytest

from callflow.llm import jaccard, jobs
from support import table_dir


def brute_force(rows, threshold=0.8):
    """Class and number of links of each document, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    ids = sorted(sets)
    links = {i: [j for j in ids if i != j and sets[i] and sets[j]
                 and min(len(sets[i]), len(sets[j])) >= threshold * max(len(sets[i]), len(sets[j]))
                 and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in ids}
    root = {}
    for i in ids:
        todo = [i] if i not in root else []
        while todo:
            k = todo.pop()
            if k not in root:
                root[k] = i
                todo += links[k]
    return {i: (root[i], len(links[i])) for i in ids}


def found(df):
    return {r.doc_id: (r.class_id, r.n_links) for r in df.collect()}


def test_equals_all_pairs(spark):
    folder = table_dir("sf0.01")
    want = brute_force([(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()])
    got = found(jobs.near_duplicates(spark, folder))
    assert got == want
    assert sum(n > 0 for _, n in got.values()) > 20


@pytest.mark.parametrize("block", [256, 7])
def test_a_large_group_of_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)
    rng = random.Random(5)
    words = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(60):  # copies with up to six changed words: some pairs are similar enough, some are not
        text = words.copy()
        for _ in range(i % 7):
            text[rng.randrange(120)] = f"x{rng.random()}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, rows[3][1]) for i in range(20)]  # exact copies
    rows += [(200 + i, " ".join(rng.sample(words, 60))) for i in range(30)]
    got = found(jaccard.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert got == brute_force(rows)


def test_a_group_whose_original_has_the_greatest_id(spark):
    def text(*changed):
        return " ".join(f"x{k}" if k in changed else f"w{k}" for k in range(100))

    rows = [(1, text(20, 30)), (2, text(50)), (3, text(70)), (9, text())]  # 1 is similar to 9 only
    got = found(jaccard.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert got == brute_force(rows) == {1: (1, 1), 2: (1, 2), 3: (1, 2), 9: (1, 3)}


def test_repeated_rows_count_once(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(5, text), (5, text), (6, text + " more")]
    assert found(jaccard.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))) == {5: (5, 1), 6: (5, 1)}


def test_pruning_keeps_what_may_be_similar():
    checks = jaccard.pruning(0.8)
    assert [n for n, _ in checks][-1] == jaccard.HASHES and all(0 < m < 0.8 * n for n, m in checks)
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2 ** 32, (1, jaccard.HASHES), dtype=np.uint32)
    near, far = np.repeat(a, 200, axis=0), np.repeat(a, 200, axis=0)
    for rows, similarity in ((near, 0.8), (far, 0.3)):
        change = rng.random(rows.shape) > similarity
        rows[change] = rng.integers(0, 2 ** 32, change.sum(), dtype=np.uint32)
    assert jaccard.candidates(a, near, checks).all() and not jaccard.candidates(a, far, checks).any()


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 55), (70, 70)]
    got = {r.node: r.root for r in jaccard.components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {**{k: 1 for k in range(1, 41)}, 50: 50, 55: 50, 60: 50}


def test_odd_rows(odd_docs, no_docs):
    got = jaccard.similar_texts(odd_docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(10))
    assert all(r.class_id == r.doc_id and r.n_links == 0 for r in got)
    assert jaccard.similar_texts(no_docs).count() == 0
    kept = jaccard.keep_one(odd_docs)
    assert kept.count() == odd_docs.count() and set(kept.columns) == set(odd_docs.columns)
