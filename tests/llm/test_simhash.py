import re

import numpy as np
import xxhash

from callflow.llm import jobs, simhash
from support import table_dir


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Least id that chains of pairs within two bits reach, from all pairs."""
    ids = sorted(marks)
    x = np.array([marks[i] for i in ids], dtype=np.uint64)
    root = {}
    for i in ids:
        todo = [] if i in root else [i]
        while todo:
            k = todo.pop()
            if k not in root:
                root[k] = i
                todo += [ids[j] for j in np.flatnonzero(np.bitwise_count(x ^ np.uint64(marks[k])) <= 2)]
    return root


def check(df, rows):
    marks = {i: plain_fingerprint(t) for i, t in rows}
    root = plain_groups(marks)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in df.collect()}
    assert got == {i: (f"{marks[i]:016x}", root[i]) for i in marks}
    return sum(root[i] != i for i in marks)


def test_equals_all_pairs(spark):
    folder = table_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert check(jobs.fingerprint_groups(spark, folder), rows) > 10


def pairs(df):
    return {(r.a, r.b) for r in df.collect()}


def test_crowded_cells_lose_no_pair(spark, monkeypatch):
    """Made-up fingerprints that crowd a few cells: every grid finds the pairs that all pairs give."""
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 64, 4, dtype=np.uint64)
    made = [0, 1, 3, 7, 2 ** 64 - 1, 2 ** 63]
    for k in range(600):
        made.append(int(base[k % 4]))
        for bit in rng.integers(0, 64, k % 5).tolist():
            made[-1] ^= 1 << bit
    x = np.unique(np.array(made, dtype=np.uint64))
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= 2
    signed = x.view(np.int64).tolist()
    want = {(signed[i], signed[j]) for i, j in np.argwhere(near).tolist() if signed[i] < signed[j]}
    points = spark.createDataFrame([(int(v),) for v in x.view(np.int64)], "fingerprint bigint")
    for crowd in (2048, 20, 1):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        assert pairs(simhash.near_fingerprints(points)) == want
    assert len(want) > 300


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(1000))
    want = plain_fingerprint(text)
    for piece in (1, 7, 997, 998, 5000):
        monkeypatch.setattr(simhash, "PIECE", piece)
        assert simhash.fingerprint(text.encode()) == want


def test_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.fingerprint_groups(odd_docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(10), 4, 4])
    got = {r.doc_id: r.component_id for r in rows}
    assert got[0] == got[1] == got[2] == 0  # no words: fingerprint zero, linked to each other
    assert got[4] == 4 and simhash.fingerprint_groups(no_docs).count() == 0
    assert simhash.fingerprint_groups(odd_docs).columns == ["doc_id", "fingerprint", "component_id"]
