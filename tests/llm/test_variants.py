import re
from collections import Counter

from callflow.llm import jobs, variants
from support import table_dir


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def plain_variants(counts, shortest=7, fewest=2, lead=10):
    """Form and root of each word, comparing it with all others that share all but one letter's place."""
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: set() for w in words}
    holes = {}
    for w in words:
        for k in range(len(w) + 1):
            for shape in {w[:k] + "*" + w[k + 1:], w[:k] + "*" + w[k:]}:
                holes.setdefault(shape, []).append(w)
    for group in holes.values():
        for a in group:
            near[a].update(b for b in group if one_apart(a, b))
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best is not None and words[best] >= lead * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def found(df):
    rows = df.collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_equals_all_pairs(spark):
    folder = table_dir("sf0.01")
    counts = Counter()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    want = plain_variants(counts)
    assert found(jobs.spelling_variants(spark, folder)) == want
    assert sum(v[3] for v in want.values()) > 100


def test_chains_ties_and_every_edit(spark):
    """Made-up counts: chains of forms, ties, and words with each letter of a base word deleted, replaced or doubled."""
    counts = {"separate": 50_000, "seperate": 4_000, "seperatte": 300, "seperattes": 20, "aaaaaaaaa": 2, "aaaaaaaaab": 20,
              "aaaaaaaaac": 20, "größeren": 100, "grösseren": 5, "grösßeren": 10, "einmal": 10 ** 6, "abcdefg": 1}
    for base in ("documentation", "evaluation", "transparenter"):
        counts[base] = 1000
        for k in range(len(base)):
            for typed in (base[:k] + base[k + 1:], base[:k] + "é" + base[k + 1:], base[:k] + "q" + base[k:]):
                counts[typed] = 2 + k
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = found(variants.spelling_variants(df))
    assert got == plain_variants(counts)
    assert got["seperattes"][:2] == ("seperatte", "separate") and got["aaaaaaaaa"][0] == "aaaaaaaaab"


def test_odd_rows(spark, odd_docs, no_docs):
    counts = {r.word: r.n for r in variants.count_words(odd_docs).collect()}
    assert counts["same"] == 10 and counts["long"] == 4000 and counts["four"] == 3 and counts["é"] == 1 and "" not in counts
    assert found(variants.spelling_variants(variants.count_words(odd_docs))) == {}
    assert variants.spelling_variants(variants.count_words(no_docs)).count() == 0
