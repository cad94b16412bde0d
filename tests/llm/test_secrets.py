import hashlib
import re

from callflow.llm import jobs, secrets
from support import table_dir

KINDS = {
    "assign": re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def base(text):
    spans = [(m.start(), list(KINDS).index(kind), f"{kind}:{m.start()}:{m.end()}") for kind, pattern in KINDS.items()
             for m in pattern.finditer(text or "") if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]]
    return [s for *_, s in sorted(spans)]


def test_base_equals_brute_force(spark):
    folder = table_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.secret_scan(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for r in rows:
        want = base(texts[r.doc_id])
        assert [sum(s.startswith(k) for s in want) for k in KINDS] == [r.n_assign, r.n_access, r.n_hex]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(",")) | {""}


def test_copied_values_are_told_from_live_ones(spark):
    # All keys are made up for this test.
    copied, own, shared, pasted = ("ghp_" + part * 10 for part in ("a1B2", "Zz9x", "Qq7w", "Mm3n"))
    rows = [(i, f"key {copied} end {i}", f"owner{i}") for i in range(7)] + [(9, f"key {own} and {own}", "owner9"), (10, None, None)]
    rows += [(20, f"one {shared}", "a"), (21, f"two {shared}", "b")]  # a live key in two sources
    rows += [(30 + i, f"same {own}x", f"copy{i}") for i in range(20)]  # copies of one document
    rows += [(100 + i, f"{i} {pasted}", "a") for i in range(101)]  # one owner, very many repositories
    got = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert [got[i].spans for i in range(7)] == [""] * 7 and got[0].n_copied == 1 and got[0].most_repositories == 7
    assert got[9].spans == "github:4:48,github:53:97" and got[9].n_live == 2
    assert got[10].spans == "" and got[10].n_live == 0
    assert got[20].spans == got[21].spans == "github:4:48"
    assert all(got[30 + i].spans == "github:5:50" for i in range(20))
    assert all(got[100 + i].n_copied == 1 and got[100 + i].spans == "" for i in range(101))


def test_odd_rows(odd_docs, no_docs):
    assert secrets.scan_secrets(odd_docs).count() == odd_docs.count()
    assert secrets.scan_secrets(no_docs).count() == 0
