"""The ordered change fold against a brute-force model that keeps every version of every cell."""

import random

from callflow.operators import cells as kv

W = 1_000


def brute_force(cells, changes):
    versions = {}
    for k, f, q, t, v in cells:
        versions.setdefault((k, f, q), {})[t] = v
    decisions = {}

    def newest(key):
        vs = versions.get(key)
        if not vs:
            return None
        return vs[max(vs)]

    for c in sorted(changes, key=lambda c: c["seq"]):
        k, op = c["row_key"], c["op"]
        if op.startswith("check_"):
            cur = newest((k, c["check_family"], c["check_qualifier"]))
            ok = cur is None if c["expected"] is None else cur == c["expected"]
            decisions[c["seq"]] = ok
            if not ok:
                continue
            op = op[len("check_"):]
        if op == "put":
            versions.setdefault((k, c["family"], c["qualifier"]), {})[c["ts"] if c["ts"] is not None else W] = c["value"]
        elif op == "delete":
            for key in list(versions):
                if key[0] == k and (c["family"] is None or (key[1] == c["family"] and
                                                           (c["qualifier"] is None or key[2] == c["qualifier"]))):
                    del versions[key]
        elif op == "increment":
            cur = newest((k, c["family"], c["qualifier"]))
            base = int.from_bytes(cur, "big", signed=True) if cur is not None and len(cur) == 8 else 0
            n = (base + c["delta"]) & ((1 << 64) - 1)
            n = n - (1 << 64) if n >= (1 << 63) else n
            versions.setdefault((k, c["family"], c["qualifier"]), {})[W] = n.to_bytes(8, "big", signed=True)
    final = {key: (max(vs), vs[max(vs)]) for key, vs in versions.items() if vs}
    return final, decisions


def random_case(rng, n_rows=6, n_changes=60, ops=("put", "delete", "increment", "check_put", "check_delete")):
    fams, quals = ["f", "n"], ["a", "b"]
    vals = [b"x", b"y", (5).to_bytes(8, "big", signed=True), b""]
    cells = []
    for r in range(n_rows):
        for f in fams:
            for q in quals:
                for _ in range(rng.randint(0, 2)):
                    cells.append((f"r{r}", f, q, rng.choice([500, 900, 1000, 1500]), rng.choice(vals)))
    # equal (cell, ts) must hold equal values
    seen = {}
    cells = [c for c in cells if seen.setdefault(c[:4], c[4]) == c[4]]
    changes = []
    for seq in rng.sample(range(1000), n_changes):
        op = rng.choice(list(ops))
        c = dict(seq=seq, op=op, row_key=f"r{rng.randrange(n_rows)}", family=rng.choice(fams),
                 qualifier=rng.choice(quals), ts=rng.choice([None, 700, 1000, 2000]), value=rng.choice(vals),
                 delta=rng.randint(-3, 3), check_family=rng.choice(fams), check_qualifier=rng.choice(quals),
                 expected=rng.choice([None] + vals))
        if op in ("delete", "check_delete"):
            c["family"] = rng.choice([None, c["family"]])
            c["qualifier"] = None if c["family"] is None else rng.choice([None, c["qualifier"]])
        changes.append(c)
    return cells, changes


def test_fold_matches_brute_force(spark):
    rng = random.Random(5)
    all_cells, all_changes, wants, decisions = [], [], {}, {}
    for case in range(8):
        # Later cases have no guards, so their rows are folded cell by cell.
        plain = ("put", "increment", "delete") if case >= 5 else ("put", "delete", "increment", "check_put", "check_delete")
        cells, changes = random_case(rng, ops=plain)
        # one case per key space, so cases do not meet
        cells = [(f"c{case}{k}", f, q, t, v) for k, f, q, t, v in cells]
        for c in changes:
            c["row_key"] = f"c{case}{c['row_key']}"
            c["seq"] += 10_000 * case
        want, dec = brute_force(cells, changes)
        wants.update(want)
        decisions.update(dec)
        all_cells += cells
        all_changes += changes
    cdf = spark.createDataFrame(all_cells, kv.CELL_SCHEMA)
    schema = ("seq bigint, op string, row_key string, family string, qualifier string, ts bigint, value binary, "
              "delta bigint, check_family string, check_qualifier string, expected binary")
    chdf = spark.createDataFrame([tuple(c[k] for k in kv.CHANGE_COLUMNS) for c in all_changes], schema)
    new, dec = kv.apply_ordered(cdf, chdf, W)
    got = {(r.row_key, r.family, r.qualifier): (r.ts, bytes(r.value)) for r in new.collect()}
    assert got == wants
    assert {r.seq: r.applied for r in dec.collect()} == decisions
