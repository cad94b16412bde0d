"""CDR cells against a plain-Python decoder of the same records."""

from callflow.operators import cdr
from callflow.plans import cdr as jobs
from support import table_dir


def python_cells(rows):
    out = set()
    offsets = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        rec = bytes(r.record)
        off = offsets.get(r.file_name, 0)
        offsets[r.file_name] = off + len(rec) + 1
        tag = rec[:2].decode("latin-1")
        if tag not in cdr.TAGS:
            continue
        names, offs, widths, n_basic, total = cdr.layout(tag)
        if len(rec) < total:
            continue
        vals = [rec[o:o + w].decode("gbk", errors="replace") for o, w in zip(offs, widths)]
        f = dict(zip(names, vals))
        bill = tag in cdr.BILL_TAGS
        start = f["Show_time"] if bill else f["start_time"]
        callee = f["B_subno"] if tag in cdr.CALLEE_TAGS else ""
        key = "|".join([f["subno"], start, callee, tag, r.file_name, f"{off:09d}"])
        common = cdr.COMMON_FIELDS + (["acct_balance_b"] if bill else []) + ["xd_type"]
        cells = {"EventFormatType": tag, "Area": f["Switch_flag"], cdr.TAGS[tag][2]: "|".join(vals[n_basic:]),
                 "Common": "|".join(f[c] for c in common)}
        if n_basic:
            cells["CBE_Basic"] = "|".join(vals[:n_basic])
        out |= {(key, "Info", q, v) for q, v in cells.items()}
    return out


def test_cells_match_python_decoder(spark):
    base = table_dir("sf0.01")
    rows = spark.read.parquet(base + "/boss_cdr.parquet").collect()
    want = python_cells(rows)
    got = {(r.row_key, r.family, r.qualifier, r.value) for r in jobs.cdr_to_cells(spark, base).collect()}
    assert len(want) > 1000
    assert got == want, (len(got - want), len(want - got), sorted(got - want)[:2], sorted(want - got)[:2])
