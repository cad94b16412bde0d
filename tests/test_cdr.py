import pytest
from pyspark.sql import functions as F

from callflow.operators import cdr
from callflow.plans import cdr as jobs
from support import assert_same_as_sql, table_dir


def build(tag, values=None, legacy=False, cut=0):
    """Encode a record of the tag's layout from field values (GBK, space padded)."""
    names, offs, widths, _, total = cdr.layout(tag, legacy)
    buf = bytearray(b" " * total)
    for n, o, w in zip(names, offs, widths):
        v = (values or {}).get(n, "")
        b = v.encode("gbk")[:w]
        buf[o:o + len(b)] = b
    buf[0:2] = tag.encode()
    return bytes(buf[: total - cut]) if cut else bytes(buf)


def _records(spark, recs, name="boss.cbe.0000000007.0.0.202603.20260301.0000.0.Z"):
    return spark.createDataFrame([(name, i, r) for i, r in enumerate(recs)], "file_name string, line_no bigint, record binary")


def test_every_tag_round_trips(spark):
    recs = [build(t, {"subno": "13900000001", "xd_type": "1", "Show_time": "20260301000000"}) for t in cdr.TAGS]
    out = cdr.decode(_records(spark, recs)).collect()
    assert sorted(r.tag for r in out) == sorted(cdr.TAGS)
    for r in out:
        names, _, widths, _, _ = cdr.layout(r.tag)
        assert list(r.fields.keys()) == names or set(r.fields.keys()) == set(names)
        assert r.fields["subno"].rstrip() == "13900000001"
        assert all(len(r.fields[n]) == w for n, w in zip(names, widths) if n not in ("reserve", "dis_code"))


def test_layout_lengths():
    want = {"01": 1080, "02": 1027, "03": 1101, "04": 1008, "05": 1085, "06": 298, "07": 303,
            "11": 1088, "12": 987, "13": 1074, "15": 1045}
    assert {t: cdr.layout(t)[4] for t in cdr.TAGS} == want
    assert cdr.layout("01", legacy=True)[4] == 1016


def test_gbk_and_rejects(spark):
    good = build("01", {"subno": "13900000001", "reserve": "中文保留"})
    # A two-byte GBK character cut by the end of the 32-byte dis_code field of the voice section.
    names, offs, widths, _, _ = cdr.layout("01")
    i = names.index("dis_code")
    cutrec = bytearray(build("01"))
    cutrec[offs[i] + widths[i] - 1: offs[i] + widths[i] + 1] = "中".encode("gbk")
    bad = [b"08" + b" " * 1200, b"xx" + b" " * 1200, build("02", cut=5)]
    df = _records(spark, [good, bytes(cutrec)] + bad)
    out = {r.line_no: r for r in cdr.decode(df).collect()}
    assert out[0].fields["reserve"].startswith("中文保留")
    assert out[1].fields["dis_code"].endswith("�")
    reasons = sorted(r.error.split(":")[0] for r in cdr.rejected(df).collect())
    assert reasons == ["short record", "unknown tag 08", "unknown tag xx"]


def test_cells_and_key(spark):
    rec = build("01", {"subno": "139", "start_time": "20260301000000", "B_subno": "138", "Switch_flag": "07"})
    bill = build("06", {"subno": "139", "Show_time": "20260302000000", "acct_balance_b": "12"})
    df = _records(spark, [rec, bill])
    cells = {(r.row_key.split("|")[3], r.qualifier): r for r in jobs._cells(df).collect()}
    key = cells[("01", "Area")].row_key.split("|")
    assert key[0].rstrip() == "139" and key[2].rstrip() == "138" and key[5] == "000000000"
    assert cells[("06", "Area")].row_key.split("|")[5] == f"{len(rec) + 1:09d}"
    assert cells[("06", "Area")].row_key.split("|")[2] == ""
    assert ("06", "CBE_Basic") not in cells and ("01", "CBE_Basic") in cells
    assert cells[("01", "Area")].value == "07"
    assert cells[("06", "Common")].value.split("|")[-2].rstrip() == "12"


def test_duplicate_runs(spark):
    recs = [build("01", {"subno": s, "start_time": "20260301000000"}) for s in ("A", "A", "B", "A")]
    out = cdr.duplicate_sequence(cdr.decode_values(_records(spark, recs))).orderBy("line_no").collect()
    assert [r.run_index for r in out] == [0, 1, 0, 0]
    assert [r.seq_no for r in out] == [0, 1, 2, 3]
    assert out[1].row_key.split("|")[2:] == ["0001", "0000000007", "000000001"]


@pytest.mark.parametrize("name", ["text_scan_located", "cdr_month_routing", "cdr_number_filter",
                                  "delimited_cdr_filter"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0


def test_jobs_run(spark):
    base = table_dir("sf0.01")
    cells = jobs.cdr_to_cells(spark, base)
    assert cells.count() == cells.select("row_key", "qualifier").distinct().count() > 0
    assert jobs.cdr_month_table_load(spark, base).where(F.col("table_name").isNull()).count() == 0
    assert jobs.cdr_duplicate_sequence(spark, base).count() == jobs.cdr_decode(spark, base).count()
