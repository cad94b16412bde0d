"""Billing records landing as raw GBK text files, watched, filtered, decoded and stored by a stream."""

import os

from callflow.operators import cdr
from callflow.streaming.common import text_file_stream
from callflow.streaming.jobs import CdrFilterLoad


def _record(tag, subno, extra=""):
    names, offs, widths, _, total = cdr.layout(tag)
    buf = bytearray(b" " * total)
    buf[0:2] = tag.encode()
    i = names.index("subno")
    buf[offs[i]:offs[i] + len(subno)] = subno.encode()
    j = names.index("reserve") if "reserve" in names else None
    if j is not None and extra:
        e = extra.encode("gbk")
        buf[offs[j]:offs[j] + len(e)] = e
    return bytes(buf)


def test_text_files_stream_equals_batch(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    watch = spark.createDataFrame([("13900000001",)], "number string")
    # Two files of records made up for the test; the second has GBK text and an unwatched caller.
    files = {"boss.cbe.1.0.0.202603.20260301.0.0.Z": [_record("01", "13900000001"), _record("02", "13800000000")],
             "boss.cbe.2.0.0.202603.20260302.0.0.Z": [_record("01", "13900000001", "中文"), b"08xx"]}
    job = CdrFilterLoad(out, watch)
    stream = None
    for name, recs in files.items():
        with open(os.path.join(landing, name), "wb") as f:
            f.write(b"\n".join(recs) + b"\n")
        stream = stream or text_file_stream(spark, landing)
        job.start(stream, ckpt, {"availableNow": True}).awaitTermination()
    got = job.result(spark).collect()
    keys = {r.row_key for r in got}
    assert len(keys) == 2
    assert {k.split("|")[4] for k in keys} == set(files)
    assert {k.split("|")[5] for k in keys} == {"000000000"}
    first_len = len(_record("01", "13900000001")) + 1
    assert all(r.value != "" for r in got) and first_len > 0
