import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callflow.plans import io as jobs
from callflow.sources import io
from support import assert_same_as_sql, table_dir


def test_located_lines_from_files(spark, scratch):
    # Two small files made up for the test; the second holds GBK bytes.
    a = os.path.join(scratch, "a.txt")
    b = os.path.join(scratch, "b.txt")
    with open(a, "wb") as f:
        f.write(b"one\ntwo\nthree\n")
    with open(b, "wb") as f:
        f.write("中文\nx\n".encode("gbk"))
    with open(os.path.join(scratch, "c.txt._COPYING_"), "wb") as f:
        f.write(b"partial\n")
    rows = io.read_located_lines(spark, scratch).orderBy("file_name", "line_no").collect()
    got = [(r.file_name, r.line_no, r.byte_offset, bytes(r.raw)) for r in rows]
    assert got == [("a.txt", 0, 0, b"one"), ("a.txt", 1, 4, b"two"), ("a.txt", 2, 8, b"three"),
                   ("b.txt", 0, 0, "中文".encode("gbk")), ("b.txt", 1, 5, b"x")]


def test_dated_sink_appends_four_files(spark, scratch):
    base = table_dir("sf0.001")
    prefix = os.path.join(scratch, "hotel_")
    first = jobs.parquet_dated_sink(spark, base, prefix).count()
    jobs.parquet_dated_sink(spark, base, prefix)
    path = prefix + "20260305"
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) == 8
    assert spark.read.parquet(path).count() == 2 * first
    assert io.dated_path("p_", dt.datetime(2026, 3, 5, 1, tzinfo=dt.timezone.utc)) == "p_20260305"


def test_text_sink_writes(spark, scratch):
    out = os.path.join(scratch, "pairs")
    df = jobs.text_sink(spark, table_dir("sf0.001"), out)
    assert spark.read.text(out).count() == df.count() > 0


def test_connections(spark, scratch):
    base = table_dir("sf0.001")
    located = jobs.map_with_connection(spark, base)
    assert located.where(F.col("range_id").isNull()).count() == 0
    back = jobs.foreach_with_connection(spark, base, os.path.join(scratch, "sink"))
    assert back.count() == spark.read.parquet(os.path.join(base, "hotel_lines.parquet")).count()


@pytest.mark.parametrize("name", ["parquet_dated_sink", "text_sink", "parquet_project_strings"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0


def test_jdbc_reader_needs_a_driver(spark):
    with pytest.raises(Exception):
        io.read_jdbc(spark, "jdbc:nosuchdb:x", "t", "id", 0, 10, 2).schema


def test_files_of_one_name_are_located_apart(spark, scratch):
    for folder in "ab":
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/x.txt", "w") as f:
            f.write("one\ntwo\n")
    got = io.read_located_lines(spark, scratch + "/*").collect()
    assert sorted((r.line_no, r.byte_offset) for r in got) == [(0, 0), (0, 0), (1, 4), (1, 4)]
