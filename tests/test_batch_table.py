"""Tables written batch by batch: merged runs give the same rows in few folders."""

from pyspark.sql import functions as F

from callflow.streaming.common import BatchTable, every_row, latest, latest_by, sum_by


def write(spark, table, batch_id):
    df = spark.range(0, 5, 1, 1).select((F.col("id") * batch_id % 7).cast("string").alias("k"), F.lit(batch_id).cast("bigint").alias("v"))
    table.write(df, batch_id)


def test_reads_stay_small_and_equal(spark, scratch):
    plain = BatchTable(scratch + "/plain", "k string, v bigint")
    merged = {"sum": BatchTable(scratch + "/sum", "k string, v bigint", sum_by(["k"], ["v"])),
              "latest": BatchTable(scratch + "/latest", "k string, v bigint", latest_by(["k"], ["batch_id"])),
              "all": BatchTable(scratch + "/all", "k string, v bigint", every_row)}
    total = lambda df: sorted(map(tuple, df.groupBy("k").agg(F.sum("v")).collect()))
    newest = lambda df: sorted((r.k, r.v) for r in latest(df, ["k"], ["batch_id"]).collect())
    files = {}
    for n in range(51):
        for table in [plain, *merged.values()]:
            write(spark, table, n)
        if n in (7, 50):
            for upto in (None, n - 1):
                assert total(merged["sum"].read(spark, upto)) == total(merged["all"].read(spark, upto)) == total(plain.read(spark, upto))
                assert newest(merged["latest"].read(spark, upto)) == newest(plain.read(spark, upto))
        if n in (6, 50):
            files[n] = len(merged["latest"].read(spark).inputFiles())
    assert files == {6: 4, 50: 5}  # one file a run or single batch


def test_a_replayed_batch_changes_nothing(spark, scratch):
    table = BatchTable(scratch + "/t", "k string, v bigint", sum_by(["k"], ["v"]))
    for n in (0, 1, 2, 3, 3, 4, 4):
        write(spark, table, n)
    assert table.read(spark).agg(F.sum("v")).first()[0] == 5 * (1 + 2 + 3 + 4)
    assert table.read(spark, 2).agg(F.sum("v")).first()[0] == 5 * (1 + 2)
    assert table.batch(spark, 3).count() == 5
    assert BatchTable(scratch + "/none", "k string").read(spark).count() == 0
