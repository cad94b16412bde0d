import math

import pytest
from pyspark.sql import functions as F

from callflow.operators import ml
from callflow.plans import ml as jobs
from support import assert_same_as_sql, table_dir


def _lines(spark, lines):
    return spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_parse_points(spark):
    df = _lines(spark, ["1,0.5,,2", "0,1,2,,", "x,1", "1,a"])
    got = [(r.label, r.features) for r in ml.points(df, delimiter=",").orderBy("line_no").collect()]
    assert got == [(1.0, [0.5, 0.0, 2.0]), (0.0, [1.0, 2.0])]


def test_score_pairs(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (1.0, 0.5), (0.0, 0.49), (0.0, 1.0)], "label double, prediction double")
    r = ml.score(pairs).collect()[0]
    assert (r.points, r.wrong, r.error) == (4, 2, 0.5)


def test_naive_bayes_against_counts(spark):
    df = _lines(spark, ["0 1 0 2", "0 3 1", "1 0 5 1", "1 0 1 0"])
    got = {r.label: (r.pi, r.theta) for r in ml.naive_bayes(ml.points(df)).collect()}
    n, k, d = 4, 2, 3
    s0, s1 = [4, 1, 2], [0, 6, 1]
    assert got[0.0][0] == pytest.approx(math.log(3) - math.log(n + k))
    assert got[0.0][1] == pytest.approx([math.log(x + 1) - math.log(sum(s0) + d) for x in s0])
    assert got[1.0][1] == pytest.approx([math.log(x + 1) - math.log(sum(s1) + d) for x in s1])


def test_naive_bayes_rejects_negative(spark):
    with pytest.raises(Exception):
        ml.naive_bayes(ml.points(_lines(spark, ["0 -1 2"]))).collect()


def test_split_is_stable_and_near_share(spark):
    base = table_dir("sf0.01")
    a = jobs.train_test_split(spark, base)
    b = jobs.train_test_split(spark, base).repartition(7)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where(F.col("part") == "train").count() / n
    assert abs(share - 0.8) <= 0.01 + 3 * math.sqrt(0.16 / n)


def test_separable_tree_has_zero_error(spark):
    lines = [f"{int(i % 2)} {i % 2 * 10 + (i % 7) * 0.1} {i % 5}" for i in range(400)]
    pts = ml.with_vectors(ml.points(_lines(spark, lines)))
    model = ml.tree_classifier(pts)
    assert ml.score(model.transform(pts)).collect()[0].wrong == 0


def test_report_quality(spark):
    r = jobs.tree_training_report(spark, table_dir("sf0.1")).collect()[0]
    assert r.depth <= 5 and r.num_nodes <= 63
    assert abs(r.n_train / (r.n_train + r.n_test) - 0.8) <= 0.02
    test = jobs.decision_tree_classifier(spark, table_dir("sf0.1")).where("part = 'test'")
    pos = test.agg(F.avg("label")).first()[0]
    assert r.test_error <= pos + 0.01


@pytest.mark.parametrize("name", ["labeled_points", "predict_and_score"])
def test_matches_sql(spark, name):
    base = table_dir("sf0.01")
    assert assert_same_as_sql(getattr(jobs, name)(spark, base), getattr(jobs, name.upper() + "_SQL"), base) > 0


def test_regression_tree_predicts_leaf_means(spark):
    rows = jobs.decision_tree_regressor(spark, table_dir("sf0.01"))
    leaves = rows.where("part = 'train'").groupBy("prediction").agg(F.avg("label").alias("mean")).collect()
    assert 2 < len(leaves) <= 2 ** jobs.MAX_DEPTH
    assert all(r.prediction == pytest.approx(r["mean"]) for r in leaves)
    assert rows.select("prediction").distinct().count() <= len(leaves)
