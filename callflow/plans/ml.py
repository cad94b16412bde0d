"""Churn model jobs over ``labeled_text``: points, split, trees, naive Bayes and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.operators import ml
from callflow.sources.tables import read_lines

MAX_DEPTH = 5
REGRESSION_BINS = 100
RULE_FEATURE = 4  # the complaints count: the fixed model predicts churn when it is at least 1

LABELED_POINTS_SQL = r"""
WITH t AS (SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
           FROM labeled_text WHERE line IS NOT NULL),
p AS (SELECT file_name, line_no, TRY_CAST(tok[1] AS DOUBLE) AS label,
             list_transform(tok[2:], lambda x: CASE WHEN x = '' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features
      FROM t)
SELECT file_name, line_no, label, features FROM p
WHERE label IS NOT NULL AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL)) IS NOT FALSE
"""

PREDICT_AND_SCORE_SQL = r"""
WITH t AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM labeled_text WHERE line IS NOT NULL),
p AS (SELECT TRY_CAST(tok[1] AS DOUBLE) AS label,
             list_transform(tok[2:], lambda x: CASE WHEN x = '' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features
      FROM t),
ok AS (SELECT label, CASE WHEN coalesce(features[5], 0) >= 1 THEN 1.0 ELSE 0.0 END AS prediction FROM p
       WHERE label IS NOT NULL AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL)) IS NOT FALSE)
SELECT count(*) AS points, count(*) FILTER (WHERE abs(label - prediction) >= 0.5) AS wrong,
       count(*) FILTER (WHERE abs(label - prediction) >= 0.5) / count(*) AS error
FROM ok
"""


def _points(spark: SparkSession, base: str) -> DataFrame:
    return ml.points(read_lines(spark, base, "labeled_text"))


def _split(spark: SparkSession, base: str) -> DataFrame:
    pts = ml.pad_features(_points(spark, base))
    return pts.withColumn("part", ml.split_part(["file_name", "line_no"]))


def labeled_points(spark: SparkSession, base: str) -> DataFrame:
    """Label and dense features of every numeric line; empty features are 0."""
    return _points(spark, base)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Each point's part, ``train`` (80%) or ``test``, from a seeded hash of its line."""
    return _points(spark, base).select("file_name", "line_no", ml.split_part(["file_name", "line_no"]).alias("part"))


def _fit_predict(spark: SparkSession, base: str, regression: bool):
    data = ml.with_vectors(_split(spark, base)).cache()
    train = data.where(F.col("part") == "train")
    model = (ml.tree_regressor(train, MAX_DEPTH, REGRESSION_BINS) if regression
             else ml.tree_classifier(train, MAX_DEPTH))
    pred = model.transform(data)
    return model, pred.select("file_name", "line_no", "part", "label", F.col("prediction").cast("double"))


def decision_tree_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 Gini tree trained on the train part; prediction for every point."""
    return _fit_predict(spark, base, regression=False)[1]


def decision_tree_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 variance regression tree with 100 bins trained on the train part; prediction for every point."""
    return _fit_predict(spark, base, regression=True)[1]


def naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes parameters (smoothing 1) over all points."""
    return ml.naive_bayes(_points(spark, base))


def predict_and_score(spark: SparkSession, base: str) -> DataFrame:
    """Points, wrong predictions and error of the fixed complaints rule."""
    pts = _points(spark, base)
    rule = F.when(F.coalesce(F.get(F.col("features"), RULE_FEATURE), F.lit(0.0)) >= 1, 1.0).otherwise(0.0)
    return ml.score(pts.select("label", rule.alias("prediction")))


def tree_training_report(spark: SparkSession, base: str) -> DataFrame:
    """Split sizes, tree depth and node count, and each split's own error, as one row."""
    model, pred = _fit_predict(spark, base, regression=False)
    report = pred.agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
        F.try_divide(F.count_if((F.col("part") == "train") & ml.wrong()).cast("double"),
                     F.count_if(F.col("part") == "train")).alias("train_error"),
        F.try_divide(F.count_if((F.col("part") == "test") & ml.wrong()).cast("double"),
                     F.count_if(F.col("part") == "test")).alias("test_error"),
    )
    return report.select("n_train", "n_test", F.lit(model.depth).cast("int").alias("depth"),
                         F.lit(model.numNodes).cast("int").alias("num_nodes"), "train_error", "test_error")


def churn_risk_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All points by churn risk in tenths, each scored by a model that never saw it."""
    lines = ml.points(read_lines(spark, base, "labeled_text"), keep=("file_name", "line_no", "line"))
    return ml.with_tenth(ml.unseen_risk(ml.pad_features(lines)))
