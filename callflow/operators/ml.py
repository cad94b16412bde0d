"""Labelled points, splits, trees and naive Bayes on Spark ML.

Points are parsed with built-in expressions; models are ``pyspark.ml``
estimators, which train with distributed aggregates. Naive Bayes parameters are
plain grouped sums, so they are computed directly.
"""

from __future__ import annotations

import functools

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callflow.functions.text import number, split_drop_trailing
from callflow.session import StepStore

SPLIT_SEED = 11
TRAIN_SHARE = 0.8


def parse_points(lines: DataFrame, delimiter: str = " ", line_col: str = "line",
                 keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``label`` and ``features`` (array<double>) of every line; an empty feature is 0.

    Trailing empty tokens are dropped, inner ones kept. Lines whose tokens are not
    numbers get an ``error``; :func:`points` keeps only the good ones.
    """
    toks = split_drop_trailing(F.col(line_col), delimiter)
    df = lines.select(*keep, toks.alias("_t"))
    label = number(F.get(F.col("_t"), 0), "double")
    feats = F.transform(F.slice(F.col("_t"), 2, F.greatest(F.size("_t") - 1, F.lit(0))),
                        lambda t: F.when(t == "", F.lit(0.0)).otherwise(number(t, "double")))
    bad = label.isNull() | ~F.forall(feats, lambda x: x.isNotNull())
    return df.select(*keep, label.alias("label"), feats.alias("features"),
                     F.when(bad, F.lit("not a number")).alias("error"))


def points(lines: DataFrame, delimiter: str = " ", line_col: str = "line",
           keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    return parse_points(lines, delimiter, line_col, keep).where(F.col("error").isNull()).drop("error")


def pad_features(pts: DataFrame) -> DataFrame:
    """Pad shorter feature arrays with zeros to the longest length, so vectors share one size."""
    d = pts.agg(F.max(F.size("features")).alias("d")).first()["d"] or 0
    padded = F.concat(F.col("features"), F.array_repeat(F.lit(0.0), F.lit(d) - F.size("features")))
    return pts.withColumn("features", padded)


def split_part(keys: list[str], seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """``train`` or ``test`` from a seeded hash of the point's key: the same on every run and layout."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def with_vectors(pts: DataFrame) -> DataFrame:
    return pts.withColumn("fv", array_to_vector("features"))


def tree_classifier(train: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = SPLIT_SEED):
    return DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed).fit(train)


def tree_regressor(train: DataFrame, max_depth: int = 5, max_bins: int = 100, seed: int = SPLIT_SEED):
    return DecisionTreeRegressor(featuresCol="fv", labelCol="label", impurity="variance", maxDepth=max_depth,
                                 maxBins=max_bins, seed=seed).fit(train)


def wrong(label: str | Column = "label", prediction: str | Column = "prediction") -> Column:
    """A point is wrong when prediction and label differ by 0.5 or more."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.abs(lab - pred) >= 0.5


def score(pairs: DataFrame) -> DataFrame:
    """One row: points, wrong, error = wrong / points."""
    return pairs.agg(F.count(F.lit(1)).alias("points"), F.count_if(wrong()).alias("wrong")) \
        .select("points", "wrong", F.try_divide(F.col("wrong").cast("double"), F.col("points")).alias("error"))


def naive_bayes(pts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes parameters per label: pi and theta (log scale).

    pi_c = ln(n_c + l) - ln(N + K l), theta_cj = ln(s_cj + l) - ln(s_c + d l), where
    shorter vectors count as zero-padded to the longest length d. A negative
    feature fails the job.
    """
    checked = pts.withColumn("_neg", F.exists("features", lambda x: x < 0))
    checked = checked.withColumn("_ok", F.when(F.col("_neg"), F.raise_error(F.lit("naive Bayes needs non-negative features")))
                                 .otherwise(F.lit(True)))
    cells = checked.where("_ok").select("label", F.posexplode("features").alias("j", "x"))
    per_j = cells.groupBy("label", "j").agg(F.sum("x").alias("s"))
    per_c = checked.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"), F.max(F.size("features")).alias("_d"))
    every = Window.partitionBy()  # one row per label: K rows
    per_c = per_c.select("label", "n_c", F.sum("n_c").over(every).alias("N"), F.count(F.lit(1)).over(every).alias("K"),
                         F.max("_d").over(every).alias("d"))
    grid = per_c.select("label", "n_c", "N", "K", "d", F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("j"))
    full = grid.join(per_j, ["label", "j"], "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    lam = F.lit(float(smoothing))
    g = full.groupBy("label", "n_c", "N", "K", "d").agg(
        F.sort_array(F.collect_list(F.struct("j", "s"))).alias("_js"), F.sum("s").alias("s_c"))
    pi = F.log(F.col("n_c") + lam) - F.log(F.col("N") + F.col("K") * lam)
    theta = F.transform("_js", lambda e: F.log(e["s"] + lam) - F.log(F.col("s_c") + F.col("d") * lam))
    return g.select("label", pi.alias("pi"), theta.alias("theta"))


def unseen_risk(pts: DataFrame, text: str = "line", folds: int = 3) -> DataFrame:
    """``risk`` (0 to 1) that a point has label 1, by boosted trees that learned from the other folds.

    Points of equal ``text`` share a fold, so no model has seen the points it scores. Where the other folds hold no points
    or one label only, the risk is their share of label 1 (0 without points).
    """
    pts = with_vectors(pts).withColumn("fold", F.pmod(F.xxhash64(text), F.lit(folds))) \
        .withColumn("churned", (F.col("label") == 1).cast("double"))
    sums = {r["fold"]: (r["n"], r["ones"]) for r in pts.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("churned").alias("ones")).collect()}
    scored = []
    for fold in range(folds):
        n, ones = (sum(v[k] for f, v in sums.items() if f != fold) for k in (0, 1))
        own = pts.where(F.col("fold") == fold)
        if 0 < ones < n:
            model = GBTClassifier(featuresCol="fv", labelCol="churned", maxDepth=4, maxIter=20, seed=SPLIT_SEED) \
                .fit(pts.where(F.col("fold") != fold))
            own = model.transform(own).withColumn("risk", vector_to_array("probability")[1])
        else:
            own = own.withColumn("risk", F.lit(ones / n if n else 0.0))
        scored.append(own.select("file_name", "line_no", "label", "risk"))
    return functools.reduce(DataFrame.union, scored)


def with_tenth(scored: DataFrame) -> DataFrame:
    """Add ``tenth``: 1 for the tenth of rows with the highest ``risk`` to 10; sizes differ by one at most.

    Rows are dealt out by ranges of risk, so each task numbers its own rows behind the number of rows in the ranges before.
    """
    order = [F.desc("risk"), F.col("file_name"), F.col("line_no")]
    ranges = StepStore(scored.sparkSession, "risk-ranges")(
        scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))  # one row for each range
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"),
                          F.sum("n").over(Window.partitionBy()).alias("all"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return ranges.join(F.broadcast(before), "range") \
        .withColumn("tenth", (F.floor(place * 10 / F.col("all")) + 1).cast("int")).drop("range", "before", "all")
