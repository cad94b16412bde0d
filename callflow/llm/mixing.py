"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts are summed up by cell (one value of each dimension, such as source, language and topic). The
cells' weights are then scaled to each dimension's target shares in turn, again and again, until all
shares hold at once. A cell's rate is its fitted weight by its tokens; a document is kept with its cell's probability, decided
by a hash of its id.

How much stays is a choice. Without ``size``, the targets hold exactly, and the rarest cell, at rate 1, sets the size of the
sample. With ``size``, a share of all tokens, values too rare for their target are kept whole, and all others share
what is left in the proportions of their targets.

Everything is DataFrame and SQL functions. A dominant source is one number in each task before the
shuffle, and the cells, not the documents, go through the rounds.

Null values of a dimension are a value of their own; null texts have no tokens, and a cell without tokens
keeps its documents. Values without a target, or with target 0, are left out. Rows that repeat an id are kept
or left out together. An empty table gives an empty one. Other columns are returned as they are.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import stored
from callflow.session import StepStore

NULL = "\0null"


def word_count(text: str = "text") -> Column:
    """Number of words between white space, as a measure of tokens."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _keys(dimensions: dict[str, Column | str]) -> list[Column]:
    return [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL)).alias(f"key_{k}")
            for k, c in enumerate(dimensions.values())]


def token_cells(docs: DataFrame, dimensions: dict[str, Column | str], text_column: str = "text") -> DataFrame:
    """(key_0, key_1, ..., tokens): the corpus summed up by cell."""
    keys = [f"key_{k}" for k in range(len(dimensions))]
    return stored(docs.select(*_keys(dimensions), word_count(text_column).alias("tokens"))
                  .groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mixing-cells")


def tempered(cells: DataFrame, key: str, power: float) -> DataFrame:
    """Target shares (key, target) proportional to each value's tokens to the given power; below 1 flattens."""
    sums = cells.groupBy(key).agg(F.pow(F.sum("tokens"), power).alias("target"))
    total = sums.agg(F.sum("target").alias("all"))
    return sums.join(F.broadcast(total), how="cross").select(key, (F.col("target") / F.col("all")).alias("target"))  # one row


def reachable(cells: DataFrame, key: str, target: str, size: float) -> DataFrame:
    """Targets in tokens (``key``, ``target``, ``whole``) that sum to ``size``.

    Values with fewer tokens than their share are ``whole``: their target is what they have, and the other values
    share the rest. Only single numbers reach the driver.
    """
    values = stored(cells.groupBy(key).agg(F.sum("tokens").cast("double").alias("total"), F.first(target).alias("share")),
                    "mixing-values")
    scale, before = size / (values.agg(F.sum("share")).first()[0] or 1.0), None
    while scale != before:  # ends: each pass makes at least one more value whole
        before, whole = scale, F.col("share") * scale >= F.col("total")
        held, rest = values.agg(F.sum(F.when(whole, F.col("total"))), F.sum(F.when(~whole, F.col("share")))).first()
        scale = (size - (held or 0.0)) / rest if rest else scale
    whole = F.col("share") * scale >= F.col("total")
    return values.select(key, F.when(whole, F.col("total")).otherwise(F.col("share") * scale).alias(target), whole.alias("whole"))


def rake(cells: DataFrame, targets: list[DataFrame], tolerance: float | None = None, most_rounds: int = 100,
         size: float | None = None) -> DataFrame:
    """Cells with ``weight`` fitted to the targets (``key_k``, ``target``) of each dimension.

    The weights sum to 1. They are fitted when no weight changes by a factor farther than ``tolerance`` (0.0001) from 1
    in a round. With ``size``, they sum to that share of all tokens, and none exceeds its cell's tokens: cells of values too rare
    for their target stay whole, and the others are fitted to what these leave, until less than ``tolerance`` (0.001)
    of all weight moves in a round. Targets that contradict each other, or demand tokens of cells that don't exist, have
    no exact solution; ``most_rounds`` ends these.
    """
    step = StepStore(cells.sparkSession, "mixing-rounds")
    keys = [f"key_{k}" for k in range(len(targets))]
    tolerance = tolerance or (1e-4 if size is None else 1e-3)
    for k, target in enumerate(targets):
        cells = cells.join(target.select(f"key_{k}", F.col("target").alias(f"target_{k}")), f"key_{k}")
    cells = step(cells.where("tokens > 0").where(functools.reduce(Column.__and__, [F.col(f"target_{k}") > 0 for k in range(len(keys))]))
                 .withColumn("weight", F.col("tokens").cast("double")).withColumn("whole", F.lit(False)))
    most = F.lit(float("inf"))
    if size is not None:
        most, tokens = F.col("tokens").cast("double"), size * (cells.agg(F.sum("tokens")).first()[0] or 0)
        for k, key in enumerate(keys):
            wanted = reachable(cells, key, f"target_{k}", tokens).withColumnRenamed("whole", "own")
            cells = cells.drop(f"target_{k}").join(wanted, key).withColumn("whole", F.col("whole") | F.col("own")).drop("own")
        cells = step(cells)
    for _ in range(most_rounds):
        cells = cells.withColumn("before", F.col("weight"))
        for k, key in enumerate(keys):
            sums = cells.groupBy(key).agg(F.sum(F.when(F.col("whole"), F.col("weight")).otherwise(0.0)).alias("held"),
                                          F.sum(F.when(F.col("whole"), 0.0).otherwise(F.col("weight"))).alias("free"))
            target = F.col(f"target_{k}")  # a tenth is left to the others even where whole cells take all of it
            fitted = F.least(F.col("weight") * F.greatest(target - F.col("held"), target / 10) / F.col("free"), most)
            cells = cells.join(sums, key).withColumn("weight", F.when(F.col("whole"), F.col("weight")).otherwise(fitted)) \
                .drop("held", "free")
        cells = step(cells)
        moved = F.max(F.abs(F.log(F.col("weight") / F.col("before")))) if size is None \
            else F.sum(F.abs(F.col("weight") - F.col("before"))) / F.sum("weight")
        if (cells.agg(moved).first()[0] or 0.0) <= tolerance:
            break
    return cells.select(*keys, "tokens", "weight")


def sample_to_targets(docs: DataFrame, dimensions: dict[str, Column | str], *, power: float = 0.8,
                      targets: dict[str, DataFrame] | None = None, size: float | None = None, id_column: str = "doc_id",
                      text_column: str = "text", rate_column: str | None = "rate", seed: int = 0) -> DataFrame:
    """Sample documents so that their tokens have the target shares in every dimension.

    ``targets`` gives (value, target) for a dimension by name; the others get their present shares
    :func:`tempered` by ``power``. Adds ``rate_column``, each document's probability, in place of a column of that name.
    """
    cells = token_cells(docs, dimensions, text_column)
    wanted = [targets[name].select(F.coalesce(F.col("value").cast("string"), F.lit(NULL)).alias(f"key_{k}"), "target")
              if targets and name in targets else tempered(cells, f"key_{k}", power) for k, name in enumerate(dimensions)]
    fitted = rake(cells, wanted, size=size).withColumn("ratio", F.col("weight") / F.col("tokens"))
    largest = 1.0 if size is not None else fitted.agg(F.max("ratio")).first()[0] or 1.0
    keys = [f"key_{k}" for k in range(len(dimensions))]
    rates = fitted.select(*keys, (F.col("ratio") / largest).alias("rate")) \
        .union(cells.where("tokens = 0").select(*keys, F.lit(1.0)))
    chance = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11) / float(1 << 53)
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c != rate_column]
    if rate_column is not None:
        columns.append(F.col("cell_rate").alias(rate_column))
    numbered = docs.select(F.struct("*").alias("doc"), *_keys(dimensions), chance.alias("chance"))
    return numbered.join(rates.withColumnRenamed("rate", "cell_rate"), keys).where("chance < cell_rate").select(*columns)
