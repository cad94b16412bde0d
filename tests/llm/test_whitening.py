import math

import numpy as np
import pytest

from callflow.llm import jobs, whitening
from support import table_dir


def check(df, vectors):
    """Compare with numpy's eigenvectors over the distinct quantised vectors of ``vectors`` (id, list)."""
    usable = [(i, [math.floor(256 * float(np.float32(e))) for e in v]) for i, v in vectors
              if v is not None and all(e is not None and math.isfinite(e) for e in v)]
    fit = np.array(sorted({tuple(v) for _, v in usable}), dtype=float)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    rows = df.collect()
    assert len(rows) == 4 * len(usable)
    got = {(r.vec_id, r.component): r for r in rows}
    sign = {}
    for i, v in usable:
        deviation = sum((n * e - int(s)) ** 2 for e, s in zip(v, sums))
        for k in range(4):
            r = got[i, k + 1]
            want = (np.array(v) - sums / n) @ axes[:, k] / math.sqrt(values[k])
            sign.setdefault(k, math.copysign(1, want * r.whitened))
            assert r.whitened == pytest.approx(sign[k] * want, rel=1e-8, abs=1e-9)
            assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
            assert r.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-10)


def test_equals_eigenvectors(spark):
    folder = table_dir("sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check(jobs.whitened_vectors(spark, folder), rows)


def test_nearly_dependent_columns_and_repeats(spark):
    """Made-up vectors: one column nearly copies another, a third of the rows are equal, some cannot be used."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 1]
    x[:, 5] = x[:, 0] + rng.normal(size=300) * 0.01
    x[100:200] = x[100]
    rows = [(k, [float(np.float32(e)) for e in v]) for k, v in enumerate(x)]
    rows += [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5)]
    check(whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")), rows)


def test_few_or_extreme_vectors(spark):
    def found(rows):
        df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string, n string")
        return whitening.whiten_vectors(df).collect()

    assert found([]) == [] and found([(1, None, "", "")]) == [] and found([(1, [], "", "")]) == []
    one = found([(1, [0.5, 0.25, 3.0], "", ""), (1, [0.5, 0.25, 3.0], "", "")])
    assert len(one) == 6 and all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, None, 0) for r in one)
    two = found([(1, [0.0, 0.0], "a", "b"), (2, [1.0], "a", "b")])  # a short vector is filled up with zeros
    assert [(r.vec_id, r.component, r.deviation) for r in two] == [(1, 1, 65536), (1, 2, 65536), (2, 1, 65536), (2, 2, 65536)]
    assert [abs(r.whitened) if r.component == 1 else r.whitened for r in two] == pytest.approx([1, None, 1, None])
    large = found([(1, [1e300, 1.0], "a", "b"), (2, [-1e9, 2.0], "a", "b"), (3, [2e9, 2.0], "a", "b")])
    assert {r.deviation for r in large} == {None} and all(r.n == 3 for r in large)
