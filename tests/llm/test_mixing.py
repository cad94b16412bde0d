import numpy as np

from callflow.llm import mixing


def test_raked_weights_meet_all_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{a}", f"l{b}", int(rng.integers(1, 5000))) for a in range(6) for b in range(4)]
    cells = spark.createDataFrame(rows, "key_0 string, key_1 string, tokens bigint")
    targets = [mixing.tempered(cells, "key_0", 0.5), mixing.tempered(cells, "key_1", 0.0)]
    got = mixing.rake(cells, targets, tolerance=1e-8).toPandas()
    for key, target in zip(("key_0", "key_1"), targets, strict=True):
        want = {r[key]: r["target"] for r in target.collect()}
        assert np.allclose(got.groupby(key).weight.sum(), [want[k] for k in sorted(want)], atol=1e-7)
    w, old = got.pivot(index="key_0", columns="key_1", values="weight"), got.pivot(index="key_0", columns="key_1", values="tokens")
    ratio = (w / old).to_numpy()  # fitting keeps the cells' odds: ratios are a product of two factors
    assert np.allclose(ratio / ratio[:1], (ratio / ratio[:1])[:, :1], rtol=1e-5)


def test_sample_has_the_target_shares(spark):
    rows = [(k, "word " * (1 + k % 7), "big" if k % 10 else "small", "x" if k % 3 else None) for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string")
    even = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "value string, target double")
    got = mixing.sample_to_targets(docs, {"source": "source", "lang": "lang"}, power=1.0, targets={"source": even}).toPandas()
    n = got.text.str.count("word").groupby([got.source, got.lang.fillna("-")]).sum()
    assert abs(n["big"].sum() / n.sum() - 0.5) < 0.03 and abs(n.xs("x", level=1).sum() / n.sum() - 2 / 3) < 0.03
    assert got.rate.max() == 1.0 and len(got) == got.doc_id.nunique()


def test_odd_rows(odd_docs, no_docs):
    by = {"source": "source", "lang": "lang"}
    got = mixing.sample_to_targets(odd_docs, by)
    assert got.columns == odd_docs.columns and 0 < got.count() <= odd_docs.count()  # "rate" is replaced
    assert mixing.sample_to_targets(no_docs, by).count() == 0


def test_a_rare_cell_does_not_set_the_size(spark):
    """A made-up corpus with a source of three documents: it stays whole, and the others meet the size and their targets."""
    rows = [(k, "word " * 10, "rare" if k < 3 else "big" if k % 4 else "small", "x") for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, rate string")
    got = mixing.sample_to_targets(docs, {"source": "source"}, power=0.5, size=0.6).toPandas()
    n = got.source.value_counts()
    assert n["rare"] == 3 and abs(len(got) - 0.6 * 20_000) < 700
    want = 0.6 * 20_000 * np.sqrt([15_000, 5_000]) / (np.sqrt(15_000) + np.sqrt(5_000) + np.sqrt(3))
    assert np.allclose([n["big"], n["small"]], np.minimum(want, [15_000, 5_000]), rtol=0.05)
    assert list(got.columns) == ["doc_id", "text", "source", "rate"] and got.rate.max() <= 1
    assert mixing.sample_to_targets(docs, {"source": "source"}, size=0.6, rate_column=None).columns == docs.columns
