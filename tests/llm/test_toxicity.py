from callflow.llm import jobs, toxicity
from support import table_dir


def test_held_out_labels(spark):
    folder = table_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() > 0.6  # about 150 toxic documents fill the dictionary
    assert rows[rows.toxic == 0].predicted.mean() < 0.01


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(10)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    for known in (labels, labels.where("toxic = 1"), labels.where("false")):
        model = toxicity.train(odd_docs, known)
        rows = toxicity.score(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert toxicity.score(no_docs, model).count() == 0
