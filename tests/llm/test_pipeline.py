import corpus_pipeline
from callflow.llm.common import stored
from callflow.llm import decontaminate, jaccard
from support import table_dir


def test_stages(spark):
    folder = table_dir("sf0.01")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.schema.names == first.schema.names, name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.1 * kept[0]
    assert jaccard.similar_texts(docs).where("n_links > 0").count() == 0
    assert decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in last.collect()} == {r.doc_id for r in docs.collect()}
