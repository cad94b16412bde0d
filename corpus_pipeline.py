"""From raw documents to token files: quality rules, near duplicates, benchmark leaks, mixing, token ids.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. :func:`run` stores every stage's rows and
hands them to the next; all but the last keep the columns of ``documents``. The stages treat null and
repeated rows as the operators in ``callflow.llm`` say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callflow.llm import decontaminate, jaccard, jobs, mixing, quality, token_files
from callflow.llm.common import stored
from callflow.session import work_path
from callflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the trees learn from the labels of the documents at hand."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, base_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.keep_one(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents sampled towards flatter shares of sources, languages and topics."""
    return mixing.sample_to_targets(docs, {"source": "source", "lang": "lang", "topic": jobs.topic()}, size=jobs.MIXTURE,
                                    rate_column=None)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token files of the documents, and each one's place and checksum as read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(docs, path, jobs.tokenizer_path())
    return token_files.digests(token_files.read_token_files(spark, path))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("mixing to target weights", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
