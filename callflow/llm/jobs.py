"""The text operators applied to a folder of tables: ``job(spark, base_dir)``.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) are Parquet tables in ``base_dir``. Every job reads all rows and
whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.llm import (
    decontaminate, extraction, gru, jaccard, licenses, mixing, quality, secrets, simhash, token_files, toxicity, variants, whitening)
from callflow.llm.common import remainder_of_id
from callflow.session import work_path
from callflow.sources.tables import read_table

#: Share of all tokens that a mixture keeps at most.
MIXTURE = 0.8
#: Tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in each document."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's near-duplicate class and number of links, at five-word shingles and similarity 0.8."""
    return jaccard.similar_texts(read_table(spark, base_dir, "documents"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document; a document counts as a repository, its source as the owner."""
    return secrets.scan_secrets(read_table(spark, base_dir, "documents"))


def token_ids(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write all documents as Huffman-coded token files and return each one's place and checksum from them."""
    path = path or work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path())
    return token_files.digests(token_files.read_token_files(spark, path))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    return quality.judge(docs, quality.train(docs, read_table(spark, base_dir, "labels")))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    return extraction.extract_articles(read_table(spark, base_dir, "pages"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; labels of the held-out third are not learned from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = remainder_of_id("doc_id", 3) == 1
    model = toxicity.train(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_log_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10-probability of each document; the held-out seventh is not learned from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = remainder_of_id("doc_id", 7) == 2
    return gru.score_texts(docs, held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                  "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with other numbers and names too."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened coordinates of each embedding."""
    return whitening.whiten_vectors(read_table(spark, base_dir, "embeddings"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of seven letters or more with the frequent word that each is probably a misspelling of."""
    return variants.spelling_variants(variants.count_words(read_table(spark, base_dir, "documents")))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of documents that fingerprints within two bits connect."""
    return simhash.fingerprint_groups(read_table(spark, base_dir, "documents"))


def topic() -> Column:
    """A coarse topic by what a text holds: license terms, contact data, listings, short notes or prose."""
    text = F.coalesce("text", F.lit(""))
    return F.when(text.contains("icense"), "legal").when(text.contains("@"), "contacts") \
        .when(text.contains(" | ") | text.contains("***"), "listing").when(F.length(text) < 500, "note").otherwise("prose")


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics have flatter token shares, with their rates."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.sample_to_targets(docs, {"source": "source", "lang": "lang", "topic": topic()}, size=MIXTURE) \
        .select("doc_id", "source", "lang", topic().alias("topic"), "rate")
