"""One function of (spark, data folder) for each corpus query, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    centroid_clusters, hmm_scoring, language_id, multi_index, packing, quality_rules, repeated_passages, secret_scan,
    shingle_join, source_audit, source_mixing, warc,
)
from ledgerlens.llm import token_counts as counts
from ledgerlens.session import new_work_dir
from ledgerlens.sources.ledger import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents exceed the context length of 1,024 tokens?"""
    return counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents laid out in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and which rules the others break."""
    return quality_rules.quality_verdicts(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passwords, keys or other secrets, and where."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"))


LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, and how often, so that languages and sources have their target weight."""
    mixed = source_mixing.mix_documents(read_table(spark, data_dir, "documents"), LANGUAGE_SHARES)
    return mixed.select("doc_id", "mix.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, storing equal pages once, and list what the archives hold."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.archived_pages(spark, folder)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and the spans of those that mix languages."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    return hmm_scoring.score_texts(read_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones already hold, and a digest of what is left."""
    left = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of vectors, and how tight they are."""
    clustered = centroid_clusters.with_inertia(centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of a language differ most in their words, and by which."""
    return source_audit.audit_sources(read_table(spark, data_dir, "documents"))
