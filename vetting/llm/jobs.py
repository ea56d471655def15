"""The text operators applied to whole stored tables; each job takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetting.llm import bpe, clusters, digests, divergence, licenses, lines, ngrams, outliers, packing, shards, token_counts, toxicity, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents; digest of what each document keeps."""
    cut = lines.drop_shared_lines(_table(spark, data_dir, "documents"), least_length=20, least_documents=3)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as compressed WARC files and read the archives back, one row per page."""
    pages = _table(spark, data_dir, "pages")
    files = warc.write_archives(pages, warc.archive_folder(pages))
    return warc.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with equal text and keep one of each group."""
    return digests.deduplicate(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return ngrams.near_duplicates(_table(spark, data_dir, "documents"), size=3, threshold=90).drop("text_hash")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; number of tokens and digests of the ids and the decoded text."""
    found = bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by its distance from its language and source."""
    return outliers.judge_documents(_table(spark, data_dir, "documents")).drop("text_hash")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of equal size."""
    placed = shards.assign_shards(_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those over 1024."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit=1024)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 8192 bytes, one row per packed piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), capacity=8192)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence phrases and signatures in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids."""
    return clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the word use of every two sources of a language, with the terms that mark each source."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
