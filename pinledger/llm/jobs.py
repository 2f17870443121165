"""The corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinledger.llm import (
    byte_classifier,
    centroids,
    compression_rules,
    dropout_pieces,
    main_text,
    packing,
    pattern_packing,
    repeated_lines,
    secrets,
    shingle_join,
    vector_links,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def pack_by_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens without padding."""
    return pattern_packing.pack_by_patterns(_table(spark, tables_dir, "documents"))


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, compression ratios and verdict of every document."""
    return compression_rules.quality_rules(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.group_similar(_table(spark, tables_dir, "documents"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-duplicate vectors of each embedding, and the group it belongs to."""
    return vector_links.link_vectors(_table(spark, tables_dir, "embeddings"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return byte_classifier.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def encode_with_dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword ids with merges left out at random."""
    return dropout_pieces.encode_documents(_table(spark, tables_dir, "documents"))


def extract_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(_table(spark, tables_dir, "pages"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with distances and centroids."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
