"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinledger.llm import compression_rules, packing, repeated_lines, secrets, shingle_join
from pinledger.session import new_run_dir


def _with_text_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the number of characters of the new texts."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the word statistics or leave their compression band."""
    return compression_rules.keep_documents(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that stand elsewhere before; a document of which nothing is left goes."""
    changed = repeated_lines.drop_repeated_lines(docs)
    return _with_text_of(docs, changed.where("deleted_lines = 0 OR text != ''"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    first = shingle_join.group_similar(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mask."""
    return _with_text_of(docs, secrets.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result stays in the run's folder in the shared storage."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
