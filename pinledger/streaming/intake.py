"""Continuous request intake: request files land in a folder and are appended once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinledger import schemas
from pinledger.operators.requests import load_requests


def request_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request files read as a stream with the declared schema (no inference)."""
    reader = spark.readStream.schema(schemas.REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_request_intake(spark: SparkSession, landing_dir: str, versions: DataFrame, target: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append every request once to the intake table at ``target``.

    Redeliveries are dropped by streaming deduplication on request_id. Its state
    (one key per request id, spread over the state store's partitions and kept
    in the checkpoint) lives as long as the query, so a copy arriving days late
    or after a restart is still dropped. The file sink commits each micro-batch
    exactly once, so a rerun over the same files adds no rows.
    """
    rows = load_requests(request_stream(spark, landing_dir, max_files_per_trigger), versions)
    writer = (rows.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_intake(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
