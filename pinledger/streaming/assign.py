"""Serving PIN requests continuously as their files arrive.

Each micro-batch is served in arrival order, (received_at, request_id), against
the registry as every earlier request left it: the ledger's stored changes and
log rows of earlier micro-batches are part of the state each batch reads, and
the counter continues from the ledger's stored ranges. Within a micro-batch too,
the result equals serving the requests one at a time: a repeat of a rejected
request gets fresh numbers, and a version sees the new PINs of its ancestors'
earlier requests (see ``plans/settle.py``).
Redelivered rows are dropped by streaming deduplication on request_id, whose
state survives restarts in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinledger.config import DEFAULT_FLOOR
from pinledger.operators.versions import ancestor_pairs
from pinledger.plans.commit import Ledger, prepare_batch, store_batch, stored_outcomes
from pinledger.sources.tables import Registry
from pinledger.streaming.intake import request_stream


def start_assignment_stream(spark: SparkSession, reg: Registry, landing_dir: str, ledger_root: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True, processing_time: str | None = None,
                            floor: int = DEFAULT_FLOOR) -> StreamingQuery:
    ledger = Ledger(spark, ledger_root)
    ancestors = ancestor_pairs(spark, reg.versions)
    stream = request_stream(spark, landing_dir, max_files_per_trigger).dropDuplicates(["request_id"])

    def serve(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.checkpoint()
        if not batch.isEmpty():
            store_batch(spark, ledger, prepare_batch(reg, ledger, batch, epoch_id, floor, order_col="received_at",
                                                     ancestors=ancestors, one_at_a_time=True))

    writer = stream.writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def served_outcomes(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Every served request's outcome, across all micro-batches."""
    return stored_outcomes(Ledger(spark, ledger_root))
