"""Keeping every version's dashboard current while editors' change rows stream in.

Each micro-batch of change rows is folded into a stored table of net changes
(one row per version and parcel, the highest edit state winning, so a late row
of an older state changes nothing). The base table's PIN and missing-PIN counts
are aggregated once, on the first micro-batch, and stored; every micro-batch
then rebuilds the reports from those counts and the +1/-1 contributions of the
current net changes, without rescanning the base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinledger import schemas
from pinledger.operators.versions import IMAGE_COLUMNS, ancestor_pairs, effective_changes, version_lineage
from pinledger.plans.dashboard import (
    REPORT_COLUMNS, base_missing_counts, base_pin_counts, contributions, dashboard_from_parts,
)
from pinledger.sources.storage import is_committed, list_children

NET_COLUMNS = ["named_version", "objectid", "state_id", "is_add", "image"]


def change_stream(spark: SparkSession, adds_dir: str, deletes_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Added and deleted row images from two file streams, as one stream of change rows."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r
    adds = reader(schemas.PARCEL_ADDS).parquet(adds_dir)
    dels = reader(schemas.PARCEL_DELETES).parquet(deletes_dir)
    image = F.struct(*[F.col(c) for c in IMAGE_COLUMNS])
    null_image = F.struct(*[F.lit(None).cast(schemas.PARCEL_ADDS[c].dataType).alias(c) for c in IMAGE_COLUMNS])
    return (adds.select("named_version", "objectid", "state_id", F.lit(1).alias("is_add"), image.alias("image"))
            .unionByName(dels.select("named_version", "objectid", "state_id", F.lit(0).alias("is_add"),
                                     null_image.alias("image"))))


def reduce_net(rows: DataFrame) -> DataFrame:
    """Per (version, objectid) the row of the highest state, an added image beating a delete."""
    top = (rows.groupBy("named_version", "objectid")
           .agg(F.max_by(F.struct("state_id", "is_add", "image"), F.struct("state_id", "is_add")).alias("t")))
    return top.select("named_version", "objectid", "t.state_id", "t.is_add", "t.image")


def as_net_changes(net: DataFrame) -> DataFrame:
    return net.select("named_version", "objectid", "state_id",
                      F.when(F.col("is_add") == 1, "upsert").otherwise("delete").alias("change"),
                      *[F.col("image")[c].alias(c) for c in IMAGE_COLUMNS])


class QualityStore:
    """Folders of the streaming dashboard: base counts, net changes and reports per epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _epochs(self, name: str) -> list[int]:
        out = []
        for child in list_children(self.spark, f"{self.root}/{name}"):
            if child.startswith("epoch=") and is_committed(self.spark, f"{self.root}/{name}/{child}"):
                out.append(int(child.split("=", 1)[1]))
        return sorted(out)

    def latest(self, name: str, before: int | None = None) -> int | None:
        epochs = [e for e in self._epochs(name) if before is None or e < before]
        return epochs[-1] if epochs else None

    def path(self, name: str, epoch: int | None = None) -> str:
        return f"{self.root}/{name}" + (f"/epoch={epoch}" if epoch is not None else "")

    def base_counts(self, parcels: DataFrame) -> tuple[DataFrame, DataFrame]:
        spark = self.spark
        for name, build in (("base_pins", base_pin_counts), ("base_missing", base_missing_counts)):
            if not is_committed(spark, self.path(name)):
                build(parcels).write.mode("overwrite").parquet(self.path(name))
        return spark.read.parquet(self.path("base_pins")), spark.read.parquet(self.path("base_missing"))

    def reports(self) -> DataFrame:
        epoch = self.latest("reports")
        if epoch is None:
            raise FileNotFoundError("no micro-batch has been processed yet")
        return self.spark.read.parquet(self.path("reports", epoch)).select(*REPORT_COLUMNS)


def update_reports(spark: SparkSession, store: QualityStore, parcels: DataFrame, versions: DataFrame,
                   batch: DataFrame, epoch_id: int, pairs: DataFrame | None = None,
                   lineage: DataFrame | None = None) -> None:
    """Fold one micro-batch into the net changes and rewrite every version's reports.

    ``pairs`` and ``lineage`` may pass the version ancestry computed once for the
    query, as the versions table does not change while it runs.
    """
    prev_epoch = store.latest("net", before=epoch_id)
    rows = batch.select(*NET_COLUMNS)
    if prev_epoch is not None:
        prev = spark.read.parquet(store.path("net", prev_epoch)).select(*NET_COLUMNS)
        rows = prev.unionByName(rows)
    reduce_net(rows).write.mode("overwrite").parquet(store.path("net", epoch_id))
    net = as_net_changes(spark.read.parquet(store.path("net", epoch_id)))
    pins, missing = store.base_counts(parcels)
    eff = effective_changes(spark, versions, net, pairs=pairs)
    lineage = lineage if lineage is not None else version_lineage(spark, versions)
    reports = dashboard_from_parts(lineage, pins, missing, contributions(parcels, eff))
    # Each epoch has its own folder, replaced as a whole (and so marked complete) on a replay.
    (reports.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(store.path("reports", epoch_id)))


def start_quality_stream(spark: SparkSession, parcels: DataFrame, versions: DataFrame, adds_dir: str,
                         deletes_dir: str, store_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    store = QualityStore(spark, store_root)
    pairs = ancestor_pairs(spark, versions).checkpoint(eager=True)
    lineage = version_lineage(spark, versions).checkpoint(eager=True)

    def update(batch: DataFrame, epoch_id: int) -> None:
        update_reports(spark, store, parcels, versions, batch, epoch_id, pairs, lineage)

    writer = (change_stream(spark, adds_dir, deletes_dir, max_files_per_trigger).writeStream
              .foreachBatch(update).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
