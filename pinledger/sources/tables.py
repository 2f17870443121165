"""Reading the registry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinledger import schemas
from pinledger.sources.storage import path_exists


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``<name>.parquet`` (a file or a folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one registry table with its declared schema; no inference.

    ``<name>.parquet`` is read when present, else a folder named ``<name>``.
    """
    path = table_path(base_dir, name)
    if not path_exists(spark, path) and path_exists(spark, f"{base_dir.rstrip('/')}/{name}"):
        path = f"{base_dir.rstrip('/')}/{name}"
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Registry:
    """The registry's tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def parcels(self) -> DataFrame:
        return self.table("parcels")

    @property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @property
    def pin_log(self) -> DataFrame:
        return self.table("pin_log")

    @property
    def pin_ranges(self) -> DataFrame:
        return self.table("pin_ranges")

    @property
    def versions(self) -> DataFrame:
        return self.table("versions")

    @property
    def parcel_adds(self) -> DataFrame:
        return self.table("parcel_adds")

    @property
    def parcel_deletes(self) -> DataFrame:
        return self.table("parcel_deletes")

    @property
    def pin_overrides(self) -> DataFrame:
        return self.table("pin_overrides")


def scan_parcels(parcels: DataFrame, limit: int | None = None) -> DataFrame:
    """All parcels, or the ``limit`` with the smallest objectid (None or 0 means all).

    Ordering by the key before the limit makes the subset repeatable; Spark plans
    the pair as a top-k per partition followed by one small merge.
    """
    if not limit:
        return parcels
    return parcels.orderBy(F.col("objectid")).limit(int(limit))
