"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew splitting, UTC
# timestamps, Arrow transfer for the few pandas helpers, RocksDB for stream state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pinledger",
                  extra: dict[str, str] | None = None, shared_folder: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shared_folder`` is a folder that the driver and all executors reach. On a cluster it
    must be named here or in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    shared = {"spark.checkpoint.dir": shared_folder} if shared_folder else {}
    for key, value in {**RECOMMENDED_CONF, **shared, **(extra or {})}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    shared_dir(session)
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their tables under it. Only a session that runs in one
    local process may leave it unset; it gets a private folder.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not named and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError("name a folder that all nodes share in spark.checkpoint.dir")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="pinledger-"))
    return (named or sc.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
