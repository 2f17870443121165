"""Persisting assignment batches so that a stopped batch can be replayed safely.

A ledger folder holds, per output, one partition per commit number and ``batch_id``:

- ``allocations``: the batch's commit number, number range and edit state, written first;
- ``outcomes``: every request's verdict;
- ``parcel_adds`` / ``parcel_deletes``: each version's changed parcels as a new
  image and the old image's id, at an edit state above every stored one;
- ``pin_log``: one row per parcel that keeps its new PIN.

Commit numbers count up as ranges are first stored, whatever the batches' ids. A batch
reads the registry plus all *earlier commits*, and its numbers start above every stored
range. A replay reuses its stored commit and range, so rerunning a stopped batch rewrites
the same partitions and takes no new numbers. A dry run stores only a range, under a
commit of its own that no batch replays. One writer at a time may use a ledger.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinledger import schemas
from pinledger.config import DEFAULT_FLOOR, PIN_CEILING
from pinledger.operators.numbering import seed_from_parcels
from pinledger.plans.assign import AssignmentPlan, RegistryState, audit_rows, changed_images, plan_batch
from pinledger.plans.settle import settle_batch
from pinledger.sources.storage import read_or_empty
from pinledger.sources.tables import Registry

ALLOCATIONS = T.StructType([
    T.StructField("seed", T.LongType()),
    T.StructField("first_pin", T.LongType()),
    T.StructField("last_pin", T.LongType()),
    T.StructField("n_numbers", T.LongType()),
    T.StructField("state_id", T.LongType()),
    T.StructField("dry_run", T.BooleanType()),
])

OUTCOMES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("named_version", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("n_parcels", T.LongType()),
    T.StructField("first_pin", T.LongType()),
    T.StructField("last_pin", T.LongType()),
])


PARTITIONS = T.StructType([T.StructField("commit_no", T.LongType()), T.StructField("batch_id", T.LongType())])


class Ledger:
    """The stored outputs of assignment batches under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """An output's rows with their ``batch_id``, of all commits or those before one."""
        return self._stored(name, schema, before).drop("commit_no")

    def allocations(self) -> DataFrame:
        return self._stored("allocations", ALLOCATIONS)

    def _stored(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        df = read_or_empty(self.spark, self.path(name), T.StructType([*schema.fields, *PARTITIONS.fields]))
        return df if before is None else df.where(F.col("commit_no") < before)

    def write(self, name: str, df: DataFrame, commit_no: int, batch_id: int) -> None:
        (df.withColumn("commit_no", F.lit(commit_no).cast("bigint")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS.names).parquet(self.path(name)))

    def registry_state(self, reg: Registry, before: int, ancestors: DataFrame | None = None) -> RegistryState:
        """The registry as the commits before ``before`` left it: input tables plus their stored changes."""
        adds = reg.parcel_adds.unionByName(self.read("parcel_adds", schemas.PARCEL_ADDS, before).drop("batch_id"))
        dels = reg.parcel_deletes.unionByName(
            self.read("parcel_deletes", schemas.PARCEL_DELETES, before).drop("batch_id"))
        log = reg.pin_log.unionByName(self.read("pin_log", schemas.PIN_LOG, before).drop("batch_id"))
        return RegistryState(reg.parcels, reg.versions, adds, dels, log, pairs=ancestors)


class Place(NamedTuple):
    """Where a batch stands in the ledger; ``state_id`` is set if it was stored before."""

    commit_no: int
    seed: int
    state_id: int | None


def find_place(ledger: Ledger, parcels: DataFrame, batch_id: int, floor: int, dry_run: bool) -> Place:
    """The stored place of this batch, or a new one after every commit and above every stored number.

    The first commit continues after the registry's high-water mark. Dry runs are never replayed.
    """
    stored = ledger.allocations()
    own = stored.where((F.col("batch_id") == batch_id) & ~F.col("dry_run"))
    found = None if dry_run else own.select("commit_no", "seed", "state_id").first()
    if found is not None:
        return Place(*found)
    commit_no, last_pin = stored.agg(F.max("commit_no"), F.max("last_pin")).first()
    if commit_no is None:
        return Place(1, seed_from_parcels(parcels, floor), None)
    return Place(commit_no + 1, max(last_pin, floor), None)


def next_state_id(state: RegistryState) -> int:
    """An edit state above every stored one, so the batch's images win in every view."""
    top = (state.adds.select("state_id").unionByName(state.deletes.select("state_id"))
           .agg(F.max("state_id")).first()[0])
    return (int(top) if top is not None else 0) + 1


@dataclass
class PreparedBatch:
    """A decided batch with the commit, numbering and edit state it will be stored under."""

    batch_id: int
    commit_no: int
    plan: AssignmentPlan
    state: RegistryState
    state_id: int
    replayed: bool
    dry_run: bool


def prepare_batch(reg: Registry, ledger: Ledger, requests: DataFrame, batch_id: int,
                  floor: int = DEFAULT_FLOOR, ceiling: int = PIN_CEILING,
                  order_col: str = "requested_at", ancestors: DataFrame | None = None,
                  dry_run: bool = False, one_at_a_time: bool = False) -> PreparedBatch:
    """Decide one batch against the registry and the ledger's earlier commits; writes nothing.

    ``ancestors`` may pass the version ancestor pairs already computed for an
    unchanged versions table (as a stream does for every micro-batch). With
    ``one_at_a_time``, each request also sees what earlier ones of the batch did.
    """
    place = find_place(ledger, reg.parcels, batch_id, floor, dry_run)
    state = ledger.registry_state(reg, before=place.commit_no, ancestors=ancestors)
    decide = settle_batch if one_at_a_time else plan_batch
    plan = decide(state, requests, seed=place.seed, floor=floor, ceiling=ceiling, order_col=order_col)
    replayed = place.state_id is not None
    return PreparedBatch(batch_id, place.commit_no, plan, state,
                         place.state_id if replayed else next_state_id(state), replayed, dry_run)


class LogKeyViolation(RuntimeError):
    """A log row about to be written would repeat a PIN or have none; nothing was written."""


def guard_log_keys(plan: AssignmentPlan, pin_log: DataFrame) -> None:
    """Refuse a batch whose kept PINs are NULL, repeated, or already in the log.

    The plan never produces such rows; the check makes the log's key explicit
    (for instance against another writer appending to the log meanwhile). It
    reads only log PINs inside the batch's number range.
    """
    kept = plan.kept().select(F.col("new_pin").alias("pin_assigned"))
    lo, hi = plan.seed + 1, plan.last_pin
    logged = pin_log.where(F.col("pin_assigned").between(lo, hi)).select("pin_assigned")
    problems = (kept.where(F.col("pin_assigned").isNull()).select(F.lit("null").alias("reason"))
                .unionByName(kept.groupBy("pin_assigned").count().where(F.col("count") > 1)
                             .select(F.lit("repeated").alias("reason")))
                .unionByName(kept.join(logged, "pin_assigned", "left_semi").select(F.lit("logged").alias("reason"))))
    found = problems.first()
    if found is not None:
        raise LogKeyViolation(f"a kept PIN is {found['reason']}; the batch was not stored")


def store_batch(spark: SparkSession, ledger: Ledger, batch: PreparedBatch) -> None:
    """Write the number range first, then (unless a dry run) outcomes, version changes and log rows.

    The log-key check runs before anything is written.
    """
    plan, place = batch.plan, (batch.commit_no, batch.batch_id)
    if not batch.dry_run:
        plan.materialize()
        guard_log_keys(plan, batch.state.pin_log)
    first = plan.seed + 1 if plan.n_numbers else None
    last = plan.last_pin if plan.n_numbers else plan.seed
    alloc = spark.createDataFrame(
        [(plan.seed, first, last, plan.n_numbers, batch.state_id, batch.dry_run)], ALLOCATIONS)
    ledger.write("allocations", alloc, *place)
    if batch.dry_run:
        return
    ledger.write("outcomes", plan.outcomes(), *place)
    images = changed_images(plan, batch.state)
    edits = (images.withColumn("state_id", F.lit(batch.state_id).cast("bigint"))
             .withColumn("edited_at", F.col("requested_at"))
             .checkpoint(eager=True))
    ledger.write("parcel_adds", edits.select(*schemas.PARCEL_ADDS.names), *place)
    ledger.write("parcel_deletes", edits.select(*schemas.PARCEL_DELETES.names), *place)
    ledger.write("pin_log", audit_rows(plan).select(*schemas.PIN_LOG.names), *place)


def run_batch(spark: SparkSession, reg: Registry, ledger: Ledger, requests: DataFrame, batch_id: int,
              dry_run: bool = False, floor: int = DEFAULT_FLOOR, ceiling: int = PIN_CEILING,
              order_col: str = "requested_at") -> PreparedBatch:
    """Plan one batch against the registry and the ledger's earlier commits, then store it."""
    batch = prepare_batch(reg, ledger, requests, batch_id, floor, ceiling, order_col, dry_run=dry_run)
    store_batch(spark, ledger, batch)
    return batch


def stored_outcomes(ledger: Ledger, batch_id: int | None = None) -> DataFrame:
    df = ledger.read("outcomes", OUTCOMES)
    if batch_id is not None:
        df = df.where(F.col("batch_id") == batch_id)
    return df.drop("batch_id")
