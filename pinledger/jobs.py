"""Ready-to-run jobs over a registry folder: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (parcels, requests, pin_log,
versions, parcel_adds, parcel_deletes, pin_overrides). Parameters take their
documented defaults; the operator modules expose the same work with every
parameter open. Jobs that must store output write under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinledger import schemas as sc
from pinledger.config import DEFAULT_FLOOR
from pinledger.operators import audit, lookup, numbering, repair, reports, requests as req_ops, versions as ver
from pinledger.operators import suggest
from pinledger.plans import assign as assign_plan
from pinledger.plans import publish
from pinledger.plans.archive import replay_archive
from pinledger.plans.commit import OUTCOMES, Ledger, run_batch, stored_outcomes
from pinledger.plans.dashboard import dashboard_changes, quality_dashboard as _dashboard
from pinledger.plans.release import release_pin_clashes as _clashes, release_registry
from pinledger.plans.sessions import edit_session_effects as _session_effects
from pinledger.schemas import PARCEL_COLUMNS, REQUEST_COLUMNS
from pinledger.session import new_run_dir, shared_dir
from pinledger.sources.tables import Registry, scan_parcels as _scan, table_path


def _reg(spark: SparkSession, tables_dir: str) -> Registry:
    shared_dir(spark)  # jobs cut lineage there
    return Registry(spark, tables_dir)


def _state(reg: Registry) -> assign_plan.RegistryState:
    return assign_plan.RegistryState(reg.parcels, reg.versions, reg.parcel_adds, reg.parcel_deletes, reg.pin_log)


def _plan(spark: SparkSession, tables_dir: str) -> assign_plan.AssignmentPlan:
    reg = _reg(spark, tables_dir)
    return assign_plan.plan_batch(_state(reg), reg.requests)


# --- lookups and listings -------------------------------------------------------

def scan_parcels(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    return _scan(_reg(spark, tables_dir).parcels, limit)


def active_parcels(spark, tables_dir):
    return lookup.active_parcels(_reg(spark, tables_dir).parcels)


def match_parcels_by_key(spark, tables_dir, addr_std: str = "", mapreg: str = ""):
    return lookup.match_parcels_by_key(_reg(spark, tables_dir).parcels, addr_std, mapreg)


def assignment_candidates(spark, tables_dir, addr_std: str = "", mapreg: str = ""):
    return lookup.assignment_candidates(_reg(spark, tables_dir).parcels, addr_std, mapreg)


def lookup_active_by_key(spark, tables_dir, addr_std: str = "", mapreg: str = ""):
    return lookup.lookup_active_by_key(_reg(spark, tables_dir).parcels, addr_std, mapreg)


def lookup_any_of(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return lookup.lookup_any_of(reg.parcels, reg.pin_overrides)


def read_back_pins(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return lookup.read_back_pins(reg.parcels, reg.pin_log, "parcel_objectid")


def fetch_by_ids(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return lookup.fetch_by_ids(reg.parcels, reg.parcel_deletes)


def unassigned_worklist(spark, tables_dir):
    return lookup.unassigned_worklist(_reg(spark, tables_dir).parcels)


def latest_active_pins(spark, tables_dir):
    return lookup.latest_active_pins(_reg(spark, tables_dir).parcels)


def latest_pins(spark, tables_dir):
    return lookup.latest_pins(_reg(spark, tables_dir).parcels)


def blank_null_keys(spark, tables_dir):
    return lookup.blank_null_keys(_reg(spark, tables_dir).parcels)


# --- reports -----------------------------------------------------------------------

def duplicate_pins(spark, tables_dir):
    return reports.duplicate_pins(_reg(spark, tables_dir).parcels)


def missing_pins(spark, tables_dir):
    return reports.missing_pins(_reg(spark, tables_dir).parcels)


def missing_pins_raw(spark, tables_dir):
    return reports.missing_pins_raw(_reg(spark, tables_dir).parcels)


def missing_pins_null_address(spark, tables_dir):
    return reports.missing_pins_null_address(_reg(spark, tables_dir).parcels)


def null_address_group_count(spark, tables_dir):
    return reports.null_address_group_count(_reg(spark, tables_dir).parcels)


def duplicate_records(spark, tables_dir):
    return reports.duplicate_records(_reg(spark, tables_dir).parcels)


def pin_high_water_mark(spark, tables_dir, floor: int = DEFAULT_FLOOR):
    return reports.pin_high_water_mark(_reg(spark, tables_dir).parcels, floor)


def approx_distinct_active_pins(spark, tables_dir):
    return reports.approx_distinct_active_pins(_reg(spark, tables_dir).parcels)


def parcel_key_anomalies(spark, tables_dir):
    return reports.parcel_key_anomalies(_reg(spark, tables_dir).parcels)


def audit_pin_drift(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return audit.audit_pin_drift(reg.pin_log, reg.parcels)


def pin_gaps(spark, tables_dir, floor: int = DEFAULT_FLOOR):
    return audit.pin_gaps(_reg(spark, tables_dir).pin_log, floor)


def pin_range_usage(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return audit.pin_range_usage(reg.pin_ranges, reg.pin_log).select("batch_id", "n_used", "n_kept", "n_rejected", "n_dry_run")


def hand_made_pins(spark, tables_dir, floor: int = DEFAULT_FLOOR):
    reg = _reg(spark, tables_dir)
    return audit.hand_made_pins(_net(reg), reg.parcels, reg.pin_log, floor)


def assignments_by_version_month(spark, tables_dir):
    return audit.assignments_by_version_month(_reg(spark, tables_dir).pin_log)


# --- requests ------------------------------------------------------------------------

def normalize_parcel_type(spark, tables_dir):
    return req_ops.normalized_parcel_types(_reg(spark, tables_dir).requests)


def validate_parcel_type(spark, tables_dir):
    return req_ops.validated_parcel_types(_reg(spark, tables_dir).requests)


def version_from_username(spark, tables_dir):
    return req_ops.versions_from_usernames(_reg(spark, tables_dir).requests)


def unknown_version_requests(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return req_ops.unknown_version_requests(req_ops.prepared_requests(reg.requests, reg.versions))


def first_request_per_key(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return req_ops.first_request_per_key(req_ops.prepared_requests(reg.requests, reg.versions))


def match_requests(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    state = _state(reg)
    firsts = assign_plan.first_requests(req_ops.prepared_requests(reg.requests, reg.versions))
    return (assign_plan.match_first_requests(firsts, reg.parcels, state.effective())
            .select("request_id", "named_version", "objectid"))


def unmatched_requests(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    state = _state(reg)
    prepared = req_ops.prepared_requests(reg.requests, reg.versions)
    firsts = assign_plan.first_requests(prepared)
    found = assign_plan.match_first_requests(firsts, reg.parcels, state.effective()).select("request_id")
    return (prepared.where(F.col("known_version")).join(found, "request_id", "left_anti")
            .select(*REQUEST_COLUMNS))


def address_variant_suggestions(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return suggest.address_variant_suggestions(req_ops.prepared_requests(reg.requests, reg.versions), reg.parcels)


def address_typo_suggestions(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return suggest.address_typo_suggestions(req_ops.prepared_requests(reg.requests, reg.versions), reg.parcels)


# --- numbering and repairs -------------------------------------------------------

def allocate_pins(spark, tables_dir, seed: int | None = None, floor: int = DEFAULT_FLOOR):
    parcels = _reg(spark, tables_dir).parcels
    if seed is None:
        seed = numbering.seed_from_parcels(parcels, floor)
    return numbering.allocate_pins(parcels, seed)


def apply_pins(spark, tables_dir):
    parcels = _reg(spark, tables_dir).parcels
    allocated = numbering.allocate_pins(parcels, numbering.seed_from_parcels(parcels))
    return numbering.apply_pins(parcels, allocated)


def clear_pins_by_id(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    ids = reg.parcel_adds.where(F.col("pin").isNull()).select("objectid")
    return repair.clear_pins_by_id(reg.parcels, ids)


def clear_pins_by_key(spark, tables_dir, addr_std: str = "", mapreg: str = ""):
    return repair.clear_pins_by_key(_reg(spark, tables_dir).parcels, addr_std, mapreg)


def override_pin_by_key(spark, tables_dir, addr_std: str | None = None, mapreg: str | None = None,
                        pin: int | None = None):
    reg = _reg(spark, tables_dir)
    if addr_std is None:
        row = (reg.pin_overrides.where(F.col("mapreg").isNotNull() & F.col("pin").isNotNull())
               .orderBy("seq").select("addr_std", "mapreg", "pin").first())
        if row is None:
            return reg.parcels
        addr_std, mapreg, pin = row["addr_std"], row["mapreg"], row["pin"]
    return repair.override_pin_by_key(reg.parcels, addr_std, mapreg, pin)


def override_pins_by_address(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return repair.override_pins_by_address(reg.parcels, reg.pin_overrides)


# --- versions ------------------------------------------------------------------------

def _net(reg: Registry) -> DataFrame:
    return ver.net_version_deltas(reg.parcel_adds, reg.parcel_deletes)


def _busiest(reg: Registry, rank: int) -> str | None:
    rows = ver.busiest_versions(reg.parcel_adds).limit(rank + 1).collect()
    return rows[rank]["named_version"] if len(rows) > rank else None


def version_lineage(spark, tables_dir):
    return ver.version_lineage(spark, _reg(spark, tables_dir).versions)


def net_version_deltas(spark, tables_dir):
    return _net(_reg(spark, tables_dir))


def version_view(spark, tables_dir, version: str | None = None):
    reg = _reg(spark, tables_dir)
    version = version or _busiest(reg, 0)
    return ver.version_view(spark, reg.parcels, reg.versions, _net(reg), version)


def version_changes(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return ver.version_changes(spark, reg.parcels, reg.versions, _net(reg))


def cross_version_conflicts(spark, tables_dir):
    return ver.cross_version_conflicts(_net(_reg(spark, tables_dir)))


def pending_edits_by_version(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return ver.pending_edits_by_version(reg.parcels, reg.versions, reg.parcel_adds, reg.parcel_deletes, _net(reg))


def shared_parcel_edits(spark, tables_dir):
    return ver.shared_parcel_edits(_net(_reg(spark, tables_dir)))


def quality_dashboard_view(spark, tables_dir):
    """Both dashboard reports for every version, computed without storing them."""
    reg = _reg(spark, tables_dir)
    return _dashboard(spark, reg.parcels, reg.versions, _net(reg))


def version_dashboard_changes(spark, tables_dir):
    """Duplicate and missing PIN counts in which versions differ from their parents."""
    reg = _reg(spark, tables_dir)
    return dashboard_changes(spark, reg.parcels, reg.versions, _net(reg))


def edit_session_effects(spark, tables_dir):
    """How each edit session changed its version's missing and duplicate PINs."""
    reg = _reg(spark, tables_dir)
    return _session_effects(spark, reg.parcels, reg.versions, reg.parcel_adds, reg.parcel_deletes)


# --- assignment ----------------------------------------------------------------------

def request_outcomes(spark, tables_dir):
    return assign_plan.request_outcomes(_plan(spark, tables_dir))


def pin_collisions(spark, tables_dir):
    return assign_plan.pin_collisions(_plan(spark, tables_dir))


def collision_holders(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    state = _state(reg)
    return assign_plan.collision_holders(assign_plan.plan_batch(state, reg.requests), state)


def reject_colliding_requests(spark, tables_dir):
    return assign_plan.rejected_colliding(_plan(spark, tables_dir))


def build_audit_rows(spark, tables_dir):
    return assign_plan.audit_rows(_plan(spark, tables_dir))


def audit_key_violations(spark, tables_dir):
    plan = _plan(spark, tables_dir)
    return assign_plan.audit_key_violations(plan, _reg(spark, tables_dir).pin_log)


def stamp_request_date(spark, tables_dir):
    kept = _plan(spark, tables_dir).kept()
    return kept.select("request_id", "named_version", "objectid", F.col("requested_at").alias("request_date"))


def stamp_requester(spark, tables_dir):
    kept = _plan(spark, tables_dir).kept()
    return kept.select("request_id", "objectid", F.col("named_version").alias("requester_named_version"),
                       F.col("parcel_type_norm").alias("parcel_type"))


def outcome_counts_by_day(spark, tables_dir):
    return assign_plan.outcome_counts_by_day(_plan(spark, tables_dir))


def allocation_ranges(spark, tables_dir):
    return assign_plan.allocation_ranges(_plan(spark, tables_dir))


# --- jobs that store their output ------------------------------------------------------

def _run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def load_requests(spark, tables_dir):
    """Write the intake table (one row per request) and return it as stored."""
    reg = _reg(spark, tables_dir)
    return publish.store_table(spark, req_ops.load_requests(reg.requests, reg.versions), _run_dir(spark, "intake"))


def load_parcels(spark, tables_dir):
    """Validate and load the parcels snapshot into a fresh registry folder."""
    return publish.load_parcels(spark, table_path(tables_dir, "parcels"), f"{_run_dir(spark, 'registry')}/parcels")


def reissue_duplicate_pins(spark, tables_dir, seed: int | None = None, floor: int = DEFAULT_FLOOR):
    parcels = _reg(spark, tables_dir).parcels
    if seed is None:
        seed = numbering.seed_from_parcels(parcels, floor)
    return publish.reissue_and_store(spark, parcels, seed, f"{_run_dir(spark, 'reissue')}/parcels")


def quality_dashboard(spark, tables_dir):
    """Write both dashboard reports for every version and return them as stored.

    They share one folder: a folder per report would make each task sort its rows by report first.
    """
    return publish.store_table(spark, quality_dashboard_view(spark, tables_dir), _run_dir(spark, "dashboard"))


def version_reconcile(spark, tables_dir, parent: str | None = None, child: str | None = None,
                      prefer: str = "parent"):
    """Merge the parent's changes into the child; write the merged child and every conflict."""
    reg = _reg(spark, tables_dir)
    parent = parent or _busiest(reg, 0)
    child = child or _busiest(reg, 1)
    return publish.reconcile_and_store(spark, reg.parcels, reg.versions, _net(reg), parent, child, prefer,
                               _run_dir(spark, "reconcile"))


def version_post(spark, tables_dir, version: str | None = None):
    reg = _reg(spark, tables_dir)
    version = version or _busiest(reg, 0)
    return publish.post_version(spark, reg.parcels, reg.versions, _net(reg), version, _run_dir(spark, "post"))


def weekly_reconcile_and_post(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return publish.weekly_reconcile_and_post(spark, reg.parcels, reg.versions, _net(reg), _run_dir(spark, "weekly"))


def registry_release(spark, tables_dir):
    """Carry all edits without conflict up to the root version and return its changed parcels."""
    reg = _reg(spark, tables_dir)
    return release_registry(spark, reg.parcels, reg.versions, _net(reg), _run_dir(spark, "release"))


def release_pin_clashes(spark, tables_dir):
    reg = _reg(spark, tables_dir)
    return _clashes(spark, reg.parcels, reg.versions, _net(reg))


def standardize_parcel_keys(spark, tables_dir):
    """Write the parcels whose key gets another spelling, for ``repair.apply_standard_keys``, and return them."""
    return publish.store_table(spark, repair.standardize_parcel_keys(_reg(spark, tables_dir).parcels), _run_dir(spark, "keys"))


def _ledger(spark: SparkSession, ledger_dir: str | None) -> Ledger:
    return Ledger(spark, ledger_dir or _run_dir(spark, "ledger"))


def assign_pins(spark, tables_dir, batch_id: int = 0, ledger_dir: str | None = None):
    """Serve the requests table as one batch, store every output, and return the stored outcomes.

    Runs that name the same ``ledger_dir`` continue each other's numbering, and a rerun of a
    stored ``batch_id`` rewrites it. Without one, a new ledger is started.
    """
    reg = _reg(spark, tables_dir)
    ledger = _ledger(spark, ledger_dir)
    run_batch(spark, reg, ledger, reg.requests, batch_id)
    return stored_outcomes(ledger, batch_id)


def replay_request_archive(spark, tables_dir, ledger_dir: str | None = None, floor: int = DEFAULT_FLOOR):
    """Serve the whole requests table in quarterly runs; naming the same ``ledger_dir`` goes on after a stop."""
    reg = _reg(spark, tables_dir)
    return replay_archive(spark, reg, reg.requests, _ledger(spark, ledger_dir), floor)


def assign_pins_dry_run(spark, tables_dir, batch_id: int = 0, ledger_dir: str | None = None):
    """Decide the batch and store only its number range; return the outcomes it would have."""
    reg = _reg(spark, tables_dir)
    return run_batch(spark, reg, _ledger(spark, ledger_dir), reg.requests, batch_id, dry_run=True).plan.outcomes()


def commit_assignment_batch(spark, tables_dir, batch_id: int = 0, ledger_dir: str | None = None):
    """Store a batch and return its number range with the stored row count of each output."""
    reg = _reg(spark, tables_dir)
    ledger = _ledger(spark, ledger_dir)
    run_batch(spark, reg, ledger, reg.requests, batch_id)
    outputs = {"outcomes": OUTCOMES, "parcel_adds": sc.PARCEL_ADDS, "parcel_deletes": sc.PARCEL_DELETES,
               "pin_log": sc.PIN_LOG}
    counts = None
    for name, schema in outputs.items():
        part = (ledger.read(name, schema).where(F.col("batch_id") == batch_id)
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("output", F.lit(name)))
        counts = part if counts is None else counts.unionByName(part)
    alloc = ledger.allocations().where((F.col("batch_id") == batch_id) & ~F.col("dry_run"))
    return alloc.join(counts, "batch_id", "left").select(
        "batch_id", "output", "n_rows", "seed", "first_pin", "last_pin", "n_numbers", "state_id")


def assignment_results(spark, tables_dir):
    """Whole rows of the parcels a batch assigned, as their versions now show them, NEW PIN first."""
    reg = _reg(spark, tables_dir)
    state = _state(reg)
    plan = assign_plan.plan_batch(state, reg.requests)
    images = assign_plan.changed_images(plan, state)
    return images.select(F.col("pin").alias("NEW PIN"), "named_version", "request_id", *PARCEL_COLUMNS)
