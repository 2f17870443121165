"""Serving a batch of PIN requests as one Spark plan.

The distinct requests are served in (requested_at, request_id) order, each
against its editor's version of the registry as stored before the batch:

1. Derive each request's version (dots become underscores) and blank its key
   (NULL reads as ''). Unlisted versions end as ``unknown_version``.
2. Only the first request per (version, key) may take parcels. It takes every
   active PIN-less parcel of its version's view with that key. A parcel has one
   key, so different keys never compete for it.
3. Taken parcels are numbered seed+1, seed+2, ... by request order, then objectid.
4. A request whose new PIN is already held by another active parcel of its view
   ends as ``collision``; else one whose new PIN is already logged ends as
   ``audit_conflict``; else ``assigned``. Rejected requests still use their numbers.
   New numbers differ from one another, so each verdict is independent.
5. Later requests with a taken key end as ``no_match``, or ``deferred`` when the
   first one was rejected (they can be resubmitted; the streaming job serves
   them again at once).

Versions are never materialized: matching and collision checks join the base
table once and correct it with each version's effective changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinledger.config import DEFAULT_FLOOR, PIN_CEILING, ROOT_VERSION
from pinledger.functions.predicates import is_active
from pinledger.functions.text import blank_null
from pinledger.functions.time import utc_date
from pinledger.operators.numbering import check_ceiling, number_rows, seed_from_parcels
from pinledger.operators.requests import prepared_requests
from pinledger.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join
from pinledger.operators.versions import IMAGE_COLUMNS, ancestor_pairs, effective_changes, net_version_deltas
from pinledger.schemas import PARCEL_COLUMNS

OUTCOMES = ("assigned", "no_match", "deferred", "collision", "audit_conflict", "unknown_version")
NUMBERED_OUTCOMES = ("assigned", "collision", "audit_conflict")


def can_take_pin() -> Column:
    """Active and without a PIN."""
    return is_active() & F.col("pin").isNull()


@dataclass
class RegistryState:
    """The tables one batch reads: base parcels, versions, their change rows and the log."""

    parcels: DataFrame
    versions: DataFrame
    adds: DataFrame
    deletes: DataFrame
    pin_log: DataFrame
    pairs: DataFrame | None = field(default=None, repr=False)
    _eff: DataFrame | None = field(default=None, repr=False)

    def ancestors(self) -> DataFrame:
        """(named_version, ancestor, distance) pairs, checkpointed once unless given."""
        if self.pairs is None:
            self.pairs = ancestor_pairs(self.parcels.sparkSession, self.versions).checkpoint(eager=True)
        return self.pairs

    def effective(self, among: DataFrame | None = None) -> DataFrame:
        """Effective changes of the versions in ``among`` (all when None), checkpointed once.

        A batch reads them several times; limiting them to the versions that sent
        requests keeps them small when most versions are idle. Only parcels that can
        take a PIN keep their whole image; the others are read for PIN and status alone.
        """
        if self._eff is None:
            spark = self.parcels.sparkSession
            adds = self.adds.withColumns({c: F.when(can_take_pin(), F.col(c)) for c in IMAGE_COLUMNS if c not in ("pin", "status")})
            eff = effective_changes(spark, self.versions, net_version_deltas(adds, self.deletes),
                                    among=among, pairs=self.ancestors())
            self._eff = eff.checkpoint(eager=True)
        return self._eff


@dataclass
class AssignmentPlan:
    seed: int
    n_numbers: int
    requests: DataFrame   # every distinct request with derived columns
    firsts: DataFrame     # first request per (version, key), listed versions only
    matches: DataFrame    # (request, parcel) pairs found
    numbered: DataFrame   # matches with new_pin (checkpointed)
    collisions: DataFrame
    logged: DataFrame     # request ids with a new PIN already in the log
    decisions: DataFrame  # one row per request with its outcome and numbers

    @property
    def last_pin(self) -> int:
        return self.seed + self.n_numbers

    def materialize(self) -> "AssignmentPlan":
        """Checkpoint the decisions once, so every stored output is a cheap projection of them."""
        self.decisions = self.decisions.checkpoint(eager=True)
        return self

    def outcomes(self) -> DataFrame:
        return self.decisions.select("request_id", "named_version", "outcome", "n_parcels", "first_pin", "last_pin")

    def kept(self) -> DataFrame:
        """Numbered parcels of assigned requests, with their request's columns."""
        assigned = self.decisions.where(F.col("outcome") == "assigned").select("request_id", "parcel_type_norm")
        return self.numbered.join(assigned, "request_id")


def match_first_requests(firsts: DataFrame, parcels: DataFrame, eff: DataFrame,
                         rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Pairs (first request, active PIN-less parcel of its version's view with its key).

    Base candidates are joined by key alone and then dropped where the version
    changed the parcel; the version's own changed images are joined by version
    and key. Both joins split hot keys (see ``salted_join``).
    """
    req = firsts.select("request_id", "named_version", "key_addr", "key_mapreg", "requested_at", "served_at")
    base = (parcels.where(can_take_pin())
            .select("objectid", "addr_std", "mapreg",
                    blank_null("addr_std").alias("key_addr"), blank_null("mapreg").alias("key_mapreg")))
    from_base = (salted_join(base, req, ["key_addr", "key_mapreg"], "objectid", rows_per_task=rows_per_task)
                 .join(eff.select("named_version", "objectid"), ["named_version", "objectid"], "left_anti")
                 .withColumn("from_image", F.lit(False)))
    images = (eff.where((F.col("change") == "upsert") & can_take_pin())
              .select("named_version", "objectid", "addr_std", "mapreg",
                      blank_null("addr_std").alias("key_addr"), blank_null("mapreg").alias("key_mapreg")))
    from_images = (salted_join(images, req, ["named_version", "key_addr", "key_mapreg"], "objectid",
                               rows_per_task=rows_per_task)
                   .withColumn("from_image", F.lit(True)))
    cols = ["request_id", "named_version", "objectid", "requested_at", "served_at", "addr_std", "mapreg",
            "from_image"]
    return from_base.select(*cols).unionByName(from_images.select(*cols))


def first_requests(prepared: DataFrame, order_col: str = "requested_at") -> DataFrame:
    """The first request per (version, blanked key) among listed versions.

    Requests are served in (``order_col``, request_id) order; ``served_at`` carries
    the first request's ``order_col`` value.
    """
    return (prepared.where(F.col("known_version"))
            .groupBy("named_version", "key_addr", "key_mapreg")
            .agg(F.min(F.struct(F.col(order_col).alias("served_at"), "request_id", "requested_at")).alias("first"))
            .select("named_version", "key_addr", "key_mapreg",
                    F.col("first.request_id").alias("request_id"), F.col("first.requested_at").alias("requested_at"),
                    F.col("first.served_at").alias("served_at")))


def colliding_holders(numbered: DataFrame, parcels: DataFrame, eff: DataFrame, lo: int, hi: int) -> DataFrame:
    """New PINs with each other active parcel (``holder``) of the requester's view that already has them.

    Only PINs in [lo, hi] can be new, so both holder scans carry that range, which
    Parquet uses to skip row groups.
    """
    new = numbered.select("request_id", "named_version", "objectid", F.col("new_pin").alias("pin"))
    base_holders = (parcels.where(is_active() & F.col("pin").between(lo, hi))
                    .select(F.col("objectid").alias("holder"), "pin"))
    from_base = (new.join(base_holders, "pin")
                 .join(eff.select("named_version", F.col("objectid").alias("holder")),
                       ["named_version", "holder"], "left_anti"))
    image_holders = (eff.where((F.col("change") == "upsert") & is_active() & F.col("pin").between(lo, hi))
                     .select("named_version", F.col("objectid").alias("holder"), "pin"))
    from_images = new.join(image_holders, ["named_version", "pin"])
    cols = ["request_id", "named_version", "pin", "objectid", "holder"]
    return from_base.select(*cols).unionByName(from_images.select(*cols))


def find_collisions(numbered: DataFrame, parcels: DataFrame, eff: DataFrame, lo: int, hi: int) -> DataFrame:
    """New PINs that another active parcel already holds; ``n_holders`` counts the new holder too."""
    return (colliding_holders(numbered, parcels, eff, lo, hi).groupBy("request_id", "named_version", "pin")
            .agg((F.count(F.lit(1)) + 1).alias("n_holders")))


def plan_batch(state: RegistryState, requests: DataFrame, seed: int | None = None,
               floor: int = DEFAULT_FLOOR, ceiling: int = PIN_CEILING,
               rows_per_task: int = DEFAULT_ROWS_PER_TASK, order_col: str = "requested_at") -> AssignmentPlan:
    """Decide a whole batch. Raises ``CeilingExceeded`` before anything is written.

    ``order_col`` is the service order: ``requested_at`` for a batch, the arrival
    time ``received_at`` for a stream.
    """
    if seed is None:
        seed = seed_from_parcels(state.parcels, floor)
    # Deduplicated once; wide columns that no later step reads are left behind.
    columns = ["request_id", "requested_at", "username", "addr_std", "mapreg", "named_version", "known_version",
               "parcel_type_norm", "key_addr", "key_mapreg"]
    prepared = prepared_requests(requests, state.versions).select(*dict.fromkeys([*columns, order_col])).checkpoint()
    eff = state.effective(among=prepared.where(F.col("known_version")))
    firsts = first_requests(prepared, order_col)
    matches = match_first_requests(firsts, state.parcels, eff, rows_per_task)

    numbered = number_rows(matches, ["served_at", "request_id", "objectid"])
    numbered = numbered.withColumn("new_pin", F.lit(seed) + F.col("seq")).drop("seq")
    n_numbers = numbered.count()
    check_ceiling(seed + n_numbers, ceiling)
    lo, hi = seed + 1, seed + max(n_numbers, 0)

    collisions = find_collisions(numbered, state.parcels, eff, lo, hi)
    log_hits = state.pin_log.where(F.col("pin_assigned").between(lo, hi)).select(F.col("pin_assigned").alias("new_pin"))
    logged = numbered.join(log_hits, "new_pin", "left_semi").select("request_id").distinct()

    per_request = (numbered.groupBy("request_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("new_pin").alias("lo_pin"),
                        F.max("new_pin").alias("hi_pin")))
    first_outcome = (
        F.when(F.col("n").isNull(), F.lit("no_match"))
        .when(F.col("collided"), F.lit("collision"))
        .when(F.col("was_logged"), F.lit("audit_conflict"))
        .otherwise(F.lit("assigned")))
    firsts_done = (firsts.join(per_request, "request_id", "left")
                   .join(collisions.select("request_id").distinct().withColumn("collided", F.lit(True)),
                         "request_id", "left")
                   .join(logged.withColumn("was_logged", F.lit(True)), "request_id", "left")
                   .withColumn("collided", F.coalesce("collided", F.lit(False)))
                   .withColumn("was_logged", F.coalesce("was_logged", F.lit(False)))
                   .select("named_version", "key_addr", "key_mapreg",
                           F.col("request_id").alias("first_id"), first_outcome.alias("first_outcome"),
                           "n", "lo_pin", "hi_pin"))

    joined = salted_join(prepared, firsts_done, ["named_version", "key_addr", "key_mapreg"], "request_id",
                         how="left", rows_per_task=rows_per_task)
    is_first = F.col("request_id") == F.col("first_id")
    outcome = (F.when(~F.col("known_version"), F.lit("unknown_version"))
               .when(is_first, F.col("first_outcome"))
               .when(F.col("first_outcome").isin("collision", "audit_conflict"), F.lit("deferred"))
               .otherwise(F.lit("no_match")))
    numbered_here = is_first & F.col("first_outcome").isin(*NUMBERED_OUTCOMES)
    decisions = joined.select(
        "request_id", "named_version", outcome.alias("outcome"),
        F.when(numbered_here, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n_parcels"),
        F.when(numbered_here, F.col("lo_pin")).alias("first_pin"),
        F.when(numbered_here, F.col("hi_pin")).alias("last_pin"),
        "requested_at", F.col(order_col).alias("served_at"), "parcel_type_norm", "username", "addr_std", "mapreg")
    return AssignmentPlan(seed=seed, n_numbers=n_numbers, requests=prepared, firsts=firsts, matches=matches,
                          numbered=numbered, collisions=collisions, logged=logged, decisions=decisions)


def audit_rows(plan: AssignmentPlan) -> DataFrame:
    """The log rows of a batch: one per parcel that keeps its new PIN."""
    return plan.kept().select(
        F.col("new_pin").alias("pin_assigned"), F.col("named_version").alias("requester_named_version"),
        "addr_std", "mapreg", F.col("parcel_type_norm").alias("parcel_type"),
        F.col("objectid").alias("parcel_objectid"), F.col("requested_at").alias("request_date"))


def changed_images(plan: AssignmentPlan, state: RegistryState) -> DataFrame:
    """Each kept parcel's image in its version's view, with the new PIN put on it.

    Only rows that could take a PIN are joined, so the rest of the registry isn't shuffled.
    """
    kept = plan.kept().select("named_version", "objectid", "new_pin", "from_image", "requested_at", "request_id")
    from_base = (kept.where(~F.col("from_image"))
                 .join(state.parcels.where(can_take_pin()).select(*PARCEL_COLUMNS), "objectid"))
    eff = state.effective().where(can_take_pin()).select("named_version", "objectid", *IMAGE_COLUMNS)
    from_images = kept.where(F.col("from_image")).join(eff, ["named_version", "objectid"])
    cols = ["named_version", "request_id", "requested_at", "new_pin", *PARCEL_COLUMNS]
    both = from_base.select(*cols).unionByName(from_images.select(*cols))
    return both.withColumn("old_pin", F.col("pin")).withColumn("pin", F.col("new_pin")).drop("new_pin")


def pin_collisions(plan: AssignmentPlan) -> DataFrame:
    return plan.collisions.select("named_version", "pin", "n_holders")


def collision_holders(plan: AssignmentPlan, state: RegistryState) -> DataFrame:
    """For each colliding new PIN, the parcels that have it and whose version put each of them there."""
    held = colliding_holders(plan.numbered, state.parcels, state.effective(), plan.seed + 1, plan.last_pin).checkpoint()
    edited = state.adds.select("named_version", "objectid").union(state.deletes.select("named_version", "objectid")) \
        .select(F.col("named_version").alias("ancestor"), F.col("objectid").alias("holder")).distinct()
    source = (held.select("named_version", "holder").distinct().join(state.ancestors(), "named_version")
              .join(edited, ["ancestor", "holder"]).groupBy("named_version", "holder")
              .agg(F.min_by("ancestor", "distance").alias("source_version")))
    owners = state.versions.select(F.col("named_version").alias("source_version"), F.col("owner").alias("source_owner"))
    return (held.join(source, ["named_version", "holder"], "left")
            .withColumn("source_version", F.coalesce("source_version", F.lit(ROOT_VERSION))).join(owners, "source_version", "left")
            .select("request_id", "named_version", "pin", "objectid", F.col("holder").alias("holder_objectid"),
                    "source_version", "source_owner"))


def rejected_colliding(plan: AssignmentPlan) -> DataFrame:
    """Numbered parcels of requests without any collision."""
    return (plan.numbered.join(plan.collisions.select("request_id"), "request_id", "left_anti")
            .select("request_id", "named_version", "objectid", "new_pin"))


def audit_key_violations(plan: AssignmentPlan, pin_log: DataFrame) -> DataFrame:
    """Candidate log rows (requests without collisions) that would break the log's key."""
    cand = rejected_colliding(plan).select("request_id", F.col("objectid").alias("parcel_objectid"),
                                           F.col("new_pin").alias("pin_assigned"))
    nulls = cand.where(F.col("pin_assigned").isNull()).withColumn("reason", F.lit("null"))
    repeats = (cand.join(cand.where(F.col("pin_assigned").isNotNull()).groupBy("pin_assigned")
                         .agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select("pin_assigned"),
                         "pin_assigned", "left_semi")
               .withColumn("reason", F.lit("repeated")))
    lo, hi = plan.seed + 1, plan.last_pin
    logged = (cand.join(pin_log.where(F.col("pin_assigned").between(lo, hi)).select("pin_assigned"),
                        "pin_assigned", "left_semi")
              .withColumn("reason", F.lit("logged")))
    return nulls.unionByName(repeats).unionByName(logged).select(
        "request_id", "parcel_objectid", "pin_assigned", "reason")


def request_outcomes(plan: AssignmentPlan) -> DataFrame:
    return plan.decisions.select(
        "request_id", "outcome",
        F.when(F.col("outcome") == "assigned", F.col("n_parcels")).otherwise(F.lit(0)).cast("bigint")
        .alias("n_assigned"))


def outcome_counts_by_day(plan: AssignmentPlan) -> DataFrame:
    """Requests and numbers per UTC day of requested_at and outcome."""
    return (plan.decisions.groupBy(utc_date("requested_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("n_parcels").cast("bigint").alias("n_parcels")))


def allocation_ranges(plan: AssignmentPlan) -> DataFrame:
    """Number ranges per UTC day of requested_at; consecutive because numbering follows time."""
    numbered = plan.decisions.where(F.col("outcome").isin(*NUMBERED_OUTCOMES))
    return (numbered.groupBy(utc_date("requested_at").alias("batch_date"))
            .agg(F.sum("n_parcels").cast("bigint").alias("n_numbers"), F.min("first_pin").alias("first_pin"),
                 F.max("last_pin").alias("last_pin")))
