"""Checks of the PIN log against the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinledger.config import DEFAULT_FLOOR
from pinledger.functions.predicates import is_active
from pinledger.functions.time import utc_month


def audit_pin_drift(pin_log: DataFrame, parcels: DataFrame) -> DataFrame:
    """Logged assignments the registry no longer shows, with the reason found first."""
    cur = parcels.select(F.col("objectid").alias("parcel_objectid"), F.col("pin").alias("current_pin"),
                         F.col("status").alias("current_status"), F.lit(True).alias("_found"))
    j = pin_log.select("pin_assigned", "parcel_objectid").join(cur, "parcel_objectid", "left")
    drift = (F.when(F.col("_found").isNull(), F.lit("missing_parcel"))
             .when(F.col("current_pin").isNull(), F.lit("pin_cleared"))
             .when(F.col("current_pin") != F.col("pin_assigned"), F.lit("pin_changed"))
             .when(~F.coalesce(is_active("current_status"), F.lit(False)), F.lit("inactive")))
    return (j.withColumn("drift", drift).where(F.col("drift").isNotNull())
            .select("pin_assigned", "parcel_objectid", "drift", "current_pin", "current_status"))


def pin_gaps(pin_log: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """Ranges of numbers at or above ``floor`` between consecutive logged PINs.

    PINs are distinct, so bucketing them by ``pin div 65536`` bounds every bucket
    at 65,536 rows: ``lead`` runs per bucket, and the successor of each bucket's
    last value comes from a second ``lead`` over one row per bucket (at most
    2^31 / 2^16 = 32,768 rows for 32-bit PINs).
    """
    pins = (pin_log.where(F.col("pin_assigned") >= floor).select(F.col("pin_assigned").alias("a")).distinct()
            .withColumn("b", F.shiftright("a", 16)))
    within = pins.withColumn("next", F.lead("a").over(Window.partitionBy("b").orderBy("a")))
    edges = (pins.groupBy("b").agg(F.min("a").alias("first_a"), F.max("a").alias("a"))
             .withColumn("next", F.lead("first_a").over(Window.orderBy("b")))
             .select("a", "next"))
    pairs = within.select("a", "next").unionByName(edges).where(F.col("next").isNotNull())
    return (pairs.where(F.col("next") > F.col("a") + 1)
            .select((F.col("a") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"),
                    (F.col("next") - F.col("a") - 1).alias("n_missing")))


def pin_range_usage(pin_ranges: DataFrame, pin_log: DataFrame) -> DataFrame:
    """Per batch, the numbers it took from the counter: kept, wasted by rejected requests or by dry runs.

    The logged PINs in a range are those up to its last number less those before its
    first. Both are counted by ranking range ends among the PINs, in buckets as in
    ``pin_gaps``, so ranges never meet the PINs inside them, however wide they are or overlap.
    """
    size = F.greatest(F.coalesce(F.col("last_pin") - F.col("first_pin") + 1, F.lit(0)), F.lit(0))
    ranges = pin_ranges.select("batch_id", "dry_run", size.alias("size"), (F.col("first_pin") - 1).alias("before"),
                               F.col("last_pin").alias("last"))
    counted = ranges.where(~F.col("dry_run") & (F.col("size") > 0))
    ends = counted.select(F.explode(F.array("before", "last")).alias("number"), F.lit(0).alias("is_pin"))
    numbers = (ends.union(pin_log.select("pin_assigned", F.lit(1))).groupBy("number")
               .agg(F.max("is_pin").alias("is_pin"), F.min("is_pin").alias("only_pin"))
               .withColumn("bucket", F.shiftright("number", 16)))
    below = numbers.groupBy("bucket").agg(F.sum("is_pin").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("below"))
    within = numbers.withColumn("within", F.sum("is_pin").over(Window.partitionBy("bucket").orderBy("number")))
    ranks = within.where("only_pin = 0").join(below, "bucket").select("number", (F.col("below") + F.col("within")).alias("rank"))
    kept = (counted.join(ranks.toDF("before", "rank_before"), "before").join(ranks.toDF("last", "rank_last"), "last")
            .select("batch_id", F.lit(0).alias("size"), "dry_run", (F.col("rank_last") - F.col("rank_before")).alias("kept")))
    total = (ranges.select("batch_id", "size", "dry_run", F.lit(0).alias("kept")).union(kept).groupBy("batch_id")
             .agg(F.sum("size").alias("n_used"), F.sum("kept").alias("n_kept"),
                  F.sum(F.when(F.col("dry_run"), F.col("size")).otherwise(0)).alias("n_dry_run")))
    return total.select("batch_id", "n_used", "n_kept", (F.col("n_used") - F.col("n_kept") - F.col("n_dry_run")).alias("n_rejected"),
                        "n_dry_run")


def hand_made_pins(net: DataFrame, parcels: DataFrame, pin_log: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """PINs in editors' versions that neither the registry nor the request service gave to the parcel.

    With the number of other active parcels that hold the PIN, whether the log has it, and
    whether it lies ahead of the counter, which will then run into it.
    """
    typed = (net.where((F.col("change") == "upsert") & F.col("pin").isNotNull()).select("named_version", "objectid", "pin")
             .join(parcels.select("objectid", "pin"), ["objectid", "pin"], "left_anti")
             .join(pin_log.select(F.col("parcel_objectid").alias("objectid"), F.col("pin_assigned").alias("pin")),
                   ["objectid", "pin"], "left_anti"))
    # The parcel itself is no holder: its own row in the registry has another PIN.
    holders = (parcels.where(is_active() & F.col("pin").isNotNull()).join(typed.select("pin").distinct(), "pin", "left_semi")
               .groupBy("pin").agg(F.count(F.lit(1)).alias("n_holders")))
    logged = pin_log.select(F.col("pin_assigned").alias("pin")).distinct().withColumn("logged", F.lit(True))
    seed = F.greatest(parcels.agg(F.max("pin")).scalar(), F.lit(floor))
    return (typed.join(holders, "pin", "left").join(logged, "pin", "left")
            .select("named_version", "objectid", "pin", F.coalesce("n_holders", F.lit(0)).alias("n_holders"),
                    F.coalesce("logged", F.lit(False)).alias("logged"), (F.col("pin") > seed).alias("ahead")))


def assignments_by_version_month(pin_log: DataFrame) -> DataFrame:
    """Logged PINs and requests per requesting version and UTC month."""
    return (pin_log.groupBy(F.col("requester_named_version").alias("named_version"),
                            utc_month("request_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_pins"), F.count_distinct("request_date").alias("n_requests")))
