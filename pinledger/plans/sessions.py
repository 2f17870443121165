"""How each edit session changed its version's missing and duplicate PINs.

No view is built for a session. A session moves a few parcels from one PIN to another;
these moves, added up in the order of the sessions, change the counts of the parent's
view. So the work grows with the edits, not with sessions times parcels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinledger.config import ROOT_VERSION
from pinledger.functions.predicates import is_active
from pinledger.operators.versions import effective_changes, net_version_deltas
from pinledger.plans.dashboard import base_pin_counts, contributions

SPAN = 10_000  # state ids whose sessions are added up in one task


def _counted() -> Column:
    """What a row adds to the reports: its PIN, in a struct that is NULL unless the parcel is active."""
    return F.when(is_active(), F.struct("pin"))


def session_images(versions: DataFrame, adds: DataFrame, deletes: DataFrame) -> DataFrame:
    """One row per session and parcel that it edited: named_version, parent_version, state_id, objectid, counted."""
    key = ["named_version", "state_id", "objectid"]
    rows = adds.select(*key, F.struct(F.lit(1).alias("added"), _counted().alias("counted")).alias("edit")).unionByName(
        deletes.select(*key, F.struct(F.lit(0).alias("added"), F.lit(None).cast("struct<pin: bigint>").alias("counted"))
                       .alias("edit")))
    known = versions.where(F.col("named_version") != ROOT_VERSION).select("named_version", "parent_version")
    return rows.groupBy(*key).agg(F.max("edit")["counted"].alias("counted")).join(known, "named_version")


def pin_moves(images: DataFrame, parcels: DataFrame, effective: DataFrame) -> DataFrame:
    """By how many active parcels each session changed a PIN's count: named_version, parent_version, state_id, pin, moved.

    A NULL PIN stands for the parcels without one. A parcel's first edit in a version replaces what the parent shows.
    """
    first = images.select("named_version", "parent_version", "objectid").distinct()
    above = effective.select(F.col("named_version").alias("parent_version"), "objectid", F.lit(True).alias("changed"),
                             F.when(F.col("change") == "upsert", _counted()).alias("above"))
    base = parcels.select("objectid", _counted().alias("base"))
    start = first.join(above, ["parent_version", "objectid"], "left").join(base, "objectid", "left") \
        .withColumn("counted", F.when(F.col("changed"), F.col("above")).otherwise(F.col("base"))) \
        .withColumn("state_id", F.lit(None).cast("bigint")).select(images.columns)
    order = Window.partitionBy("named_version", "objectid").orderBy(F.col("state_id").asc_nulls_first())
    both = F.array(F.struct(F.lag("counted").over(order).alias("counted"), F.lit(-1).alias("sign")),
                   F.struct("counted", F.lit(1).alias("sign")))
    return images.unionByName(start).withColumn("both", both).where("state_id IS NOT NULL") \
        .select("named_version", "parent_version", "state_id", F.explode("both").alias("one")) \
        .where("one.counted IS NOT NULL") \
        .groupBy("named_version", "parent_version", "state_id", F.col("one.counted.pin").alias("pin")) \
        .agg(F.sum("one.sign").alias("moved")).where("moved != 0")


def _repeats(before: Column, moved: Column) -> Column:
    """Change in the number of duplicate PINs when one PIN's count changes."""
    return (before + moved > 1).cast("long") - (before > 1).cast("long")


def _running(changes: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each session added up over its version's sessions so far, as ``<column>_so_far``.

    Spans of state ids are added up first, so that no task holds all sessions of a version.
    """
    changes = changes.withColumn("span", F.floor(F.col("state_id") / SPAN))
    earlier = Window.partitionBy("named_version").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = changes.groupBy("named_version", "span").agg(*(F.sum(c).alias(c) for c in columns)) \
        .select("named_version", "span", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in columns))
    inside = Window.partitionBy("named_version", "span").orderBy("state_id")
    return changes.join(spans, ["named_version", "span"]) \
        .select(*changes.columns, *((F.sum(c).over(inside) + F.col(f"{c}_earlier")).alias(f"{c}_so_far") for c in columns))


def edit_session_effects(spark: SparkSession, parcels: DataFrame, versions: DataFrame, adds: DataFrame,
                         deletes: DataFrame) -> DataFrame:
    """One row per edit session (named_version, state_id) of a version other than the root.

    n_edited counts its parcels; n_missing and n_duplicates are the active parcels without a PIN and
    the PINs on several active parcels, as the version shows them after the session; missing_change
    and duplicates_change compare with the session before, or for the first one with the parent.
    """
    images = session_images(versions, adds, deletes)
    effective = effective_changes(spark, versions, net_version_deltas(adds, deletes))
    moves = pin_moves(images, parcels, effective).checkpoint()
    pins = base_pin_counts(parcels)
    inherited = contributions(parcels, effective).groupBy(F.col("named_version").alias("parent_version"), "pin") \
        .agg(F.sum("sign").alias("differs")).checkpoint()

    # The parent's own totals: those of the base table, corrected where its view differs.
    base_n, differs = F.coalesce("base_n", F.lit(0)), F.coalesce("differs", F.lit(0))
    no_pin = F.col("pin").isNull()
    above = inherited.join(pins, "pin", "left").groupBy("parent_version").agg(
        F.sum(F.when(no_pin, differs).otherwise(0)).alias("missing_above"),
        F.sum(F.when(no_pin, 0).otherwise(_repeats(base_n, differs))).alias("duplicates_above"))
    base_missing = parcels.where(is_active() & no_pin).agg(F.count(F.lit(1)))
    base_duplicates = pins.agg(F.count_if(F.col("base_n") > 1))

    order = Window.partitionBy("named_version", "pin").orderBy("state_id")
    before = base_n + differs + F.sum("moved").over(order) - F.col("moved")
    duplicates = moves.where(~no_pin).join(pins, "pin", "left").join(inherited, ["parent_version", "pin"], "left") \
        .select("named_version", "state_id", F.lit(0).alias("missing"), _repeats(before, F.col("moved")).alias("duplicates"))
    missing = moves.where(no_pin).select("named_version", "state_id", F.col("moved").alias("missing"), F.lit(0).alias("duplicates"))
    changed = missing.union(duplicates).groupBy("named_version", "state_id") \
        .agg(F.sum("missing").alias("missing"), F.sum("duplicates").alias("duplicates"))
    sessions = images.groupBy("named_version", "parent_version", "state_id").agg(F.count(F.lit(1)).alias("n_edited")) \
        .join(changed, ["named_version", "state_id"], "left").fillna(0, ["missing", "duplicates"])
    return _running(sessions, ["missing", "duplicates"]).join(above, "parent_version", "left") \
        .select("named_version", "state_id", "n_edited",
                (base_missing.scalar() + F.coalesce("missing_above", F.lit(0)) + F.col("missing_so_far")).alias("n_missing"),
                (base_duplicates.scalar() + F.coalesce("duplicates_above", F.lit(0)) + F.col("duplicates_so_far"))
                .alias("n_duplicates"),
                F.col("missing").alias("missing_change"), F.col("duplicates").alias("duplicates_change"))
