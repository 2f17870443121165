"""Carrying every version's edits up to the root for good, parcel by parcel.

Versions post to their parents from the deepest level upwards, and in order of their
names within a level. For each parcel that a version changed, three rows count: the
registry's before the run, the parent's as earlier posts left it, and the version's own.
A change that the parent does not contradict moves up; one that it contradicts stays
pending in its version. So one disputed parcel holds nothing else back.

Parcels are independent of one another, and among siblings the first one that changed a
parcel decides what the others meet. Each level is therefore one grouped step for all
parcels and versions, however many there are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinledger.config import ACTIVE_STATUSES, ROOT_VERSION
from pinledger.functions.predicates import is_active
from pinledger.operators import versions as ver
from pinledger.plans.publish import store_table
from pinledger.schemas import PARCEL_COLUMNS

class Release(NamedTuple):
    """What a release would do; each row has ``before`` and ``after`` images, NULL for no row."""

    released: DataFrame   # (objectid, before, after): rows of the root that change
    conflicts: DataFrame  # (named_version, objectid, before, after, moved): edits that stay pending, and where


def _tree(spark: SparkSession, versions: DataFrame) -> DataFrame:
    lineage = ver.version_lineage(spark, versions).where((F.col("root") == ROOT_VERSION) & (F.col("depth") > 0))
    return versions.select("named_version", "parent_version").join(lineage.select("named_version", "depth"), "named_version")


def plan_release(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame) -> Release:
    """Decide the release of all pending edits; writes nothing but checkpoints."""
    tree = _tree(spark, versions).checkpoint()
    row = F.struct(*ver.IMAGE_COLUMNS)
    image = F.when(F.col("change") == "upsert", row)
    own = net.join(tree, "named_version").select("named_version", "depth", "objectid", image.alias("after"))
    before = parcels.join(own.select("objectid").distinct(), "objectid", "left_semi").select("objectid", row.alias("before"))
    own = own.join(before, "objectid", "left").checkpoint()
    parents = tree.select(F.col("parent_version").alias("named_version"))
    views = ver.effective_changes(spark, versions, net, among=parents).select(
        F.col("named_version").alias("parent_version"), "objectid", F.struct(image.alias("row")).alias("parents")).checkpoint()
    columns = ["named_version", "objectid", "before", "after"]
    # A change moved up by children replaces the version's own, which it did not contradict.
    moved = own.select(*columns, F.lit(True).alias("moved")).limit(0)
    conflicts = moved
    siblings = Window.partitionBy("parent_version", "objectid")
    changed = ~F.col("after").eqNullSafe(F.col("before"))
    for level in tree.select("depth").distinct().orderBy(F.desc("depth")).collect():
        here = own.where(F.col("depth") == level["depth"]).select(*columns, F.lit(False).alias("moved")).union(moved)
        newest = F.max_by(F.struct("before", "after", "moved"), "moved").alias("edit")
        here = here.groupBy("named_version", "objectid").agg(newest).select("named_version", "objectid", "edit.*")
        met = F.when(F.col("parents").isNull(), F.col("before")).otherwise(F.col("parents.row"))
        decided = (here.join(tree.drop("depth"), "named_version").join(views, ["parent_version", "objectid"], "left")
                   .withColumn("met", met).withColumn("open", F.col("met").eqNullSafe(F.col("before")))
                   .withColumn("first", F.min(F.when(changed, F.col("named_version"))).over(siblings))
                   .withColumn("firsts", F.min_by(F.struct("after"), F.when(changed, F.col("named_version"))).over(siblings))
                   .where(changed)
                   .withColumn("met", F.when(F.col("open"), F.col("firsts.after")).otherwise(F.col("met")))
                   .select(*columns, "moved", "parent_version", (~F.col("after").eqNullSafe(F.col("met"))).alias("conflict"),
                           (F.col("open") & (F.col("named_version") == F.col("first"))).alias("posts"))
                   .checkpoint())
        conflicts = conflicts.union(decided.where("conflict").select(*columns, "moved"))
        moved = decided.where("posts").select(F.col("parent_version").alias("named_version"), *columns[1:], F.lit(True))
    return Release(moved.select("objectid", "before", "after"), conflicts)


def release_registry(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame, target: str) -> DataFrame:
    """Release all edits without conflict and return the root's changed parcels.

    Stored under ``target`` are ``conflicts`` (version and parcel of each edit that stays
    pending), the rows that ``publish.apply_posts`` reads to show the registry and the pending
    edits after the release, and the returned report.
    """
    plan = plan_release(spark, parcels, versions, net)
    conflicts = store_table(spark, plan.conflicts.select("named_version", "objectid", "moved"), f"{target}/conflicts")
    listed = net.join(_tree(spark, versions).select("named_version"), "named_version", "left_semi")
    stay = conflicts.where("not moved").select("named_version", "objectid")
    store_table(spark, listed.join(stay, ["named_version", "objectid"], "left_anti")
                .select("named_version", "objectid", "state_id"), f"{target}/posted")
    state_id = F.coalesce(net.agg(F.max("state_id")).scalar(), F.lit(0)) + 1
    change = F.when(F.col("after").isNull(), "delete").otherwise("upsert").alias("change")
    rows = plan.released.withColumn("named_version", F.lit(ROOT_VERSION)) \
        .unionByName(plan.conflicts.where("moved").drop("moved"))
    store_table(spark, rows.select("named_version", "objectid", state_id.alias("state_id"), change, "after.*"), f"{target}/changes")
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    report = plan.released.select("objectid", kind.alias("change"), F.col("before.pin").alias("old_pin"), "after.*")
    return store_table(spark, report.select("objectid", "change", "old_pin", *PARCEL_COLUMNS[1:]), f"{target}/report")


def release_pin_clashes(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame) -> DataFrame:
    """Duplicate PINs that a release would bring into the root, with all holders and the versions behind them.

    Nothing is released. Only PINs that some parcel would newly hold can clash, so only
    their holders are read.
    """
    def held(image: str) -> F.Column:
        return F.when(F.col(f"{image}.status").isin(*ACTIVE_STATUSES), F.col(f"{image}.pin"))

    released = plan_release(spark, parcels, versions, net).released.select(
        "objectid", held("after").alias("pin"), (~held("after").eqNullSafe(held("before"))).alias("is_new")).checkpoint()
    pins = released.where("is_new AND pin IS NOT NULL").select("pin").distinct()
    kept = parcels.where(is_active()).select("objectid", "pin").join(pins, "pin", "left_semi") \
        .join(released.select("objectid"), "objectid", "left_anti").select("objectid", "pin", F.lit(False).alias("is_new"))
    holders = released.join(pins, "pin", "left_semi").select("objectid", "pin", "is_new").union(kept)
    shared = holders.groupBy("pin").agg(F.count("*").alias("n")).where("n > 1").select("pin")
    listed = versions.where(F.col("named_version") != ROOT_VERSION).select("named_version")
    causes = (net.where((F.col("change") == "upsert") & is_active()).join(listed, "named_version", "left_semi")
              .join(pins, "pin", "left_semi").groupBy("objectid", "pin")
              .agg(F.array_sort(F.collect_set("named_version")).alias("named_versions")))  # at most one entry per version
    return (holders.join(shared, "pin", "left_semi").join(causes, ["objectid", "pin"], "left")
            .select("pin", "objectid", "is_new", F.coalesce("named_versions", F.array().cast("array<string>")).alias("named_versions")))
