"""Jobs that store tables: snapshot loads, repaired registries, dashboards, reconciles and posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinledger import schemas
from pinledger.config import PIN_CEILING
from pinledger.operators import numbering, reports
from pinledger.operators import versions as ver
from pinledger.schemas import PARCEL_COLUMNS
from pinledger.sources.storage import is_committed, list_children


class LoadRejected(ValueError):
    """A snapshot broke the registry's key rules; nothing was written."""


class PostRefused(RuntimeError):
    """A version still has conflicts with its parent; nothing was written."""


class VerificationFailed(RuntimeError):
    """A repaired table still shows the problem it was meant to fix."""


def load_parcels(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a raw parcels snapshot, unchanged, as the newest one under ``target``.

    The files are read with the declared schema. A NULL or repeated objectid
    rejects the load before anything is written. The check is one aggregation:
    the total count, the non-NULL count and the largest per-id count. Each load gets
    a folder of its own, so readers of ``current_parcels`` keep the previous snapshot
    until the new one is complete.
    """
    raw = spark.read.schema(schemas.PARCELS).parquet(source)
    per_id = raw.groupBy("objectid").agg(F.count(F.lit(1)).alias("n"))
    check = per_id.agg(F.sum(F.when(F.col("objectid").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                       F.max(F.when(F.col("objectid").isNotNull(), F.col("n"))).alias("most")).first()
    if (check["nulls"] or 0) > 0:
        raise LoadRejected(f"{check['nulls']} rows have no objectid")
    if (check["most"] or 0) > 1:
        raise LoadRejected("an objectid occurs more than once")
    number = max((int(name) for name in list_children(spark, target)), default=0) + 1
    raw.write.parquet(f"{target}/{number}")
    return current_parcels(spark, target)


def current_parcels(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete snapshot under ``target``."""
    complete = [int(name) for name in list_children(spark, target) if is_committed(spark, f"{target}/{name}")]
    return spark.read.schema(schemas.PARCELS).parquet(f"{target}/{max(complete)}")


def reissue_and_store(spark: SparkSession, parcels: DataFrame, seed: int, target: str,
                      ceiling: int = PIN_CEILING) -> DataFrame:
    """Reissue shared PINs, write the changed parcels table and verify no active PIN is shared."""
    reissued = numbering.reissue_duplicate_pins(parcels, seed, ceiling)
    changed = numbering.apply_pins(parcels, reissued.select("objectid", "new_pin"))
    changed.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(schemas.PARCELS).parquet(target)
    if not reports.duplicate_pins(stored).isEmpty():
        raise VerificationFailed("active parcels still share a PIN after the reissue")
    return reissued


def store_table(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*df.columns)


def reconcile_and_store(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame,
                        parent: str, child: str, prefer: str, target: str) -> DataFrame:
    """Three-way merge of ``child`` with ``parent``; returns all rows of the merged child.

    Stored under ``target`` are only the parcels that either side changed: each with its
    merged image, NULL where the merge has no row, and whether it was a conflict.
    """
    merge = ver.reconcile_versions(spark, parcels, versions, net, parent, child, prefer)
    return ver.merged_rows(parcels, store_table(spark, merge, target))


def _newest(changes: DataFrame) -> DataFrame:
    """The change with the highest state per version and parcel."""
    newest = F.max_by(F.struct(*changes.columns), F.col("state_id")).alias("newest")
    return changes.groupBy("named_version", "objectid").agg(newest).select("newest.*")


def apply_posts(parcels: DataFrame, versions: DataFrame, net: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """The base table and the versions' net changes after the posts stored under ``target``.

    Posted edits are their parent's, no longer the version's own. Those posted to the root
    change the base table.
    """
    spark = parcels.sparkSession
    posted, changes = spark.read.parquet(f"{target}/posted"), spark.read.parquet(f"{target}/changes")
    own = net.join(posted, ["named_version", "objectid", "state_id"], "left_anti")
    root = versions.where(F.col("parent_version").isNull()).select("named_version")
    to_root = _newest(changes.join(root, "named_version", "left_semi"))
    return (ver.apply_changes(parcels, to_root),
            _newest(own.unionByName(changes.join(root, "named_version", "left_anti"))))


def _store_post(net: DataFrame, posting: DataFrame, target: str) -> None:
    """Store the edits of the versions ``posting`` as changes of their parents, then as posted."""
    state_id = net.agg(F.max("state_id")).first()[0] or 0
    edits = net.join(posting, "named_version")
    moved = edits.withColumn("named_version", F.col("parent_version")).drop("parent_version")
    _newest(moved).withColumn("state_id", F.lit(state_id + 1).cast("long")) \
        .write.mode("overwrite").parquet(f"{target}/changes")
    edits.select("named_version", "objectid", "state_id").write.mode("overwrite").parquet(f"{target}/posted")


def post_version(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame,
                 version: str, target: str) -> DataFrame:
    """Post ``version``'s own net changes into its parent; refuses while conflicts remain.

    Writes change rows, which ``apply_posts`` reads, and returns the parent's new view.
    """
    posting = versions.where((F.col("named_version") == version) & F.col("parent_version").isNotNull()) \
        .select("named_version", "parent_version").limit(1)
    row = posting.first()
    if row is None:
        raise ValueError(f"{version} has no parent to post into")
    conflicts = ver.reconcile_versions(spark, parcels, versions, net, row["parent_version"], version)
    if not conflicts.where("conflict").isEmpty():
        raise PostRefused(f"{version} still conflicts with {row['parent_version']}")
    _store_post(net, posting, target)
    parcels, net = apply_posts(parcels, versions, net, target)
    return ver.version_view(spark, parcels, versions, net, row["parent_version"])


def version_conflicts(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame,
                      posting: DataFrame) -> DataFrame:
    """Per version of ``posting``, the parcels that it and its parent changed differently.

    All versions at once: only parcels touched by a version or its parent can
    conflict, so the three images come from effective changes and base rows of
    those ids alone.
    """
    among = posting.select("named_version").union(posting.select("parent_version"))
    eff = ver.effective_changes(spark, versions, net, among=among)
    own_ids = eff.select("named_version", "objectid")
    parent_ids = (eff.select(F.col("named_version").alias("parent_version"), "objectid")
                  .join(posting, "parent_version").select("named_version", "objectid"))
    touched = own_ids.unionByName(parent_ids).distinct().join(posting, "named_version")
    img = F.struct(*PARCEL_COLUMNS)
    base = parcels.join(touched.select("objectid").distinct(), "objectid", "left_semi").select(
        "objectid", img.alias("a"))
    e = eff.select("named_version", "objectid",
                   F.when(F.col("change") == "upsert", F.struct(F.col("objectid"), *ver.IMAGE_COLUMNS)).alias("img"),
                   F.lit(True).alias("has"))
    mine = e.select("named_version", "objectid", F.col("img").alias("c"), F.col("has").alias("c_has"))
    theirs = e.select(F.col("named_version").alias("parent_version"), "objectid", F.col("img").alias("p"),
                      F.col("has").alias("p_has"))
    j = (touched.join(base, "objectid", "left").join(mine, ["named_version", "objectid"], "left")
         .join(theirs, ["parent_version", "objectid"], "left"))
    c = F.when(F.col("c_has"), F.col("c")).otherwise(F.col("a"))
    p = F.when(F.col("p_has"), F.col("p")).otherwise(F.col("a"))
    _, conflict = ver.reconcile_columns(F.col("a"), p, c, "parent")
    return j.where(conflict).select("named_version", "objectid")


def later_disagreements(edits: DataFrame) -> DataFrame:
    """Edits (named_version, objectid) that differ from one that an earlier sibling posts.

    ``edits`` are net changes with their ``parent_version``. Siblings post in order of
    their names, and a version with any such edit posts nothing. Each round settles the
    versions that come first at all their disputed parcels.
    """
    place = ["parent_version", "objectid"]
    content = F.xxhash64(F.to_json(F.struct("change", *ver.IMAGE_COLUMNS))).alias("content")
    edits = edits.select("named_version", *place, content)
    disputed = edits.groupBy(*place).agg(F.min("content").alias("low"), F.max("content").alias("high")) \
        .where("low != high").select(*place)
    waiting = edits.join(disputed, place, "left_semi").checkpoint()
    late = waiting.select("named_version", "objectid").limit(0)
    while not waiting.isEmpty():
        first = waiting.groupBy(*place).agg(F.min("named_version").alias("first"))
        sure = waiting.join(first, place).groupBy("named_version") \
            .agg(F.min(F.col("named_version") == F.col("first")).alias("sure")).where("sure")
        won = waiting.join(sure, "named_version", "left_semi").select(*place, F.col("content").alias("won")).checkpoint()
        lost = waiting.join(won, place).where("content != won").select("named_version", "objectid").checkpoint()
        late = late.union(lost)
        waiting = waiting.join(won, place, "left_anti").join(lost, "named_version", "left_anti").checkpoint()
    return late


def weekly_reconcile_and_post(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame,
                              target: str, review: str = "QAQC") -> DataFrame:
    """Reconcile every version with its parent and post those without conflicts, up to ``review`` and on to the root.

    The tree is served from its deepest level upwards, so that an editor below another
    editor goes up the chain. Siblings post in order of their names; one that disagrees
    with its parent, or with what an earlier sibling posts, is held back as a whole.
    Versions outside ``review`` are reconciled but not posted.

    Stored under ``target`` are the change rows that ``apply_posts`` reads and the parcels
    in conflict; the result has one row per version below the root.
    """
    below = ver.ancestor_pairs(spark, versions).where(F.col("ancestor") == review).select("named_version")
    tree = versions.select("named_version", "parent_version").distinct() \
        .join(ver.version_lineage(spark, versions).select("named_version", "depth").distinct(), "named_version") \
        .join(below.withColumn("posts", F.lit(True)), "named_version", "left").where("depth > 0").checkpoint()
    depths = [row["depth"] for row in tree.select("depth").distinct().orderBy(F.desc("depth")).collect()]
    for depth in depths:
        post = f"{target}/levels/{depth}"
        level = tree.where(F.col("depth") == depth).select("named_version", "parent_version")
        conflicts = version_conflicts(spark, parcels, versions, net, level).checkpoint()
        able = level.join(tree.where("posts").select("named_version"), "named_version", "left_semi") \
            .join(conflicts, "named_version", "left_anti")
        conflicts = conflicts.union(later_disagreements(net.join(able, "named_version")))
        conflicts.write.mode("overwrite").parquet(f"{post}/conflicts")
        held = spark.read.parquet(f"{post}/conflicts")
        _store_post(net, able.join(held, "named_version", "left_anti"), post)
        parcels, net = apply_posts(parcels, versions, net, post)
        net = net.checkpoint()
    none = spark.createDataFrame([], "named_version string, objectid long")
    found = reduce(DataFrame.union, [spark.read.parquet(f"{target}/levels/{d}/conflicts") for d in depths], none)
    n_conflicts = found.groupBy("named_version").agg(F.count("*").alias("n_conflicts"))
    summary = tree.join(n_conflicts, "named_version", "left").select(
        "named_version", "parent_version", F.coalesce("n_conflicts", F.lit(0)).cast("long").alias("n_conflicts"),
        (F.col("posts").isNotNull() & F.col("n_conflicts").isNull()).alias("posted"))
    return store_table(spark, summary, f"{target}/summary")
