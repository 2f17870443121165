"""Named versions of the registry as change tables over one shared base table.

A version's view is its parent's view changed by the version's own net changes;
the root version sees the base table. Nothing here copies the base table per
version: every version is represented by its *effective changes*, one row per
(version, objectid) that differs from the base, and a view is the base table
anti-joined with those ids plus the changed images.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pinledger.schemas import PARCEL_COLUMNS
from pinledger.session import shared_dir

FEW_VERSIONS = 1_000

IMAGE_COLUMNS = [c for c in PARCEL_COLUMNS if c != "objectid"]


def _ancestries(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """Per version: ``names`` (itself, then its ancestors upwards) and whether they end at a root.

    Registries have some dozens of versions, whose ancestries the driver lists at once; a
    table above ``FEW_VERSIONS`` rows takes joins instead.
    """
    few = versions.select("named_version", "parent_version").limit(FEW_VERSIONS + 1).collect()
    return _joined_ancestries(spark, versions) if len(few) > FEW_VERSIONS else _listed_ancestries(spark, few)


def _listed_ancestries(spark: SparkSession, versions: list[Row]) -> DataFrame:
    parents = dict(versions)
    names: list[list[str]] = []
    for name, _ in versions:
        chain = [name]
        while (parent := parents[chain[-1]]) in parents:
            if len(chain) > len(parents):
                raise ValueError("some versions are their own ancestors")
            chain.append(parent)
        names.append(chain)
    schema = pa.schema({"named_version": pa.string(), "names": pa.list_(pa.string()), "rooted": pa.bool_()})
    columns = [[name for name, _ in versions], names, [parents[chain[-1]] is None for chain in names]]
    return spark.createDataFrame(pa.table(columns, schema=schema))


def _joined_ancestries(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """The same by joins, for any number of versions.

    Each round joins a version's ancestry with that of the version where it stopped, which
    doubles its length: a chain of n versions takes log2(n) rounds.
    """
    shared_dir(spark)
    root = F.col("parent_version").isNull()
    known = versions.select("named_version", F.array("named_version").alias("names"),
                            F.col("parent_version").alias("next"), root.alias("rooted"))
    before = None
    while True:
        known = known.checkpoint()
        unfinished = known.where(F.col("next").isNotNull()).agg(F.count_distinct("named_version")).first()[0]
        if unfinished == 0:
            return known
        if unfinished == before:
            raise ValueError("some versions are their own ancestors")
        before = unfinished
        further = known.select(F.col("named_version").alias("next"), F.col("names").alias("more"),
                               F.col("next").alias("then"), F.col("rooted").alias("ends"))
        known = known.join(further, "next", "left").select(
            "named_version", F.when(F.col("more").isNull(), F.col("names")).otherwise(F.concat("names", "more")).alias("names"),
            F.col("then").alias("next"), F.coalesce("ends", "rooted").alias("rooted"))


def version_lineage(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """Every version's depth, root-to-version path and root; versions that reach no root are left out."""
    return _ancestries(spark, versions).where("rooted").select(
        "named_version", (F.size("names") - 1).cast("int").alias("depth"),
        F.array_join(F.reverse("names"), "/").alias("path"), F.element_at("names", -1).alias("root"))


def ancestor_pairs(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """(named_version, ancestor, distance) for every version and each non-root ancestor-or-self.

    The root's own change rows are never applied: its view is the base table.
    """
    below_root = F.slice("names", F.lit(1), F.size("names") - F.col("rooted").cast("int"))
    return _ancestries(spark, versions).select("named_version", F.posexplode(below_root).alias("distance", "ancestor")) \
        .select("named_version", "ancestor", "distance").distinct()


def net_version_deltas(adds: DataFrame, deletes: DataFrame) -> DataFrame:
    """One net change per (named_version, objectid): the highest state_id decides.

    If that state has an added row image the change is an upsert with that image,
    otherwise a delete with NULL image columns. ``edited_at`` plays no part. One
    grouped aggregation with map-side partial aggregation; no window.
    """
    image = F.struct(*[F.col(c) for c in IMAGE_COLUMNS])
    null_image = F.struct(*[F.lit(None).cast(adds.schema[c].dataType).alias(c) for c in IMAGE_COLUMNS])
    rows = (adds.select("named_version", "objectid", "state_id", F.lit(1).alias("is_add"), image.alias("image"))
            .unionByName(deletes.select("named_version", "objectid", "state_id", F.lit(0).alias("is_add"),
                                        null_image.alias("image"))))
    rank = F.struct("state_id", "is_add")
    net = (rows.groupBy("named_version", "objectid")
           .agg(F.max_by(F.struct("state_id", "is_add", "image"), rank).alias("top")))
    return net.select(
        "named_version", "objectid", F.col("top.state_id").alias("state_id"),
        F.when(F.col("top.is_add") == 1, F.lit("upsert")).otherwise(F.lit("delete")).alias("change"),
        *[F.col("top.image")[c].alias(c) for c in IMAGE_COLUMNS],
    )


def effective_changes(spark: SparkSession, versions: DataFrame, net: DataFrame,
                      only: str | None = None, among: DataFrame | None = None,
                      pairs: DataFrame | None = None) -> DataFrame:
    """Per (named_version, objectid), the change that version's view shows against the base.

    It is the net change of the nearest ancestor-or-self (root excluded) that has
    one. Size is the net changes times the number of descendant versions, never the
    base table times the versions. ``only`` restricts the result to one version,
    ``among`` (a frame with a ``named_version`` column) to the versions it lists.
    ``pairs`` may pass precomputed ``ancestor_pairs``.
    """
    if pairs is None:
        pairs = ancestor_pairs(spark, versions)
    if only is not None:
        pairs = pairs.where(F.col("named_version") == F.lit(only))
    if among is not None:
        pairs = pairs.join(among.select("named_version").distinct(), "named_version", "left_semi")
    joined = pairs.join(net.withColumnRenamed("named_version", "ancestor"), "ancestor")
    body = F.struct("change", *IMAGE_COLUMNS)
    return (joined.groupBy("named_version", "objectid")
            .agg(F.min_by(body, F.col("distance")).alias("eff"))
            .select("named_version", "objectid", "eff.change", *[F.col("eff")[c].alias(c) for c in IMAGE_COLUMNS]))


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Base rows not touched by ``changes``, plus the upsert images of ``changes``.

    ``changes`` holds one version's rows (objectid, change, image columns).
    """
    untouched = base.join(changes.select("objectid"), "objectid", "left_anti")
    upserts = changes.where(F.col("change") == "upsert").select(*PARCEL_COLUMNS)
    return untouched.select(*PARCEL_COLUMNS).unionByName(upserts)


def version_view(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame,
                 version: str) -> DataFrame:
    """The registry as ``version`` sees it."""
    eff = effective_changes(spark, versions, net, only=version)
    return apply_changes(parcels, eff.drop("named_version"))


def busiest_versions(adds: DataFrame) -> DataFrame:
    """Versions ranked by their number of added rows, most first, ties to the smaller name."""
    return (adds.groupBy("named_version").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("named_version").asc()))


def version_changes(spark: SparkSession, parcels: DataFrame, versions: DataFrame,
                    net: DataFrame) -> DataFrame:
    """Every non-root version's edits against its parent view, as added and deleted images.

    Only objectids changed in the version or its parent can differ, so both sides
    are built from effective changes and the base rows of those ids alone.
    """
    eff = effective_changes(spark, versions, net)
    parents = versions.where(F.col("parent_version").isNotNull()).select("named_version", "parent_version")
    # Ids touched in the version or in its parent, per non-root version.
    own_ids = eff.select("named_version", "objectid")
    parent_ids = (eff.select(F.col("named_version").alias("parent_version"), "objectid")
                  .join(parents, "parent_version").select("named_version", "objectid"))
    touched = own_ids.unionByName(parent_ids).distinct().join(parents, "named_version")
    base_rows = parcels.join(touched.select("objectid").distinct(), "objectid", "left_semi")
    base_img = base_rows.select("objectid", F.struct(*PARCEL_COLUMNS).alias("img"))

    def side(version_col: str, alias: str) -> DataFrame:
        e = eff.select(F.col("named_version").alias(version_col), "objectid",
                       F.struct("change", F.struct(F.col("objectid"), *IMAGE_COLUMNS).alias("img")).alias("e"))
        t = (touched.join(e, [version_col, "objectid"], "left")
             .join(base_img.withColumnRenamed("img", "b"), "objectid", "left"))
        row = (F.when(F.col("e").isNull(), F.col("b"))
               .when(F.col("e.change") == "upsert", F.col("e.img")))
        return t.select("named_version", "objectid", row.alias(alias))

    mine = side("named_version", "mine")
    theirs = side("parent_version", "theirs")
    both = mine.join(theirs, ["named_version", "objectid"])
    differs = ~F.col("mine").eqNullSafe(F.col("theirs"))
    changed = both.where(differs)
    adds = changed.where(F.col("mine").isNotNull()).select(
        "named_version", F.lit("add").alias("change"), *[F.col("mine")[c].alias(c) for c in PARCEL_COLUMNS])
    dels = changed.where(F.col("theirs").isNotNull()).select(
        "named_version", F.lit("delete").alias("change"), *[F.col("theirs")[c].alias(c) for c in PARCEL_COLUMNS])
    return adds.unionByName(dels)


def reconcile_versions(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame,
                       parent: str, child: str, prefer: str = "parent") -> DataFrame:
    """Three-way merge of two named versions against the root view, for parcels that either changed.

    A missing row is a value too. If the child kept the root's row, the parent's wins; if
    the parent kept it, the child's wins; equal changes agree; anything else is a conflict
    resolved toward ``prefer``. Returns objectid, the merged image (NULL for no row) and the
    conflict flag. All other parcels are as in the base table.
    """
    def side(version: str, alias: str) -> DataFrame:
        eff = effective_changes(spark, versions, net, only=version)
        image = F.when(F.col("change") == "upsert", F.struct(F.col("objectid"), *IMAGE_COLUMNS))
        return eff.select(F.col("objectid").alias("oid"), image.alias(alias), F.lit(True).alias(f"{alias}_has"))

    p, c = side(parent, "p"), side(child, "c")
    touched = p.select("oid").unionByName(c.select("oid")).distinct()
    base = parcels.select(F.col("objectid").alias("oid"), F.struct(*PARCEL_COLUMNS).alias("a"))
    j = (touched.join(base, "oid", "left").join(p, "oid", "left").join(c, "oid", "left"))
    pv = F.when(F.col("p_has"), F.col("p")).otherwise(F.col("a"))
    cv = F.when(F.col("c_has"), F.col("c")).otherwise(F.col("a"))
    return j.select(F.col("oid").alias("objectid"), *reconcile_columns(F.col("a"), pv, cv, prefer))


def reconcile_columns(a: F.Column, p: F.Column, c: F.Column, prefer: str) -> list[F.Column]:
    """The merged image and conflict flag of one three-way merge (images as structs, NULL = no row)."""
    if prefer not in ("parent", "child"):
        raise ValueError("prefer must be 'parent' or 'child'")
    ca, pa, pc = c.eqNullSafe(a), p.eqNullSafe(a), p.eqNullSafe(c)
    chosen = F.when(ca, p).when(pa, c).when(pc, p).otherwise(p if prefer == "parent" else c)
    return [chosen.alias("merged"), (~ca & ~pa & ~pc).alias("conflict")]


def merged_rows(parcels: DataFrame, merge: DataFrame) -> DataFrame:
    """All rows of a merged version, as parcels columns plus the conflict flag."""
    merged = merge.where(F.col("merged").isNotNull()).select("merged.*", "conflict").select(*PARCEL_COLUMNS, "conflict")
    return parcels.join(merge.select("objectid"), "objectid", "left_anti") \
        .select(*PARCEL_COLUMNS, F.lit(False).alias("conflict")).unionByName(merged)


def cross_version_conflicts(net: DataFrame) -> DataFrame:
    """One PIN on several parcels, or one parcel with several PINs, across versions."""
    imgs = net.where((F.col("change") == "upsert") & F.col("status").isin(1, 3) & F.col("pin").isNotNull())
    by_pin = (imgs.groupBy("pin")
              .agg(F.count_distinct("objectid").alias("n_keys"), F.count_distinct("named_version").alias("n_versions"))
              .where((F.col("n_keys") >= 2) & (F.col("n_versions") >= 2))
              .select(F.lit("pin_to_many_parcels").alias("kind"), F.col("pin").alias("conflict_key"), "n_versions"))
    by_parcel = (imgs.groupBy("objectid")
                 .agg(F.count_distinct("pin").alias("n_keys"), F.count_distinct("named_version").alias("n_versions"))
                 .where((F.col("n_keys") >= 2) & (F.col("n_versions") >= 2))
                 .select(F.lit("parcel_to_many_pins").alias("kind"), F.col("objectid").alias("conflict_key"),
                         "n_versions"))
    return by_pin.unionByName(by_parcel)


def pending_edits_by_version(parcels: DataFrame, versions: DataFrame, adds: DataFrame,
                             deletes: DataFrame, net: DataFrame) -> DataFrame:
    """Per version: net upserts of existing parcels, inserts of new ones, deletes, last edit time."""
    # Which changed ids exist in the base: a semi join keeps the base side to the changed ids,
    # so the (small) changed-id list can be broadcast and the base table is only scanned.
    in_base = (parcels.select("objectid").join(net.select("objectid").distinct(), "objectid", "left_semi")
               .withColumn("in_base", F.lit(True)))
    known = net.join(in_base, "objectid", "left")
    counts = known.groupBy("named_version").agg(
        F.count(F.when((F.col("change") == "upsert") & F.col("in_base").isNotNull(), 1)).alias("n_updates"),
        F.count(F.when((F.col("change") == "upsert") & F.col("in_base").isNull(), 1)).alias("n_inserts"),
        F.count(F.when(F.col("change") == "delete", 1)).alias("n_deletes"))
    last = (adds.select("named_version", "edited_at").unionByName(deletes.select("named_version", "edited_at"))
            .groupBy("named_version").agg(F.max("edited_at").alias("last_edited_at")))
    return (versions.select("named_version").join(counts, "named_version", "left").join(last, "named_version", "left")
            .select("named_version",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_updates", "n_inserts", "n_deletes")],
                    "last_edited_at"))


def shared_parcel_edits(net: DataFrame) -> DataFrame:
    """Parcels with a pending net change in at least two versions."""
    return (net.groupBy("objectid")
            .agg(F.count_distinct("named_version").alias("n_versions"),
                 F.count_distinct(F.when(F.col("change") == "upsert", F.col("pin"))).alias("n_distinct_pins"),
                 F.max(F.col("change") == "delete").alias("any_delete"))
            .where(F.col("n_versions") >= 2))
