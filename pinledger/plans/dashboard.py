"""The quality dashboard for every named version at once.

Each version's view differs from the base table only where its effective changes
touch it. So the base reports are aggregated once; every version inherits them
from the root; and only the PINs and address groups a
version touches are recounted, from the base counts plus the +1/-1 contributions
of its changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinledger.config import ROOT_VERSION
from pinledger.functions.predicates import is_active
from pinledger.functions.text import blank_null
from pinledger.operators.versions import effective_changes, version_lineage

REPORT_COLUMNS = ["named_version", "report", "pin", "addr_std", "mapreg", "n"]


def base_pin_counts(parcels: DataFrame) -> DataFrame:
    return (parcels.where(is_active() & F.col("pin").isNotNull())
            .groupBy("pin").agg(F.count(F.lit(1)).alias("base_n")))


def base_missing_counts(parcels: DataFrame) -> DataFrame:
    return (parcels.where(is_active() & F.col("pin").isNull())
            .groupBy("addr_std", "mapreg").agg(F.count(F.lit(1)).alias("base_n")))


def contributions(parcels: DataFrame, eff: DataFrame) -> DataFrame:
    """+1/-1 rows per (version, pin or address group) for every effective change.

    The base row of a changed parcel is taken out (-1) and its image, if any, put
    in (+1). Columns: named_version, pin, addr_std, mapreg, kind ('pin'/'missing'), sign.
    """
    base = parcels.select("objectid", "pin", "addr_std", "mapreg", "status")
    old = (eff.select("named_version", "objectid").join(base, "objectid")
           .where(is_active()).withColumn("sign", F.lit(-1)))
    new = (eff.where((F.col("change") == "upsert") & is_active())
           .select("named_version", "objectid", "pin", "addr_std", "mapreg", "status")
           .withColumn("sign", F.lit(1)))
    rows = old.unionByName(new)
    kind = F.when(F.col("pin").isNotNull(), F.lit("pin")).otherwise(F.lit("missing"))
    return rows.select("named_version", "pin", "addr_std", "mapreg", kind.alias("kind"), "sign")


def dashboard_from_parts(lineage: DataFrame, pin_counts: DataFrame, missing_counts: DataFrame,
                         contrib: DataFrame) -> DataFrame:
    """Assemble every version's duplicate and missing reports from base counts and contributions.

    The base reports are the root version's; ``lineage`` (named_version, root)
    hands them down to every version whose root it is. Each base row first learns which
    versions touch it and is repeated for the others last, so that no join sorts the repeated rows.
    """
    names = lineage.where(F.col("root") == ROOT_VERSION).agg(F.collect_set("named_version"))

    def inherit(rows: DataFrame) -> DataFrame:
        """Each row for every version that is not in its ``touched_in``."""
        others = F.array_except(names.scalar(), F.coalesce("touched_in", F.array().cast("array<string>")))
        return rows.withColumn("named_version", F.explode(others)).drop("touched_in")

    pin_delta = (contrib.where(F.col("kind") == "pin").groupBy("named_version", "pin")
                 .agg(F.sum("sign").alias("delta")))
    touched_pins = (pin_delta.join(pin_counts, "pin", "left")
                    .select("named_version", "pin", (F.coalesce("base_n", F.lit(0)) + F.col("delta")).alias("n")))
    base_dups = pin_counts.where(F.col("base_n") > 1).select("pin", F.col("base_n").alias("n"))
    pin_touched = pin_delta.groupBy("pin").agg(F.collect_set("named_version").alias("touched_in"))
    dup_rows = (inherit(base_dups.join(pin_touched, "pin", "left")).select("named_version", "pin", "n")
                .unionByName(touched_pins)
                .where(F.col("n") > 1))

    miss_delta = (contrib.where(F.col("kind") == "missing").groupBy("named_version", "addr_std", "mapreg")
                  .agg(F.sum("sign").alias("delta")))
    mc = missing_counts.select(F.col("addr_std").alias("b_addr"), F.col("mapreg").alias("b_mapreg"), "base_n")
    touched_miss = (miss_delta.join(mc, F.col("addr_std").eqNullSafe(F.col("b_addr"))
                                    & F.col("mapreg").eqNullSafe(F.col("b_mapreg")), "left")
                    .select("named_version", "addr_std", "mapreg",
                            (F.coalesce("base_n", F.lit(0)) + F.col("delta")).alias("n")))
    base_miss = missing_counts.select("addr_std", "mapreg", F.col("base_n").alias("n"))
    miss_touched = (miss_delta.groupBy(F.col("addr_std").alias("t_addr"), F.col("mapreg").alias("t_mapreg"))
                    .agg(F.collect_set("named_version").alias("touched_in")))
    inherited_miss = inherit(base_miss.join(
        miss_touched, F.col("addr_std").eqNullSafe(F.col("t_addr")) & F.col("mapreg").eqNullSafe(F.col("t_mapreg")), "left")
        .drop("t_addr", "t_mapreg"))
    miss_rows = inherited_miss.unionByName(touched_miss).where(F.col("n") > 0)

    dups = dup_rows.select("named_version", F.lit("duplicate_pins").alias("report"), "pin",
                           F.lit(None).cast("string").alias("addr_std"), F.lit(None).cast("string").alias("mapreg"),
                           F.col("n").cast("bigint").alias("n"))
    missing = miss_rows.select("named_version", F.lit("missing_pins").alias("report"),
                               F.lit(None).cast("bigint").alias("pin"), blank_null("addr_std").alias("addr_std"),
                               blank_null("mapreg").alias("mapreg"), F.col("n").cast("bigint").alias("n"))
    return dups.unionByName(missing)


def quality_dashboard(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame) -> DataFrame:
    eff = effective_changes(spark, versions, net)
    return dashboard_from_parts(version_lineage(spark, versions), base_pin_counts(parcels),
                                base_missing_counts(parcels), contributions(parcels, eff))


def dashboard_changes(spark: SparkSession, parcels: DataFrame, versions: DataFrame, net: DataFrame) -> DataFrame:
    """Per version, the duplicate and missing PIN counts that differ from its parent's.

    Both views are the base table plus their own contributions, so only groups whose
    contributions differ can have other counts; neither view is built. Here NULL and ''
    stay apart.
    """
    group = ["pin", "addr_std", "mapreg"]
    no_pin = F.col("pin").isNull()
    key = ["pin", F.when(no_pin, F.col("addr_std")).alias("addr_std"), F.when(no_pin, F.col("mapreg")).alias("mapreg")]
    moved = (contributions(parcels, effective_changes(spark, versions, net)).select("named_version", *key, "sign")
             .groupBy("named_version", *group).agg(F.sum("sign").alias("moved")))
    pairs = versions.where(F.col("parent_version").isNotNull()).select("named_version", "parent_version")
    none = F.lit(0).cast("long")
    own = moved.join(pairs, "named_version").select("named_version", *group, F.col("moved").alias("own"), none.alias("parent"))
    inherited = (moved.withColumnRenamed("named_version", "parent_version").join(pairs, "parent_version")
                 .select("named_version", *group, none.alias("own"), F.col("moved").alias("parent")))
    differing = (own.union(inherited).groupBy("named_version", *group)
                 .agg(F.sum("own").alias("own"), F.sum("parent").alias("parent")).where("own != parent"))
    base = parcels.where(is_active()).select(*key).groupBy(*group).agg(F.count(F.lit(1)).alias("base")).alias("b")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group]
    known = differing.alias("d").join(base, same, "left")

    def shown(side: str) -> F.Column:
        count = F.coalesce("base", F.lit(0)) + F.col(side)
        return F.when(F.col("d.pin").isNotNull() & (count < 2), 0).otherwise(count)

    report = F.when(F.col("d.pin").isNull(), "missing_pins").otherwise("duplicate_pins")
    return known.select("named_version", report.alias("report"), *(f"d.{c}" for c in group), shown("parent").alias("parent_n"),
                        shown("own").alias("n")).where("parent_n != n")
