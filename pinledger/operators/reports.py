"""Quality reports over a view of the registry: duplicate, missing and repeated PINs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.config import DEFAULT_FLOOR
from pinledger.functions.predicates import is_active
from pinledger.functions.text import (
    blank_null, has_edge_or_double_space, has_lower_case, has_non_ascii, is_well_formed_mapreg,
)


def duplicate_pins(parcels: DataFrame) -> DataFrame:
    """Non-NULL PINs held by more than one active parcel, most repeated first, then by PIN."""
    return (parcels.where(is_active() & F.col("pin").isNotNull())
            .groupBy("pin").agg(F.count(F.lit(1)).alias("Duplicates Count"))
            .where(F.col("Duplicates Count") > 1)
            .select(F.col("pin").alias("PIN"), "Duplicates Count")
            .orderBy(F.col("Duplicates Count").desc(), F.col("PIN").asc()))


def missing_pins_raw(parcels: DataFrame) -> DataFrame:
    """Active PIN-less parcels per raw (addr_std, mapreg), NULLs kept as their own group."""
    return (parcels.where(is_active() & F.col("pin").isNull())
            .groupBy("addr_std", "mapreg").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("addr_std").asc_nulls_last(),
                     F.col("mapreg").asc_nulls_last()))


def missing_pins(parcels: DataFrame) -> DataFrame:
    """The dashboard's missing-PIN report: grouped on raw values, NULL shown as '' afterwards.

    A NULL group and a '' group therefore stay two rows that look alike.
    """
    raw = missing_pins_raw(parcels)
    return raw.select(blank_null("addr_std").alias("addr_std"), blank_null("mapreg").alias("mapreg"),
                      F.col("count").alias("Count Missing PINs"))


def missing_pins_null_address(parcels: DataFrame) -> DataFrame:
    """Groups of active PIN-less parcels whose address is NULL (not '')."""
    return (parcels.where(is_active() & F.col("pin").isNull() & F.col("addr_std").isNull())
            .groupBy("addr_std", "mapreg").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("mapreg").asc_nulls_last()))


def null_address_group_count(parcels: DataFrame) -> DataFrame:
    """Distinct non-NULL map registries among active parcels with a NULL address."""
    return (parcels.where(is_active() & F.col("addr_std").isNull())
            .agg(F.count_distinct("mapreg").cast("bigint").alias("n_groups")))


def duplicate_records(parcels: DataFrame) -> DataFrame:
    """Active (pin, addr_std, mapreg) triples on more than one parcel; NULL equals NULL."""
    return (parcels.where(is_active())
            .groupBy("pin", "addr_std", "mapreg").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .orderBy(F.col("count").desc()))


def pin_high_water_mark(parcels: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """The counter's seed: the largest PIN of any parcel, not below ``floor``."""
    return parcels.agg(F.greatest(F.max("pin"), F.lit(floor).cast("bigint")).alias("seed"))


def approx_distinct_active_pins(parcels: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL PINs on active parcels.

    ``rsd`` 0.005 keeps the estimate well inside 2% while the sketch stays a few
    kilobytes per partition, merged map-side.
    """
    return (parcels.where(is_active())
            .agg(F.approx_count_distinct("pin", rsd).cast("double").alias("approx_distinct_pins")))


def parcel_key_anomalies(parcels: DataFrame) -> DataFrame:
    """Spellings of address and map registry that defeat exact request matching."""
    addr, mapreg = F.col("addr_std"), F.col("mapreg")
    issues = F.array(
        F.when(mapreg.isNotNull() & (mapreg != "") & ~is_well_formed_mapreg(mapreg), F.lit("mapreg_format")),
        F.when(has_edge_or_double_space(addr), F.lit("addr_spaces")),
        F.when(has_lower_case(addr), F.lit("addr_case")),
        F.when(has_non_ascii(addr), F.lit("addr_non_ascii")),
    )
    return (parcels.select("objectid", "addr_std", "mapreg", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull())
            .select("objectid", "issue", "addr_std", "mapreg"))
