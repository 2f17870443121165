"""Bulk PIN repairs. Each returns a new parcels table; nothing is updated in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.functions.predicates import key_equals
from pinledger.functions.text import fold_address, is_well_formed_mapreg, may_fold, standard_mapreg
from pinledger.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join


def _with_pin(parcels: DataFrame, pin) -> DataFrame:
    return parcels.select(*[pin.alias("pin") if c == "pin" else F.col(c) for c in parcels.columns])


def clear_pins_by_id(parcels: DataFrame, ids: DataFrame, id_col: str = "objectid") -> DataFrame:
    """Set the PIN to NULL on the given parcels, whatever their status."""
    hits = (ids.select(F.col(id_col).alias("objectid")).where(F.col("objectid").isNotNull()).distinct()
            .withColumn("_hit", F.lit(True)))
    joined = parcels.join(hits, "objectid", "left")
    return _with_pin(joined, F.when(F.col("_hit"), F.lit(None).cast("bigint")).otherwise(F.col("pin"))) \
        .select(*parcels.columns)


def clear_pins_by_key(parcels: DataFrame, addr_std: str = "", mapreg: str = "") -> DataFrame:
    """Clear the PIN at an exact key, any status; NULL never matches."""
    hit = F.coalesce(key_equals(addr_std, mapreg), F.lit(False))
    return _with_pin(parcels, F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col("pin")))


def override_pin_by_key(parcels: DataFrame, addr_std: str, mapreg: str, pin: int | None) -> DataFrame:
    """Put one given PIN on every parcel at an exact key, even if that repeats it."""
    hit = F.coalesce(key_equals(addr_std, mapreg), F.lit(False))
    return _with_pin(parcels, F.when(hit, F.lit(pin).cast("bigint")).otherwise(F.col("pin")))


def override_pins_by_address(parcels: DataFrame, overrides: DataFrame,
                             rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Apply hand-entered overrides; for each parcel the matching entry with the highest seq wins.

    An entry with a map registry matches on (addr_std, mapreg), one without on the
    address alone. The winner among entries of each kind is reduced per key with
    ``max_by`` first (map-side), then the two kinds are joined to the parcels and
    the later of the two candidates wins. A NULL override PIN clears the PIN. Hot keys
    such as the blank address are split (see ``salted_join``).
    """
    ov = overrides.select("seq", "addr_std", "mapreg", "pin")
    by_pair = (ov.where(F.col("mapreg").isNotNull()).groupBy("addr_std", "mapreg")
               .agg(F.max_by(F.struct("seq", "pin"), "seq").alias("w_pair")))
    by_addr = (ov.where(F.col("mapreg").isNull()).groupBy("addr_std")
               .agg(F.max_by(F.struct("seq", "pin"), "seq").alias("w_addr")))
    joined = salted_join(parcels, by_pair, ["addr_std", "mapreg"], "objectid", "left", rows_per_task)
    joined = salted_join(joined, by_addr, ["addr_std"], "objectid", "left", rows_per_task, counted=parcels)
    winner = (F.when(F.col("w_pair").isNull(), F.col("w_addr"))
              .when(F.col("w_addr").isNull(), F.col("w_pair"))
              .when(F.col("w_pair.seq") > F.col("w_addr.seq"), F.col("w_pair"))
              .otherwise(F.col("w_addr")))
    out = joined.withColumn("_w", winner)
    return _with_pin(out, F.when(F.col("_w").isNotNull(), F.col("_w.pin")).otherwise(F.col("pin"))) \
        .select(*parcels.columns)


def standardize_parcel_keys(parcels: DataFrame) -> DataFrame:
    """Parcels whose address or map registry code gets another spelling, with both spellings.

    Addresses are folded as for suggestions, and codes lose white space, lower case and
    compatibility characters if that makes them well formed. Only rows that may change
    leave the JVM.
    """
    odd = may_fold("addr_std") | ~is_well_formed_mapreg("mapreg")
    new = parcels.where(odd).select("objectid", F.col("addr_std").alias("old_addr_std"), F.col("mapreg").alias("old_mapreg"),
                                    fold_address("addr_std").alias("addr_std"), standard_mapreg("mapreg").alias("mapreg"))
    same = F.col("addr_std").eqNullSafe(F.col("old_addr_std")) & F.col("mapreg").eqNullSafe(F.col("old_mapreg"))
    return new.where(~same)


def apply_standard_keys(parcels: DataFrame, changed: DataFrame) -> DataFrame:
    """The parcels with the spellings that ``standardize_parcel_keys`` found."""
    new = changed.select("objectid", F.struct("addr_std", "mapreg").alias("new"))
    joined = parcels.join(new, "objectid", "left")
    return joined.select(*(F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c)
                           if c in ("addr_std", "mapreg") else F.col(c) for c in parcels.columns))
