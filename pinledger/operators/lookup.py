"""Finding parcels: by status, by key, by id, and ordered listings for editors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.functions.predicates import is_active, key_equals, key_matches
from pinledger.functions.text import blank_null
from pinledger.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join


def front(df: DataFrame, *first: str) -> DataFrame:
    """Move ``first`` columns to the front, keeping every other column once, in order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def active_parcels(parcels: DataFrame) -> DataFrame:
    """Parcels with status 1 or 3; all columns unchanged."""
    return parcels.where(is_active())


def match_parcels_by_key(parcels: DataFrame, addr_std: str = "", mapreg: str = "") -> DataFrame:
    """Parcels of any status at a key, where an empty field also finds NULL."""
    return parcels.where(key_matches(addr_std, mapreg))


def assignment_candidates(parcels: DataFrame, addr_std: str = "", mapreg: str = "") -> DataFrame:
    """Ids of active PIN-less parcels at a requested key (blank also finds NULL)."""
    return (parcels
            .where(is_active() & F.col("pin").isNull() & key_matches(addr_std, mapreg))
            .select("objectid"))


def lookup_active_by_key(parcels: DataFrame, addr_std: str = "", mapreg: str = "") -> DataFrame:
    """Ids of active parcels whose key equals the values exactly, PIN or not."""
    return parcels.where(is_active() & key_equals(addr_std, mapreg)).select("objectid")


def lookup_any_of(parcels: DataFrame, criteria: DataFrame,
                  rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Parcels of any status matching any criterion, each once.

    ``criteria`` has ``addr_std`` and ``mapreg``; a NULL mapreg matches on the
    address alone. Each kind is reduced to distinct keys that mark the parcels they
    match, so no distinct over whole rows is needed; hot keys such as the blank
    address are split (see ``salted_join``).
    """
    pairs = (criteria.where(F.col("mapreg").isNotNull()).select("addr_std", "mapreg").distinct()
             .withColumn("_on_pair", F.lit(True)))
    by_addr = (criteria.where(F.col("mapreg").isNull()).select("addr_std").distinct()
               .withColumn("_on_addr", F.lit(True)))
    marked = salted_join(parcels, pairs, ["addr_std", "mapreg"], "objectid", "left", rows_per_task)
    marked = salted_join(marked, by_addr, ["addr_std"], "objectid", "left", rows_per_task, counted=parcels)
    return front(marked.where("_on_pair OR _on_addr").select(parcels.columns), "pin", "addr_std", "mapreg")


def fetch_by_ids(parcels: DataFrame, ids: DataFrame, id_col: str = "objectid") -> DataFrame:
    """Parcels whose objectid is in ``ids``; a repeated id never repeats a row."""
    keys = ids.select(F.col(id_col).alias("objectid")).where(F.col("objectid").isNotNull())
    return parcels.join(keys, "objectid", "left_semi")


def read_back_pins(parcels: DataFrame, ids: DataFrame, id_col: str = "objectid") -> DataFrame:
    """Current PIN of the given parcels, active ones only."""
    return fetch_by_ids(parcels.where(is_active()), ids, id_col).select("objectid", "pin")


def unassigned_worklist(parcels: DataFrame) -> DataFrame:
    """Active parcels without a PIN, by objectid; pin and key columns first."""
    rows = parcels.where(is_active() & F.col("pin").isNull())
    return front(rows, "pin", "addr_std", "mapreg").orderBy("objectid")


def latest_active_pins(parcels: DataFrame) -> DataFrame:
    """Active parcels, highest PIN first, NULL PINs last, ties by objectid."""
    rows = front(parcels.where(is_active()), "pin", "addr_std", "mapreg", "status")
    return rows.orderBy(F.col("pin").desc_nulls_last(), F.col("objectid").asc())


def latest_pins(parcels: DataFrame) -> DataFrame:
    """Every parcel, highest PIN first, NULL PINs last, ties by objectid."""
    rows = front(parcels, "pin", "addr_std")
    return rows.orderBy(F.col("pin").desc_nulls_last(), F.col("objectid").asc())


def blank_null_keys(parcels: DataFrame) -> DataFrame:
    """objectid with its address and map registry, NULL shown as ''."""
    return parcels.select("objectid", blank_null("addr_std").alias("addr_std"),
                          blank_null("mapreg").alias("mapreg"))
