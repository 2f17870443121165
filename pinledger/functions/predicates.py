"""Row predicates over the parcel registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinledger.config import ACTIVE_STATUSES


def is_active(status: str = "status") -> Column:
    """Status 1 or 3; a NULL status is not active (the IN test yields NULL, which filters out)."""
    return F.col(status).isin(*ACTIVE_STATUSES)


def blank_aware_equals(column: str, value: str) -> Column:
    """Exact match of one key field in which an empty value also finds NULL.

    The NULL branch is added only for an empty value, so the predicate stays a
    plain comparison that Parquet can push down.
    """
    cond = F.col(column) == F.lit(value)
    if value == "":
        cond = cond | F.col(column).isNull()
    return cond


def key_matches(addr_std: str, mapreg: str) -> Column:
    """Both key fields match as in a PIN request: exact, with '' also finding NULL."""
    return blank_aware_equals("addr_std", addr_std) & blank_aware_equals("mapreg", mapreg)


def key_equals(addr_std: str, mapreg: str) -> Column:
    """Plain equality on both key fields; NULL never matches, not even ''."""
    return (F.col("addr_std") == F.lit(addr_std)) & (F.col("mapreg") == F.lit(mapreg))
