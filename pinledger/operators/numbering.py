"""Dense, repeatable numbering of rows in a total order, without a single-partition window.

A global ``row_number()`` runs in one task. Instead the rows are range-partitioned
on the order key (Spark samples the key to balance the ranges, so even a key
prefix holding a third of the rows is split), sorted within each range, and tagged
with ``monotonically_increasing_id``, which packs (range index, position in range).
The tagged rows are checkpointed so the tags are fixed, the per-range counts are
summed into offsets over a table of one row per range, and each row's number is
its range offset plus its position. The result is the same under any input
partitioning or file order, because it depends only on the total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinledger.config import DEFAULT_FLOOR, PIN_CEILING
from pinledger.functions.predicates import is_active

_LOW_BITS = (1 << 33) - 1


class CeilingExceeded(RuntimeError):
    """Raised when a numbering would pass the largest allowed PIN; nothing is written."""


def number_rows(df: DataFrame, order_cols: list[str], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_cols`` ascending (which must be unique and non-NULL).

    The returned frame is backed by a reliable checkpoint in the session's
    checkpoint folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_range", F.shiftrightunsigned("_tag", 33))
              .withColumn("_pos", F.col("_tag").bitwiseAND(F.lit(_LOW_BITS))))
    # One row per range: bounded by the partition count, so broadcasting it is safe.
    # Checkpointed too, so later uses of the numbers do not recount the ranges.
    offsets = (tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_range", "_off")
               .checkpoint(eager=True))
    return (tagged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_off") + F.col("_pos") + 1)
            .drop("_tag", "_range", "_pos", "_off"))


def check_ceiling(last_number: int | None, ceiling: int = PIN_CEILING) -> None:
    if last_number is not None and last_number > ceiling:
        raise CeilingExceeded(f"numbering would reach {last_number}, above the ceiling {ceiling}")


def seed_from_parcels(parcels: DataFrame, floor: int = DEFAULT_FLOOR) -> int:
    """The counter's seed as a scalar: max(largest PIN of any parcel, floor)."""
    top = parcels.agg(F.max("pin")).first()[0]
    return max(int(top), floor) if top is not None else floor


def allocate_pins(parcels: DataFrame, seed: int, ceiling: int = PIN_CEILING) -> DataFrame:
    """Every active PIN-less parcel gets seed+1, seed+2, ... in objectid order."""
    todo = parcels.where(is_active() & F.col("pin").isNull()).select("objectid")
    numbered = number_rows(todo, ["objectid"])
    last = numbered.agg(F.max("seq")).first()[0]
    check_ceiling(seed + last if last is not None else None, ceiling)
    return numbered.select("objectid", (F.lit(seed) + F.col("seq")).alias("new_pin"))


def apply_pins(parcels: DataFrame, allocated: DataFrame) -> DataFrame:
    """The parcels table with allocated PINs put on the numbered parcels."""
    cols = parcels.columns
    joined = parcels.join(allocated.select("objectid", "new_pin"), "objectid", "left")
    return joined.select(*[F.coalesce("new_pin", "pin").alias("pin") if c == "pin" else F.col(c) for c in cols])


def reissue_duplicate_pins(parcels: DataFrame, seed: int, ceiling: int = PIN_CEILING) -> DataFrame:
    """Give every active holder of a shared PIN its own new number above ``seed``.

    Holders are numbered by (old PIN, objectid). The duplicate PINs come from a
    grouped count (partial aggregation), then a semi join picks their holders.
    """
    active = parcels.where(is_active() & F.col("pin").isNotNull()).select("objectid", "pin")
    shared = active.groupBy("pin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("pin")
    holders = active.join(shared, "pin", "left_semi").withColumnRenamed("pin", "old_pin")
    numbered = number_rows(holders, ["old_pin", "objectid"])
    last = numbered.agg(F.max("seq")).first()[0]
    check_ceiling(seed + last if last is not None else None, ceiling)
    return numbered.select("objectid", "old_pin", (F.lit(seed) + F.col("seq")).alias("new_pin"))
