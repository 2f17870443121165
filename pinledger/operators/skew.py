"""Equi-joins that stay balanced when one key holds a large share of the rows.

Blank keys are common in the registry (an empty address is one value on a tenth
of the parcels), so a plain shuffle join would send all of them to one task. The
join below counts the big side per key (a partial aggregation), keeps the keys
above ``rows_per_task`` (at most rows / rows_per_task of them, so the list is
small by construction and safe to broadcast), spreads each hot key over several
salt values on the big side, and repeats the matching small-side rows once per
salt value. Cold keys keep salt 0 and join as usual. A big side that is not above
``rows_per_task`` as a whole has no hot key, so its keys are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], spread_col: str,
                how: str = "inner", rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                counted: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` split across tasks.

    ``spread_col`` is a big-side column with many values within a hot key (an id).
    ``how`` must keep every big-side row at most once per small-side row: inner or
    left (from the big side). ``counted`` may pass a frame with the same keys as
    ``big`` that is cheaper to count. Rows with a NULL key, which match nothing, are
    spread over all tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    counted = big if counted is None else counted
    spread = F.xxhash64(F.col(spread_col))
    no_key = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    if counted.count() <= rows_per_task:
        own = F.xxhash64(*keys)  # not a constant, which Spark would take out of the join keys
        return big.withColumn("_salt", F.when(no_key, spread).otherwise(own)) \
            .join(small.withColumn("_salt", own), [*keys, "_salt"], how).drop("_salt")
    hot = (counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") > rows_per_task)
           .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")))
    hot = F.broadcast(hot)
    big_s = (big.join(hot, keys, "left")
             .withColumn("_salt", F.when(no_key, spread)
                         .otherwise(F.coalesce(F.pmod(spread, F.col("_salts").cast("long")), F.lit(0).cast("long"))))
             .drop("_salts"))
    small_s = (small.join(hot, keys, "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.coalesce(F.col("_salts"), F.lit(1)).cast("long") - 1)))
               .drop("_salts"))
    return big_s.join(small_s, [*keys, "_salt"], how).drop("_salt")
