"""Serving a whole archive of requests in quarterly runs that build on one another."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinledger.config import DEFAULT_FLOOR
from pinledger.functions.time import utc_date
from pinledger.operators.versions import ancestor_pairs
from pinledger.plans.commit import OUTCOMES, Ledger, prepare_batch, store_batch
from pinledger.sources.tables import Registry

FINISHED = T.StructType([T.StructField("run_quarter", T.DateType())])


def _run_number(quarter: datetime.date) -> int:
    """The batch id of a quarter's run: its first day as yyyymmdd, so that ids follow time."""
    return quarter.year * 10_000 + quarter.month * 100 + quarter.day


def replay_archive(spark: SparkSession, reg: Registry, requests: DataFrame, ledger: Ledger,
                   floor: int = DEFAULT_FLOOR) -> DataFrame:
    """Serve ``requests`` in one run per UTC quarter of their arrival and return each one's last outcome.

    All runs share the ledger's counter and see what earlier ones stored. Requests deferred by
    a run join the next. A run is marked finished after its last output; called again after a
    stop, the unfinished run is stored anew under the numbers it had taken, and finished ones
    are skipped.
    """
    requests = requests.withColumn("quarter", F.trunc(utc_date("received_at"), "quarter"))
    quarters = [r["quarter"] for r in requests.select("quarter").distinct().orderBy("quarter").collect()]  # one per quarter
    done = {r["run_quarter"] for r in ledger.read("finished", FINISHED).collect()}
    ancestors = ancestor_pairs(spark, reg.versions)
    before = None
    for quarter in quarters:
        number = _run_number(quarter)
        if quarter not in done:
            arrived = requests.where(F.col("quarter") == F.lit(quarter))
            if before is not None:
                waiting = ledger.read("outcomes", OUTCOMES).where((F.col("batch_id") == before) & (F.col("outcome") == "deferred"))
                arrived = arrived.union(requests.where(F.col("quarter") < F.lit(quarter))
                                        .join(waiting.select("request_id"), "request_id", "left_semi").select(requests.columns))
            batch = prepare_batch(reg, ledger, arrived.drop("quarter"), number, floor, ancestors=ancestors)
            store_batch(spark, ledger, batch)
            ledger.write("finished", spark.createDataFrame([(quarter,)], FINISHED), batch.commit_no, number)
        before = number
    last = F.max_by(F.struct("batch_id", *OUTCOMES.names[1:]), "batch_id").alias("last")
    served = ledger.read("outcomes", OUTCOMES).groupBy("request_id").agg(last)
    return served.select("request_id", F.to_date(F.col("last.batch_id").cast("string"), "yyyyMMdd").alias("run_quarter"),
                         *(F.col("last")[name].alias(name) for name in OUTCOMES.names[1:]))
