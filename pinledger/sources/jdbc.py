"""Reading the registry from a relational database over JDBC, split across executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinledger import schemas


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              key: str = "objectid", num_partitions: int = 64) -> DataFrame:
    """Every row and column of ``table``, read in ``num_partitions`` parallel key ranges.

    The key's bounds come from one small query; Spark then issues one range query
    per partition, so no single connection carries the whole table. Columns keep
    their stored values; the parcels columns are cast to the registry's types.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                         numPartitions=num_partitions, properties=props)
    known = {f.name: f.dataType for f in schemas.PARCELS.fields}
    return df.select(*[df[c].cast(known[c.lower()]).alias(c.lower()) if c.lower() in known else df[c]
                       for c in df.columns])
