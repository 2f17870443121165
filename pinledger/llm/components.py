"""Connected components of links between ids, as Spark joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b), component being the smallest id it reaches.

    Links are rewired towards smaller ids, in turn at larger and at smaller neighbours,
    until every id hangs on its component's smallest; each round is stored in the
    shared checkpoint folder. No component is gathered in one place.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        # Larger neighbours of each id are linked to the id's smallest neighbour, or to itself.
        both = links.union(links.select("b", "a")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("least"))
        large = both.where("near > id").join(least, "id").select(F.col("near").alias("a"), F.col("least").alias("b"))
        # Smaller neighbours, and the id itself, are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = small.where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .union(links.select("b", "b")).distinct()
