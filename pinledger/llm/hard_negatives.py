"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A block of candidates is kept as one sorted list per component. For an anchor, each
list is read from the end where its component adds most to the inner product; every
candidate met is scored exactly. What the next entries of all lists could add up to
bounds the score of everything not yet met, and reading stops once that bound lies
strictly below the last place of every window asked for. Blocks of anchors meet blocks of
candidates in tasks of their own, and the best of all blocks are ranked by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import map_groups
from pinledger.llm.exact_vectors import exact, scaled, usable
from pinledger.session import shared_dir

BLOCK = 4_096  # candidates, and anchors, compared in one group

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


class SortedLists:
    """Candidates with, per component, their positions in ascending order of its value."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, order: np.ndarray | None = None):
        self.ids, self.values = ids, values
        self.order = np.argsort(values, axis=0, kind="stable").T if order is None else order

    def only(self, keep: np.ndarray) -> SortedLists:
        """The lists without the candidates that ``keep`` leaves out."""
        order = self.order[keep[self.order]].reshape(len(self.order), keep.sum())
        return SortedLists(self.ids[keep], self.values[keep], (np.cumsum(keep) - 1)[order])

    def best(self, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per window [low, high] of scores, positions and scores of its first ``k`` candidates.

        Higher scores come first, then smaller ids.
        """
        count = len(self.ids)
        rising, falling = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores = np.zeros(count, bool), np.zeros(count, self.values.dtype)
        depth, stop = 0, max(16, count // 16)
        while depth < count:
            stop = min(stop, count)
            new = np.zeros(count, bool)
            new[self.order[rising, count - stop:count - depth]] = True
            new[self.order[falling, depth:stop]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            scores[new] = self.values[new] @ anchor
            most = self.values[self.order[rising, count - stop], rising] @ anchor[rising] \
                + self.values[self.order[falling, stop - 1], falling] @ anchor[falling]
            known = scores[met]
            if all(most < self._last(known, low, high, k) for low, high in zip(lows, highs)):
                break
            depth, stop = stop, 2 * stop
        if not len(rising) + len(falling):  # an anchor of zeros scores 0 with everything
            met[:] = True
        for low, high in zip(lows, highs):
            inside = np.flatnonzero(met & (scores >= low) & (scores <= high))
            inside = inside[scores[inside] >= self._last(scores[inside], low, high, k)]
            inside = inside[np.lexsort((self.ids[inside], -scores[inside]))][:k]
            yield inside, scores[inside]

    @staticmethod
    def _last(scores: np.ndarray, low: float, high: float, k: int) -> float:
        """The score of a window's last place so far; its lower end while places are free."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else low


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, same_label: bool, scale: int,
            band: tuple[int, int]) -> DataFrame:
    """The first ``k`` rows of the same label, or of other labels within the band below each positive, by block."""
    def work(group: pa.Table) -> dict[str, object]:
        size, mine = group["size"][0].as_py(), group["positives"].is_valid().to_numpy()
        ids, labels = group["vec_id"].to_numpy(), group["label"].to_numpy()
        asked, values = exact(*(scaled(group["embedding"].filter(pa.array(m)), size, scale) for m in (mine, ~mine)))
        everything, own = SortedLists(ids[~mine], values), labels[~mine]
        found, lists, label = [], everything, None
        at = np.flatnonzero(mine)
        for row in np.argsort(labels[at], kind="stable").tolist():
            if labels[at[row]] != label:
                label = labels[at[row]]
                lists = everything.only((own == label) == same_label)
            anchor_id = int(ids[at[row]])
            positives = group["positives"][int(at[row])].as_py()
            if same_label:
                places, scores = next(lists.best(asked[row], [-np.inf], [np.inf], k + 1))
                others = [(int(i), int(s)) for i, s in zip(lists.ids[places], scores) if i != anchor_id][:k]
                found += [(anchor_id, i, s, i, s) for i, s in others]
                continue
            lows = [-(-band[0] * p["score"] // 100) for p in positives]
            highs = [band[1] * p["score"] // 100 for p in positives]
            for p, (places, scores) in zip(positives, lists.best(asked[row], lows, highs, k)):
                found += [(anchor_id, p["id"], p["score"], int(i), int(s)) for i, s in zip(lists.ids[places], scores)]
        return dict(zip([f.split()[0] for f in FOUND.split(", ")], zip(*found) if found else [[]] * 5))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own_block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    columns = ["size", "a", "c", "vec_id", "label", "embedding", "positives"]
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    asked = anchors.withColumn("a", own_block(blocks[0])).withColumn("c", every(blocks[1]))
    candidates = rows.withColumn("positives", none).withColumn("c", own_block(blocks[1])).withColumn("a", every(blocks[0]))
    return map_groups(asked.select(columns).union(candidates.select(columns)), columns[:3], work, FOUND)


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The first ``k`` finds of each combination of ``keys``, with their rank; Spark cuts them before the shuffle too."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        band: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the nearest vectors of other labels that are not nearer.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks the anchors among them.
    Components are scaled and rounded down, and scores are integer inner products. The
    positives are the first rows of the anchor's label; negatives score between
    ``band`` percent of the positive's score. Rows with a NULL vec_id, label, vector or
    component, or with a component that is not finite or beyond 64-bit results, take no part; of rows with
    one vec_id the least takes part. Vectors of different sizes don't meet. Ties go to the
    smaller vec_id; positives without negatives give no rows.
    """
    shared_dir(vectors.sparkSession)
    fine = usable("embedding", scale) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.where(fine).withColumn("anchor", is_anchor) \
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")) \
        .select(F.col("vec_id").cast("long"), F.col("row.label").cast("long").alias("label"), "row.embedding", "row.anchor",
                F.size("row.embedding").alias("size")).checkpoint()
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = (1 + asked // BLOCK, 1 + count // BLOCK)
    anchors = rows.where("anchor").withColumn("positives", F.array().cast("array<struct<id:long,score:long>>"))
    near = _first(_search(anchors, rows, blocks, positives, True, scale, band), positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    anchors = anchors.drop("positives").join(near.checkpoint(), "vec_id")
    found = _first(_search(anchors, rows, blocks, negatives, False, scale, band), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
