"""Group documents whose sets of word shingles are alike, by bounds on count vectors.

Tokens (shingles) are hashed into groups; a document's counts per group are a point.
Two documents share at most the sum of their coordinate minima, so a pair whose sum
is too small needs no look at the shingles. The points that share a sketch key are
indexed in a small R-tree each (boxes over runs of points in sorted order) whose
boxes are bounded in the same way; the pairs that survive are verified exactly.

Sketch keys spread the points over tasks: each is made of ``KEY_MINIMA`` minima of
permuted hashes. A pair at the least similarity shares none of its keys with a
probability below 1e-9. Documents with equal sets are one point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import map_groups, map_texts, scrambled, shingle_sets
from pinledger.llm.components import components
from pinledger.session import shared_dir

GROUPS = 256  # coordinates of a count vector
KEYS, KEY_MINIMA = 40, 3  # at similarity 0.75: (1 - 0.75 ** 3) ** 40 = 4e-10
FULL = 255  # a coordinate of this many or more; two of them bound nothing
LEAF = 32  # points under one box
SLICE_POINTS = 2_000  # larger groups of points are joined slice by slice, in several tasks

_factors = np.random.default_rng(7).integers(0, 1 << 31, KEYS * KEY_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_places = np.random.default_rng(8).integers(1, 1 << 62, KEY_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """The set's keys; each joins the least values of a few permutations of 32-bit hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at:at + 4096] * _factors[:, None]).min(axis=1), out=least)
    joined = (least.reshape(KEYS, KEY_MINIMA).astype(np.uint64) * _places).sum(axis=1, dtype=np.uint64)
    return scrambled(joined + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def described(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and identity of its shingle set, its count vector and its sketch keys."""
    def work(keys: list[int], texts: list[str]) -> dict[str, object]:
        sets = shingle_sets(texts, width)
        names = [(int(s.sum(dtype=np.uint64).view(np.int64)), int((scrambled(s)).sum(dtype=np.uint64).view(np.int64)))
                 for s in sets]
        counts = [np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]
        return {"doc_id": keys, "n_shingles": [len(s) for s in sets], "low": [n[0] for n in names],
                "high": [n[1] for n in names],
                "point": [np.minimum(c, FULL).astype(np.uint8).tobytes() for c in counts],
                "keys": [sketch_keys(s) if len(s) else [] for s in sets]}

    schema = "doc_id long, n_shingles long, low long, high long, point binary, keys array<long>"
    return map_texts(docs, "doc_id", "text", schema, work)


def _overlap_needed(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Shared shingles without which two sets of these sizes aren't alike enough."""
    return -(-percent * (sizes + others) // (100 + percent))


def _shared_at_most(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bound on the shingles that pairs of points share."""
    least = np.minimum(points, others)
    return np.where(least.max(axis=-1) == FULL, np.iinfo(np.int64).max, least.sum(axis=-1, dtype=np.int64))


def pairs_within_bounds(points: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i < j) of the points whose summed minima allow the similarity, by way of boxes over them."""
    order = np.lexsort((points.argmax(axis=1), sizes))
    leaves = np.array_split(order, -(-len(order) // LEAF))
    corners = np.stack([points[leaf].max(axis=0) for leaf in leaves])
    fewest = np.array([sizes[leaf].min() for leaf in leaves])
    left, right = [], []
    for at, leaf in enumerate(leaves):
        room = _shared_at_most(corners[at], corners[at:])
        for other in at + np.flatnonzero(room >= _overlap_needed(fewest[at], fewest[at:], percent)):
            shared = _shared_at_most(points[leaf][:, None], points[leaves[other]][None])
            need = _overlap_needed(sizes[leaf][:, None], sizes[leaves[other]][None], percent)
            i, j = np.nonzero(shared >= need)
            i, j = leaf[i], leaves[other][j]
            left.append(np.minimum(i, j)[i != j])
            right.append(np.maximum(i, j)[i != j])
    pairs = np.unique(np.concatenate(left) * len(points) + np.concatenate(right))
    return pairs // len(points), pairs % len(points)


def _as_points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS)


def _bounded(links: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) whose count vectors allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _as_points(batch["point"]), _as_points(batch["other"])
            need = _overlap_needed(batch["n"].to_numpy(), batch["m"].to_numpy(), percent)
            keep = _shared_at_most(a, b) >= need
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return links.join(points.toDF("a", "n", "point"), "a").join(points.toDF("b", "m", "other"), "b") \
        .mapInArrow(run, "a long, b long")


def _verified(links: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The links (a, b) whose shingle sets really are alike enough."""
    ids = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = map_texts(docs.join(ids, "doc_id", "left_semi"), "doc_id", "text", "id long, shingles binary",
                     lambda keys, texts: {"id": keys, "shingles": [s.tobytes() for s in shingle_sets(texts, width)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["left"], batch["right"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return links.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b") \
        .mapInArrow(run, "a long, b long")


def _pairs_across(rows: DataFrame, percent: int) -> DataFrame:
    """Candidate links between points of one key that are not connected yet.

    ``rows``: key, low, high, slice, id, component, hub, n, point, keys; a group is compared
    within itself or, if ``low`` and ``high`` differ, between those two slices. Of all keys
    that two points share, only the first gives the pair.
    """
    def joined(group: pa.Table) -> dict[str, object]:
        column = {c: group[c].to_numpy() for c in ("id", "component", "hub", "n", "slice")}
        i, j = pairs_within_bounds(_as_points(group["point"]), column["n"], percent)
        a, b = column["id"][i], column["id"][j]
        new = (column["component"][i] != column["component"][j]) & (column["hub"][i] != a) & (column["hub"][i] != b)
        if group["low"][0] != group["high"][0]:
            new &= column["slice"][i] != column["slice"][j]
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(-1, KEYS)
        at = np.flatnonzero(new)
        new[at] = keys[i[at], (keys[i[at]] == keys[j[at]]).argmax(axis=1)] == group["key"][0].as_py()
        return {"a": np.maximum(a, b)[new], "b": np.minimum(a, b)[new]}

    return map_groups(rows, ["key", "low", "high"], joined, "a long, b long")


def group_similar(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text); other columns are ignored.

    Documents are linked when ``100 * intersection >= percent * union`` of their sets
    of ``width``-word shingles (A-Z lower-cased); component_id is the smallest doc_id
    reachable by links. NULL, empty and blank texts have no shingles and stand alone.

    First every point is compared with one hub per key, which connects most groups of
    copies by few links; then only points that are still apart are joined with each other.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    table = described(docs, width).checkpoint()
    same = ["n_shingles", "low", "high"]
    classes = table.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class"))
    chosen = table.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    points = chosen.select("doc_id", "n_shingles", "point")

    keys = chosen.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    hub = F.min(F.struct(F.xxhash64("id", "key"), "id"))["id"]
    hubs = keys.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("members")).where("members > 1")
    keyed = keys.join(hubs, "key").checkpoint()
    stars = keyed.where("id != hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    first = _verified(_bounded(stars, points, percent).checkpoint(), docs, width, percent).checkpoint()

    found = components(first)
    placed = keyed.where("members > 2").join(found, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least != most").select("key")
    slices = F.ceil(F.col("members") / SLICE_POINTS).cast("int")
    sliced = placed.join(apart, "key", "left_semi") \
        .withColumn("slice", F.pmod(F.xxhash64("id"), slices).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1))) \
        .select("key", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice",
                "id", "component", "hub") \
        .join(chosen.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "point", "keys"), "id")
    more = _verified(_pairs_across(sliced, percent).distinct().checkpoint(), docs, width, percent)

    found = components(first.union(more)).withColumnRenamed("id", "class")
    return table.select("doc_id", *same).join(classes, same, "left").join(found, "class", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))
