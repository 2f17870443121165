"""Find near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a key, the concatenated signs of its projections on
random directions. Vectors of one label are sorted by key, and each is compared with
its next neighbours; close vectors agree in their first signs and so stand together
in some pass. Where a vector's last neighbour is still close, more may follow: such runs
are united over all passes and compared exactly, block by block. Verified pairs are
united too, and links are counted exactly within the groups found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import map_groups
from pinledger.llm.components import components
from pinledger.session import shared_dir

PASSES, SIGNS, WINDOW = 20, 62, 48
BLOCK = 1_024  # vectors compared at once when links are counted


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components in double precision, scaled to length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    values /= np.abs(values).max(axis=1, keepdims=True)  # no square leaves the range of doubles
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_keys(vectors: DataFrame, passes: int) -> DataFrame:
    """Every vector once per pass, with its key in that pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in set(batch["size"].to_pylist()):
                part = batch.filter(pa.array(batch["size"].to_numpy() == size))
                unit = _unit(part["embedding"], size)
                for number in range(passes):
                    directions = np.random.default_rng([number, size]).normal(size=(size, SIGNS))
                    key = ((unit @ directions) > 0) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), number, np.int32)), pa.array(key), *part.columns],
                        ["pass", "key", *part.schema.names])

    return vectors.mapInArrow(run, "pass int, key long, id long, label int, size int, embedding array<float>")


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least position that each of ``count`` positions reaches over the links (a, b)."""
    root = np.arange(count)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked_neighbours(keyed: DataFrame, least: float, window: int) -> DataFrame:
    """Ids joined by links between neighbours in sorted order, each with one other of its group.

    Rows with ``run`` join the ids of a run instead: neighbours so close throughout that
    links may reach beyond the window. Two vectors with a common link are at least that close.
    """
    close = 2 * least ** 2 - 1

    def rows_of(ids: np.ndarray, root: np.ndarray, run: bool) -> pa.RecordBatch:
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]]),
                                           pa.array(np.full(len(moved), run))], ["a", "b", "run"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.table(batch) if last is None else pa.concat_tables([last, pa.table(batch)])
            last = table.slice(max(0, len(table) - window))
            same = [table[c].to_numpy() for c in ("pass", "label", "size")]
            ids = table["id"].to_numpy()
            for size in np.unique(same[2]).tolist():
                rows = np.flatnonzero(same[2] == size)
                unit, pairs = _unit(table["embedding"].take(pa.array(rows)), size), []
                for step in range(1, min(window, len(rows) - 1) + 1):
                    cosine = np.einsum("ij,ij->i", unit[:-step], unit[step:])
                    together = np.logical_and(*(c[rows[:-step]] == c[rows[step:]] for c in same[:2]))
                    at = np.flatnonzero(together & (cosine >= least))
                    pairs.append((at, at + step))
                    if step == window:
                        begins = np.flatnonzero(together & (cosine >= close))
                        change = np.zeros(len(rows) + 1, np.int64)
                        change[begins + 1] += 1
                        change[begins + window + 1] -= 1
                        first = np.where(np.cumsum(change[:-1]) > 0, 0, np.arange(len(rows)))
                        yield rows_of(ids[rows], np.maximum.accumulate(first), True)
                if pairs:
                    yield rows_of(ids[rows], _roots(len(rows), *map(np.concatenate, zip(*pairs))), False)

    order = ["pass", "label", "size", "key", "id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long, run boolean")


def _compare_groups(members: DataFrame, compare: Callable[[pa.Table], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``compare`` to each pair of slices (low, high) of every component, so that no task has a whole group."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    sliced = members.join(sizes, "component") \
        .withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))) \
        .withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
    return map_groups(sliced, ["component", "low", "high"], compare, schema)


def _near_blocks(group: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions in the low slice, positions in the high one, and which of them are close enough."""
    unit, block = _unit(group["embedding"], group["size"][0].as_py()), group["slice"].to_numpy()
    left = np.flatnonzero(block == group["low"][0].as_py())
    right = np.flatnonzero(block == group["high"][0].as_py())
    for at in range(0, len(left), BLOCK):
        part = left[at:at + BLOCK]
        yield part, right, (unit[part] @ unit[right].T >= least) & (part[:, None] != right[None])


def _links_within(members: DataFrame, least: float) -> DataFrame:
    """(a, b): links that join whatever any links between members of the same component join."""
    def join(group: pa.Table) -> dict[str, object]:
        ids, root = group["id"].to_numpy(), np.arange(len(group))
        for left, right, near in _near_blocks(group, least):
            a, b = np.nonzero(near)
            own = np.arange(len(root))
            root = _roots(len(root), np.concatenate([own, left[a]]), np.concatenate([root, right[b]]))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return {"a": ids[moved], "b": ids[root[moved]]}

    return _compare_groups(members, join, "a long, b long")


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """(id, links): for each id, the copies of all other vectors of its group that are close enough."""
    def count(group: pa.Table) -> dict[str, object]:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        for left, right, near in _near_blocks(group, least):
            links[left] += near @ copies[right]
            if group["low"][0] != group["high"][0]:
                links[right] += copies[left] @ near
        return {"id": ids, "links": links}

    return _compare_groups(members, count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def link_vectors(vectors: DataFrame, least: float = 0.98, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels and sizes are equal and their cosine is at least
    ``least``. Rows without a label, and vectors that are NULL, empty, zero or hold a
    NULL or non-finite component, link with nothing. Equal vectors are compared once
    and counted as many times as they occur.
    """
    shared_dir(vectors.sparkSession)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(fine, F.col("embedding")).alias("embedding"))
    same = ["label", "embedding"]
    classes = rows.where("embedding IS NOT NULL").groupBy(*same) \
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    distinct = classes.select("id", F.col("label").cast("int"), F.size("embedding").alias("size"), "embedding")
    joined = _linked_neighbours(_with_keys(distinct, passes), least, window).distinct().checkpoint()
    links, runs = (joined.where(F.col("run") == run).select("a", "b") for run in (False, True))
    if not runs.isEmpty():
        links = links.union(_links_within(components(runs).join(distinct, "id"), least))
    found = components(links)
    counts = _link_counts(found.join(distinct.join(classes.select("id", "copies"), "id"), "id"), least)
    known = classes.join(found, "id", "left").join(counts, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
