"""Hard negatives and clusters against plain loops over all vectors."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinledger.llm import centroids, hard_negatives


@pytest.fixture(scope="module", params=["sf0.01", "odd", "ties", "few", "none"])
def vectors(request, spark, data_root):
    noise = np.random.default_rng(3)
    schema = "vec_id long, embedding array<float>, label int, cluster string, row int"
    if request.param == "ties":  # whole components, so that many scores and distances are equal
        rows = [(i, (noise.integers(-1, 2, 64) / 64).tolist(), int(i % 3), "x", 1) for i in range(600)]
        return spark.createDataFrame(rows + [(600 + i, rows[5][1], i % 3, "x", 1) for i in range(60)], schema)
    if request.param == "few":
        inf, nan = float("inf"), float("nan")
        odd = [None, [], [0.0] * 64, [nan] * 64, [inf] * 64, [None] * 64, [1.0] * 63, [-0.3] * 64, [2.5] * 64, [0.01] * 64]
        return spark.createDataFrame([(100 * i, v, i % 2 if i else None, "x", 1) for i, v in enumerate(odd)], schema)
    if request.param == "none":
        return spark.createDataFrame([], schema)
    return spark.read.parquet(str(data_root / request.param / "embeddings.parquet"))


def _scaled(rows, scale):
    fine = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return [(r.vec_id, r.label, np.floor(scale * np.array(r.embedding, float)).astype(int)) for r in rows if fine(r.embedding)]


def test_hard_negatives_equal_a_full_search(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    rows = [r for r in _scaled(vectors.collect(), 256) if r[1] is not None]
    want = set()
    for a, label, v in rows:
        if a % 20:
            continue
        scored = sorted((-int(v @ w), b, other == label) for b, other, w in rows if b != a and len(v) == len(w))
        for positive, b, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            want |= {(a, b, k + 1, c, -positive, -score) for k, (score, c, _) in enumerate(near)}
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_reading_stops_before_the_end_of_the_lists():
    values = np.random.default_rng(2).integers(-50, 50, (5_000, 3)).astype(float)
    lists = hard_negatives.SortedLists(np.arange(5_000), values)
    read = []
    lists.values = type("Read", (np.ndarray,), {"__matmul__": lambda a, b: read.append(len(a)) or np.asarray(a) @ np.asarray(b)}
                        )(values.shape, buffer=values.copy())
    anchor = np.array([40.0, -3.0, 20.0])
    places, scores = next(lists.best(anchor, [-np.inf], [np.inf], 5))
    assert scores.tolist() == sorted((values @ anchor).tolist())[:-6:-1] and sum(read) < 2_500


def test_clusters_equal_plain_rounds(vectors):
    rows = [(i, v) for i, _, v in _scaled(vectors.collect(), 64) if len(v) == 64]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]
    places = [[int(x) for x in v] for _, v in first]
    for number in range(4):
        found, inertia = {}, defaultdict(int)
        members = defaultdict(list)
        for i, v in rows:
            distance, cluster = min((int(((v - np.array(p)) ** 2).sum()), k) for k, p in enumerate(places))
            found[i] = (cluster, distance)
            inertia[cluster] += distance
            members[cluster].append(v)
        if number < 3:
            for k, inside in members.items():
                places[k] = [int(s) // len(inside) for s in np.sum(inside, axis=0)]
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places]
    got = centroids.cluster_vectors(vectors).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == {(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (k, d) in found.items()}
