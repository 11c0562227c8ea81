"""Hard negatives and clusters against plain Python over all rows."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import clustering, jobs, negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, cluster string, distance string"
# Made up: vectors without a whole value, too large, of another length, and equal ones.
ODD = [(None, 1), ([], 1), ([math.nan] + [0.5] * 63, 1), ([math.inf] * 64, 1), ([None] + [0.5] * 63, 1), ([1e30] * 64, 1), ([0.5, 0.25], 1),
       ([0.25, 0.5], 2), ([0.1] * 64, None), ([0.0] * 64, 1), *[([0.1] * 64, 1)] * 7, *[([0.1] * 64, 2)] * 7, *[([-0.1] * 64, 3)] * 3]


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Stored vectors and odd ones, every 50th of these an anchor, with columns whose names clash."""
    stored = spark.read.parquet(f"{folder}/embeddings.parquet")
    odd = spark.createDataFrame([(10**9 + 50 * i, v, x) for i, (v, x) in enumerate(ODD)], stored.schema)
    return stored.unionAll(odd).selectExpr("*", "'x' AS id", "'y' AS cluster", "'z' AS distance")


def plain(rows):
    found = []
    for r in rows.select("vec_id", "embedding", "label").collect():
        v = r.embedding
        if v and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v):
            found.append((r.vec_id, [math.floor(256 * x) for x in v], r.label))
    return found


def expected_negatives(rows):
    data = [r for r in plain(rows) if r[2] is not None]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    result = []
    for anchor, vector, label in data:
        if anchor % 100:
            continue
        scores = sorted((-product(vector, v), i, x) for i, v, x in data if i != anchor and len(v) == len(vector))
        for s, positive, _ in [x for x in scores if x[2] == label][:5]:
            near = [(i, -n) for n, i, x in scores if x != label and -80 * s <= -100 * n <= -100 * s][:5]
            result += [(anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("tile, block, leaf", [(8192, 4096, 256), (100, 7, 4)])
def test_hard_negatives(rows, monkeypatch, tile, block, leaf):
    for name, value in (("TILE", tile), ("BLOCK", block), ("LEAF", leaf)):
        monkeypatch.setattr(negatives, name, value)
    monkeypatch.setattr(negatives.tree, "__defaults__", (leaf,))
    got = negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = expected_negatives(rows)
    assert sorted(tuple(r) for r in got.collect()) == expected and expected


def test_hard_negatives_of_moved_labels(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = rows.selectExpr("vec_id", "embedding", "if(vec_id % 7 = 0, (label + 1) % 10, label) AS label")
    assert sorted(tuple(r) for r in jobs.mine_hard_negatives(spark, folder).collect()) == expected_negatives(moved)


def test_a_large_product_is_exact():
    import numpy as np

    from ledgerline.llm.vectors import products
    a = np.array([[2**27 - 1] * 400, [1] * 400])
    assert products(a, a).tolist() == [[400 * (2**27 - 1)**2, 400 * (2**27 - 1)], [400 * (2**27 - 1), 400]]


def expected_clusters(rows, count=40, rounds=5):
    data = [(i, v) for i, v, _ in plain(rows) if len(v) == 64]
    digest = lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(data, key=lambda r: digest(r[0]))[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in data:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    placed = [(i, *nearest(v)) for i, v in data]
    sums = Counter()
    for _, distance, c in placed:
        sums[c] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sums[c], sum(sums.values()), names[c]) for i, d, c in placed)


def test_clusters(rows):
    got = clustering.cluster_vectors(rows)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == expected_clusters(rows)


def test_fewer_vectors_than_clusters(rows):
    few = rows.where("vec_id < 7 OR vec_id >= 1000000000")
    assert sorted(tuple(r) for r in clustering.cluster_vectors(few).collect()) == expected_clusters(few)


def test_bounds_rule_out_most_distances_between_clear_clusters():
    import numpy as np
    rng = np.random.default_rng(1)
    centroids = rng.integers(-20000, 20000, (40, 64))
    vectors = centroids[rng.integers(0, 40, 2000)] + rng.integers(-300, 300, (2000, 64))
    pivots = clustering.choose_pivots(centroids)
    low = clustering.lower_bounds(clustering.pivot_distances(vectors, pivots), clustering.pivot_distances(centroids, pivots), pivots)
    exact = clustering.squared(vectors[:, None], centroids)
    assert (low <= exact).all()
    assert (low > exact.min(axis=1, keepdims=True)).mean() > 0.5


def test_empty_tables(rows):
    none = rows.limit(0)
    assert negatives.hard_negatives(none, F.col("vec_id") % 100 == 0).count() == 0
    empty = clustering.cluster_vectors(none)
    assert empty.count() == 0 and empty.schema.simpleString() == clustering.cluster_vectors(rows).schema.simpleString()
