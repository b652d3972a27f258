"""Top-k search and hard negatives against all pairs, on rows made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import negatives, search, topk

BAD = [None, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8]


def odd_vectors() -> list[tuple]:
    """Clusters, many copies of one vector, ties, zero vectors, repeated rows and null ids and labels."""
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(60, 8)), np.repeat(rng.normal(size=(1, 8)), 40, 0), rng.integers(-1, 2, (60, 8)), np.zeros((3, 8))])
    rows = [(i, [float(v) for v in row], int(i * 7 % 3)) for i, row in enumerate(x)]
    rows += [(500 + i, v, 1) for i, v in enumerate(BAD)] + [(None, rows[0][1], 1), rows[5], (600, [1.0, 2.0], 1), (605, [2.0, 1.0], 2), (610, [2.0, 2.0], 1)]
    return rows + [(700, rows[3][1], None)]


def scores(rows, width=8):
    """Ids, labels and the matrix of all integer products."""
    rows = {r[0]: r for r in rows if r[0] is not None and r[1] not in BAD and len(r[1]) == width}
    ids = np.array(sorted(rows))
    x = np.floor(np.array([rows[i][1] for i in ids]) * 256).astype(int)
    return ids, [rows[i][2] for i in ids], x @ x.T


@pytest.fixture(params=[200_000, 50])
def vectors(spark, request, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", request.param)
    monkeypatch.setattr(topk, "TILE_ROWS", 16)
    return spark.createDataFrame(odd_vectors(), "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("clash"))


def first(ids, products, k, keep):
    return sorted((j for j in range(len(ids)) if keep(j)), key=lambda j: (-products[j], ids[j]))[:k]


def test_top_k_equals_all_pairs(vectors):
    expected = []
    for width in (8, 2):
        ids, _, products = scores(odd_vectors(), width)
        for i in np.flatnonzero(ids % 5 == 0):
            best = first(ids, products[i], 4, lambda j: j != i)
            expected += [(ids[i], rank, ids[j], products[i, j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(vectors, search.divisible(5), k=4).collect())) == sorted(expected)


def test_hard_negatives_equal_all_pairs(vectors):
    expected = []
    for width in (8, 2):
        ids, labels, products = scores([r for r in odd_vectors() if r[2] is not None], width)
        for i in np.flatnonzero(ids % 5 == 0):
            own = products[i]
            for p in first(ids, own, 3, lambda j: j != i and labels[j] == labels[i]):
                best = first(ids, own, 4, lambda j: labels[j] != labels[i] and 70 * own[p] <= 100 * own[j] <= 100 * own[p])
                expected += [(ids[i], ids[p], rank, ids[j], own[p], own[j]) for rank, j in enumerate(best, 1)]
    found = negatives.hard_negatives(vectors, search.divisible(5), positives=3, negatives=4, percent=70)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_walk_stops_when_the_bound_proves_it(monkeypatch):
    rng = np.random.default_rng(1)
    near, far = (rng.normal(size=(5000, 16)) * 9 + 400 * np.eye(16)[i] for i in range(2))
    x = np.concatenate([far, near]).astype(int)
    units, norm = negatives._units(x)
    shared = negatives.SharedList(units, norm, np.eye(16)[0], 0.1)
    scored = []
    monkeypatch.setattr(negatives, "products", lambda a, b: scored.append(len(b)) or a @ b.T)
    everything = np.full((1, 1), -negatives.FAR)
    pairs = lambda a, b: np.ones((len(a), len(b)), bool)
    _, ids, score = negatives.walk(shared, x, np.arange(10_000), pairs, x[5000:5001], np.array([5000]), everything, -everything, 3)
    exact = x @ x[5000]
    exact[5000] = -1
    assert sorted(score) == sorted(exact)[-3:]
    assert sum(scored) <= 5000 + 4096  # not the far half


def test_without_rows(vectors):
    assert topk.top_k(vectors.limit(0), search.divisible(5)).isEmpty()
    assert negatives.hard_negatives(vectors.limit(0), search.divisible(5)).isEmpty()
    assert negatives.hard_negatives(vectors.where("vec_id % 5 != 0"), search.divisible(5)).isEmpty()
