"""Embedding groups against all pairs, and components against a plain search."""

from collections import Counter

import numpy as np

from basketcast.llm import vectors
from basketcast.llm.components import connected_components


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] * 3, base[:20] + rng.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 5, 0)])
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    bad = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    root = np.arange(len(x))
    for _ in x:
        root = np.where(linked, root, len(x)).min(axis=1)
    expected = Counter((i, int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(x)))
    expected += Counter((1000 + i, 0, 1000 + i, True) for i in range(len(bad)))
    expected[None, 0, None, True] += 1
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(bad)] + [(None, None)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vectors, "BLOCK", 4)  # several blocks for the fuller cells
    assert Counter(map(tuple, vectors.near_duplicate_vectors(table).collect())) == expected
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150)]
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    expected = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {200: 150}
    assert {r.node: r.root for r in connected_components(table).collect()} == expected
