"""Connected components of a graph that no single machine has to hold.

Each task first reduces its own links to a forest by union-find. Where trees of
several tasks touch, alternating star operations join them: every node passes its
smallest neighbour on to its larger neighbours, then to its smaller ones, until all
nodes hang directly below the smallest node of their component.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.storage import written


def _forest(batches):
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["node", "root"])


def _stars(links: DataFrame) -> DataFrame:
    """One round of both star operations on links ``node`` > ``root``."""
    both = links.union(links.select("root", "node")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root"))
    large = written(large.where("node != root").distinct())
    least = large.groupBy("node").agg(F.min("root").alias("m"))
    small = large.join(least, "node")
    below = small.select(F.col("root").alias("node"), F.col("m").alias("root")).where("node != root")
    return written(below.union(least.select("node", F.col("m").alias("root"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for each node of ``links`` (two long columns, any order) that is not
    the smallest of its component; ``root`` is that smallest node."""
    a, b = links.columns
    pairs = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b")
    links = written(pairs.repartition("a").mapInArrow(_forest, "node long, root long"))
    while True:
        several = links.groupBy("node").count().where("count > 1").limit(1)
        chained = links.join(links.select(F.col("node").alias("root")).distinct(), "root", "left_semi").limit(1)
        if several.isEmpty() and chained.isEmpty():
            return links
        links = _stars(links)
