"""Compare all members of groups of any size in pairs of bounded blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, item: str, size: int, details: DataFrame, settled: str = "false") -> DataFrame:
    """Spread groups of equal ``key`` over tasks so that any two items meet.

    A group is split by a hash of ``item`` into blocks of about ``size`` rows (column ``block``), and
    every pair of blocks ``i`` <= ``j`` becomes a group of its own; each comes out in one piece.
    Items for which the condition ``settled`` holds need not meet each other: they get blocks of their
    own, which meet only those of other items. ``details`` (a row per ``item``) is joined once the
    blocks are known.
    """
    rows = rows.withColumn("settled", F.expr(settled))
    blocks = [F.ceil(F.count_if(which) / size).cast("int") for which in (~F.col("settled"), F.col("settled"))]
    sizes = rows.groupBy(key).agg(blocks[0].alias("open"), blocks[1].alias("closed")).where("open > 0")
    own = F.pmod(F.xxhash64(item), F.when(F.col("settled"), F.col("closed")).otherwise(F.col("open")))
    spread = rows.join(sizes, key).withColumn("block", (own + F.when(F.col("settled"), F.col("open")).otherwise(0)).cast("int"))
    others = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    spread = spread.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    spread = spread.drop("settled", "open", "closed", "other").join(details, item)
    return spread.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j")


def groups(batches, key: str):
    """The groups of ``in_blocks`` as tables of two rows or more."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        columns = np.stack([table[c].to_numpy() for c in (key, "i", "j")])
        edges = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        yield from (table.slice(a, b - a) for a, b in zip([0, *edges[:-1]], edges) if b - a > 1)
        waiting = table.slice(edges[-1] if len(edges) else 0)
    if waiting is not None and len(waiting) > 1:
        yield waiting


def across(group: pa.Table) -> np.ndarray | None:
    """The rows' blocks if only rows of different blocks are to meet in this group."""
    return None if group["i"][0].as_py() == group["j"][0].as_py() else group["block"].to_numpy()


def least_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one that the links ``x``-``y`` connect it with."""
    root = np.arange(n)
    while len(x) and (root[x] != root[y]).any():
        least = np.minimum(root[x], root[y])
        np.minimum.at(root, x, least)
        np.minimum.at(root, y, least)
    return root
