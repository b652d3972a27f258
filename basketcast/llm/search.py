"""What exact searches over integer vectors share: rows, blocks and the best of each query.

The rows are cut into blocks by a hash of their ids, and every query visits every block.
A task holds one block while the queries pass by in batches, so its memory depends neither
on the number of rows nor on that of the queries; what it sends on is a few rows for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, at most on average.
BLOCK_ROWS = 200_000


def integer_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id``, ``columns`` and ``x``, the components times ``scale``, rounded down.

    Rows take no part if their id or vector is null or a component is null or not finite. Of rows
    that share an id the least one (by ``columns``, then ``x``) stands for all.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("x")
    usable = vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), *columns, x)
    return usable.groupBy("vec_id").agg(F.min(F.struct(*columns, "x")).alias("row")).select("vec_id", "row.*")


def without_surplus_copies(rows: DataFrame, k: int, *columns: str) -> DataFrame:
    """``rows`` without those that ``k`` copies with smaller ids precede in every result.

    Copies agree in ``x`` and ``columns``. They have the same score for any query, so only the
    ``k`` smallest ids can be among its first ``k``.
    """
    place = F.row_number().over(Window.partitionBy(*columns, "x").orderBy("vec_id"))
    return rows.withColumn("place", place).where(F.col("place") <= k).drop("place")


def side_by_side(rows: DataFrame, queries: DataFrame, group: list[str]) -> DataFrame:
    """A partition for each block of ``rows``, with all ``queries`` behind the block's rows.

    Both are sorted by ``group``, whose members alone meet; ``is_query`` tells them apart.
    """
    spark = rows.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // BLOCK_ROWS))
    placed = rows.withColumns({"is_query": F.lit(False), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
    copied = queries.withColumns({"is_query": F.lit(True), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    both = placed.unionByName(copied, allowMissingColumns=True)
    order = [*group, "is_query", *[c for c in queries.columns if c == "cluster"]]
    return both.repartitionById(blocks, F.col("block")).sortWithinPartitions(*order)


def blocks_and_queries(batches, group: list[str]):
    """Yields ``(rows, queries)`` for each batch of queries of a group; ``rows`` is one object for all of a group."""
    now, parts, rows = None, [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = [table[c].to_numpy() for c in [*group, "is_query"]]
        edge = np.zeros(len(table), bool)
        for key in keys:
            edge[1:] |= key[1:] != key[:-1]
        edges = [0, *np.flatnonzero(edge), len(table)]
        for a, b in zip(edges, edges[1:]):
            piece, name = table.slice(a, b - a), tuple(key[a] for key in keys[:-1])
            if name != now:
                now, parts, rows = name, [], None
            if not keys[-1][a]:
                parts.append(piece)
            elif parts:
                rows = rows or pa.concat_tables(parts).combine_chunks()
                yield rows, piece
            # A group without rows in this block has nothing for its queries.


def matrix(table: pa.Table, column: str = "x") -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    lists = table[column].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def first_k(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's first ``k`` entries: the highest scores, ties by smaller id."""
    order = np.lexsort((vec_id, -score, query))
    begins = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
    return order[place < k]


def best(found: DataFrame, k: int, *query: str) -> DataFrame:
    """The first ``k`` rows of each ``query`` over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def divisible(by: int) -> Column:
    """Rows whose id is a multiple of ``by``: a fixed share of any table."""
    return F.col("vec_id") % by == 0
