"""Exact top-k search over an index ordered by impact.

A component of a vector is a posting; its impact is its size, rounded to one of a few
levels. Postings of equal level make a segment, and segments are read from the highest
level down: each posting adds its share to the score of its row. What a row has not yet
added is bounded by the length of its unread part, so after each segment all scores lie
between two bounds. Reading stops when these prove that few rows can still be among the
first k; those rows are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm import search
from basketcast.llm.storage import written

LEVELS = 16
#: Rows of one index and queries of one pass over it; their scores stay in the processor's cache.
TILE_ROWS, TILE_QUERIES = 2048, 256
#: Reading stops when at most this share of the scores is still undecided.
UNDECIDED = 0.01


class ImpactIndex:
    """Postings of up to a few thousand integer vectors, in segments of descending impact."""

    def __init__(self, x: np.ndarray):
        self.x = x
        size = np.abs(x.astype(float))
        level = np.minimum((size * LEVELS / max(size.max(initial=0), 1)).astype(np.int64), LEVELS - 1)
        row, dimension = np.nonzero(x)
        segment = (LEVELS - 1 - level[row, dimension]) * x.shape[1] + dimension
        order = np.argsort(segment, kind="stable")
        self.row, self.value = row[order], x[row, dimension][order].astype(float)[:, None]
        self.begins = np.searchsorted(segment[order], np.arange(LEVELS * x.shape[1] + 1))
        # The length of what each row has left after each level, from the highest down.
        self.unread = np.sqrt([np.where(level < lowest, size**2, 0).sum(axis=1) for lowest in range(LEVELS - 1, -1, -1)])

    def possible(self, queries: np.ndarray, known: np.ndarray, k: int):
        """``(row, query)`` of all pairs that can be among a query's first ``k`` rows; ``known`` is a
        score for each query that ``k`` other rows reach."""
        width = queries.shape[1]
        weight = np.ascontiguousarray(queries.T.astype(float))
        length = np.linalg.norm(weight, axis=0) * (1 + 1e-9)
        score = np.zeros((len(self.x), len(queries)))
        for step in range(LEVELS):
            for dimension in range(width):
                a, b = self.begins[step * width + dimension : step * width + dimension + 2]
                if a < b:
                    score[self.row[a:b]] += self.value[a:b] * weight[dimension]
            slack = self.unread[step][:, None] * length + 1e-3
            if step < LEVELS - 1 and np.median(slack, axis=0).mean() > score.max(axis=0).mean() / 2:
                continue  # too early for a proof
            bar = known
            if len(score) >= k:
                bar = np.maximum(known, np.partition(score - slack, len(score) - k, axis=0)[len(score) - k])
            left = score + slack >= bar
            if step == LEVELS - 1 or left.mean() <= UNDECIDED:
                return np.nonzero(left)


def _search(k: int):
    def find(batches):
        block = None
        for rows, queries in search.blocks_and_queries(batches, ["width"]):
            if rows is not block:
                block, x, vec_id = rows, search.matrix(rows), rows["vec_id"].to_numpy()
                tiles = [(at, ImpactIndex(x[at : at + TILE_ROWS])) for at in range(0, len(x), TILE_ROWS)]
            for first in range(0, len(queries), TILE_QUERIES):
                part = queries.slice(first, TILE_QUERIES)
                q, query_id = search.matrix(part), part["vec_id"].to_numpy()
                known = np.full(len(q), -np.inf)
                query, row, score = (np.zeros(0, np.int64) for _ in range(3))
                for at, index in tiles:
                    # One more than k, for the query's own row may be among them.
                    r, of = index.possible(q, known, k + 1)
                    r += at
                    other = vec_id[r] != query_id[of]
                    r, of = r[other], of[other]
                    query, row, score = np.append(query, of), np.append(row, r), np.append(score, exact(x, r, q, of))
                    keep = search.first_k(query, score, vec_id[row], k + 1)
                    query, row, score = query[keep], row[keep], score[keep]
                    count = np.bincount(query, minlength=len(q))
                    full = np.flatnonzero(count == k + 1)
                    known[full] = score[np.cumsum(count)[full] - 1]
                keep = search.first_k(query, score, vec_id[row], k)
                columns = [query_id[query[keep]], vec_id[row[keep]], score[keep]]
                yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return find


def exact(x: np.ndarray, row: np.ndarray, q: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products of chosen pairs."""
    out = np.empty(len(row), np.int64)
    for at in range(0, len(row), 100_000):
        here = slice(at, at + 100_000)
        out[here] = np.einsum("ij,ij->i", x[row[here]], q[query[here]])
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. Components
    count as whole multiples of 1/``scale``, so that scores are exact integers, which must fit 64 bits.
    Every row but the query's own is a candidate; ties go to the smaller id. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; a query has fewer rows if there are fewer candidates.

    Rows with a null id, vector or component, or one that is not finite, take no part. Of rows that
    share an id the least one stands for all. Vectors of different lengths never meet.
    """
    rows = search.integer_vectors(vectors, scale).withColumn("width", F.size("x"))
    candidates = written(search.without_surplus_copies(rows, k + 1))
    placed = search.side_by_side(candidates, rows.where(is_query), ["width"])
    found = placed.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    return search.best(found, k, "query_id").select("query_id", "rank", "vec_id", "score")
