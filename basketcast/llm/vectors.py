"""Near-duplicate embeddings by lattice hashing.

Each table projects the vectors at random to eight dimensions and rounds them to the
nearest point of the E8 lattice, whose cells are the roundest that fill this space.
A vector is stored in its own cell and probes the nearest cell of the lattice's other
half; vectors that meet are compared exactly. With ten tables a pair at the threshold
of 0.95 is missed about once in a thousand, a closer one far more rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm import textbytes
from basketcast.llm.blocks import across, groups, in_blocks, least_linked
from basketcast.llm.components import connected_components
from basketcast.llm.storage import written

TABLES = 10
#: Width of a lattice cell, as a multiple of a projected coordinate's spread.
CELL = 1.6
#: Vectors of one cell that are compared at once; a fuller cell is split into pairs of blocks.
BLOCK = 2000


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum (the lattice D8)."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, and the nearest one of the other half of the lattice."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(closer, whole, half), np.where(closer, half, whole)


def lattice_keys(units: np.ndarray) -> np.ndarray:
    """For each unit vector the keys of its own cell and of the probed cell in every table."""
    n, width = units.shape
    keys = np.empty((n, TABLES, 2), np.uint64)
    for table in range(TABLES):
        onto = np.random.default_rng([width, table]).normal(size=(width, 8))
        for which, points in enumerate(cells(units @ onto / CELL)):
            key = np.full(n, np.uint64(width * TABLES + table))
            for coordinate in (2 * points).astype(np.int64).T:
                key = textbytes.mix(key * np.uint64(3) + coordinate.view(np.uint64))
            keys[:, table, which] = key
    return keys


def _unit_rows(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(rows, unit vectors)`` for each length of vector in the column."""
    length = column.value_lengths().to_numpy()
    out = []
    for width in np.unique(length):
        rows = np.flatnonzero(length == width)
        x = column.take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(len(rows), width)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        out.append((rows, x / np.linalg.norm(x, axis=1, keepdims=True)))
    return out


def _prepare(batches):
    for batch in batches:
        for rows, units in _unit_rows(batch.column(2)):
            own, width = lattice_keys(units).reshape(len(rows), -1), units.shape[1] * 8
            unit, where = units.tobytes(), pa.array(rows)
            at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * own.shape[1])
            yield pa.record_batch(
                [
                    batch.column(0).take(where),
                    batch.column(1).take(where),
                    pa.array([unit[i * width : (i + 1) * width] for i in range(len(rows))]),
                    pa.ListArray.from_arrays(at, pa.array(own.reshape(-1).view(np.int64))),
                ],
                ["node", "copies", "unit", "keys"],
            )


def _compare(threshold: float):
    """Exact comparison within each cell. ``n_links`` rows carry what to add to a node's links,
    ``root`` rows join a node to its group; a pair counts in the first table where it meets."""

    def compare(batches):
        for group in groups(batches, "cell"):
            node, copies, slot = (group[c].to_numpy() for c in ("node", "copies", "slot"))
            units = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(len(group), -1)
            keys = group["keys"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(group), TABLES, 2)
            stored = slot % 2 == 0
            block = across(group)
            total = np.zeros(len(group), np.int64)
            pairs = []
            for at in range(0, len(group), 500):
                here = slice(at, at + 500)
                close = (units[here] @ units.T >= threshold) & (stored[here, None] | stored)
                close &= np.arange(len(group)) > np.arange(at, min(at + 500, len(group)))[:, None]
                if block is not None:
                    close &= block[here, None] != block
                x, y = np.nonzero(close)
                x += at
                for table in range(slot[0] // 2):
                    a, b = keys[x, table], keys[y, table]
                    new = (a[:, 0] != b[:, 0]) & (a[:, 0] != b[:, 1]) & (a[:, 1] != b[:, 0])
                    x, y = x[new], y[new]
                # A pair that meets in two cells of this table counts where its smaller node is stored.
                a, b = keys[x, slot[0] // 2], keys[y, slot[0] // 2]
                twice = (a[:, 0] == b[:, 1]) & (a[:, 1] == b[:, 0])
                new = ~twice | stored[np.where(node[x] < node[y], x, y)]
                x, y = x[new], y[new]
                np.add.at(total, x, copies[y])
                np.add.at(total, y, copies[x])
                pairs.append((x, y))
            x, y = map(np.concatenate, zip(*pairs))
            root = least_linked(len(group), x, y)
            linked = np.flatnonzero(total)
            yield pa.record_batch([pa.array(node[linked]), pa.array(total[linked]), pa.array(node[root[linked]])], ["node", "n_links", "root"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``threshold``.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors it is linked with),
    ``component_id`` (the smallest id its links reach, its own included) and ``kept`` (whether
    that is its own). Vectors that are null, empty or zero or hold null or non-finite numbers
    link with nothing; so do vectors of different lengths with each other. Rows that share an
    id are vectors of their own. A null id never stands for a group that has another.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.when(usable, F.xxhash64("embedding")).alias("node")
    )
    # Exact copies are compared once.
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    units = written(nodes.mapInArrow(_prepare, "node long, copies long, unit binary, keys array<long>"))
    # Most cells hold one vector: only keys are grouped, and vectors join those that have company.
    stored = units.select("node", F.posexplode("keys").alias("slot", "cell"))
    shared = written(stored.join(stored.groupBy("cell").count().where("count > 1").select("cell"), "cell"))
    ordered = in_blocks(shared, "cell", "node", BLOCK, units)
    found = written(ordered.mapInArrow(_compare(threshold), "node long, n_links long, root long"))

    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select("node", "root").where("node != root").distinct())
    n_links = F.when(F.col("node").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    placed = (
        nodes.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
        .select("node", "copies", "n_links", F.coalesce("root", "node").alias("root"))
    )
    located = rows.select("vec_id", "node").join(placed, "node", "left").select("vec_id", n_links.alias("n_links"), "root")
    least = located.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return located.join(least, "root", "left").select(
        "vec_id", "n_links", component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
