"""Hard negatives by lists of candidates that nearby anchors share.

Anchors are clustered by direction. A row at angle t from a cluster's centre is at least
t - r from any anchor within r of the centre, which bounds its inner product with all of
them at once. So the rows of a block are sorted by this bound once for each cluster, and
every anchor of the cluster walks down the one list until the bound proves that nothing
further down can enter its results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm import search
from basketcast.llm.storage import written

CLUSTERS = 64
#: Centres are fitted on at most this many anchors; they only affect how far lists are walked. Vectors
#: of a length that none of these has are one cluster around the origin.
SAMPLE = 5000
#: Scores that are computed at once.
STEP = 2_000_000
#: Beyond any score.
FAR = 2**62


def _units(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = x.astype(float)
    norm = np.linalg.norm(x, axis=1)
    return x / np.where(norm > 0, norm, 1)[:, None], norm


def fit_centres(units: np.ndarray, clusters: int) -> np.ndarray:
    """Directions around which ``units`` gather (spherical k-means)."""
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.linalg.norm(sums, axis=1)[:, None] > 0, _units(sums)[0], centres)
    return centres


def _with_cluster(centres: dict[int, np.ndarray]):
    """Adds each anchor's cluster and its angle from the centre."""

    def assign(batches):
        for batch in batches:
            width = batch.column("width").to_numpy()
            cluster, angle = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for w in np.unique(width):
                here = np.flatnonzero(width == w)
                units, norm = _units(search.matrix(pa.Table.from_batches([batch.take(pa.array(here))])))
                cosine = units @ centres.get(int(w), np.zeros((1, w))).T
                cluster[here] = cosine.argmax(axis=1)
                # A zero vector scores 0 with every row, whatever its angle.
                angle[here] = np.where(norm > 0, np.arccos(np.clip(cosine.max(axis=1), -1, 1)), 0)
            yield batch.append_column("cluster", pa.array(cluster)).append_column("angle", pa.array(angle))

    return assign


class SharedList:
    """The rows of a block in descending order of their bound for one cluster."""

    def __init__(self, units: np.ndarray, norm: np.ndarray, centre: np.ndarray, radius: float):
        angle = np.arccos(np.clip(units @ centre, -1, 1))
        bound = norm * (np.cos(np.maximum(angle - radius, 0)) + 1e-6)  # the margin covers rounding
        self.order = np.argsort(-bound)
        self.bound = bound[self.order]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` and ``b``."""
    largest = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


def walk(shared: SharedList, x, vec_id, allowed, anchor, anchor_id, lowest, highest, k: int):
    """The first ``k`` rows within each score window of each anchor, as ``(window, row id, score)``.

    ``lowest`` and ``highest`` hold a window in each column; window ``w`` of anchor ``a`` is number
    ``a * windows + w``. ``allowed(anchors, rows)`` tells which pairs count.
    """
    windows = lowest.shape[1]
    norm = np.linalg.norm(anchor.astype(float), axis=1)
    needed = lowest.astype(float).copy()  # what a score must reach to enter a window's results
    window, ids, score = (np.zeros(0, np.int64) for _ in range(3))
    active, at, step = np.arange(len(anchor)), 0, 256
    while at < len(x):
        active = active[(needed[active] <= (shared.bound[at] * norm[active] + 1e-6)[:, None]).any(axis=1)]
        if not len(active):
            break
        rows = shared.order[at : at + step]
        all_scores = products(anchor[active], x[rows])
        counts = allowed(active, rows) & (anchor_id[active][:, None] != vec_id[rows])
        for w in range(windows):
            enter = counts & (all_scores >= needed[active, w][:, None]) & (all_scores <= highest[active, w][:, None])
            a, b = np.nonzero(enter)
            window = np.append(window, active[a] * windows + w)
            ids = np.append(ids, vec_id[rows[b]])
            score = np.append(score, all_scores[a, b])
        keep = search.first_k(window, score, ids, k)
        window, ids, score = window[keep], ids[keep], score[keep]
        last = np.flatnonzero(np.bincount(window, minlength=needed.size)[window] == k)
        full = np.unique(window[last])
        needed.flat[full] = np.maximum(needed.flat[full], score[last].reshape(-1, k).min(axis=1))
        at += step
        step = max(256, min(2 * step, STEP // len(active)))
    return window, ids, score


def _in_windows(centres, radii, group: list[str], k: int, same_label: bool):
    def find(batches):
        block = near = name = None
        for rows, anchors in search.blocks_and_queries(batches, group):
            if rows is not block:
                block, name = rows, None
                x, vec_id, label = search.matrix(rows), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                units, norm = _units(x)
            clusters = anchors["cluster"].to_numpy()
            for cluster in np.unique(clusters):
                part = anchors.take(np.flatnonzero(clusters == cluster))
                if cluster != name:
                    near = SharedList(units, norm, centres.get(x.shape[1], np.zeros((1, x.shape[1])))[cluster], radii[x.shape[1], cluster])
                    name = cluster
                own, anchor_id = part["label"].to_numpy(), part["vec_id"].to_numpy()
                lowest, highest = search.matrix(part, "lowest"), search.matrix(part, "highest")
                window, ids, score = walk(
                    near, x, vec_id, lambda a, b: (own[a][:, None] == label[b]) == same_label,
                    search.matrix(part), anchor_id, lowest, highest, k,
                )
                columns = [anchor_id[window // lowest.shape[1]], highest.flat[window], ids, score]
                yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "highest", "vec_id", "score"])

    return find


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Rows of another label that score almost as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``. Components count as whole multiples of 1/``scale``, so that scores (inner products)
    are exact integers, which must fit 64 bits. Higher scores come first, ties by smaller id. An
    anchor's positives are its first ``positives`` other rows of its label. For each of them come
    the first ``negatives`` rows of other labels that score at least ``percent`` % of it and no
    more than it: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Of
    rows that share an id the least one stands for all. Vectors of different lengths never meet.
    """
    rows = search.integer_vectors(vectors.where("label IS NOT NULL"), scale, "label").withColumn("width", F.size("x"))
    anchors = rows.where(is_anchor)
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("width", "x").toArrow()
    width = sample["width"].to_numpy()
    centres = {int(w): fit_centres(_units(search.matrix(sample.take(np.flatnonzero(width == w))))[0], CLUSTERS) for w in np.unique(width)}
    assigned = written(anchors.mapInArrow(_with_cluster(centres), f"{_schema(anchors)}, cluster int, angle double"))
    candidates = written(search.without_surplus_copies(rows, max(positives, negatives) + 1, "label"))
    radii = {(r.width, r.cluster): r.radius for r in assigned.groupBy("width", "cluster").agg(F.max("angle").alias("radius")).collect()}

    def within(windows: DataFrame, group: list[str], k: int, same_label: bool) -> DataFrame:
        placed = search.side_by_side(candidates, windows.drop("angle"), group)
        found = placed.mapInArrow(_in_windows(centres, radii, group, k, same_label), "anchor_id long, highest long, vec_id long, score long")
        return search.best(found, k, "anchor_id", "highest")

    everything = assigned.withColumns({"lowest": F.array(F.lit(-FAR)), "highest": F.array(F.lit(FAR))})
    positive = written(
        within(everything, ["width", "label"], positives, True)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    # A negative score has nothing between its share and itself.
    scores = positive.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("highest"))
    padding = F.array_repeat(F.lit(FAR), F.lit(positives) - F.size("highest"))
    lowest = F.expr(f"transform(highest, score -> (score * {percent} + 99) div 100)")
    windows = scores.select("vec_id", F.concat(lowest, padding).alias("lowest"), F.concat("highest", padding).alias("highest"))
    negative = within(assigned.join(windows, "vec_id"), ["width"], negatives, False)
    negative = negative.select(
        "anchor_id", F.col("highest").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return positive.join(negative, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
