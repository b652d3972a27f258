"""Near-duplicate documents by SuperMinHash signatures.

Texts are sets of word shingles. SuperMinHash gives every shingle a random order of
the signature's slots and a value that grows with the rank in this order; a slot
keeps the smallest value. Values of rank ``j`` lie in [j, j + 1), so a text is done
once all its slots are below the next rank. Texts that share a band of slots are
compared on their full sets, and the confirmed links are joined to groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm import textbytes
from basketcast.llm.blocks import across, groups, in_blocks, least_linked
from basketcast.llm.components import connected_components
from basketcast.llm.storage import written

#: Bands and slots of a band: at a similarity of 0.85 a pair shares no band with odds of 4e-7,
#: at 0.8 with 3e-5.
BANDS, BAND_SLOTS = 20, 4
#: Texts of a group that are compared at once; a larger group is split into pairs of blocks.
BLOCK = 1000
_RANK_BITS = np.uint64(48)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int):
    """``(hashes, first)``: each text's distinct shingles of blank-separated words, and where they start."""
    data = textbytes.LOWER[data]
    starts, ends, first = textbytes.spans(data, offsets, textbytes.BLANK_WORDS)
    hashes, text = textbytes.shingles(textbytes.RangeHashes(data).of(starts, ends), first, size)
    seen = pd.Series(textbytes.mix(hashes + textbytes.mix(text.astype(np.uint64)))).duplicated().to_numpy()
    hashes, text = hashes[~seen], text[~seen]
    return hashes, np.searchsorted(text, np.arange(len(offsets)))


def signatures(hashes: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """A SuperMinHash signature (row of ``slots`` values) for each set of hashes."""
    none = np.uint64(2**64 - 1)
    out = np.full((len(first) - 1, slots), none)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = None
    for rank in range(slots):
        if not len(owner):
            break
        random = textbytes.mix(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + ((random & np.uint64(0xFFFF)) * np.uint64(slots - rank) >> np.uint64(16)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(owner))
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
            order[:, rank] = slot
        value = (np.uint64(rank) << _RANK_BITS) + (random >> np.uint64(16))
        np.minimum.at(out.reshape(-1), owner * slots + slot, value)
        open_texts = out.max(axis=1) >= np.uint64(rank + 1) << _RANK_BITS
        more = open_texts[owner]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int64), (int(more.sum()), 1))
            rows, picked = np.arange(len(order)), pick[more]
            order[rows, picked] = 0
            order[:, 0] = picked
        elif not more.all():
            order = order[more]
        hashes, owner = hashes[more], owner[more]
    return out


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order of its hashes."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(textbytes.mix(hashes))))
    return textbytes.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sign(size: int, bands: int, band_slots: int):
    def sign(batches):
        for batch in batches:
            for row, data, offsets in textbytes.blocks(batch.column(1)):
                hashes, first = distinct_shingles(data, offsets, size)
                n = np.diff(first)
                set_id = _set_ids(hashes, first)
                slots = signatures(hashes, first, bands * band_slots).reshape(len(n), bands, band_slots)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(n), bands))
                for k in range(band_slots):
                    key = textbytes.mix(key * np.uint64(3) + slots[:, :, k])
                has = n > 0
                at = np.concatenate(([0], np.cumsum(has * bands)))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(n)),
                        pa.array(n, pa.int64()),
                        pa.array(set_id, mask=~has),
                        pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(key[has].reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return sign


def _sets(size: int):
    def sets(batches):
        for batch in batches:
            for row, data, offsets in textbytes.blocks(batch.column(1)):
                hashes, first = distinct_shingles(data, offsets, size)
                each = [np.sort(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                wanted = batch.column(0).slice(row, len(each))
                own = _set_ids(hashes, first) == wanted.to_numpy()  # else another text with the same document id
                yield pa.record_batch([wanted, pa.array(each, pa.binary())], ["set_id", "shingles"]).filter(pa.array(own))

    return sets


def _confirm(percent: int):
    def confirm(batches):
        for batch in batches:
            same = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    at = np.searchsorted(x, y)
                    common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                    same[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(same))

    return confirm


def _compare_all(percent: int):
    """Links within groups of texts that are alike, from the sizes of all intersections: a product of
    matrices that tell which text has which shingle."""

    def compare(batches):
        for group in groups(batches, "hub"):
            node = group["set_id"].to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
            size = np.array([len(x) for x in sets])
            column, _ = pd.factorize(np.concatenate(sets))
            row = np.repeat(np.arange(len(sets)), size)
            several = np.bincount(column) > 1
            row, column = row[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for first in range(0, int(several.sum()), 2048):
                here = slice(*np.searchsorted(column, [first, first + 2048]))
                has = np.zeros((len(sets), 2048), np.float32)
                has[row[here], column[here] - first] = 1
                common += has @ has.T
            alike = 100 * common.astype(np.int64) >= percent * (size[:, None] + size - common.astype(np.int64))
            if (block := across(group)) is not None:
                alike &= block[:, None] != block
            root = least_linked(len(sets), *np.nonzero(alike))
            linked = np.flatnonzero(root != np.arange(len(sets)))
            yield pa.record_batch([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose shingle sets overlap by ``percent`` of their union or more.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of
    its group) and ``kept`` (whether it is that document). A text with fewer words than a shingle
    is one shingle; a null or blank text has none and links with nothing. Rows that share an id
    are compared like any others; rows with a null id group with others but never lend their id, and are kept if no other does.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    docs = docs.select(doc_id, "text")
    schema = "doc_id long, n_shingles long, set_id long, bands array<long>"
    signed = written(docs.mapInArrow(_sign(shingle_words, BANDS, BAND_SLOTS), schema))
    # Texts with equal sets are one node from here on.
    nodes = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")
    )
    members = written(nodes.select("set_id", F.explode("bands").alias("band")).transform(_shared_bands))

    # Each text is compared with the hub of each of its bands, the one that shares most bands with
    # others: the original of a family of copies is closer to all of them than they are to each other.
    ends = members.select("set_id", F.explode(F.array("hub", "least")).alias("other"))
    pairs = written(ends.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).where("a < b").distinct())
    shingles = written(_needed_sets(docs, signed, members, shingle_words))
    links = written(_confirmed(pairs, shingles, percent))
    groups_of = connected_components(links)

    # Around a hub that did not link with all of them, texts may still link with others than those of
    # their own group. The largest group around a hub is not compared with itself.
    around = members.select("hub", "set_id").distinct().join(groups_of.withColumnRenamed("node", "set_id"), "set_id", "left")
    around = around.select("hub", "set_id", F.coalesce("root", "set_id").alias("root"))
    sizes = around.groupBy("hub", "root").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("hub").agg(F.sum("n").alias("n"), F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("largest"))
    parted = around.join(sizes.where("n > 2 AND roots > 1").select("hub", "largest"), "hub")
    sets = in_blocks(parted, "hub", "set_id", BLOCK, shingles, settled="root = largest")
    more = written(sets.mapInArrow(_compare_all(percent), "a long, b long"))
    if not more.isEmpty():
        groups_of = connected_components(links.union(more))

    located = signed.drop("bands").join(groups_of.withColumnRenamed("node", "set_id"), "set_id", "left")
    located = located.select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = located.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return located.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _shared_bands(rows: DataFrame) -> DataFrame:
    """Band members whose band has others, with the band's hub and its smallest set id."""
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(rows.join(sizes, "band"))
    shared = shared.join(shared.groupBy("set_id").agg(F.sum("n").alias("near")), "set_id")
    ends = shared.groupBy("band").agg(F.max_by("set_id", F.struct("near", "set_id")).alias("hub"), F.min("set_id").alias("least"))
    return shared.select("band", "set_id").join(ends, "band")


def _needed_sets(docs, signed, members, shingle_words):
    """The full shingle set of every node that may be compared, from one of its documents."""
    needed = members.select("set_id").distinct()
    chosen = signed.join(needed, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("chosen"))
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen"))).select("set_id", "text")
    return texts.mapInArrow(_sets(shingle_words), "set_id long, shingles binary").dropDuplicates(["set_id"])


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    left = shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return both.mapInArrow(_confirm(percent), "a long, b long")
