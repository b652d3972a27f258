"""Score texts by an n-gram language model of the whole corpus, with stupid backoff.

The count table is partitioned by the n-grams' hashes. Documents are taken in blocks;
a block sends each of its distinct n-grams once to the partition that counts them and
gets the counts of the other blocks back in the same order. Both travel packed: sorted
hashes as differences, and most n-grams of several words occur in one block only, which
leaves almost nothing to send back. An n-gram counts only as far as it
occurs outside the document it scores: if it occurs nowhere else, the model backs off
to the next shorter one at a fixed factor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm import textbytes
from basketcast.llm.storage import written

BACKOFF = 0.4
#: Documents in a block.
BLOCK_ROWS = 4096


def _grams(column: pa.Array, order: int):
    """``(grams, first)``: the hash of the n-gram of each length that ends at each word (0 where the
    text begins later), and each text's first word."""
    words, counts = [], [np.zeros(1, np.int64)]
    for _, data, offsets in textbytes.blocks(column):
        data = textbytes.LOWER[data]
        starts, ends, first = textbytes.spans(data, offsets, textbytes.LETTER_WORDS)
        words.append(textbytes.RangeHashes(data).of(starts, ends))
        counts.append(np.diff(first))
    words = np.concatenate(words) if words else np.zeros(0, np.uint64)
    first = np.cumsum(np.concatenate(counts))
    at = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    grams = [words]
    for n in range(2, order + 1):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = textbytes.mix(grams[-1][:-1] * np.uint64(3) + words[1:])
        longer[at < n - 1] = 0
        grams.append(longer)
    return np.array(grams), first


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<u8").reshape(n)


def _distinct(grams: np.ndarray, buckets: int):
    """Distinct n-grams in ascending order, how often each occurs, and where each bucket starts."""
    found, counts = np.unique(grams[grams != 0], return_counts=True)
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)
    return found, counts, np.concatenate(([0], np.searchsorted(found, edges), [len(found)]))


def _request(order: int, buckets: int):
    def blocks(batches):
        waiting = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
            for a, b in zip(edges[:-1], edges[1:]):
                if waiting and waiting[0].column(0)[0].as_py() != ids[a]:
                    yield waiting
                    waiting = []
                if b > a:
                    waiting.append(batch.slice(a, b - a))
        if waiting:
            yield waiting

    def request(batches):
        for parts in blocks(batches):
            text = pa.concat_arrays([p.column(2).cast(pa.large_string()) for p in parts])
            found, counts, edges = _distinct(_grams(text, order)[0], buckets)
            steps = np.diff(found, prepend=np.uint64(0))
            starts = edges[:-1][edges[:-1] < edges[1:]]
            steps[starts] = found[starts]  # each bucket is read by itself
            rows = [(_packed(steps[a:b]), _packed(counts[a:b])) for a, b in zip(edges[:-1], edges[1:])]
            block = pa.array(np.full(buckets, parts[0].column(0)[0].as_py(), np.int64))
            columns = [pa.array(c, pa.binary()) for c in zip(*rows)]
            yield pa.record_batch([block, pa.array(np.arange(buckets, dtype=np.int32)), *columns], ["block", "bucket", "grams", "counts"])

    return request


def _count(table: pa.Table) -> pa.Table:
    """How often every block's n-grams of one bucket occur in the other blocks."""
    grams = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in table["grams"]]
    counts = np.concatenate([_unpacked(x.as_py()) for x in table["counts"]])
    ends = np.cumsum([len(g) for g in grams])
    known, where = np.unique(np.concatenate(grams), return_inverse=True)
    elsewhere = np.bincount(where, counts, len(known)).astype(np.uint64)[where] - counts
    replies = [_packed(elsewhere[e - len(g) : e]) for g, e in zip(grams, ends)]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "elsewhere": pa.array(replies, pa.binary())})


def _score(order: int):
    """Each text's sum of log scores before single words are divided by the size of the corpus, and their number."""

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        texts, replies = texts.sort_by("row"), replies.sort_by("bucket")
        text = pa.concat_arrays([c.cast(pa.large_string()) for c in texts["text"].chunks])
        grams, first = _grams(text, order)
        found, place, counts = np.unique(grams[grams != 0], return_inverse=True, return_counts=True)
        places = np.split(place, np.cumsum(np.count_nonzero(grams, axis=1))[:-1])
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x.as_py()) for x in replies["elsewhere"])]).astype(np.int64)
        if len(elsewhere) != len(found):
            raise RuntimeError("the documents changed while they were being scored")
        doc = np.repeat(np.arange(len(text)), np.diff(first))
        # Occurrences outside the document itself.
        outside = []
        for row, at in zip(grams, places):
            there = np.zeros(len(row), np.int64)
            used = np.flatnonzero(row)
            there[used] = elsewhere[at]
            several = counts[at] > 1  # one that the block has once is the document's own
            used, at = used[several], at[several]
            in_doc = textbytes.mix(row[used] + textbytes.mix(doc[used].astype(np.uint64)))
            _, where, own = np.unique(in_doc, return_inverse=True, return_counts=True)
            there[used] += counts[at] - own[where]
            outside.append(there)
        # From single words up: the longest n-gram that occurs elsewhere decides.
        result, single = np.log(outside[0] + 1), np.ones(len(doc))
        for n in range(1, order):
            context = np.concatenate(([0], outside[n - 1][:-1]))
            seen = (outside[n] > 0) & (context > 0)
            longer = np.log(np.maximum(outside[n], 1) / np.maximum(context, 1))
            result = np.where(seen, np.minimum(longer, 0), np.where(grams[n] != 0, np.log(BACKOFF), 0) + result)
            single[seen] = 0
        count = np.diff(first)
        total, n_single = (np.bincount(doc, x, len(text)) for x in (result, single))
        return pa.table({"doc_id": texts["doc_id"], "n_words": count, "total": total, "n_single": n_single})

    return score


def language_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``) by the n-grams of all the others.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of the words' natural log scores) and
    ``mean_log_score`` per word, null without words. Words are digits, letters and characters beyond
    ASCII. A word seen nowhere else scores as if seen once. Rows that share an id are scored one by
    one. ``docs`` must give its rows in the same order each time it is read, as files do; the job
    fails if it does not.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id()
    numbered = docs.select(row.alias("row"), F.col("doc_id").cast("long"), "text")
    block = F.floor(F.col("row") / BLOCK_ROWS).alias("block")
    asked = numbered.select(block, "row", "text").mapInArrow(
        _request(order, buckets), "block long, bucket int, grams binary, counts binary"
    )
    replies = asked.groupBy("bucket").applyInArrow(_count, "block long, bucket int, elsewhere binary")
    scored = numbered.select(block, "row", "doc_id", "text").groupBy("block").cogroup(replies.groupBy("block"))
    scored = written(scored.applyInArrow(_score(order), "doc_id long, n_words long, total double, n_single double"))
    n_words = scored.agg(F.sum("n_words")).first()[0] or 0
    log_score = F.col("total") - F.col("n_single") * math.log(n_words + 1)
    return scored.select("doc_id", "n_words", log_score.alias("log_score"), F.try_divide(log_score, "n_words").alias("mean_log_score"))
