"""Remove repeated byte strings across a corpus by prefix-free parsing.

A rolling hash picks triggers: every string of the minimum length contains the one
of its 24-byte substrings with the smallest hash. All strings with the same trigger
in a row form a phrase, cut so that equal strings always lie at the same distance
from equal triggers. The distinct phrases are the dictionary, their places the parse.

A phrase seen before repeats as a whole. Only phrases that share a trigger and part
of its surroundings with a different phrase need more: their suffixes are put in
order to the depth of the minimum length, and the parse tells which equal suffix
comes first in the corpus. Most text never gets that far, so the suffix array stays
far smaller than the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm import textbytes
from basketcast.llm.storage import written

TRIGGER = 24
#: Phrases of one trigger that are compared at once. A trigger with more, such as part of a line on
#: very many pages, is taken in parts, and the suffixes of all its phrases are compared instead.
TRIGGER_PHRASES = 500_000
#: Suffixes of a phrase are told apart in this many groups by the text they all cover.
_GROUPS = 3
_CORE_BITS = np.uint64(21)
#: Bits for a distance within a phrase, which is at most the strings' length less that of a trigger.
_FIELD = 12
_NEAR = 2**_FIELD - 1
_RANGES = "array<struct<a: int, b: int>>"
_RANGE_TYPE = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
# What is known of a whole text travels in the same table as its phrases.
_INFO = f"struct<n_bytes: bigint, sha256: string, repeated: {_RANGES}>"
_INFO_TYPE = pa.struct([("n_bytes", pa.int64()), ("sha256", pa.string()), ("repeated", _RANGE_TYPE)])


def _phrases(data: np.ndarray, offsets: np.ndarray, size: int):
    """The phrases of a block: ``first`` and ``last`` start of their strings, ``trigger`` position,
    its hash, the hash of the whole phrase, and small hashes of what groups of suffixes cover."""
    n, choices = len(data), size - TRIGGER + 1
    if n < size:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 3
    hashes = textbytes.RangeHashes(data)
    at = np.arange(n - TRIGGER + 1)
    here = hashes.of(at, at + TRIGGER)
    bits = np.uint64(n.bit_length())
    low = (here >> bits << bits) | at.astype(np.uint64)  # ties go to the leftmost
    width = 1
    while 2 * width <= choices:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: n - size + 1], low[choices - width : choices - width + n - size + 1])
    trigger = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(trigger))
    end = np.repeat(offsets[1:], np.diff(offsets))[: len(trigger)]
    valid = start + size <= end  # strings do not cross texts
    fresh = valid.copy()
    fresh[1:] &= (trigger[1:] != trigger[:-1]) | ~valid[:-1]
    first = np.flatnonzero(fresh)
    close = valid.copy()
    close[:-1] &= fresh[1:] | ~valid[1:]
    last = np.flatnonzero(close)
    trigger = trigger[first]
    whole = hashes.of(first, last + size)
    step = -(-choices // _GROUPS)
    cores = np.zeros(len(first), np.uint64)
    for g in range(_GROUPS):
        near, far = g * step, min((g + 1) * step, choices) - 1
        covered = (first <= trigger - near) & (last >= trigger - far)
        a, b = np.maximum(trigger - near, 0), np.clip(trigger - far + size, 0, n)
        core = np.where(covered, hashes.of(np.minimum(a, b), b), whole + np.uint64(g))
        cores = (cores << _CORE_BITS) | (core >> (np.uint64(64) - _CORE_BITS))
    return first, last, trigger, here[trigger], whole, cores


def _parse(batches, size: int):
    """One row per phrase that is new to the batch, and one per text with its size, its hash and its
    strings that repeat earlier ones of the batch."""
    names = ["trigger", "phrase", "cores", "row", "doc_id", "place", "info"]
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending"), ("row", "ascending")], null_placement="at_start"))
        found, digests, sizes = [], [], []
        for row, data, offsets in textbytes.blocks(batch.column(2)):
            first, last, at, trigger, whole, cores = _phrases(data, offsets, size)
            doc = np.searchsorted(offsets, first, "right") - 1
            # Start, number of further starts and distance to the trigger in one number.
            place = (first - offsets[doc]) << 2 * _FIELD | (last - first) << _FIELD | (at - first)
            found.append((doc + row, place, trigger.view(np.int64) >> 32, whole, cores))
            digests += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            sizes.append(np.diff(offsets))
        if not found:
            continue
        doc, place, trigger, whole, cores = map(np.concatenate, zip(*found))
        again = pd.Series(textbytes.mix(trigger.view(np.uint64)) + whole).duplicated().to_numpy()
        first = place[again] >> 2 * _FIELD
        repeated = _joined(doc[again], first, first + (place[again] >> _FIELD & _NEAR) + size, len(batch))
        info = pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(digests), repeated], fields=list(_INFO_TYPE))
        row, doc_id = batch.column(0), batch.column(1)
        spread = pa.array(textbytes.mix(row.to_numpy().view(np.uint64)).view(np.int64) >> 32, pa.int32())
        zero = pa.array(np.zeros(len(batch), np.int64))
        yield pa.record_batch([spread, zero, zero, row, doc_id, zero, info], names)
        new = ~again
        where = pa.array(doc[new])
        keys = [pa.array(trigger[new], pa.int32()), *(pa.array(x[new].view(np.int64)) for x in (whole, cores))]
        columns = [*keys, row.take(where), doc_id.take(where), pa.array(place[new]), pa.nulls(len(where), _INFO_TYPE)]
        yield pa.record_batch(columns, names)


def _joined(doc: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> pa.Array:
    """Ranges ordered by text and start as one list for each of ``n`` texts, touching ranges joined."""
    if not len(doc):
        return pa.array([[]] * n, _RANGE_TYPE)
    # Ends never fall behind: ranges come in order of their starts and are joined with what they overlap.
    key = (doc.astype(np.int64) << 32) + b
    reach = np.maximum.accumulate(key)
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | ((doc[1:].astype(np.int64) << 32) + a[1:] > reach[:-1])
    at = np.flatnonzero(fresh)
    ends = reach[np.append(at[1:] - 1, len(doc) - 1)] & 0xFFFFFFFF
    lists = np.searchsorted(doc[at], np.arange(n + 1))
    pairs = pa.StructArray.from_arrays([pa.array(a[at], pa.int32()), pa.array(ends, pa.int32())], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pairs)


def _settle(table: pa.Table, parted: int | None, before: tuple | None):
    """The rows of ``table`` that later steps need. ``parted`` is a trigger whose phrases are not all
    in the table, ``before`` the trigger and phrase of the row before the table."""
    again = np.zeros(len(table), bool)
    groups = np.zeros(len(table), np.int64)
    is_phrase = table["info"].is_null().to_numpy()
    trigger, phrase, cores = (table[c].to_numpy() for c in ("trigger", "phrase", "cores"))
    again[1:] = is_phrase[1:] & is_phrase[:-1] & (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1])
    again[:1] = is_phrase[:1] & (before == (trigger[0], phrase[0]))
    once = np.flatnonzero(is_phrase & ~again)
    key = textbytes.mix(trigger[once].astype(np.uint64))
    for g in range(_GROUPS):
        core = cores[once].view(np.uint64) >> (_CORE_BITS * np.uint64(_GROUPS - 1 - g)) & np.uint64(2**21 - 1)
        shared = pd.Series(key + textbytes.mix(core + np.uint64(g << 32))).duplicated(keep=False).to_numpy()
        groups[once] |= (shared | (trigger[once] == parted)).astype(np.int64) << g
    kept = np.flatnonzero(again | (groups > 0) | ~is_phrase)
    out = table.select(["row", "doc_id", "place", "info"]).take(kept)
    out = out.append_column("whole", pa.array(again[kept])).append_column("groups", pa.array(groups[kept]))
    yield from out.combine_chunks().to_batches()


def _resolve(batches, most: int):
    """From phrases in order of trigger, phrase and corpus: the ``whole`` phrases that repeat, and the
    first places of phrases of which some ``groups`` of suffixes may occur in another phrase. No more
    than ``most`` phrases of a trigger are held at once."""
    waiting = parted = before = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        trigger = table["trigger"].to_numpy()
        cut = int(np.argmax(trigger == trigger[-1])) if len(trigger) else 0  # the last trigger may go on
        if len(trigger) - cut > most:
            cut, parted = len(trigger), trigger[-1]
        if cut:
            yield from _settle(table.slice(0, cut), parted, before)
            # A text's own row is no phrase.
            before = (trigger[cut - 1], table["phrase"][cut - 1].as_py()) if not table["info"][cut - 1].is_valid else None
        waiting = table.slice(cut)
    if waiting is not None and len(waiting):
        yield from _settle(waiting, parted, before)


def _suffixes(batches, size: int):
    """The suffixes in question, cut to ``size`` bytes, by their hashes; later ones of a batch are ``known`` to repeat."""
    step = -(-(size - TRIGGER + 1) // _GROUPS)
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending"), ("row", "ascending")], null_placement="at_start"))
        found = []
        for row, data, offsets in textbytes.blocks(batch.column(2)):
            asked = batch.column(3).slice(row, len(offsets) - 1)
            doc = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
            place, groups = (x.to_numpy() for x in asked.flatten().flatten())
            count = (place >> _FIELD & _NEAR) + 1
            each = np.repeat(np.arange(len(place)), count)
            further = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            group = ((place & _NEAR)[each] - further) // step
            chosen = groups[each] >> group & 1 == 1
            each, first = each[chosen], ((place >> 2 * _FIELD)[each] + further)[chosen]
            order = np.lexsort((first, doc[each]))
            doc, first = doc[each][order], first[order]
            start = offsets[doc] + first
            found.append((doc + row, first, textbytes.RangeHashes(data).of(start, start + size)))
        if found:
            doc, first, suffix = map(np.concatenate, zip(*found))
            known = pd.Series(suffix).duplicated().to_numpy()
            suffix = np.where(known, textbytes.mix(suffix + first.astype(np.uint64) + textbytes.mix(doc.astype(np.uint64))), suffix)
            where = pa.array(doc)
            columns = [pa.array(suffix.view(np.int64)), batch.column(0).take(where), batch.column(1).take(where), pa.array(first), pa.array(known)]
            yield pa.record_batch(columns, ["suffix", "row", "doc_id", "first", "known"])


def _later(batches):
    """Suffixes that repeat the one before them, from suffixes in order."""
    before = None
    for batch in batches:
        suffix, known = batch.column(0).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)
        again = known.copy()
        again[1:] |= ~known[:-1] & (suffix[1:] == suffix[:-1])
        if len(batch):
            again[0] |= before == suffix[0]
            before = suffix[-1]
        yield pa.record_batch([batch.column(1), batch.column(3)], ["row", "first"]).filter(pa.array(again))


def _cut(batches):
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            raw, spans = text.as_py().encode(), []
            for a, b in sorted((r["a"], r["b"]) for r in ranges.as_py()):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            left = b"".join(raw[a:b] for a, b in zip([0] + [s[1] for s in spans], [s[0] for s in spans] + [len(raw)]))
            rows.append((len(raw) - len(left), [{"a": a, "b": b} for a, b in spans], hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 3
        kinds = [pa.int64(), _RANGE_TYPE, pa.string()]
        yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["row", "n_removed", "removed", "kept_sha256"])


def _texts_of(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """``docs`` joined with ``needed`` on ``row``. A broadcast of at most 2**18 hash values keeps most
    other texts out of the shuffle while the corpus is small; Spark adds such a filter to large ones."""
    code = F.pmod(F.xxhash64("row"), F.lit(2**18))
    codes = needed.select(code.alias("code")).distinct()
    return docs.join(F.broadcast(codes), code == F.col("code"), "left_semi").join(needed, "row")


def repeated_strings(docs: DataFrame, size: int = 100) -> DataFrame:
    """Bytes of ``docs`` (``doc_id``, ``text``) covered by a ``size``-byte string that also starts earlier.

    Earlier means at a smaller ``doc_id`` or sooner in the same text; strings never cross texts and
    are judged on the input as it is. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed``
    (the maximal runs as byte ranges) and ``kept_sha256`` of the other bytes. A null text is
    empty. Rows that share an id count as one text after the other in the order of the table, which
    has to be the same each time it is read, as it is for files. ``size`` is 24 to 4119.
    """
    if not TRIGGER <= size <= _NEAR + TRIGGER:
        raise ValueError(f"size must be from {TRIGGER} to {_NEAR + TRIGGER}")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = f"trigger int, phrase long, cores long, row long, doc_id long, place long, info {_INFO}"
    parsed = docs.mapInArrow(lambda batches: _parse(batches, size), schema)
    ordered = parsed.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc_id", "row", "place")
    most = TRIGGER_PHRASES
    settled = written(ordered.mapInArrow(lambda batches: _resolve(batches, most), f"row long, doc_id long, place long, info {_INFO}, whole boolean, groups long"))
    texts = settled.where("info IS NOT NULL").select("row", "doc_id", "info.*")

    asked = settled.where("groups > 0").groupBy("row").agg(F.collect_list(F.struct("place", "groups")).alias("asked"))
    suffixes = _texts_of(docs, asked).mapInArrow(
        lambda batches: _suffixes(batches, size), "suffix long, row long, doc_id long, first long, known boolean"
    )
    suffixes = suffixes.repartition("suffix").sortWithinPartitions("suffix", "doc_id", "row", "first")
    later = suffixes.mapInArrow(_later, "row long, first long")

    first = F.shiftright("place", 2 * _FIELD)
    ranges = (
        settled.where("whole").select("row", first.alias("a"), (first + F.shiftright("place", _FIELD).bitwiseAND(_NEAR) + size).alias("b"))
        .union(later.select("row", F.col("first").alias("a"), (F.col("first") + size).alias("b")))
        .union(texts.select("row", F.inline("repeated")))
        .select("row", F.col("a").cast("int"), F.col("b").cast("int"))
    )
    changed = ranges.groupBy("row").agg(F.collect_list(F.struct("a", "b")).alias("ranges"))
    cut = _texts_of(docs, written(changed)).select("row", "text", "ranges")
    cut = cut.mapInArrow(_cut, f"row long, n_removed long, removed {_RANGES}, kept_sha256 string")
    return texts.join(cut, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast(_RANGES)).alias("removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
