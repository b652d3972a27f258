"""Find passages of benchmark items in training documents.

An item is known by its windows of ten consecutive words. One automaton over the
windows of all items scans each document once; places are mapped back to the
document's own bytes.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.phrases import PhraseFinder, word_bytes, words_of
from basketcast.llm.storage import written

#: Text of benchmark items in one automaton. A larger benchmark is scanned for in several turns, each
#: written before the next begins, so that only one automaton is in memory at a time.
AUTOMATON_BYTES = 4_000_000

_SPAN = "array<struct<first_word: long, last_word: long, first_byte: long, end_byte: long, item_id: string>>"
_SPAN_TYPE = pa.list_(
    pa.struct([(n, pa.int64()) for n in ("first_word", "last_word", "first_byte", "end_byte")] + [("item_id", pa.string())])
)


def item_windows(items, size: int) -> dict[str, tuple[str | None, ...]]:
    """Each window of the items' texts and the ids of the items that hold it."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[" ".join(words[i : i + size])].add(item_id)
    return {w: tuple(ids) for w, ids in windows.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Add to ``docs`` (``doc_id``, ``text``) where windows of ``benchmark`` (``item_id``, ``text``) occur.

    Returns ``doc_id`` (of any type), ``text``, ``n_words``, ``n_hit`` (words inside any occurrence), ``item_ids``
    (distinct, sorted as strings) and ``spans``: for each item the merged passages, as word
    numbers and as byte offsets in the document's text. An item of fewer than ``size`` words is
    one window; null or wordless texts have none. A null item id marks words but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    turns = 1 + total // AUTOMATON_BYTES
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPAN).alias("spans"))
    schema = found.withColumn("n_hit", F.lit(0).cast("long")).schema
    for turn in range(turns):
        chosen = items if turns == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn)
        windows = item_windows(chosen.distinct().collect(), size)
        found = found.mapInArrow(_scan(windows), schema)
        found = found if turn == turns - 1 else written(found.drop("n_hit"))
    ids = F.array_sort(F.array_distinct(F.filter(F.col("spans.item_id"), lambda i: i.isNotNull())))
    return found.select("doc_id", "text", "n_words", "n_hit", ids.alias("item_ids"), "spans")


def _scan(windows: dict):
    def scan(batches):
        finder = PhraseFinder(windows)
        for batch in batches:
            texts = batch.column(1)
            n_words, spans, n_hit = [], [], []
            for text, before in zip(texts.cast(pa.large_binary()), batch.column(3)):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                count, places = finder.find(raw)
                here = before.as_py() if len(before) else []
                if places:
                    here += _passages(raw, places)
                n_words.append(count)
                spans.append(here)
                n_hit.append(_covered(here))
            columns = [batch.column(0), texts, pa.array(n_words, pa.int64()), pa.array(spans, _SPAN_TYPE), pa.array(n_hit, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text", "n_words", "spans", "n_hit"])

    return scan


def _passages(raw: bytes, places) -> list[dict]:
    """Places of each item merged into passages."""
    starts, ends = word_bytes(raw)
    by_item = defaultdict(list)
    for first, last, ids in places:
        for item_id in ids:
            by_item[item_id].append((first, last))
    out = []
    for item_id, ranges in by_item.items():
        for first, last in merged(ranges):
            out.append({"first_word": first, "last_word": last, "first_byte": int(starts[first]), "end_byte": int(ends[last]), "item_id": item_id})
    return out


def merged(ranges) -> list[list[int]]:
    """Inclusive ranges without overlaps or gaps of zero between them, in order."""
    out: list[list[int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _covered(spans: list[dict]) -> int:
    return sum(last - first + 1 for first, last in merged((s["first_word"], s["last_word"]) for s in spans))
