"""Recognise licence notices and evaluate licence expressions in texts.

One automaton finds notice phrases and the identifier tag that precedes a machine
readable expression such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH
Classpath-exception-2.0``. The shunting-yard method turns an expression into
postfix order, from which its labels and its freedom of use are computed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from basketcast.llm.phrases import PhraseFinder, word_bytes

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices that give a label but are not counted.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
#: The words of the tag ``SPDX-License-Identifier:``.
TAG = "spdx license identifier"
#: How freely a text under each label may be used, from 0 to 1.
FREEDOM = {
    "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "apache": 0.9, "cc-by": 0.8, "mpl": 0.5,
    "lgpl": 0.4, "gpl": 0.3, "agpl": 0.2, "other": 0.1, "reserved": 0.0,
}
#: What a stated exception adds to the freedom of the licence before it.
EXCEPTION_FREEDOM = 0.2

_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_RANK = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The label of a licence identifier: the longest known label that begins it, else ``other``."""
    known = [k for k in FREEDOM if re.match(rf"{re.escape(k)}(?![a-z])", identifier.lower())]
    return max(known, key=len, default="other")


def postfix(expression: str) -> list[str] | None:
    """The expression's identifiers and operators in postfix order; None if it is malformed."""
    out, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _RANK:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == "(":
            if not operand_next:
                break
            waiting.append(word)
        elif word == ")":
            if operand_next:
                return None
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break  # it closes text around the expression
            waiting.pop()
        else:
            if not operand_next:
                break  # ordinary text follows
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of an expression: a choice is as free as its freest part, a
    combination as its least free, an exception adds to its licence. None if malformed."""
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[set[str], float]] = []
    for token in order:
        if token in _RANK:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left[0], min(1.0, left[1] + EXCEPTION_FREEDOM)))
            else:
                stack.append((left[0] | right[0], (max if token == "or" else min)(left[1], right[1])))
        else:
            stack.append(({label_of(token)}, FREEDOM[label_of(token)]))
    return stack[0]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence evidence in each text of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number of places of the base
    phrases and the first and last word number at which one starts (null without any);
    ``base_labels`` and ``labels``: distinct, sorted, joined by commas; ``score``: how freely
    the text may be used, the least over all its notices and expressions, 0 without any.
    Null texts are empty; malformed expressions are ignored.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.string(), pa.float64()]

    def scan(batches):
        phrases = {p: (label, True) for p, label in BASE_PHRASES.items()}
        phrases |= {p: (label, False) for p, label in NOTICES.items()} | {TAG: (None, False)}
        finder = PhraseFinder(phrases)
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                n_words, places = finder.find(raw)
                rows.append((n_words, *_evidence(raw, places)))
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _evidence(raw: bytes, places) -> tuple:
    if not places:
        return 0, None, None, "", "", 0.0
    base = [first for first, _, (_, is_base) in places if is_base]
    base_labels = {label for _, _, (label, is_base) in places if is_base}
    labels = {label for _, _, (label, _) in places if label}
    freedom = [FREEDOM[x] for x in labels]
    tags = [last for _, last, (label, _) in places if label is None]
    ends = word_bytes(raw)[1] if tags else None
    for last in tags:
        line = raw[ends[last] :].split(b"\n", 1)[0].decode()
        if (found := evaluate(line)) is not None:
            labels |= found[0]
            freedom.append(found[1])
    first, last = (min(base), max(base)) if base else (None, None)
    return len(base), first, last, ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(freedom, default=0.0)
