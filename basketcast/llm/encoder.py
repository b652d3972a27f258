"""Text to token ids with a public tokenizer, fast enough for whole corpora.

Merging byte pairs is the expensive part. White space always separates tokens of
a word vocabulary, so a text's ids are the ids of its words in a row: a block of
texts is split and hashed as bytes, each distinct word is merged once, and the
ids are put back in text order with NumPy.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from basketcast.llm import textbytes

#: Words whose ids a worker keeps between blocks (about 200 bytes each).
KEPT_WORDS = 500_000

# Latin letters without those that change under normalisation.
_LATIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
_ALNUM = textbytes.byte_class(r"[^0-9A-Za-z]")
_MARK = ~textbytes.byte_class(r"[.,]")
_workers: dict[str, "_Words"] = {}


class _Words:
    """The tokenizer of one worker process and the words it has already encoded."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # Lower-case Latin letters pass normalisation and splitting unchanged: merging is all they need.
        rules = json.loads(definition) | {"normalizer": None, "added_tokens": []}
        rules["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.merger = Tokenizer.from_str(json.dumps(rules))
        self.known: dict[int, bytes] = {}

    def _new(self, keys: list[int], words: list[str]) -> dict[int, bytes]:
        out = {}
        plain = [bool(_LATIN(w)) for w in words]
        for tokenizer, kind in ((self.merger, True), (self.tokenizer, False)):
            chosen = [w for w, p in zip(words, plain) if p is kind]
            encoded = tokenizer.encode_batch_fast(chosen, add_special_tokens=False)
            out.update(zip((k for k, p in zip(keys, plain) if p is kind), (array("I", e.ids).tobytes() for e in encoded)))
        return out

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where each text's ids start (and the last ends)."""
        data = textbytes.LOWER[data]
        starts, ends, first = textbytes.spans(data, offsets, textbytes.BLANK_WORDS)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        # A full stop or comma that ends a word is a word of its own after a letter or digit.
        marked = (ends - starts > 1) & _MARK[data[ends - 1]] & _ALNUM[data[np.maximum(ends - 2, 0)]]
        hashes = textbytes.RangeHashes(data)
        key = hashes.of(starts, ends - marked)
        codes, distinct = pd.factorize(key)
        sample = np.empty(len(distinct), np.int64)
        sample[codes[::-1]] = np.arange(len(codes))[::-1]
        keys, known = distinct.tolist(), self.known
        new = [i for i, k in enumerate(keys) if k not in known]
        if new:
            at = sample[new]
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), (ends - marked)[at].tolist())]
            fresh = self._new([keys[i] for i in new], words)
            if len(known) + len(fresh) <= KEPT_WORDS:
                known.update(fresh)
            else:
                known = {k: fresh[k] if k in fresh else known[k] for k in keys}
        each = [known[k] for k in keys] + self._marks
        flat = np.frombuffer(b"".join(each), "<u4")
        size = np.fromiter(map(len, each), np.int64, len(each)) // 4
        begin = np.cumsum(size) - size
        # Put each mark after its word.
        place = np.arange(len(codes)) + np.cumsum(marked) - marked
        order = np.empty(len(codes) + int(marked.sum()), np.int64)
        order[place] = codes
        order[place[marked] + 1] = len(keys) + (data[ends[marked] - 1] == ord(","))
        count = size[order]
        total = np.concatenate(([0], np.cumsum(count)))
        out = flat[np.repeat(begin[order] - total[:-1], count) + np.arange(total[-1])]
        return out, total[np.append(place, len(order))[first]]

    @property
    def _marks(self) -> list[bytes]:
        if not hasattr(self, "_mark_ids"):
            self._mark_ids = [array("I", self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in ".,"]
        return self._mark_ids


class Encoder:
    """Encodes text columns by the definition of a tokenizer file; travels to the executors with it."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.key = hashlib.sha1(self.definition.encode()).hexdigest()
        self.end_id = end_id
        self.special = [t["content"].lower().encode() for t in json.loads(self.definition)["added_tokens"]]

    def encode(self, column: pa.Array):
        """Yields the ids of each text as an array of unsigned 32-bit integers, the end id last; null is empty."""
        words = _workers.get(self.key)
        if words is None:
            words = _workers[self.key] = _Words(self.definition)
        end = np.array([self.end_id], "<u4")
        for first, data, offsets in textbytes.blocks(column):
            ids, at = words.ids(data, offsets)
            lower = textbytes.LOWER[data].tobytes()
            # Texts that hold a special token's string in any case are encoded whole.
            odd = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for s in self.special for m in re.finditer(re.escape(s), lower)}
            for i in range(len(offsets) - 1):
                if i in odd:
                    text = column[first + i].as_py()
                    yield np.array(words.tokenizer.encode(text, add_special_tokens=False).ids + [self.end_id], "<u4")
                else:
                    yield np.concatenate((ids[at[i] : at[i + 1]], end))
