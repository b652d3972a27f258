"""Whole columns of text as bytes: words, lines and their 64-bit hashes with NumPy.

A column is processed in blocks of whole texts. A block is the texts' UTF-8 bytes
in one array plus the offset of each text, so splitting and hashing need no
Python object per word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

#: Bytes of text in a block; one longer text makes a block of its own.
BLOCK_BYTES = 1_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOWER = np.frombuffer(_LOWER, np.uint8)


def byte_class(separators: str) -> np.ndarray:
    """For each byte, whether it belongs to a word, given a character class of ASCII separators."""
    apart = re.compile(separators.encode())
    return np.array([apart.fullmatch(bytes([b])) is None for b in range(256)])


#: Words between blanks; words of digits, letters and all characters beyond ASCII.
BLANK_WORDS = byte_class(r"[\x20\x09-\x0D]")
LETTER_WORDS = byte_class(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
LINES = byte_class(r"\n")


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES):
    """Yields ``(first row, bytes, offsets)`` for runs of rows of a string column; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
    """``(starts, ends, first)``: the words' byte ranges, and the first word's index of each text
    (one more entry closes the last text). ``in_word`` tells for each byte value whether it is part of a word."""
    inside = in_word[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:n] if n > 1 else True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, base % 2**64, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 4 * BLOCK_BYTES:  # those of a very long text are not kept
            _powers[base] = have
    return have[:n]


class RangeHashes:
    """64-bit hashes of any byte ranges of a block in constant time each (a polynomial over prefix sums)."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers_of(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, first: np.ndarray, size: int):
    """``(hashes, text)`` of every run of ``size`` words of each text, from the words' hashes;
    a text with fewer words has its whole sequence as its only run, one without words none."""
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    out = np.zeros(len(text), np.uint64)
    end = first[text + 1]
    for k in range(size):
        at = start + k
        there = at < end
        out = mix(out * np.uint64(3) + np.where(there, words[np.minimum(at, len(words) - 1)], np.uint64(k))) if len(words) else out
    return out, text
