"""Find many word phrases in whole texts with one Aho-Corasick automaton.

A text is reduced to its words (digits, letters and every character beyond ASCII,
A-Z in lower case) with one blank around each; a phrase then matches exactly where
its words stand consecutively, and counting blanks turns a place into a word number.
"""

from __future__ import annotations

import numpy as np

from basketcast.llm import textbytes

_SPACED = bytes(int(textbytes.LOWER[b]) if textbytes.LETTER_WORDS[textbytes.LOWER[b]] else 32 for b in range(256))


def normalized(text: bytes) -> bytes:
    """The words of ``text`` with one blank before, between and after them; without words, one blank."""
    words = text.translate(_SPACED).split()
    return b" %b " % b" ".join(words) if words else b" "


def words_of(text: str | None) -> list[str]:
    return normalized((text or "").encode()).decode().split()


class PhraseFinder:
    """``phrases`` maps a phrase (its words joined by blanks) to any value."""

    def __init__(self, phrases: dict[str, object]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase, value in phrases.items():
            # One character for each UTF-8 byte, like the texts that are searched.
            self.automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase.count(" ") + 1, value))
        self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int, object]]]:
        """The number of words, and ``(first word, last word, value)`` of every place, by last word."""
        spaced = normalized(text)
        found, seen, at = [], 0, 0
        if len(self.automaton):
            for end, (size, value) in self.automaton.iter(spaced.decode("latin-1")):
                seen += spaced.count(b" ", at, end + 1)
                at = end + 1
                found.append((seen - size - 1, seen - 2, value))
        return seen + spaced.count(b" ", at) - 1, found


def word_bytes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the original text starts and ends, in bytes."""
    data = textbytes.LOWER[np.frombuffer(text, np.uint8)]
    starts, ends, _ = textbytes.spans(data, np.array([0, len(data)]), textbytes.LETTER_WORDS)
    return starts, ends
