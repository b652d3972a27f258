"""Pack documents into training sequences of a fixed length with no padding.

Documents are placed online by the sum-of-squares rule: of all fill levels that
still have room, a document goes to the one that leaves the smallest sum of squared
counts of partly filled sequences per level. That keeps the levels varied, so that
later documents find a sequence they fill exactly. Each task packs the rows of its
own partition; nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.encoder import Encoder

#: Partly filled sequences that a task keeps in memory; beyond it they are topped up from each other.
OPEN_SEQUENCES = 1024

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


class Packer:
    """Places documents into sequences of ``capacity`` ids and hands out each sequence once it is final.

    A piece is ``(doc_id, start, ids, doc_tokens)``; a sequence is a list of pieces.
    """

    def __init__(self, capacity: int, max_open: int = OPEN_SEQUENCES):
        self.capacity, self.max_open = capacity, max_open
        self.level_counts = np.zeros(capacity + 1, np.int64)
        self.at_level: dict[int, list[list[tuple]]] = defaultdict(list)
        self.n_open = 0

    def add(self, doc_id, ids: np.ndarray):
        """Yields the sequences that this document completes."""
        size, total = self.capacity, len(ids)
        whole = total - total % size
        for start in range(0, whole, size):
            yield [(doc_id, start, ids[start : start + size], total)]
        rest = total - whole
        if not rest:
            return
        level = self._best_level(rest)
        sequence = []
        if level:
            sequence = self.at_level[level].pop()
            self.level_counts[level] -= 1
            self.n_open -= 1
        sequence.append((doc_id, whole, ids[whole:], total))
        if level + rest == size:
            yield sequence
            return
        self.at_level[level + rest].append(sequence)
        self.level_counts[level + rest] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self._top_up()

    def _best_level(self, rest: int) -> int:
        """The fill level to place ``rest`` ids at; 0 opens a new sequence. Ties go to the fullest."""
        here = self.level_counts[: self.capacity - rest + 1]
        change = 2 * self.level_counts[rest:] + 1
        change[-1] = 0  # a full sequence leaves the sum
        change[1:] += 1 - 2 * here[1:]
        change[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _top_up(self):
        """Fill the fullest open sequences with pieces cut from the emptiest; at most one stays open."""
        waiting = [s for level in sorted(self.at_level, reverse=True) for s in self.at_level[level]]
        self.at_level.clear()
        self.level_counts[:] = 0
        first, last = 0, len(waiting) - 1
        while first < last:
            room = self.capacity - _length(waiting[first])
            while room and first < last:
                doc_id, start, ids, total = waiting[last].pop()
                taken = ids[max(0, len(ids) - room) :]
                kept = len(ids) - len(taken)
                waiting[first].append((doc_id, start + kept, taken, total))
                room -= len(taken)
                if kept:
                    waiting[last].append((doc_id, start, ids[:kept], total))
                if not waiting[last]:
                    last -= 1
            if not room:
                yield waiting[first]
                first += 1
        self.n_open = 0
        if first == last and waiting[first]:
            level = _length(waiting[first])
            if level == self.capacity:
                yield waiting[first]
            else:
                self.at_level[level].append(waiting[first])
                self.level_counts[level] = self.n_open = 1

    def close(self):
        """Yields the remaining sequences. The last open one is cut into lengths that are
        powers of two, which need no padding."""
        yield from self._top_up()
        for sequence in [s for group in self.at_level.values() for s in group]:
            left = _length(sequence)
            pieces = sequence[::-1]
            while left:
                room = 1 << (left.bit_length() - 1)
                left -= room
                out = []
                while room:
                    doc_id, start, ids, total = pieces.pop()
                    out.append((doc_id, start, ids[:room], total))
                    if len(ids) > room:
                        pieces.append((doc_id, start + room, ids[room:], total))
                    room -= len(out[-1][2])
                yield out
        self.at_level.clear()


def _length(sequence: list[tuple]) -> int:
    return sum(len(piece[2]) for piece in sequence)


def pack_documents(docs: DataFrame, encoder: Encoder, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack all ids into sequences of ``capacity`` ids.

    One row per piece: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, with ``with_ids``,
    the ``ids``. A document longer than a sequence is cut; so are a few documents of
    each partition to fill its last sequences. A null text is empty and packs as its end
    id alone; rows that repeat an id are packed one by one.
    """

    def rows(sequences, number):
        out = []
        for sequence in sequences:
            offset = 0
            for doc_id, start, ids, total in sequence:
                raw = ids.tobytes()
                out.append((doc_id, start, len(ids), zlib.crc32(raw), total, number, offset, raw if with_ids else None))
                offset += len(ids)
            number += 1
        columns = list(zip(*out)) or [[]] * len(_COLUMNS)
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], _COLUMNS), number

    def pack(batches):
        packer = Packer(capacity)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                done.extend(packer.add(doc_id, ids))
                if len(done) >= 1000:
                    out, number = rows(done, number)
                    yield out
                    done = []
            out, number = rows(done, number)
            yield out
        out, number = rows(packer.close(), number)
        yield out

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
    return packed if with_ids else packed.drop("ids")
