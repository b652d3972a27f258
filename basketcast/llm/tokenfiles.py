"""Token files from which a reader decompresses only the documents it wants.

A file is a run of independent Zstandard frames, one for each document, holding
its token ids as little-endian unsigned 32-bit integers, and a seek table at the
end inside a skippable frame, so ordinary Zstandard tools can decompress the whole
file too. Each frame carries Zstandard's own checksum; the table repeats a CRC-32
of each document's ids and has one of its own::

    frame ... frame | magic, size | entry ... entry | entries, shard, CRC-32, mark

Spark's committer writes the files, so a lost executor leaves no half file behind,
on any file system that Spark can write. The last byte of the mark is the line feed
with which Spark's text writer ends a row.
"""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.encoder import Encoder

#: A file is closed once its frames reach this size.
FILE_BYTES = 8_000_000

ENTRY = np.dtype([("doc_id", "<i8"), ("frame_bytes", "<u4"), ("n_tokens", "<u4"), ("ids_crc32", "<u4")])
#: Stands for a null document id in a seek table.
NO_ID = -(2**63)
_SKIPPABLE = 0x184D2A5E
_FOOTER = struct.Struct("<QQI8s")
_MARK = b"TOKSEEK\n"


def pack_file(frames: list[bytes], entries: list[tuple], shard: int) -> bytes:
    """The bytes of one file. ``shard`` orders the files of a folder."""
    table = np.array(entries, ENTRY).tobytes()
    footer = _FOOTER.pack(len(entries), shard, zlib.crc32(table), _MARK)
    return b"".join([*frames, struct.pack("<II", _SKIPPABLE, len(table) + len(footer)), table, footer])


class TokenFile:
    """Random access to one file through any seekable binary stream."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(-_FOOTER.size, io.SEEK_END)
        count, self.shard, crc, mark = _FOOTER.unpack(stream.read(_FOOTER.size))
        if mark != _MARK:
            raise ValueError("not a token file: its seek table is missing")
        stream.seek(end - count * ENTRY.itemsize)
        table = stream.read(count * ENTRY.itemsize)
        if zlib.crc32(table) != crc:
            raise ValueError("the seek table is damaged")
        self.entries = np.frombuffer(table, ENTRY)
        self.frame_at = np.cumsum(self.entries["frame_bytes"], dtype=np.int64) - self.entries["frame_bytes"]

    def ids(self, row: int) -> np.ndarray:
        """The token ids of the file's document number ``row``; reads no other frame."""
        entry = self.entries[row]
        self.stream.seek(int(self.frame_at[row]))
        raw = zstandard.ZstdDecompressor().decompress(self.stream.read(int(entry["frame_bytes"])))
        if zlib.crc32(raw) != entry["ids_crc32"]:
            raise ValueError(f"document {entry['doc_id']} is damaged")
        return np.frombuffer(raw, "<u4")


def write_token_files(docs: DataFrame, path: str, encoder: Encoder) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into files below ``path``, in ascending order of ``doc_id``.

    Null ids come first and a null text is empty. Rows that share an id are all
    written, ordered by text. An empty table gives no files.
    """

    def encode(batches):
        zstd = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames, entries, size, part = [], [], 0, 0
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_pylist()
            for doc_id, tokens in zip(ids, encoder.encode(batch.column(1))):
                raw = tokens.tobytes()
                frames.append(zstd.compress(raw))
                entries.append((doc_id, len(frames[-1]), len(tokens), zlib.crc32(raw)))
                size += len(frames[-1])
                if size >= FILE_BYTES:
                    yield _row(pack_file(frames, entries, shard + part))
                    frames, entries, size, part = [], [], 0, part + 1
        if frames:
            yield _row(pack_file(frames, entries, shard + part))

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
    )
    files = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def _row(content: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.array([content[:-1]], pa.binary())], ["value"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file below ``path`` back and check it.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, computed from the decompressed ids.
    """
    found = spark.read.schema("path string, modificationTime timestamp, length long, content binary")
    files = found.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def totals(batches):
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                n = int(file.entries["n_tokens"].sum(dtype=np.int64))
                yield pa.record_batch([pa.array([file.shard], pa.int64()), pa.array([n], pa.int64())], ["shard", "total"])

    def documents(batches):
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                ids = [file.ids(row) for row in range(len(file.entries))]
                count = np.fromiter(map(len, ids), np.int64, len(ids))
                doc_id = file.entries["doc_id"].astype(np.int64)
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(ids), file.shard, np.int64)),
                        pa.array(doc_id, mask=doc_id == NO_ID),
                        pa.array(np.cumsum(count) - count),
                        pa.array(count),
                        pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    ],
                    ["shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    # One row per file: small enough for a single running sum.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = files.mapInArrow(totals, "shard long, total long").select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")
    )
    read = files.mapInArrow(documents, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return read.join(first, "shard").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
