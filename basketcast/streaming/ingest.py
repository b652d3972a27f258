"""Continuous ingest of delivered log text.

Two streaming queries read the same arriving files: one appends the typed
rows to the log table, one appends malformed lines to the quarantine. Both
use Spark's file sink, whose commit log makes each micro-batch appear exactly
once; with their checkpoints, a restart resumes where the last committed batch
ended, so no line is lost or written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketcast.sources import schemas
from basketcast.sources.text import parse_log_lines, rejected_rows, typed_rows


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest keeps its outputs and progress."""

    log_table: str
    quarantine: str
    checkpoints: str


def read_line_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files: int | None = None):
    """Arriving ``(line_id, file_name, line)`` Parquet files of ``source_dir``."""
    reader = spark.readStream.schema(schemas.LOG_LINES).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    paths: IngestPaths,
    pattern: str = "*.parquet",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Start the typed and quarantine streams; returns both query handles.

    ``available_now`` processes what has arrived and stops (a scheduled
    incremental run); otherwise the queries run on ``processing_time``.
    """
    parsed = parse_log_lines(read_line_stream(spark, source_dir, pattern, max_files))
    outputs = [
        (typed_rows(parsed), paths.log_table, "typed"),
        (rejected_rows(parsed), paths.quarantine, "rejects"),
    ]
    queries = []
    for df, path, name in outputs:
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{paths.checkpoints}/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def run_ingest(spark: SparkSession, source_dir: str, paths: IngestPaths, pattern: str = "*.parquet", max_files: int | None = None) -> None:
    """Ingest everything that has arrived, then stop."""
    for q in start_ingest(spark, source_dir, paths, pattern, available_now=True, max_files=max_files):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
