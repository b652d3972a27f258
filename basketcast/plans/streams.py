"""Streaming jobs run to completion over what has arrived.

Each job keeps its checkpoint and output under a stable folder per source,
so running it again resumes from its progress: rows already processed are
neither lost nor counted twice. In production the same functions run with a
processing-time trigger instead of ``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.plans.tables import Tables
from basketcast.session import job_dir
from basketcast.sources.tables import table_path
from basketcast.streaming import ingest, log_stream, upsert


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _source(tables_dir: str, name: str) -> str:
    """The table as a stream source, whether it is one file or a folder of parts.

    Spark refuses the plain path of a single file as a stream source but takes a
    pattern, so the last letter is written as one.
    """
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def streaming_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the arriving ``log_lines`` deliveries; rejects go to a quarantine."""
    root = job_dir(spark, "streaming_log_ingest", tables_dir)
    paths = ingest.IngestPaths(f"{root}/log", f"{root}/quarantine", f"{root}/checkpoints")
    ingest.run_ingest(spark, _source(tables_dir, "log_lines"), paths)
    return spark.read.parquet(paths.log_table)


def streaming_pair_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair behaviour counts kept current as log rows arrive."""
    root = job_dir(spark, "streaming_pair_behavior_counts", tables_dir)
    stream = log_stream.read_log_stream(spark, _source(tables_dir, "behavior_log"))
    _await(log_stream.start_pair_counts(stream, f"{root}/table", f"{root}/checkpoint"))
    return upsert.read_upserted(spark, f"{root}/table", ["user_id", "item_id"], log_stream.COUNTS_SCHEMA)


def streaming_cart_not_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog pairs carted and not bought, kept current as log rows arrive."""
    root = job_dir(spark, "streaming_cart_not_bought", tables_dir)
    stream = log_stream.read_log_stream(spark, _source(tables_dir, "behavior_log"))
    catalog = Tables(spark, tables_dir).catalog()
    _await(log_stream.start_cart_not_bought(stream, catalog, f"{root}/table", f"{root}/checkpoint"))
    return upsert.read_upserted(spark, f"{root}/table", ["user_id", "item_id"], log_stream.PAIRS_SCHEMA)
