"""Tables that are replaced whole, atomically, without deleting anything.

Each write goes to a new data folder; a small commit record written after the
data makes it current. Readers resolve the latest commit, so a stopped write
is never visible and a rerun replaces the table whole. Earlier versions stay
on disk until an operator removes them.

Layout of a table folder::

    <table>/data/<version>/part-*.parquet
    <table>/commits/<version>/part-*.json   {"version": ..., "seq": ...}

A lakehouse format (Delta Lake, Iceberg) gives the same guarantee and is the
better choice where it is installed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version string, seq long"


def _new_version(seq: int) -> str:
    return f"{seq:020d}-{uuid.uuid4().hex[:12]}"


def commit_with(write, spark: SparkSession, table_dir: str, seq: int | None = None) -> str:
    """Call ``write(path)`` on a new data folder, then make it current; returns the path.

    ``seq`` orders versions (default: the clock in milliseconds); the highest
    committed ``seq`` is current.
    """
    seq = int(time.time() * 1000) if seq is None else int(seq)
    version = _new_version(seq)
    data_path = f"{table_dir}/data/{version}"
    write(data_path)
    record = spark.createDataFrame([(version, seq)], _COMMIT_SCHEMA)
    record.coalesce(1).write.json(f"{table_dir}/commits/{version}")
    return data_path


def commit(df: DataFrame, table_dir: str, seq: int | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table_dir``; returns its data path."""

    def write(path: str) -> None:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return commit_with(write, df.sparkSession, table_dir, seq)


def kept(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """``commit`` ``df`` and read it back with its own schema, which a table without rows lacks on disk."""
    path = commit(df, table_dir, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def current(spark: SparkSession, table_dir: str) -> tuple[str, int] | None:
    """``(data path, seq)`` of the current version, or None before the first commit."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/commits/*")
        row = commits.agg(F.max_by("version", F.struct("seq", "version")).alias("v"), F.max("seq")).first()
    except AnalysisException:
        return None
    if row is None or row[0] is None:
        return None
    return f"{table_dir}/data/{row[0]}", int(row[1])


def committed(spark: SparkSession, table_dir: str, after: int | None = None) -> list[tuple[str, int]]:
    """``(data path, seq)`` of every committed version, one per ``seq`` (the
    latest write of a replayed ``seq``), in ``seq`` order, optionally only
    those with ``seq > after``. Bounded by the number of commits, which
    compaction keeps small."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/commits/*")
        if after is not None:
            commits = commits.where(F.col("seq") > after)
        rows = commits.groupBy("seq").agg(F.max("version").alias("version")).orderBy("seq").collect()
    except AnalysisException:
        return []
    return [(f"{table_dir}/data/{r['version']}", int(r["seq"])) for r in rows]


def read(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The current version of ``table_dir``; fails when nothing was committed."""
    found = current(spark, table_dir)
    if found is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(found[0])


def read_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    found = current(spark, table_dir)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[0])
