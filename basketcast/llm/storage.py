"""Intermediate tables that cut a job's lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basketcast.session import shared_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in a new folder below the session's shared one,
    where it outlives any executor."""
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
