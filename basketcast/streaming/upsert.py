"""Keyed output tables upserted from streaming aggregates, merged on read.

A stateful aggregation in update mode emits, per micro-batch, the current
values of the keys that changed. :func:`upsert_batch` appends just those rows
as the batch's committed change set, so a batch costs what it changed, not
the size of the table. A change row either carries the key's new values or
marks the key deleted (when the batch says it no longer qualifies).

:func:`read_upserted` merges on read: the base snapshot and the newer change
sets are grouped by key and the latest row of each key wins. :func:`compact`
writes that merge as the new base, so readers only merge the changes since.
Replaying a batch after a failure writes the same change set again under the
same batch id, and readers take one of them: no batch counts twice. With
Delta Lake or Iceberg installed, ``MERGE INTO`` gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.sources import versioned

_BATCH = "_batch"
_DELETED = "_deleted"


def _change_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(schema.fields) + [T.StructField(_DELETED, T.BooleanType()), T.StructField(_BATCH, T.LongType())]
    )


def upsert_batch(
    table_dir: str,
    key: Sequence[str],
    schema: T.StructType,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    compact_every: int = 100,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each batch's changes in ``table_dir``.

    ``keep`` maps the batch's changed rows to the rows the table should hold
    for those keys; changed keys it drops are recorded as deleted. Every
    ``compact_every`` batches the changes are folded into a new base, so the
    number of change sets a reader merges stays bounded.
    """
    key = list(key)
    values = [f.name for f in schema.fields if f.name not in key]

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Used more than once: without this the stateful aggregation would run each time.
        batch.persist()
        rows = (keep(batch) if keep else batch).select(*key, *values)
        changes = rows.withColumn(_DELETED, F.lit(False))
        if keep:
            dropped = batch.select(*key).distinct().join(rows.select(*key), key, "left_anti")
            for v in values:
                dropped = dropped.withColumn(v, F.lit(None).cast(schema[v].dataType))
            changes = changes.unionByName(dropped.withColumn(_DELETED, F.lit(True)).select(*key, *values, _DELETED))
        changes = changes.withColumn(_BATCH, F.lit(int(batch_id)).cast("long"))
        versioned.commit(changes, f"{table_dir}/changes", seq=batch_id)
        batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_dir, key, schema)

    return apply


def _merged(spark: SparkSession, table_dir: str, key: list[str], schema: T.StructType) -> tuple[DataFrame, int | None]:
    values = [f.name for f in schema.fields if f.name not in key]
    base = versioned.current(spark, f"{table_dir}/base")
    base_seq = base[1] if base else None
    parts = []
    if base:
        parts.append(
            spark.read.schema(schema).parquet(base[0]).select(*key, *values)
            .withColumn(_DELETED, F.lit(False)).withColumn(_BATCH, F.lit(base_seq).cast("long"))
        )
    changes = versioned.committed(spark, f"{table_dir}/changes", after=base_seq)
    if changes:
        parts.append(spark.read.schema(_change_schema(schema)).parquet(*[p for p, _ in changes]))
    last = changes[-1][1] if changes else base_seq
    if not parts:
        return spark.createDataFrame([], schema), last
    # The base alone, or a single change set alone, holds each key once: no merge needed.
    if (base and not changes) or (not base and len(changes) == 1):
        return parts[0].where(~F.col(_DELETED)).select(*key, *values), last
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Latest change per key wins; keys whose latest change is a deletion drop out.
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values, _DELETED), F.col(_BATCH)).alias("_v"))
    merged = latest.where(~F.col("_v")[_DELETED]).select(*key, *[F.col("_v")[v].alias(v) for v in values])
    return merged, last


def read_upserted(spark: SparkSession, table_dir: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """The table's current rows: the base merged with every later change set."""
    merged, _ = _merged(spark, table_dir, list(key), schema)
    return merged


def compact(spark: SparkSession, table_dir: str, key: Sequence[str], schema: T.StructType) -> None:
    """Write the current rows as the new base; later reads merge only newer changes."""
    merged, last = _merged(spark, table_dir, list(key), schema)
    if last is not None:
        versioned.commit(merged, f"{table_dir}/base", seq=last)
