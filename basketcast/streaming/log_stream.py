"""Streaming cart rule and behaviour counts over an arriving behaviour log.

Neither query sets a watermark: late rows are never dropped, so a late buy
still removes a pair and a late cart may still add one. Per-pair state is
kept in the state store (RocksDB in the package's session settings) and in
the checkpoint, so a restart resumes without losing or recounting a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast import defaults
from basketcast.defaults import BEHAVIORS, BUY, CART
from basketcast.functions import count_where
from basketcast.operators.events import filter_events
from basketcast.sources import schemas
from basketcast.streaming.upsert import upsert_batch

PAIRS_SCHEMA = schemas.PAIRS
COUNTS_SCHEMA = T.StructType(
    schemas.PAIRS.fields + [T.StructField(f"n_b{b}", T.LongType()) for b in BEHAVIORS]
)


def read_log_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Arriving behaviour-log Parquet files of ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(schemas.BEHAVIOR_LOG).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(df: DataFrame, fn, checkpoint: str, available_now: bool, processing_time: str):
    writer = df.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_pair_counts(
    stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute"
):
    """Per-pair raw counts per behaviour, upserted into ``table_dir`` keyed by pair."""
    counts = stream.groupBy("user_id", "item_id").agg(
        *[count_where(F.col("behavior") == b).alias(f"n_b{b}") for b in BEHAVIORS]
    )
    fn = upsert_batch(table_dir, ["user_id", "item_id"], COUNTS_SCHEMA)
    return _run(counts, fn, checkpoint, available_now, processing_time)


def start_cart_not_bought(
    stream: DataFrame,
    catalog: DataFrame,
    table_dir: str,
    checkpoint: str,
    start: dt.datetime = defaults.LIVE_START,
    end: dt.datetime = defaults.LIVE_END,
    available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Catalog pairs carted and not bought in the range, kept current in ``table_dir``.

    The state per pair is two flags. Each batch's changed pairs replace their
    rows: pairs that now have a buy, or whose item is not in the catalog, are
    removed, and pairs with a cart and no buy are inserted.
    """
    events = filter_events(stream, (CART, BUY), start, end)
    flags = events.groupBy("user_id", "item_id").agg(
        F.max(F.col("behavior") == CART).alias("has_cart"), F.max(F.col("behavior") == BUY).alias("has_buy")
    )
    items = catalog.select("item_id")

    def keep(batch: DataFrame) -> DataFrame:
        open_pairs = batch.where(F.col("has_cart") & ~F.col("has_buy")).select("user_id", "item_id")
        return open_pairs.join(items, "item_id", "left_semi").select("user_id", "item_id")

    fn = upsert_batch(table_dir, ["user_id", "item_id"], PAIRS_SCHEMA, keep)
    return _run(flags, fn, checkpoint, available_now, processing_time)
