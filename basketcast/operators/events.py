"""Projections, filters, de-duplication and ordering on the behaviour log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast import defaults
from basketcast.functions import day_index, ts_literal

PAIR = ("user_id", "item_id")


def filter_events(
    log: DataFrame,
    behaviors: Iterable[int] = (defaults.CART, defaults.BUY),
    start: dt.datetime | None = defaults.LIVE_START,
    end: dt.datetime | None = defaults.LIVE_END,
    include_start: bool = True,
    include_end: bool = True,
) -> DataFrame:
    """Rows with one of ``behaviors`` and ``ts`` inside ``[start, end]``.

    Both bounds are literals on the raw columns, so the scan receives them as
    pushed filters and skips row groups outside the range.
    """
    cond = F.col("behavior").isin(*list(behaviors))
    if start is not None:
        s = ts_literal(start)
        cond = cond & ((F.col("ts") >= s) if include_start else (F.col("ts") > s))
    if end is not None:
        e = ts_literal(end)
        cond = cond & ((F.col("ts") <= e) if include_end else (F.col("ts") < e))
    return log.where(cond)


def before(log: DataFrame, day: dt.date) -> DataFrame:
    """The rows before ``day`` 00:00: what was known when it began."""
    return log.where(F.col("ts") < ts_literal(dt.datetime.combine(day, dt.time())))


def with_day_index(log: DataFrame, origin: dt.date = defaults.ORIGIN) -> DataFrame:
    """Every row plus ``day_index``: calendar days from ``origin`` to the date of ``ts``."""
    return log.withColumn("day_index", day_index("ts", origin))


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per distinct ``(user_id, item_id, behavior, ts)`` with ``n_events``.

    geohash and category play no part. Map-side partial aggregation collapses
    repeats before the shuffle, and the four-column key spreads a hot user or
    item over all of its hours.
    """
    return log.groupBy("user_id", "item_id", "behavior", "ts").agg(F.count(F.lit(1)).alias("n_events"))


def observed_pairs(log: DataFrame, target: str = "item_id") -> DataFrame:
    """Distinct ``(user_id, target)`` pairs of the log."""
    return log.select("user_id", target).distinct()


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols``: a user list, a category list, an item-category map."""
    return df.select(*cols).distinct()


def distinct_users(log: DataFrame) -> DataFrame:
    """Every user once, with the number of its log rows."""
    return log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))


def item_category_map(catalog: DataFrame) -> DataFrame:
    """Distinct ``(item_id, category_id)`` of the catalog."""
    return catalog.select("item_id", "category_id").distinct()


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """Each catalog category with its number of distinct items."""
    return item_category_map(catalog).groupBy("category_id").agg(F.count(F.lit(1)).alias("n_items"))


def active_dates(log: DataFrame) -> DataFrame:
    """The dates with any event, numbered from 0 in ascending order.

    The distinct dates are bounded by the log's span in days, so numbering
    them in one ordered window is cheap at any row count.
    """
    dates = log.select(F.to_date("ts").alias("event_date")).distinct()
    w = Window.orderBy("event_date")
    return dates.select("event_date", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def window_starts(log: DataFrame, step: int = defaults.WINDOW_STEP) -> DataFrame:
    """Every ``step``-th active date, never the last one, as ``(window_start, idx)``."""
    dates = active_dates(log)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = dates.withColumn("_n", F.count(F.lit(1)).over(everything))
    return counted.where((F.col("idx") % step == 0) & (F.col("idx") < F.col("_n") - 1)).select(
        F.col("event_date").alias("window_start"), "idx"
    )


def ordered_preview(df: DataFrame, order_by: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 as ``rank``.

    ``orderBy().limit()`` plans a per-partition top-n and a merge of n rows per
    partition, so only the preview itself reaches a single task.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)
