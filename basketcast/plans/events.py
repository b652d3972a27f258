"""Jobs over the raw log: reading, filtering, de-duplication, keys and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import cart, events
from basketcast.plans.tables import Tables


def read_behavior_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with its declared schema; fails on null required fields, codes
    outside 1 to 4 or times off the hour."""
    return Tables(spark, tables_dir).log(check=True)


def read_item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with its declared schema, repeats kept; fails on null ids."""
    return Tables(spark, tables_dir).catalog(check=True)


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart and buy rows of the live prediction range."""
    return events.filter_events(Tables(spark, tables_dir).log())


def with_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its whole-day offset from the log's first day, the basis of recency."""
    return events.with_day_index(Tables(spark, tables_dir).log())


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats of one action by one user on one item in one hour collapsed, with their count."""
    return events.dedupe_events(Tables(spark, tables_dir).log())


def observed_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user-item pairs of the log: the pairs the item model scores."""
    return events.observed_pairs(Tables(spark, tables_dir).log(), "item_id")


def observed_user_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user-category pairs of the log: the pairs the category model scores."""
    return events.observed_pairs(Tables(spark, tables_dir).log(), "category_id")


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user of the log once, with its row count, to size per-user work."""
    return events.distinct_users(Tables(spark, tables_dir).log())


def item_category_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog item with its category or categories, for expanding categories into items."""
    return events.item_category_map(Tables(spark, tables_dir).catalog())


def catalog_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's categories with their distinct item counts."""
    return events.catalog_categories(Tables(spark, tables_dir).catalog())


def active_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates with any event, numbered in order: the basis of window starts and the backtest."""
    return events.active_dates(Tables(spark, tables_dir).log())


def window_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seventh active date, never the last one: the starts of the look-back windows."""
    return events.window_starts(Tables(spark, tables_dir).log())


def ordered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 catalog cart-rule pairs in numeric user, then item order."""
    t = Tables(spark, tables_dir)
    pairs = cart.restrict_to_catalog(cart.cart_not_bought(t.log()), t.catalog())
    return events.ordered_preview(pairs, ["user_id", "item_id"], 100)
