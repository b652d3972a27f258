"""Feature-table jobs: each column family alone, the wide tables, and the
export job that writes all four tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import defaults
from basketcast.operators import features as feat
from basketcast.operators import offers
from basketcast.operators.events import dedupe_events, window_starts
from basketcast.plans.tables import Tables
from basketcast.session import job_dir
from basketcast.sources import versioned


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).log()


def pair_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event count per behaviour for each user-item pair."""
    return feat.pair_behavior_counts(_log(spark, tables_dir))


def pair_active_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hours per behaviour for each user-item pair."""
    return feat.pair_active_periods(_log(spark, tables_dir))


def pair_events_after_first_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of any kind after each pair's first buy, a repeat-interest signal."""
    return feat.pair_events_after_first_buy(_log(spark, tables_dir))


def pair_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's buy share and buy-hour share of its events."""
    return feat.pair_conversion(_log(spark, tables_dir))


def pair_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which behaviours each pair shows, and whether it was bought more than once."""
    return feat.pair_flags(_log(spark, tables_dir))


def pair_recency(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Days since each pair was first seen, last seen and first bought, and its span."""
    return feat.pair_recency(_log(spark, tables_dir), as_of)


def user_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event count per behaviour for each user over all items."""
    return feat.user_event_totals(_log(spark, tables_dir))


def pair_cross_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's total events per behaviour over the pair's events of that behaviour."""
    return feat.pair_cross_ratios(_log(spark, tables_dir))


def pair_features(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """The wide pair feature table with cross ratios."""
    return feat.pair_features(_log(spark, tables_dir), as_of)


def pair_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each pair's features between consecutive look-back windows."""
    log = _log(spark, tables_dir)
    return feat.pair_feature_drift(log, window_starts(log))


def user_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item-hour events per behaviour for each user."""
    return feat.user_behavior_counts(_log(spark, tables_dir))


def user_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per active hour for each user and behaviour."""
    return feat.user_intensity(_log(spark, tables_dir))


def user_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's buy share and buy-hour share of distinct events."""
    return feat.user_conversion(_log(spark, tables_dir))


def user_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which behaviours each user shows, and whether the user bought more than once."""
    return feat.user_flags(_log(spark, tables_dir))


def user_recency(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Days since each user was first seen, last seen and first bought, and the span."""
    return feat.user_recency(_log(spark, tables_dir), as_of)


def user_features(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """The wide user feature table."""
    return feat.user_features(_log(spark, tables_dir), as_of)


def item_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user-hour events per behaviour for each item."""
    return feat.item_behavior_counts(_log(spark, tables_dir))


def item_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per active hour for each item and behaviour."""
    return feat.item_intensity(_log(spark, tables_dir))


def item_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's buy share and buy-hour share of distinct events."""
    return feat.item_conversion(_log(spark, tables_dir))


def item_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which behaviours each item receives, and whether it was bought more than once."""
    return feat.item_flags(_log(spark, tables_dir))


def item_buyer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers of each item when at least two, else -1."""
    return feat.item_buyer_count(_log(spark, tables_dir))


def item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide item feature table."""
    return feat.item_features(_log(spark, tables_dir))


def next_day_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair features at the end of every active day, with what was bought on the day after."""
    return feat.next_day_training_table(_log(spark, tables_dir))


def pair_offer_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each user is from where the items of its rows are offered."""
    t = Tables(spark, tables_dir)
    return offers.pair_offer_distance(t.log(), t.catalog())


def approx_behavior_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users and items per behaviour, cheap at any scale."""
    return feat.approx_behavior_audience(_log(spark, tables_dir))


def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per item, cheap at any scale."""
    return feat.approx_item_reach(_log(spark, tables_dir))


def behavior_audience(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct users and items per behaviour, written one folder per behaviour
    and kind (``behavior=B/kind=K``), and read back from the written table."""
    out_dir = out_dir or job_dir(spark, "behavior_audience", tables_dir)
    audience = feat.behavior_audience(_log(spark, tables_dir))
    written = versioned.kept(audience, out_dir, partition_by=["behavior", "kind"])
    return written.select("behavior", "kind", "id", "audience_size")


FEATURE_TABLES = ("pair", "pair_cross", "user", "item")


def write_feature_tables(log: DataFrame, out_dir: str, as_of: dt.date = defaults.AS_OF) -> dict[str, str]:
    """Write the four feature tables as of a day, each replaced whole; returns their paths.

    The log is de-duplicated once: the distinct events, smaller than the log,
    are written as a Parquet table next to the outputs and all tables are
    built from it, so the raw log is scanned and shuffled once rather than
    once per table, and each table reads only the columns it needs.
    The pair table is the cross-ratio table without its ratio columns, so it
    is read back from the written cross-ratio table, pruned to its columns.
    """
    spark = log.sparkSession
    events_path = versioned.commit(dedupe_events(log), f"{out_dir}/distinct_events")
    d = spark.read.parquet(events_path)
    paths = {}
    paths["pair_cross"] = versioned.commit(feat.pair_features_from_events(d, as_of), f"{out_dir}/pair_cross")
    pair = spark.read.parquet(paths["pair_cross"]).select(*feat.PAIR_COLUMNS)
    paths["pair"] = versioned.commit(pair, f"{out_dir}/pair")
    paths["user"] = versioned.commit(feat.user_features_from_events(d, as_of), f"{out_dir}/user")
    paths["item"] = versioned.commit(feat.item_features_from_events(d), f"{out_dir}/item")
    return paths


def behavior_feature_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = defaults.AS_OF
) -> DataFrame:
    """Check the log, write the pair, pair-with-cross-ratio, user and item tables,
    and report each written table's row count."""
    out_dir = out_dir or job_dir(spark, "behavior_feature_tables", tables_dir)
    log = Tables(spark, tables_dir).log(check=True)
    paths = write_feature_tables(log, out_dir, as_of)
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name in FEATURE_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
