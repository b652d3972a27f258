"""Cart-rule prediction jobs and their backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import defaults
from basketcast.operators import associations, cart, evaluation, events, offers
from basketcast.plans.ingest import ingest_delivery
from basketcast.plans.tables import Tables
from basketcast.session import job_dir
from basketcast.sources import versioned
from basketcast.sources.text import read_delivered_text


def cart_not_bought(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = defaults.LIVE_START,
    end: dt.datetime = defaults.LIVE_END,
) -> DataFrame:
    """Pairs carted and never bought from ``start`` to ``end``, before the catalog."""
    return cart.cart_not_bought(Tables(spark, tables_dir).log(), start, end)


def catalog_cart_not_bought(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = defaults.LIVE_START,
    end: dt.datetime = defaults.LIVE_END,
) -> DataFrame:
    """The minimum live prediction: catalog items carted but not bought from ``start`` to ``end``."""
    t = Tables(spark, tables_dir)
    return cart.restrict_to_catalog(cart.cart_not_bought(t.log(), start, end), t.catalog())


def cart_candidates_by_window(spark: SparkSession, tables_dir: str, end: dt.datetime = defaults.LIVE_END) -> DataFrame:
    """Catalog pairs carted and not bought in each look-back window up to ``end``, all windows in one pass."""
    t = Tables(spark, tables_dir)
    log = t.log()
    return cart.cart_candidates_by_window(log, t.catalog(), events.window_starts(log), end)


def cart_rule_prediction(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, end: dt.datetime = defaults.LIVE_END
) -> DataFrame:
    """Write each window's pairs (one folder per window start, sorted by user then
    item) and their union, and return the union read back. All windows last until ``end``.

    The union's row count is written beside it, as the table ``union_count``.
    """
    out_dir = out_dir or job_dir(spark, "cart_rule_prediction", tables_dir)
    t = Tables(spark, tables_dir)
    log, catalog = t.log(), t.catalog()
    starts = events.window_starts(log)
    by_window = cart.cart_candidates_by_window(log, catalog, starts, end).orderBy("window_start", "user_id", "item_id")
    windows = versioned.kept(by_window, f"{out_dir}/windows", partition_by=["window_start"])
    # The union reads the written windows back: far fewer rows than the log.
    union = versioned.kept(windows.select("user_id", "item_id").distinct(), f"{out_dir}/union")
    versioned.commit(union.agg(F.count("*").alias("n_pairs")), f"{out_dir}/union_count")
    return union.select("user_id", "item_id")


def predict_from_text(
    spark: SparkSession, text_dir: str, catalog: DataFrame, out_dir: str, prediction_day: dt.date | None = None
) -> DataFrame:
    """The cart rule on a folder of delivered log text, of any month.

    Well-formed lines are the log; malformed ones are kept with their reason in ``out_dir/lines``.
    Predictions are for ``prediction_day``, by default the day after the last one delivered, and
    use nothing later than its 00:00. They are written to ``out_dir/pairs`` and returned as
    ``(prediction_day, user_id, item_id)``.
    """
    lines = ingest_delivery(read_delivered_text(spark, text_dir), f"{out_dir}/lines", "text")
    log = spark.read.parquet(lines).where("outcome = 'typed'")
    if prediction_day is None:
        last = log.agg(F.max(F.to_date("ts"))).first()[0]
        prediction_day = (last or dt.date.today()) + dt.timedelta(days=1)  # without lines there is nothing to predict
    end = dt.datetime.combine(prediction_day, dt.time())
    pairs = cart.union_candidates(log, catalog, events.window_starts(log), end)
    path = versioned.commit(pairs.select(F.lit(prediction_day).alias("prediction_day"), "user_id", "item_id"), f"{out_dir}/pairs")
    return spark.read.parquet(path)


def holdout_purchases(spark: SparkSession, tables_dir: str, day: dt.date = defaults.HOLDOUT_DAY) -> DataFrame:
    """The backtest's truth: pairs bought on or after the holdout day."""
    return evaluation.holdout_purchases(Tables(spark, tables_dir).log(), day)


def _backtest(log: DataFrame, start: dt.datetime, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """What the cart rule predicts from the events between ``start`` and ``day``, and the purchases from ``day`` on."""
    predicted = evaluation.backtest_predictions(log, start, dt.datetime.combine(day, dt.time()))
    return predicted, evaluation.holdout_purchases(log, day)


def prediction_hits(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = defaults.LIVE_START,
    day: dt.date = defaults.HOLDOUT_DAY,
) -> DataFrame:
    """Backtest predictions for ``day`` from the events since ``start`` that came true."""
    t = Tables(spark, tables_dir)
    predicted, truth = _backtest(t.log(), start, day)
    return evaluation.prediction_hits(cart.restrict_to_catalog(predicted, t.catalog()), truth)


def precision_recall(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = defaults.LIVE_START,
    day: dt.date = defaults.HOLDOUT_DAY,
) -> DataFrame:
    """Precision and recall of the backtest predictions for ``day`` from the events since ``start``."""
    t = Tables(spark, tables_dir)
    predicted, truth = _backtest(t.log(), start, day)
    return evaluation.precision_recall(cart.restrict_to_catalog(predicted, t.catalog()), truth)


def restrict_to_holdout_items(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = defaults.LIVE_START,
    day: dt.date = defaults.HOLDOUT_DAY,
) -> DataFrame:
    """Diagnostic: backtest pairs without the catalog, kept for holdout items."""
    return evaluation.restrict_to_holdout_items(*_backtest(Tables(spark, tables_dir).log(), start, day))


def backtest_windows(spark: SparkSession, tables_dir: str, day: dt.date = defaults.HOLDOUT_DAY) -> DataFrame:
    """Precision and recall of the cart rule for ``day`` with every active date as start."""
    t = Tables(spark, tables_dir)
    log = t.log()
    starts = events.active_dates(log).select(F.col("event_date").alias("window_start"))
    end = dt.datetime.combine(day, dt.time())
    return evaluation.backtest_windows(log, t.catalog(), starts, evaluation.holdout_purchases(log, day), end)


def cart_purchase_chance(
    spark: SparkSession, tables_dir: str, start: dt.datetime = defaults.LIVE_START, day: dt.date = defaults.LIVE_END.date()
) -> DataFrame:
    """Open catalog carts on ``day`` with the share of earlier carts of the same age that were bought."""
    t = Tables(spark, tables_dir)
    return cart.cart_purchase_chance(t.log(), t.catalog(), start, day)


def category_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that the same users buy in, with confidence and lift."""
    return associations.category_associations(Tables(spark, tables_dir).log())


def catalog_substitutes(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = defaults.LIVE_START,
    end: dt.datetime = defaults.LIVE_END,
) -> DataFrame:
    """Similar catalog items for the items of open carts that the catalog lacks."""
    t = Tables(spark, tables_dir)
    return offers.catalog_substitutes(cart.cart_not_bought(t.log(), start, end), t.log(), t.catalog(), t.item_model())
