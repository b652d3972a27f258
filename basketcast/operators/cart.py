"""The "carted but not bought" rule and its look-back windows.

One pass serves every window. Over events up to the common end, a pair is
predicted for a window starting at ``s`` exactly when its last cart is at or
after ``s`` and it has no buy at or after ``s``, that is
``last_cart >= s AND (last_buy IS NULL OR last_buy < s)``. So the log is
aggregated once per pair (partially, map-side), and the windows are applied
to the aggregated pairs by a broadcast join to the window starts, whose
number is bounded by the days the log spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast import defaults
from basketcast.defaults import BUY, CART
from basketcast.operators.events import filter_events


def cart_not_bought(
    log: DataFrame,
    start: dt.datetime | None = defaults.LIVE_START,
    end: dt.datetime | None = defaults.LIVE_END,
    include_start: bool = True,
) -> DataFrame:
    """Pairs with a cart and no buy among their cart and buy rows inside the range."""
    events = filter_events(log, (CART, BUY), start, end, include_start=include_start)
    last = events.groupBy("user_id", "item_id").agg(F.max("behavior").alias("_last_code"))
    return last.where(F.col("_last_code") == CART).select("user_id", "item_id")


def restrict_to_catalog(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs whose item is listed in the catalog, once each however often it is listed."""
    return pairs.join(catalog.select("item_id"), "item_id", "left_semi").select(*pairs.columns)


def last_cart_and_buy(log: DataFrame, end: dt.datetime = defaults.LIVE_END) -> DataFrame:
    """Per pair with a cart up to ``end``: its last cart and last buy times."""
    events = filter_events(log, (CART, BUY), start=None, end=end)
    per_pair = events.groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("behavior") == CART, F.col("ts"))).alias("last_cart"),
        F.max(F.when(F.col("behavior") == BUY, F.col("ts"))).alias("last_buy"),
    )
    return per_pair.where(F.col("last_cart").isNotNull())


def _qualifies(start_ts):
    return (F.col("last_cart") >= start_ts) & (F.col("last_buy").isNull() | (F.col("last_buy") < start_ts))


def cart_candidates_by_window(
    log: DataFrame, catalog: DataFrame, starts: DataFrame, end: dt.datetime = defaults.LIVE_END
) -> DataFrame:
    """``(window_start, user_id, item_id)`` for every window ``[start 00:00, end]``.

    ``starts`` holds a ``window_start`` date column, at most one row per day of
    the log, so it is broadcast.
    """
    pairs = restrict_to_catalog(last_cart_and_buy(log, end), catalog)
    s = starts.select("window_start", F.col("window_start").cast("timestamp_ntz").alias("_s"))
    joined = pairs.join(F.broadcast(s), _qualifies(F.col("_s")))
    return joined.select("window_start", "user_id", "item_id")


def union_candidates(
    log: DataFrame, catalog: DataFrame, starts: DataFrame, end: dt.datetime = defaults.LIVE_END
) -> DataFrame:
    """The distinct pairs predicted by any window: a semi join, so no pair is
    multiplied by the number of windows it qualifies for."""
    pairs = restrict_to_catalog(last_cart_and_buy(log, end), catalog)
    s = starts.select(F.col("window_start").cast("timestamp_ntz").alias("_s"))
    return pairs.join(F.broadcast(s), _qualifies(F.col("_s")), "left_semi").select("user_id", "item_id")


def cart_purchase_chance(
    log: DataFrame, catalog: DataFrame, start: dt.datetime = defaults.LIVE_START, day: dt.date = defaults.LIVE_END.date()
) -> DataFrame:
    """How likely each open cart is bought on ``day``, from what became of earlier carts of its age.

    A pair is open on a date if it was carted before and not bought before it; its age is the days
    since its last cart. From one cart to the next (or to the buy, or to the day before ``day``) a
    pair is open once at each age from 1 on, so one row for each such stretch counts every date.
    Returns the catalog pairs open on ``day``: ``days_since_cart``, ``n_open`` and ``n_bought`` of that
    age since ``start``, and ``chance``, null without earlier cases.
    """
    date = F.to_date("ts")
    events = log.where(F.col("behavior").isin(CART, BUY) & (F.col("ts") >= F.lit(start)) & (date < F.lit(day)))
    pairs = events.groupBy("user_id", "item_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("behavior") == CART, date))).alias("carted"),
        F.min(F.when(F.col("behavior") == BUY, date)).alias("bought"),
    )
    before_buy = F.filter("carted", lambda c: F.col("bought").isNull() | (c < F.col("bought")))
    pairs = pairs.withColumn("carted", before_buy).where(F.size("carted") > 0)

    last = F.date_sub(F.lit(day), 1)
    ends = F.transform("carted", lambda c, i: F.struct(c.alias("cart"), F.least(F.get("carted", i + 1), "bought", last).alias("end")))
    stretch = pairs.select("bought", F.explode(ends).alias("s")).select(
        F.datediff("s.end", "s.cart").alias("length"), F.coalesce(F.col("s.end") == F.col("bought"), F.lit(False)).alias("sold")
    )
    # At most two rows for each number of days; so are the ages, which may be broadcast.
    lengths = stretch.where("length > 0").groupBy("length", "sold").agg(F.count("*").alias("n"))
    each = lengths.select("length", "sold", "n", F.explode(F.sequence(F.lit(1), "length")).alias("days_since_cart"))
    sold_now = F.col("sold") & (F.col("days_since_cart") == F.col("length"))
    ages = each.groupBy("days_since_cart").agg(F.sum("n").alias("n_open"), F.sum(F.when(sold_now, F.col("n")).otherwise(0)).alias("n_bought"))

    age = F.datediff(F.lit(day), F.element_at("carted", -1)).alias("days_since_cart")
    live = restrict_to_catalog(pairs.where("bought IS NULL").select("user_id", "item_id", age), catalog)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_open", "n_bought")]
    return live.join(F.broadcast(ages), "days_since_cart", "left").select(
        "user_id", "item_id", "days_since_cart", *counts, F.try_divide("n_bought", "n_open").alias("chance")
    )
