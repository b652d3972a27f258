"""Behavioural feature tables per user-item pair, per user and per item.

Plan shape, chosen for skewed logs (one crawler-like user may hold a large
share of all rows, and a few items are popular everywhere):

1. ``dedupe_events`` groups by ``(user, item, behavior, hour)`` with map-side
   partial aggregation. The four-column key spreads every hot user and item
   over its items and hours, so no task receives a hot key's raw rows.
2. Everything else rolls up from those distinct events. A roll-up groups
   first by ``(key, behavior, hour)`` and then by ``key``; both steps are
   partially aggregated, so each map task sends at most one row per group and
   a hot key costs no more than a cold one.
3. Pair features group distinct events by pair. A pair has at most one row
   per behaviour and hour, so the per-pair window that finds the first buy
   holds a bounded number of rows. Tables of pairs alone start from
   ``by_pair``, one shuffle that serves every later step of a pair.

Pair features count raw rows (``n_events``); user and item features count
distinct events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast import defaults
from basketcast.defaults import BEHAVIORS, BUY
from basketcast.functions import count_where, date_literal, ratio_2dp, ratio_2dp_or, sum_where, ts_literal
from basketcast.operators.events import dedupe_events



def _n(b: int) -> str:
    return f"n_b{b}"


def _p(b: int) -> str:
    return f"periods_b{b}"


def _flags(n_col_of) -> list[Column]:
    return [(F.col(n_col_of(b)) > 0).alias(f"has_b{b}") for b in BEHAVIORS] + [
        (F.col(n_col_of(BUY)) >= 2).alias("repeat_buy")
    ]


def _recency(as_of: dt.date) -> list[Column]:
    a = date_literal(as_of)
    first, last, first_buy = F.to_date("_first"), F.to_date("_last"), F.to_date("_first_buy")
    return [
        F.datediff(a, first).alias("days_since_first"),
        F.datediff(a, last).alias("days_since_last"),
        F.coalesce(F.datediff(a, first_buy), F.lit(0)).alias("days_since_first_buy"),
        F.datediff(last, first).alias("span_days"),
    ]


def _conversion(n_total: str) -> list[Column]:
    return [
        ratio_2dp(_n(BUY), n_total).alias("buy_rate"),
        ratio_2dp(_p(BUY), n_total).alias("buy_period_rate"),
    ]


def _intensity() -> list[Column]:
    return [ratio_2dp_or(_n(b), _p(b)).alias(f"intensity_b{b}") for b in BEHAVIORS]


def by_pair(log: DataFrame) -> DataFrame:
    """The log's user, item, behaviour and time, with all rows of a pair in one partition.

    Distinct events, first buys and sums of pairs then need no further shuffle, and no task
    has to hold the distinct events of a whole file split. Rows take little room in a shuffle
    and much more in memory, so the session's number of partitions is kept whatever their size.
    """
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return log.select("user_id", "item_id", "behavior", "ts").repartition(n, "user_id", "item_id")


# --------------------------------------------------------------------------
# Per (user, item): raw counts.


def pair_behavior_counts(log: DataFrame) -> DataFrame:
    """Raw event count per behaviour for each pair; one partially aggregated shuffle."""
    return log.groupBy("user_id", "item_id").agg(*[count_where(F.col("behavior") == b).alias(_n(b)) for b in BEHAVIORS])


PERIODS = ("hour", "day")


def _check_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")


def _pair_periods(period: str) -> list[Column]:
    """Distinct active periods per behaviour over a pair's distinct events.

    A distinct event is one behaviour in one hour, so hours are counted as
    rows; days are counted as the set of dates, at most the span in days.
    """
    if period == "hour":
        return [count_where(F.col("behavior") == b).alias(_p(b)) for b in BEHAVIORS]
    return [
        F.size(F.collect_set(F.when(F.col("behavior") == b, F.to_date("ts")))).cast("long").alias(_p(b))
        for b in BEHAVIORS
    ]


def _pair_rollup(log: DataFrame, with_after_buy: bool, period: str = "hour") -> DataFrame:
    return pair_rollup_from_events(dedupe_events(by_pair(log)), with_after_buy, period)


def pair_rollup_from_events(
    d: DataFrame, with_after_buy: bool, period: str = "hour", within: Sequence[str] = ()
) -> DataFrame:
    """Pair-level aggregates over distinct events ``d`` (the output of
    ``dedupe_events``), carrying raw counts through ``n_events``. A pair is
    summed by itself for each value of the columns ``within``."""
    _check_period(period)
    pair = [*within, "user_id", "item_id"]
    aggs = [sum_where(F.col("behavior") == b, "n_events").alias(_n(b)) for b in BEHAVIORS]
    aggs += _pair_periods(period)
    aggs += [
        F.sum("n_events").cast("long").alias("_n"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.min(F.when(F.col("behavior") == BUY, F.col("ts"))).alias("_first_buy"),
    ]
    if with_after_buy:
        # Rows ordered by (ts, behavior): after the first buy come every row of a
        # later hour and the other copies of that buy; rows of its hour with a
        # lower code come before it.
        d = d.withColumn("_fb", F.min(F.when(F.col("behavior") == BUY, F.col("ts"))).over(Window.partitionBy(*pair)))
        later = F.when(F.col("ts") > F.col("_fb"), F.col("n_events"))
        copies = F.when((F.col("ts") == F.col("_fb")) & (F.col("behavior") == BUY), F.col("n_events") - 1)
        aggs.append(
            F.coalesce(F.sum(F.coalesce(later, copies)), F.lit(0)).cast("long").alias("events_after_first_buy")
        )
    return d.groupBy(*pair).agg(*aggs)


def pair_active_periods(log: DataFrame, period: str = "hour") -> DataFrame:
    """Distinct hours (or days, with ``period='day'``) per behaviour for each pair."""
    _check_period(period)
    d = dedupe_events(log)
    return d.groupBy("user_id", "item_id").agg(*_pair_periods(period))


def pair_events_after_first_buy(log: DataFrame) -> DataFrame:
    r = _pair_rollup(log, with_after_buy=True)
    return r.select("user_id", "item_id", "events_after_first_buy")


def pair_conversion(log: DataFrame) -> DataFrame:
    """``buy_rate = n_b4 / n`` and ``buy_period_rate = periods_b4 / n`` over raw rows."""
    is_buy = F.col("behavior") == BUY
    hours = by_pair(log).groupBy("user_id", "item_id", is_buy.alias("_buy"), F.when(is_buy, F.col("ts")).alias("_hour"))
    r = hours.agg(F.count(F.lit(1)).alias("_rows")).groupBy("user_id", "item_id").agg(
        F.sum("_rows").alias("_n"), sum_where(F.col("_buy"), "_rows").alias(_n(BUY)), count_where(F.col("_buy")).alias(_p(BUY))
    )
    return r.select("user_id", "item_id", *_conversion("_n"))


def pair_flags(log: DataFrame) -> DataFrame:
    c = pair_behavior_counts(log)
    return c.select("user_id", "item_id", *_flags(_n))


def pair_recency(log: DataFrame, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    r = log.groupBy("user_id", "item_id").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.min(F.when(F.col("behavior") == BUY, F.col("ts"))).alias("_first_buy"),
    )
    return r.select("user_id", "item_id", *_recency(as_of))


def user_event_totals(log: DataFrame) -> DataFrame:
    """Raw event count per behaviour for each user over all items."""
    return log.groupBy("user_id").agg(*[count_where(F.col("behavior") == b).alias(f"user_n_b{b}") for b in BEHAVIORS])


def user_totals_from_events(d: DataFrame) -> DataFrame:
    """:func:`user_event_totals` from distinct events, summing their ``n_events``."""
    return d.groupBy("user_id").agg(*[sum_where(F.col("behavior") == b, "n_events").alias(f"user_n_b{b}") for b in BEHAVIORS])


def with_cross_ratios(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``cross_bX = user_n_bX / n_bX`` (2 decimals), -1 when ``n_bX = 0``.

    ``totals`` are the users' raw counts, a partially aggregated roll-up of
    the same source computed on its own, so the pair table is not recomputed
    to derive them. Adaptive execution broadcasts them when they are measured
    to be small, and otherwise splits a hot user's pairs across tasks.
    """
    joined = pairs.join(totals, "user_id")
    cross = [ratio_2dp_or(f"user_n_b{b}", _n(b)).alias(f"cross_b{b}") for b in BEHAVIORS]
    return joined.select(*pairs.columns, *cross)


def pair_cross_ratios(log: DataFrame) -> DataFrame:
    c = pair_behavior_counts(log)
    return with_cross_ratios(c, user_event_totals(log)).select("user_id", "item_id", *[f"cross_b{b}" for b in BEHAVIORS])


PAIR_COLUMNS = (
    ["user_id", "item_id"]
    + [_n(b) for b in BEHAVIORS]
    + [_p(b) for b in BEHAVIORS]
    + ["events_after_first_buy", "buy_rate", "buy_period_rate"]
    + [f"has_b{b}" for b in BEHAVIORS]
    + ["repeat_buy", "days_since_first", "days_since_last", "days_since_first_buy", "span_days"]
)
CROSS_COLUMNS = [f"cross_b{b}" for b in BEHAVIORS]


def pair_features(
    log: DataFrame, as_of: dt.date = defaults.AS_OF, cross_ratios: bool = True, period: str = "hour"
) -> DataFrame:
    """The wide pair table: counts, active periods (hours by default), post-buy
    events, rates, flags, recency and, with ``cross_ratios``, the
    user-over-pair ratios."""
    totals = user_event_totals(log) if cross_ratios else None
    return pair_features_from_events(dedupe_events(log), as_of, cross_ratios, period, totals)


def pair_features_from_events(
    d: DataFrame,
    as_of: dt.date = defaults.AS_OF,
    cross_ratios: bool = True,
    period: str = "hour",
    totals: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """:func:`pair_features` from distinct events ``d`` already computed.

    ``totals`` (users' raw counts per behaviour) default to a roll-up of ``d``;
    pass them when a cheaper source is at hand, such as the raw log, whose
    per-user counts need no de-duplication shuffle. Without ``cross_ratios``, a pair
    has a row for each value of the columns ``within``, which come first.
    """
    r = pair_rollup_from_events(d, with_after_buy=True, period=period, within=within)
    wide = r.select(
        *within,
        "user_id",
        "item_id",
        *[_n(b) for b in BEHAVIORS],
        *[_p(b) for b in BEHAVIORS],
        "events_after_first_buy",
        *_conversion("_n"),
        *_flags(_n),
        *_recency(as_of),
    )
    if cross_ratios:
        totals = totals if totals is not None else user_totals_from_events(d)
        return with_cross_ratios(wide, totals).select(*PAIR_COLUMNS, *CROSS_COLUMNS)
    return wide.select(*within, *PAIR_COLUMNS)


def pair_feature_drift(
    log: DataFrame, starts: DataFrame, end: dt.datetime = defaults.LIVE_END, as_of: dt.date = defaults.AS_OF
) -> DataFrame:
    """Change of each pair's features from one look-back window to the next.

    Windows start at the ``window_start`` dates of ``starts`` and share ``end``. A row compares a
    pair in the window of ``window_start`` with the window before it: ``d_x`` is the later ``x``
    minus the earlier one. A pair without rows in the later window has 0 events there and no
    value of any other feature; a change from or to no value is null.

    Distinct events are found once and copied to each window they lie in (one for each week of
    the log at most), where the rows of their pair already are. Windows share their end, so a pair's
    windows follow each other without a gap, and its next one is the next row. So are a user's, whose
    totals are summed from days and joined last.
    """
    log = log.where(F.col("ts") <= ts_literal(end))
    following = F.lead("window_start").over(Window.orderBy("window_start"))
    windows = F.broadcast(starts.select("window_start", following.alias("next_start")))
    inside = dedupe_events(by_pair(log)).join(windows, F.col("ts") >= F.col("window_start").cast("timestamp_ntz"))
    found = pair_features_from_events(inside, as_of, cross_ratios=False, within=["window_start", "next_start"])

    counts = [_n(b) for b in BEHAVIORS] + [_p(b) for b in BEHAVIORS] + ["events_after_first_buy"]
    values = {c: F.col(c) for c in ("buy_rate", "buy_period_rate", "days_since_first", "span_days")}
    values["days_since_first_buy"] = F.when(F.col("has_b4"), F.col("days_since_first_buy"))
    found = found.select("window_start", "next_start", "user_id", "item_id", *counts, *[v.alias(c) for c, v in values.items()])
    of_pair = Window.partitionBy("user_id", "item_id").orderBy("window_start")
    changes = {c: F.coalesce(F.lead(c).over(of_pair), F.lit(0)) - F.col(c) for c in counts}
    changes |= {c: F.lead(c).over(of_pair) - F.col(c) for c in values}
    drift = found.select("*", *[change.alias(f"d_{c}") for c, change in changes.items()]).where(F.col("next_start").isNotNull())

    users = [f"user_n_b{b}" for b in BEHAVIORS]
    days = log.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        *[count_where(F.col("behavior") == b).alias(u) for b, u in zip(BEHAVIORS, users)]
    )
    totals = days.join(windows, F.col("day") >= F.col("window_start")).groupBy("user_id", "window_start").agg(
        *[F.sum(u).alias(u) for u in users]
    )
    of_user = Window.partitionBy("user_id").orderBy("window_start")
    totals = totals.select("*", *[F.lead(u).over(of_user).alias(f"next_{u}") for u in users])
    for b, u in zip(BEHAVIORS, users):
        n, next_n = F.col(_n(b)), F.col(_n(b)) + F.col(f"d_{_n(b)}")
        changes[f"cross_b{b}"] = F.when(next_n > 0, ratio_2dp(f"next_{u}", next_n)) - F.when(n > 0, ratio_2dp(u, n))
    cross = [changes[c].alias(f"d_{c}") for c in CROSS_COLUMNS]
    columns = [f"d_{c}" for c in PAIR_COLUMNS if c in changes]
    return drift.join(totals, ["user_id", "window_start"]).select(
        F.col("next_start").alias("window_start"), "user_id", "item_id", *columns, *cross
    )


def next_day_training_table(log: DataFrame) -> DataFrame:
    """Each pair's features at the end of every day it was active, and ``bought_next_day``.

    Features are those of :func:`pair_features` as of ``day`` over the rows up to its end, user totals
    included; ``days_since_last`` and ``span_days`` say nothing new on an active day and are left out.
    ``bought_next_day`` is null on the latest day of the log, when the next one is unknown.

    Events are summed per pair and day once, and running sums over a pair's days, or a user's, give
    every day's features: the cost grows with the active days, not with their square.
    """
    pair, of_pair = ["user_id", "item_id"], Window.partitionBy("user_id", "item_id")
    is_buy = F.col("behavior") == BUY
    events = dedupe_events(by_pair(log)).withColumn("_fb", F.min(F.when(is_buy, F.col("ts"))).over(of_pair))
    # What follows the first buy: every row of a later hour and the other copies of that buy.
    copies = F.when((F.col("ts") == F.col("_fb")) & is_buy, F.col("n_events") - 1)
    after = F.coalesce(F.when(F.col("ts") > F.col("_fb"), F.col("n_events")), copies, F.lit(0))
    daily = events.groupBy(*pair, F.to_date("ts").alias("day")).agg(
        *[sum_where(F.col("behavior") == b, "n_events").alias(_n(b)) for b in BEHAVIORS],
        *[count_where(F.col("behavior") == b).alias(_p(b)) for b in BEHAVIORS],
        F.sum(after).alias("events_after_first_buy"),
        F.sum("n_events").alias("_n"),
        F.to_date(F.min("_fb")).alias("_bought"),
    )
    by_day = of_pair.orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [_n(b) for b in BEHAVIORS] + [_p(b) for b in BEHAVIORS] + ["events_after_first_buy", "_n"]
    next_day = F.struct("day", (F.col(_n(BUY)) > 0).alias("buy"))
    running = daily.select(
        *pair,
        "day",
        *[F.sum(c).over(so_far).alias(c) for c in sums],
        F.datediff("day", F.min("day").over(so_far)).alias("days_since_first"),
        F.greatest(F.coalesce(F.datediff("day", "_bought"), F.lit(0)), F.lit(0)).alias("days_since_first_buy"),
        F.lead(next_day).over(by_day).alias("_next"),
    )
    of_user = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = log.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        *[count_where(F.col("behavior") == b).alias(f"user_n_b{b}") for b in BEHAVIORS]
    )
    totals = totals.select("user_id", "day", *[F.sum(f"user_n_b{b}").over(of_user).alias(f"user_n_b{b}") for b in BEHAVIORS])
    latest = log.agg(F.to_date(F.max("ts")).alias("_latest"))  # one row
    bought = F.coalesce((F.col("_next.day") == F.date_add("day", 1)) & F.col("_next.buy"), F.lit(False))
    known = running.join(totals, ["user_id", "day"]).join(F.broadcast(latest), F.lit(True))
    columns = [c for c in PAIR_COLUMNS if c not in ("days_since_last", "span_days")]
    return known.select(
        "*",
        *_conversion("_n"),
        *_flags(_n),
        *[ratio_2dp_or(f"user_n_b{b}", _n(b)).alias(f"cross_b{b}") for b in BEHAVIORS],
        F.when(F.col("day") < F.col("_latest"), bought).alias("bought_next_day"),
    ).select("day", *columns, *CROSS_COLUMNS, "bought_next_day")


# --------------------------------------------------------------------------
# Per user and per item, over distinct events.


def distinct_event_rollup(log: DataFrame, key: str, period: str = "hour") -> DataFrame:
    """Per ``key``: distinct-event counts and distinct hours per behaviour, the
    total, and first, last and first-buy times.

    Distinct events come from one shuffle on the four-column event key; the
    ``(key, behavior, hour)`` and ``key`` levels are partial aggregates.
    """
    return rollup_from_events(dedupe_events(log), key, period)


def rollup_from_events(d: DataFrame, key: str, period: str = "hour") -> DataFrame:
    """:func:`distinct_event_rollup` from distinct events ``d`` already computed.

    ``period`` is the time bucket whose distinct values are counted as active
    periods: ``'hour'`` (the event time itself) or ``'day'``.
    """
    _check_period(period)
    bucket = F.col("ts") if period == "hour" else F.to_date("ts")
    buckets = d.groupBy(key, "behavior", bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_events"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi")
    )
    return buckets.groupBy(key).agg(
        *[sum_where(F.col("behavior") == b, "_events").alias(_n(b)) for b in BEHAVIORS],
        *[count_where(F.col("behavior") == b).alias(_p(b)) for b in BEHAVIORS],
        F.sum("_events").cast("long").alias("_n"),
        F.min("_lo").alias("_first"),
        F.max("_hi").alias("_last"),
        F.min(F.when(F.col("behavior") == BUY, F.col("_lo"))).alias("_first_buy"),
    )


def _counts_only(log: DataFrame, key: str) -> DataFrame:
    d = dedupe_events(log)
    return d.groupBy(key).agg(*[count_where(F.col("behavior") == b).alias(_n(b)) for b in BEHAVIORS])


def user_behavior_counts(log: DataFrame) -> DataFrame:
    """Distinct ``(item, hour)`` events per behaviour for each user."""
    return _counts_only(log, "user_id")


def item_behavior_counts(log: DataFrame) -> DataFrame:
    """Distinct ``(user, hour)`` events per behaviour for each item."""
    return _counts_only(log, "item_id")


def _intensity_table(log: DataFrame, key: str, period: str) -> DataFrame:
    r = distinct_event_rollup(log, key, period)
    return r.select(key, *[_p(b) for b in BEHAVIORS], *_intensity())


def user_intensity(log: DataFrame, period: str = "hour") -> DataFrame:
    """Distinct events per active period (hour by default) for each user and behaviour."""
    return _intensity_table(log, "user_id", period)


def item_intensity(log: DataFrame, period: str = "hour") -> DataFrame:
    """Distinct events per active period (hour by default) for each item and behaviour."""
    return _intensity_table(log, "item_id", period)


def user_conversion(log: DataFrame) -> DataFrame:
    return distinct_event_rollup(log, "user_id").select("user_id", *_conversion("_n"))


def item_conversion(log: DataFrame) -> DataFrame:
    return distinct_event_rollup(log, "item_id").select("item_id", *_conversion("_n"))


def user_flags(log: DataFrame) -> DataFrame:
    return _counts_only(log, "user_id").select("user_id", *_flags(_n))


def item_flags(log: DataFrame) -> DataFrame:
    return _counts_only(log, "item_id").select("item_id", *_flags(_n))


def user_recency(log: DataFrame, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    r = log.groupBy("user_id").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.min(F.when(F.col("behavior") == BUY, F.col("ts"))).alias("_first_buy"),
    )
    return r.select("user_id", *_recency(as_of))


def item_buyer_count(log: DataFrame) -> DataFrame:
    """Distinct buyers per logged item when at least two, otherwise -1.

    Distinct ``(item, buyer)`` pairs first (partially aggregated), then a
    partially aggregated count per item; items without buys get -1 through
    the left join from all logged items.
    """
    items = log.select("item_id").distinct()
    buyers = (
        log.where(F.col("behavior") == BUY).select("item_id", "user_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("_b"))
    )
    joined = items.join(buyers, "item_id", "left")
    return joined.select(
        "item_id", F.when(F.col("_b") >= 2, F.col("_b")).otherwise(F.lit(-1)).cast("long").alias("buyer_count")
    )


USER_COLUMNS = (
    ["user_id"]
    + [_n(b) for b in BEHAVIORS]
    + [_p(b) for b in BEHAVIORS]
    + [f"intensity_b{b}" for b in BEHAVIORS]
    + ["buy_rate", "buy_period_rate"]
    + [f"has_b{b}" for b in BEHAVIORS]
    + ["repeat_buy", "days_since_first", "days_since_last", "days_since_first_buy", "span_days"]
)

ITEM_COLUMNS = (
    ["item_id"]
    + [_n(b) for b in BEHAVIORS]
    + [_p(b) for b in BEHAVIORS]
    + [f"intensity_b{b}" for b in BEHAVIORS]
    + ["buy_rate", "buy_period_rate"]
    + [f"has_b{b}" for b in BEHAVIORS]
    + ["repeat_buy", "buyer_count"]
)


def user_features(log: DataFrame, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """The wide user table: distinct-event counts, hours, intensity, rates, flags, recency."""
    return user_features_from_events(dedupe_events(log), as_of)


def user_features_from_events(d: DataFrame, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """:func:`user_features` from distinct events ``d`` already computed."""
    r = rollup_from_events(d, "user_id")
    return r.select(
        "user_id",
        *[_n(b) for b in BEHAVIORS],
        *[_p(b) for b in BEHAVIORS],
        *_intensity(),
        *_conversion("_n"),
        *_flags(_n),
        *_recency(as_of),
    )


def item_features(log: DataFrame) -> DataFrame:
    """The wide item table: distinct-event counts, hours, intensity, rates, flags
    and buyer count. It has no recency columns."""
    return item_features_from_events(dedupe_events(log), buys=log)


def item_features_from_events(d: DataFrame, buys: DataFrame | None = None) -> DataFrame:
    """:func:`item_features` from distinct events ``d`` already computed.

    Buyer counts come from the buy rows of ``buys`` (default ``d``); the raw
    log serves as well, and its buy rows need no de-duplication shuffle.
    """
    r = rollup_from_events(d, "item_id")
    wide = r.select(
        "item_id",
        *[_n(b) for b in BEHAVIORS],
        *[_p(b) for b in BEHAVIORS],
        *_intensity(),
        *_conversion("_n"),
        *_flags(_n),
    )
    buyers = (
        (d if buys is None else buys)
        .where(F.col("behavior") == BUY)
        .select("item_id", "user_id")
        .distinct()
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_b"))
    )
    joined = wide.join(buyers, "item_id", "left")
    return joined.select(
        *wide.columns, F.when(F.col("_b") >= 2, F.col("_b")).otherwise(F.lit(-1)).cast("long").alias("buyer_count")
    ).select(*ITEM_COLUMNS)


# --------------------------------------------------------------------------
# Per behaviour.


def behavior_audience(log: DataFrame) -> DataFrame:
    """Per behaviour code and kind ('user' or 'item'): every distinct id seen with
    it, and ``audience_size``, the number of such ids.

    Sizes come from a partially aggregated count over the distinct ids and are
    joined back by broadcast: there is one row per behaviour code and kind.
    """
    users = log.select("behavior", F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    items = log.select("behavior", F.lit("item").alias("kind"), F.col("item_id").alias("id")).distinct()
    ids = users.unionByName(items)
    sizes = ids.groupBy("behavior", "kind").agg(F.count(F.lit(1)).alias("audience_size"))
    return ids.join(F.broadcast(sizes), ["behavior", "kind"]).select("behavior", "kind", "id", "audience_size")


def _distinct_estimate(col: str, lg_nom_entries: int) -> Column:
    """Theta-sketch estimate of the distinct values of ``col``.

    A theta sketch keeps the smallest hashes it has seen, up to
    ``2 ** lg_nom_entries`` of them: below that many distinct values the
    estimate is exact, above it the relative error is about
    ``1 / sqrt(2 ** lg_nom_entries)`` (0.8% at 14). Sketches merge map-side, so
    a popular key costs one bounded sketch per map task, and repeats never
    change an estimate.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nom_entries)).cast("double")


def approx_behavior_audience(log: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct users and items per behaviour."""
    return log.groupBy("behavior").agg(
        _distinct_estimate("user_id", lg_nom_entries).alias("approx_users"),
        _distinct_estimate("item_id", lg_nom_entries).alias("approx_items"),
    )


def approx_item_reach(log: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct users per item over all behaviours."""
    return log.groupBy("item_id").agg(
        F.greatest(_distinct_estimate("user_id", lg_nom_entries), F.lit(1.0)).alias("approx_users")
    )
