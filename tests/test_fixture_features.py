"""Feature tables on the 16-row log against hand-computed values."""

import pytest

from basketcast.operators import events, features
from tests.fixtures import by_key, catalog_df, log_df

B = (1, 2, 3, 4)


@pytest.fixture(scope="module")
def log(spark):
    return log_df(spark)


def seq(row, prefix):
    return tuple(row[f"{prefix}{b}"] for b in B)


PAIRS = {
    (1, 10): dict(n=(3, 0, 2, 2), p=(2, 0, 2, 2), after=2, rates=(0.29, 0.29), repeat=True, rec=(30, 2, 20, 28), cross=(1.33, -1, 1.5, 1.5), rating=6.903193),
    (1, 11): dict(n=(1, 0, 1, 1), p=(1, 0, 1, 1), after=0, rates=(0.33, 0.33), repeat=False, rec=(30, 0, 0, 30), cross=(4, -1, 3, 3), rating=5.080798),
    (2, 10): dict(n=(0, 0, 1, 1), p=(0, 0, 1, 1), after=0, rates=(0.5, 0.5), repeat=False, rec=(10, 10, 10, 0), cross=(-1, -1, 3, 1), rating=5.0),
    (2, 12): dict(n=(0, 1, 1, 0), p=(0, 1, 1, 0), after=0, rates=(0, 0), repeat=False, rec=(17, 1, 0, 16), cross=(-1, 1, 3, -1), rating=3.551056),
    (2, 13): dict(n=(0, 0, 1, 0), p=(0, 0, 1, 0), after=0, rates=(0, 0), repeat=False, rec=(6, 6, 0, 0), cross=(-1, -1, 3, -1), rating=3.0),
    (3, 12): dict(n=(0, 0, 0, 1), p=(0, 0, 0, 1), after=0, rates=(1, 1), repeat=False, rec=(0, 0, 0, 0), cross=(-1, -1, -1, 1), rating=4.0),
}


def test_pair_features(log):
    got = by_key(features.pair_features(log), ["user_id", "item_id"])
    assert set(got) == set(PAIRS)
    for key, exp in PAIRS.items():
        row = got[key]
        assert seq(row, "n_b") == exp["n"]
        assert seq(row, "periods_b") == exp["p"]
        assert row["events_after_first_buy"] == exp["after"]
        assert (row["buy_rate"], row["buy_period_rate"]) == exp["rates"]
        assert row["repeat_buy"] is exp["repeat"]
        assert tuple(row[f"has_b{b}"] for b in B) == tuple(n > 0 for n in exp["n"])
        assert (row["days_since_first"], row["days_since_last"], row["days_since_first_buy"], row["span_days"]) == exp["rec"]
        assert seq(row, "cross_b") == exp["cross"]


def test_pair_column_families_agree_with_wide_table(log):
    wide = by_key(features.pair_features(log), ["user_id", "item_id"])
    for family in (
        features.pair_behavior_counts,
        features.pair_active_periods,
        features.pair_events_after_first_buy,
        features.pair_conversion,
        features.pair_flags,
        features.pair_recency,
        features.pair_cross_ratios,
    ):
        for key, row in by_key(family(log), ["user_id", "item_id"]).items():
            for col, value in row.items():
                assert wide[key][col] == value, (family.__name__, key, col)


def test_user_event_totals(log):
    got = by_key(features.user_event_totals(log), "user_id")
    assert seq(got[1], "user_n_b") == (4, 0, 3, 3)
    assert seq(got[2], "user_n_b") == (0, 1, 3, 1)
    assert seq(got[3], "user_n_b") == (0, 0, 0, 1)


USERS = {
    1: dict(n=(3, 0, 3, 3), p=(2, 0, 3, 3), i=(1.5, -1, 1, 1), rates=(0.33, 0.33), repeat=True, rec=(30, 0, 20, 30)),
    2: dict(n=(0, 1, 3, 1), p=(0, 1, 3, 1), i=(-1, 1, 1, 1), rates=(0.2, 0.2), repeat=False, rec=(17, 1, 10, 16)),
    3: dict(n=(0, 0, 0, 1), p=(0, 0, 0, 1), i=(-1, -1, -1, 1), rates=(1, 1), repeat=False, rec=(0, 0, 0, 0)),
}


def test_user_features(log):
    got = by_key(features.user_features(log), "user_id")
    assert set(got) == set(USERS)
    for user, exp in USERS.items():
        row = got[user]
        assert seq(row, "n_b") == exp["n"]
        assert seq(row, "periods_b") == exp["p"]
        assert seq(row, "intensity_b") == exp["i"]
        assert (row["buy_rate"], row["buy_period_rate"]) == exp["rates"]
        assert row["repeat_buy"] is exp["repeat"]
        assert (row["days_since_first"], row["days_since_last"], row["days_since_first_buy"], row["span_days"]) == exp["rec"]


ITEMS = {
    10: dict(n=(2, 0, 3, 3), p=(2, 0, 3, 3), i=(1, -1, 1, 1), rates=(0.38, 0.38), repeat=True, buyers=2),
    11: dict(n=(1, 0, 1, 1), p=(1, 0, 1, 1), i=(1, -1, 1, 1), rates=(0.33, 0.33), repeat=False, buyers=-1),
    12: dict(n=(0, 1, 1, 1), p=(0, 1, 1, 1), i=(-1, 1, 1, 1), rates=(0.33, 0.33), repeat=False, buyers=-1),
    13: dict(n=(0, 0, 1, 0), p=(0, 0, 1, 0), i=(-1, -1, 1, -1), rates=(0, 0), repeat=False, buyers=-1),
}


def test_item_features(log):
    got = by_key(features.item_features(log), "item_id")
    assert set(got) == set(ITEMS)
    for item, exp in ITEMS.items():
        row = got[item]
        assert seq(row, "n_b") == exp["n"]
        assert seq(row, "periods_b") == exp["p"]
        assert seq(row, "intensity_b") == exp["i"]
        assert (row["buy_rate"], row["buy_period_rate"]) == exp["rates"]
        assert row["repeat_buy"] is exp["repeat"]
        assert row["buyer_count"] == exp["buyers"]
    assert by_key(features.item_buyer_count(log), "item_id")[10]["buyer_count"] == 2


def test_rates_separate_with_two_more_buys(spark):
    from tests.fixtures import LOG_ROWS

    extra = LOG_ROWS + [(1, 10, 4, None, 100, "2014-11-28 08"), (3, 10, 4, None, 100, "2014-11-28 08")]
    log = log_df(spark, extra)
    pair = by_key(features.pair_features(log), ["user_id", "item_id"])[(1, 10)]
    assert (pair["buy_rate"], pair["buy_period_rate"]) == (0.38, 0.25)
    item = by_key(features.item_features(log), "item_id")[10]
    assert (item["buy_rate"], item["buy_period_rate"]) == (0.44, 0.33)
    assert item["intensity_b4"] == 1.33


def test_dedupe_and_keys(log, spark):
    d = events.dedupe_events(log)
    assert d.count() == 15
    assert d.agg({"n_events": "sum"}).first()[0] == 16
    assert events.observed_pairs(log, "item_id").count() == 6
    assert events.observed_pairs(log, "category_id").count() == 4
    assert by_key(events.distinct_users(log), "user_id")[1]["n_rows"] == 10
    cats = by_key(events.catalog_categories(catalog_df(spark)), "category_id")
    assert {c: r["n_items"] for c, r in cats.items()} == {100: 2, 200: 1, 300: 1}


def test_behavior_audience(log):
    rows = features.behavior_audience(log).collect()
    users_b3 = {r["id"] for r in rows if r["behavior"] == 3 and r["kind"] == "user"}
    assert users_b3 == {1, 2}
    sizes = {(r["behavior"], r["kind"]): r["audience_size"] for r in rows}
    assert sizes[(3, "item")] == 4 and sizes[(4, "user")] == 3 and sizes[(2, "user")] == 1


def test_day_periods(log):
    pair = by_key(features.pair_active_periods(log, period="day"), ["user_id", "item_id"])[(1, 10)]
    assert seq(pair, "periods_b") == (1, 0, 2, 2)
    user = by_key(features.user_intensity(log, period="day"), "user_id")[1]
    # user 1 viewed two items on 2014-11-18 (three distinct events over one day)
    assert seq(user, "periods_b") == (1, 0, 3, 3)
    assert user["intensity_b1"] == 3.0
    wide = by_key(features.pair_features(log, period="day"), ["user_id", "item_id"])[(1, 10)]
    assert seq(wide, "periods_b") == (1, 0, 2, 2)
    with pytest.raises(ValueError):
        features.pair_active_periods(log, period="week")


def test_shortlist_by_score(spark, log):
    from basketcast.operators import scoring
    from basketcast.sources.models import from_tables
    from tests.fixtures import factor_df

    users = factor_df(spark, [(1, [1, 0]), (2, [0, 1])])
    cats = factor_df(spark, [(100, [3, 1]), (200, [1, 2]), (300, [9, 9])])
    model = from_tables(users, cats, 2, "category")
    observed = scoring.score_pairs(log.select("user_id", "category_id").distinct(), model, "category_id")
    means = scoring.user_mean_score(observed)
    catalog = catalog_df(spark).select("category_id")
    by_id = {r["user_id"]: r["categories"] for r in scoring.category_shortlist(log.select("user_id"), catalog, model, means, k=1).collect()}
    by_score = {r["user_id"]: r["categories"] for r in scoring.category_shortlist(log.select("user_id"), catalog, model, means, k=2, order="score").collect()}
    assert by_id == {1: [300], 2: [300]}
    assert by_score == {1: [300], 2: [300, 200]}
