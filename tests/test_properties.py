"""Laws of the feature and cart operators: order, partitioning and repeats."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.operators import cart, features
from tests.fixtures import LOG_ROWS, catalog_df, log_df


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def log(spark):
    return log_df(spark)


def test_partitioning_does_not_matter(spark):
    for op in (features.pair_features, features.user_features, features.item_features):
        assert rows_of(op(log_df(spark, partitions=1))) == rows_of(op(log_df(spark, list(reversed(LOG_ROWS)), partitions=5)))


def test_repeating_every_row(spark, log):
    doubled = log_df(spark, LOG_ROWS + LOG_ROWS)
    assert rows_of(features.user_features(doubled)) == rows_of(features.user_features(log))
    assert rows_of(features.item_features(doubled)) == rows_of(features.item_features(log))
    assert rows_of(cart.cart_not_bought(doubled)) == rows_of(cart.cart_not_bought(log))
    once = {(r[0], r[1]): r[2:] for r in features.pair_behavior_counts(log).collect()}
    twice = {(r[0], r[1]): r[2:] for r in features.pair_behavior_counts(doubled).collect()}
    assert twice == {k: tuple(2 * x for x in v) for k, v in once.items()}


def test_pair_counts_sum_to_user_totals(log):
    pairs = features.pair_behavior_counts(log).groupBy("user_id").sum("n_b1", "n_b2", "n_b3", "n_b4")
    assert rows_of(pairs) == rows_of(features.user_event_totals(log))


def test_catalog_repeats_do_not_multiply(spark, log):
    catalog = catalog_df(spark)
    doubled = catalog.unionByName(catalog)
    base = cart.restrict_to_catalog(cart.cart_not_bought(log), catalog)
    assert rows_of(cart.restrict_to_catalog(cart.cart_not_bought(log), doubled)) == rows_of(base)


row = st.tuples(
    st.integers(1, 3), st.integers(10, 13), st.integers(1, 4), st.none(), st.integers(100, 101),
    st.sampled_from(["2014-11-18 00", "2014-11-18 09", "2014-12-07 12", "2014-12-08 00", "2014-12-18 23"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=25))
def test_events_after_first_buy_matches_a_sort(spark, rows):
    got = {(r["user_id"], r["item_id"]): r["events_after_first_buy"] for r in features.pair_events_after_first_buy(log_df(spark, rows, 2)).collect()}
    for key in got:
        ordered = sorted((t, b) for u, i, b, _, _, t in rows if (u, i) == key)
        first = next((n for n, (_, b) in enumerate(ordered) if b == 4), None)
        assert got[key] == (0 if first is None else len(ordered) - first - 1)


hours = st.sampled_from(
    ["2014-11-18 00", "2014-11-18 05", "2014-11-25 00", "2014-11-25 13", "2014-12-02 00", "2014-12-09 07", "2014-12-17 23", "2014-12-18 00", "2014-12-18 09", "2014-12-19 00"]
)
cart_row = st.tuples(st.integers(1, 3), st.integers(10, 12), st.sampled_from([1, 3, 4]), st.none(), st.just(100), hours)
