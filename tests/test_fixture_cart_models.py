"""Cart rule, backtest and the recommender on the 16-row log and fixed factors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcast.functions import dot, elements
from basketcast.operators import cart, events, scoring
from basketcast.sources.models import from_tables
from tests.fixtures import catalog_df, factor_df, log_df

D = dt.date


@pytest.fixture(scope="module")
def log(spark):
    return log_df(spark)


@pytest.fixture(scope="module")
def catalog(spark):
    return catalog_df(spark)


def pairs(df):
    return {(r["user_id"], r["item_id"]) for r in df.collect()}


def test_active_dates_and_window_starts(log):
    dates = events.active_dates(log).orderBy("idx").collect()
    assert len(dates) == 11 and dates[0]["event_date"] == D(2014, 11, 18) and dates[-1]["idx"] == 10
    starts = [r["window_start"] for r in events.window_starts(log).orderBy("window_start").collect()]
    assert starts == [D(2014, 11, 18), D(2014, 12, 12)]


def test_windows_and_union(log, catalog):
    starts = events.window_starts(log)
    rows = cart.cart_candidates_by_window(log, catalog, starts).collect()
    got = {}
    for r in rows:
        got.setdefault(r["window_start"], set()).add((r["user_id"], r["item_id"]))
    assert got == {D(2014, 11, 18): {(2, 12)}, D(2014, 12, 12): {(1, 10), (2, 12)}}
    assert pairs(cart.union_candidates(log, catalog, starts)) == {(1, 10), (2, 12)}


def test_live_rule_and_catalog(log, catalog):
    assert pairs(cart.cart_not_bought(log)) == {(2, 12), (2, 13)}
    assert pairs(cart.restrict_to_catalog(cart.cart_not_bought(log), catalog)) == {(2, 12)}


@pytest.fixture(scope="module")
def models(spark):
    users = factor_df(spark, [(1, [1, 0]), (2, [0, 1])])
    categories = factor_df(spark, [(100, [3, 1]), (200, [1, 2]), (300, [9, 9])])
    items = factor_df(spark, [(10, [2, 1]), (11, [4, 1]), (12, [1, 3]), (13, [1, 2]), (14, [5, 5])])
    return from_tables(users, categories, 2, "category"), from_tables(users, items, 2, "item")


def test_recommender_on_fixed_factors(log, catalog, models):
    category_model, item_model = models
    cat_scores = scoring.score_pairs(events.observed_pairs(log, "category_id"), category_model, "category_id")
    ranked = {r["user_id"]: r["categories"] for r in scoring.rank_user_categories(cat_scores).collect()}
    assert ranked == {1: [100], 2: [200, 100]}
    top = scoring.top_k_categories(cat_scores, 1)
    assert pairs(scoring.expand_to_items(top, catalog).select("user_id", "item_id")) == {(1, 10), (1, 11), (2, 12)}
    item_scores = scoring.score_pairs(events.observed_pairs(log, "item_id"), item_model, "item_id")
    means = {r["user_id"]: r["mean_score"] for r in scoring.user_mean_score(item_scores).collect()}
    assert means == {1: 3.0, 2: 2.0}
    recs = scoring.recommend_items(log, catalog, category_model, item_model, k=1, lift=1.2)
    assert pairs(recs) == {(1, 11), (2, 12)}


def test_candidates_are_scored_by_plain_columns_as_by_dot(spark):
    rows = [([0.1, 0.2, 0.3], [1.5, -2.5, 3.5]), ([0.1, 0.2], [1.0, 1.0, 1.0]), ([0.7, None, 0.1], [1.0, 1.0, 1.0])]
    both = spark.createDataFrame(rows, "u array<float>, v array<float>")
    split = both.select(dot("u", "v", 3).alias("dot"), *elements("u", 3, "_u"), *elements("v", 3, "_v"))
    found = split.select("dot", F.expr("_u0 * _v0 + _u1 * _v1 + _u2 * _v2").alias("score")).collect()
    assert [r["score"] for r in found] == [r["dot"] for r in found] and found[0]["dot"] is not None


def test_recommendations_tell_which_sets_they_are_in(spark, log, catalog, models):
    bought = spark.createDataFrame([(1, 11), (1, 11), (2, 11), (2, 99)], "user_id long, item_id long")
    recs = scoring.recommend_items(log, catalog, *models, k=1, marks={"bought": bought, "hit": bought.where("user_id = 2")})
    assert {tuple(r) for r in recs.collect()} == {(1, 11, True, False), (2, 12, False, False)}


def test_score_all_and_shortlist(spark, log, catalog, models):
    category_model, _ = models
    users = log.select("user_id")
    cats = catalog.select("category_id")
    grid = {(r["user_id"], r["category_id"]): r["score"] for r in scoring.score_all_categories(users, cats, category_model).collect()}
    assert grid == {(1, 100): 3.0, (1, 200): 1.0, (1, 300): 9.0, (2, 100): 1.0, (2, 200): 2.0, (2, 300): 9.0}
    observed = scoring.score_pairs(events.observed_pairs(log, "category_id"), category_model, "category_id")
    short = {r["user_id"]: r["categories"] for r in scoring.category_shortlist(users, cats, category_model, scoring.user_mean_score(observed)).collect()}
    # user 1: mean 3.0, bar 3.6 -> 300; user 2: mean 1.5, bar 1.8 -> 300, 200
    assert short == {1: [300], 2: [300, 200]}


def test_above_user_mean_is_strict(spark):
    scores = spark.createDataFrame([(1, 1, 1.2), (1, 2, 0.8), (2, 3, -1.0), (2, 4, -2.0)], "user_id long, item_id long, score double")
    means = scoring.user_mean_score(scores)
    kept = pairs(scoring.above_user_mean(scores, means, 1.2))
    # user 1: mean 1.0, bar 1.2 (strict) keeps nothing; user 2: mean -1.5, bar -1.8,
    # below the mean, keeps -1.0 but not -2.0
    assert kept == {(2, 3)}


def test_score_pairs_drops_missing_vectors(spark, log, models):
    _, item_model = models
    scored = scoring.score_pairs(events.observed_pairs(log, "item_id"), item_model, "item_id")
    assert {r["user_id"] for r in scored.collect()} == {1, 2}
