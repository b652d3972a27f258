"""Plan shape: filters reach the scan, columns are pruned, no Python UDF in the hot path."""

import contextlib
import io

from basketcast.operators import cart, events, features, scoring
from basketcast.plans.tables import Tables


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    log = Tables(spark, f"{data_dir}/sf0.001").log()
    text = plan_text(events.filter_events(log).select("user_id"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "In(behavior, [3,4])" in pushed[0]
    assert "GreaterThanOrEqual(ts" in pushed[0] and "LessThanOrEqual(ts" in pushed[0]
    pruned = plan_text(features.pair_behavior_counts(log))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,behavior:int>" in pruned


def test_no_python_udf_outside_the_solver(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    log, catalog = t.log(), t.catalog()
    for df in (
        features.pair_features(log),
        features.user_features(log),
        features.item_features(log),
        cart.union_candidates(log, catalog, events.window_starts(log)),
        scoring.recommend_items(log, catalog, t.category_model(), t.item_model()),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_window_starts_are_broadcast(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    log = t.log()
    text = plan_text(cart.cart_candidates_by_window(log, t.catalog(), events.window_starts(log)))
    assert "BroadcastNestedLoopJoin" in text or "BroadcastExchange" in text
