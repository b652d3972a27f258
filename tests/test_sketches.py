"""Approximate distinct counts stay within 5% of the exact counts."""

import pytest
from pyspark.sql import functions as F

from basketcast.operators import features
from basketcast.plans.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_item_reach_within_five_percent(spark, data_dir, scale):
    log = Tables(spark, f"{data_dir}/{scale}").log()
    exact = log.groupBy("item_id").agg(F.count_distinct("user_id").alias("exact"))
    joined = features.approx_item_reach(log).join(exact, "item_id", "full_outer")
    bad = joined.where(
        F.col("approx_users").isNull() | F.col("exact").isNull() | (F.col("approx_users") < 1)
        | (F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_behavior_audience_within_five_percent(spark, data_dir, scale):
    log = Tables(spark, f"{data_dir}/{scale}").log()
    exact = log.groupBy("behavior").agg(F.count_distinct("user_id").alias("u"), F.count_distinct("item_id").alias("i"))
    rows = features.approx_behavior_audience(log).join(exact, "behavior").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r["approx_users"] - r["u"]) <= 0.05 * r["u"]
        assert abs(r["approx_items"] - r["i"]) <= 0.05 * r["i"]


def test_repeats_never_change_an_estimate(spark, data_dir):
    log = Tables(spark, f"{data_dir}/sf0.01").log()
    once = sorted(map(tuple, features.approx_item_reach(log).collect()))
    twice = sorted(map(tuple, features.approx_item_reach(log.unionByName(log)).collect()))
    assert once == twice
