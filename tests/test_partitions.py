"""Steps that must not meet in a few tasks, or be shuffled in a wide form, as logs grow."""

import numpy as np
import pytest

from basketcast.operators import associations, features
from basketcast.operators.events import window_starts
from basketcast.sources.models import FactorModel
from tests.fixtures import  log_df


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("table", "shuffles"),
    [(features.pair_conversion, 1), (features.pair_events_after_first_buy, 1)],
)
def test_pairs_are_shuffled_once(spark, table, shuffles):
    assert plan_of(table(log_df(spark).coalesce(1))).count("Exchange hashpartitioning") == shuffles


def test_training_table_shuffles_events_by_pair_alone(spark):
    plan = plan_of(features.next_day_training_table(log_df(spark)))
    assert "Exchange hashpartitioning(user_id" in plan and "behavior" not in "".join(
        line.split("Exchange hashpartitioning(")[1].split(")")[0] for line in plan.splitlines() if "Exchange hashp" in line
    )


def test_drift_does_not_shuffle_events_for_each_window(spark):
    log = log_df(spark)
    plan = plan_of(features.pair_feature_drift(log, window_starts(log)))
    keys = [line.split("Exchange hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashp" in line]
    assert not [k for k in keys if "item_id" in k and ("window_start" in k or "behavior" in k)]


def test_buyers_are_spread_however_few_their_purchases(spark):
    found = associations.category_associations(log_df(spark))
    assert "REPARTITION_BY_NUM" in plan_of(found)
