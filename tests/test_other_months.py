"""Jobs over the log of another month, given its dates, find what they find in the original one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcast import defaults
from basketcast.plans import cart, features, models

SHIFT = dt.timedelta(days=45)


@pytest.fixture(scope="module")
def months(spark, data_dir, tmp_path_factory):
    """The tables' folder, and one whose log lies 45 days later."""
    given, later = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("later"))
    log = spark.read.parquet(f"{given}/behavior_log.parquet")
    log.withColumn("ts", F.col("ts") + F.lit(SHIFT)).select(log.columns).write.parquet(f"{later}/behavior_log.parquet")
    spark.read.parquet(f"{given}/item_catalog.parquet").write.parquet(f"{later}/item_catalog.parquet")
    return given, later


TIERS = [(day + SHIFT, rate) for day, rate in defaults.DECAY_TIERS]


@pytest.mark.parametrize(
    "job, dates",
    [
        (cart.catalog_cart_not_bought, {"start": defaults.LIVE_START + SHIFT, "end": defaults.LIVE_END + SHIFT}),
        (cart.cart_rule_prediction, {"end": defaults.LIVE_END + SHIFT}),
        (cart.precision_recall, {"start": defaults.LIVE_START + SHIFT, "day": defaults.HOLDOUT_DAY + SHIFT}),
        (features.pair_features, {"as_of": defaults.AS_OF + SHIFT}),
        (features.user_features, {"as_of": defaults.AS_OF + SHIFT}),
        (models.user_category_ratings, {"tiers": TIERS}),
    ],
)
def test_same_result_with_other_dates(spark, months, job, dates):
    given, later = months
    expected, found = job(spark, given), job(spark, later, **dates)
    if job is models.user_category_ratings:  # sums of fractions depend on their order
        expected, found = (x.withColumn("rating", F.round("rating", 9)) for x in (expected, found))
    assert not expected.isEmpty()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
