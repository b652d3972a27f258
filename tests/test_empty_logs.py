"""Jobs over a log without events, and over one of views only."""

import glob

import pytest
from basketcast.plans import cart, features
from tests.fixtures import catalog_df, log_df


@pytest.fixture
def tables(spark, scratch):
    """Writes the log's rows that meet a condition, and the catalog, into a folder of tables."""

    def write(condition: str) -> str:
        log_df(spark).where(condition).write.parquet(f"{scratch}/behavior_log.parquet")
        catalog_df(spark).write.parquet(f"{scratch}/item_catalog.parquet")
        return scratch

    return write


@pytest.mark.parametrize("condition", ["false", "behavior = 1"])
def test_nothing_is_predicted_without_carts(spark, tables, condition):
    predicted = cart.cart_rule_prediction(spark, tables(condition))
    assert predicted.columns == ["user_id", "item_id"] and predicted.isEmpty()


def test_audience_of_codes_that_occur(spark, tables):
    seen = features.behavior_audience(spark, tables("behavior = 1"))
    assert {tuple(r) for r in seen.collect()} == {(1, "user", 1, 1), (1, "item", 10, 2), (1, "item", 11, 2)}


def test_no_audience_without_events(spark, tables):
    assert features.behavior_audience(spark, tables("false")).isEmpty()
