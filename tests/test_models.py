"""Training, saving, loading, scoring and the refresh sweep of factor models."""

import numpy as np
import pytest

from basketcast.operators import  scoring
from basketcast.sources import models
from tests.fixtures import factor_df


def test_save_load_round_trip(spark, scratch):
    user = factor_df(spark, [(1, [1, 2]), (2, [3, 4])])
    product = factor_df(spark, [(7, [0.5, -1])])
    model = models.from_tables(user, product, 2, "category")
    models.save_model(model, f"{scratch}/m")
    back = models.load_model(spark, f"{scratch}/m")
    assert back.rank == 2 and back.product_kind == "category"
    assert sorted(map(tuple, back.user.collect())) == sorted(map(tuple, user.collect()))


def test_load_rejects_bad_rank_and_repeats(spark):
    bad_rank = models.from_tables(factor_df(spark, [(1, [1, 2, 3])]), factor_df(spark, [(7, [1, 1])]), 2, "item")
    with pytest.raises(Exception, match="rank"):
        bad_rank.user.collect()
    repeated = models.from_tables(factor_df(spark, [(1, [1, 2]), (1, [1, 2])]), factor_df(spark, [(7, [1, 1])]), 2, "item")
    with pytest.raises(Exception, match="twice"):
        repeated.user.collect()
    copies = models.from_tables(factor_df(spark, [(1, [1, 2]), (1, [1, 2])]), factor_df(spark, [(7, [1, 1])]), 2, "item", strict=False)
    assert copies.user.count() == 1
