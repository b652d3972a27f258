"""The jobs that train, save and use models, run end to end."""

import datetime as dt

import pytest
from basketcast.plans import models as jobs
from basketcast.plans.tables import Tables
from basketcast.sources import models, versioned
from tests.fixtures import factor_df


@pytest.fixture
def tables_dir(data_dir):
    return f"{data_dir}/sf0.001"


def saved(spark, folder):
    return models.load_model(spark, versioned.current(spark, folder)[0])


def test_every_recommendation_clears_the_bar(spark, tables_dir, scratch):
    recommended = {tuple(r) for r in jobs.train_and_recommend(spark, tables_dir, scratch).collect()}
    t = Tables(spark, tables_dir)
    model = saved(spark, f"{scratch}/item_model")
    users, items = ({r.id: r.features for r in side.collect()} for side in (model.user, model.product))

    def score(user, item):
        return sum(a * b for a, b in zip(users[user], items[item]))

    seen, touched = {}, {}
    for r in t.log().select("user_id", "item_id", "category_id").distinct().collect():
        seen.setdefault(r.user_id, set()).add(r.item_id)
        touched.setdefault(r.user_id, set()).add(r.category_id)
    listed = {(r.item_id, r.category_id) for r in t.catalog().collect() if r.item_id in items}
    expected, close = set(), set()
    for user, own in seen.items():  # no user of this log touched more categories than are kept
        assert len(touched[user]) <= 100
        bar = 1.2 * sum(score(user, i) for i in own) / len(own)
        for item, category in listed:
            if category in touched[user]:
                (close if abs(score(user, item) - bar) < 1e-6 else expected if score(user, item) > bar else set()).add((user, item))
    assert recommended - close == expected


def test_matrix_factorization_folders(spark, scratch):
    user, product = factor_df(spark, [(1, [0.1, 2]), (-5, [3, 4])]), factor_df(spark, [(7, [0.5, -1])])
    models.save_matrix_factorization(models.FactorModel(user, product, 2), f"{scratch}/m")
    back = models.load_matrix_factorization(spark, f"{scratch}/m", "item")
    assert back.rank == 2 and sorted(map(tuple, back.user.collect())) == sorted(map(tuple, user.collect()))
    with pytest.raises(Exception, match="beyond 32 bits"):
        models.save_matrix_factorization(models.FactorModel(factor_df(spark, [(2**31, [1, 2])]), product, 2), f"{scratch}/wide")
    spark.createDataFrame([('{"class": "other", "version": "1.0", "rank": 2}',)], "value string").write.text(f"{scratch}/x/metadata")
    with pytest.raises(ValueError, match="version 1.0"):
        models.load_matrix_factorization(spark, f"{scratch}/x", "item")
