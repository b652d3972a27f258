"""Cut-off scores, and submissions of the saved purchase model."""

import datetime as dt
import random

import pytest
from basketcast.plans import models
from basketcast.sources import versioned


def test_submission_uses_the_saved_model(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    trained = {(r.user_id, r.item_id): (r.score, r.bought) for r in models.next_day_purchase_model(spark, tables_dir, f"{scratch}/m").collect()}
    before = versioned.current(spark, f"{scratch}/m/purchase_model")
    rows = models.submit_purchase_predictions(spark, tables_dir, f"{scratch}/m", f"{scratch}/out").collect()
    assert versioned.current(spark, f"{scratch}/m/purchase_model") == before

    judged = [r for r in rows if r.prediction_day == dt.date(2014, 12, 18)]
    following = [r for r in rows if r.prediction_day == dt.date(2014, 12, 19)]
    assert judged and len(following) >= len(judged) and len(judged) + len(following) == len(rows)
    for r in judged:
        score, bought = trained[r.user_id, r.item_id]
        assert r.score == pytest.approx(score, abs=1e-9) and r.bought == bought
    assert all(r.bought is None and 0 <= r.score <= 1 for r in following)
    cut = min((r.score for r in judged if r.submitted), default=2.0)
    assert (cut == 2.0) == (not any(r.bought for r in judged))
    assert all(r.submitted == (r.score >= cut) for r in rows)
    written = versioned.read(spark, f"{scratch}/out/submission").collect()
    assert {(r.user_id, r.item_id) for r in written} == {(r.user_id, r.item_id) for r in following if r.submitted}
