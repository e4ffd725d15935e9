"""The genuine-customer model scores every profile and beats chance on held-out labels."""

import os

from cxlens.plans.genuine import train_genuine_model
from cxlens.sources import Tables


def test_scores_every_home_profile_in_range(spark, sf001):
    t = Tables(spark, sf001)
    result = train_genuine_model(t)
    scores = result.scores.collect()
    codes = {r.code for r in t["customer_profiles"].where("global_entity_id = 'HOME_BD'")
             .select("code").distinct().collect()}
    assert {r.customer_code for r in scores} == codes
    assert len(scores) == len(codes)
    assert all(0.0 <= r.genuine_score <= 1.0 for r in scores)
    labelled = result.train_size + result.holdout_size
    assert 0.1 * labelled <= result.holdout_size <= 0.35 * labelled


def test_held_out_auc_at_larger_scale(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    result = train_genuine_model(t)
    assert result.holdout_size >= 50
    assert result.holdout_auc is not None and result.holdout_auc >= 0.65
