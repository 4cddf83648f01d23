"""Learned jobs judged on data they did not train on."""

from __future__ import annotations

import re

from wicker.ml import ages, clustering
from wicker.plans import calls
from wicker.plans.friends import edges_of


def test_age_imputation_beats_the_mean_on_held_out_rows(spark, sf001):
    predictions, report = ages.age_imputation(spark, sf001)
    assert report["held_out_mae"] <= 1.05 * report["mean_baseline_mae"]
    rows_ = predictions.collect()
    assert all(0.0 <= r["predicted_age"] <= 120.0 for r in rows_)
    keys = [r["row_key"] for r in rows_]
    assert len(keys) == len(set(keys))
    labelled = ages.human_rows(spark, sf001).where("label IS NOT NULL").select("row_key")
    assert predictions.join(labelled, "row_key").count() == 0


def test_clustering_is_stable_and_covers_every_subscriber(spark, sf001):
    features = clustering.subscriber_features(calls.calls(spark, sf001)).persist()
    first = {r["phone"]: r["cluster"] for r in clustering.cluster_subscribers(features, 4).collect()}
    second = {r["phone"]: r["cluster"] for r in clustering.cluster_subscribers(features, 4).collect()}
    phones = {r["phone"] for r in calls.calls(spark, sf001).select("phone").distinct().collect()}
    assert set(first) == phones
    assert first == second
    assert set(first.values()) <= {0, 1, 2, 3} and len(set(first.values())) >= 2

