"""Tests for model accuracy on held-out players and for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.operators.models import player_types, returns
from playtally.plans.outlook import jobs
from playtally.sources.tables import read_events
from tests.support import (
    assert_same_records,
    make_event,
    create_df,
    install,
    select_sorted_tuples,
    collect_records,
    session,
    query_duckdb_records,
)

VARIANTS = [
    ("onboarding_length", variant, 1, 0.5, True, None, None)
    for variant in ("control", "brief")
]


def area_under_roc(predictions: pd.DataFrame) -> float:
    num_positives = predictions.returned.sum()
    ranks = predictions.p_return.rank()
    u_statistic = (
        ranks[predictions.returned].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(predictions) - num_positives))


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_early_return_model_generalizes_to_holdout(spark, large_dir):
    predictions = pd.DataFrame(
        collect_records(jobs.early_return_model(spark, large_dir))
    )
    holdout = predictions[predictions.held_out]
    assert len(holdout) >= 500
    assert area_under_roc(holdout) >= 0.75
    assert holdout.p_return.mean() == pytest.approx(holdout.returned.mean(), abs=0.05)


def test_all_eligible_players_are_scored(spark, messy_dir):
    predictions_df = jobs.early_return_model(spark, messy_dir)
    assert_same_records(
        collect_records(predictions_df.drop("p_return")),
        query_duckdb_records("weekly_return_labels", messy_dir),
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in select_sorted_tuples(predictions_df, "p_return")
    )


def test_predictions_ignore_duplicates_and_future_holdout_events(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    is_future_holdout = F.substring("user_id", -1, 1).isin("0", "5") & (
        F.col("days_since_install") > 0
    )
    masked_df = events_df.withColumn(
        "event_name", F.when(is_future_holdout, "hidden").otherwise(F.col("event_name"))
    )
    baseline_scores, masked_scores = (
        {
            (row.run_id, row.user_id): row.p_return
            for row in returns.early_return_model(df).collect()
        }
        for df in (events_df, masked_df.union(masked_df))
    )
    assert len(masked_scores) > 0.95 * len(baseline_scores)
    assert masked_scores == pytest.approx(
        {player: baseline_scores[player] for player in masked_scores}, abs=1e-3
    )


def test_uplift_model_is_calibrated_and_beats_constant_baseline(spark, large_dir):
    predictions = pd.DataFrame(collect_records(jobs.ab_uplift_model(spark, large_dir)))
    assert (
        predictions.groupby(["run_id", "user_id"]).size()
        == predictions.variant.nunique()
    ).all()
    assert (predictions[predictions.variant == "control"].uplift == 0).all()
    for _, rows in predictions[predictions.assigned].groupby("variant"):
        assert rows.p_return.mean() == pytest.approx(rows.returned.mean(), abs=0.02)
        assert log_loss(rows.returned, rows.p_return) <= 0.95 * log_loss(
            rows.returned, rows.returned.mean()
        )


def test_uplift_model_detects_opposite_effects_by_source(spark):
    rng, events = random.Random(5), []
    return_probabilities = {
        ("ads", "control"): 0.3,
        ("ads", "brief"): 0.6,
        ("organic", "control"): 0.6,
        ("organic", "brief"): 0.4,
    }
    for (source, variant), probability in return_probabilities.items():
        for user in [f"{source} {variant} {i}" for i in range(800)]:
            events.append(install(user, source, tests={"onboarding_length": variant}))
            events += [session(user, 1)] if rng.random() < probability else []
    predictions_df = returns.predict_uplift(
        create_df(spark, events), create_df(spark, VARIANTS, "ab_variants")
    )
    source = F.substring_index("user_id", " ", 1)
    uplift_df = (
        predictions_df.where("variant = 'brief'").select(source, "uplift").distinct()
    )
    assert uplift_df.count() == 2
    assert dict(uplift_df.collect()) == pytest.approx(
        {"ads": 0.3, "organic": -0.2}, abs=0.06
    )


def test_single_class_model_falls_back_to_smoothed_rate(spark):
    events_df = create_df(
        spark, [install(user, tests={"onboarding_length": "brief"}) for user in "ab"]
    )
    predictions_df = returns.predict_uplift(
        events_df, create_df(spark, VARIANTS[1:], "ab_variants")
    )
    assert (
        select_sorted_tuples(predictions_df, "p_return", "uplift") == [(0.25, None)] * 2
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_player_clusters_are_compact_and_ordered_by_engagement(request, spark, tables):
    players = pd.DataFrame(
        collect_records(
            jobs.player_type_clusters(spark, request.getfixturevalue(tables))
        )
    )
    log_features = np.log1p(players[list(player_types.FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(players.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == players.cluster_id).mean() >= 0.98
    assert (
        squared_distances[players.index, players.cluster_id].sum()
        <= 0.3 * (scaled_features**2).to_numpy().sum()
    )


def test_clustering_features_match_sql(spark, messy_dir):
    features_df = jobs.player_type_clusters(spark, messy_dir).drop("cluster_id")
    assert_same_records(
        collect_records(features_df),
        query_duckdb_records("player_behaviour", messy_dir),
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    sessions = [session(user) for user in "abc"]
    assert (
        select_sorted_tuples(
            player_types.cluster_players(create_df(spark, sessions)), "cluster_id"
        )
        == [(0,)] * 3
    )
    clusters_df = player_types.cluster_players(
        create_df(spark, [*sessions, make_event("gacha_summon", "c")])
    )
    assert select_sorted_tuples(clusters_df, "user_id", "cluster_id") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]
