"""Behavioural clustering to infer player types, which the event log does not record."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.events import named, session_age
from playtally.operators.log import deduplicate_events
from playtally.schema import PLAYER_KEYS
from playtally.session import checkpoint_to_shared_folder, run_concurrently

COUNTED_EVENTS = {
    "sessions": "session_start",
    "stages": "stage_complete",
    "pulls": "gacha_summon",
    "ads": "ad_completed",
    "purchases": "iap_purchase",
}
FEATURE_COLUMNS = (*COUNTED_EVENTS, "active_days")
NUM_KMEANS_RUNS = 3


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Compute deduplicated event counts and active days for each player with at least one session."""
    feature_events = events.filter(named(*COUNTED_EVENTS.values()))
    return (
        deduplicate_events(
            feature_events, "user_id", "event_name", session_age().alias("age")
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            *[
                F.count_if(named(name)).alias(feature)
                for feature, name in COUNTED_EVENTS.items()
            ],
            F.count_distinct("age").alias("active_days"),
        )
        .filter(F.col("sessions") > 0)
    )


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several weighted k-means fits, as one may reach a poor local optimum."""
    estimators = [
        KMeans(k=num_clusters, seed=seed + offset, weightCol="count", maxIter=100)
        for offset in range(NUM_KMEANS_RUNS)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_players(
    events: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_id`` to the :func:`build_behaviour_features` output, ordered by increasing engagement.

    Counts are log-transformed and standardised so that no single feature or outlier account
    dominates. Many players have identical features and are clustered as one weighted point.
    """
    players = checkpoint_to_shared_folder(build_behaviour_features(events))
    log_features = [F.log1p(feature) for feature in FEATURE_COLUMNS]
    stddev_aggs = [
        F.when(F.min(column) < F.max(column), F.stddev_pop(column))
        for column in log_features
    ]
    means, stddevs = players.agg(
        F.array(*map(F.avg, log_features)), F.array(*stddev_aggs)
    ).first()
    scaled_features = [
        (column - mean) / stddev
        for column, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return players.withColumn("cluster_id", F.lit(0))

    features = {"features": array_to_vector(F.array(*scaled_features))}
    points = checkpoint_to_shared_folder(
        players.groupBy(*FEATURE_COLUMNS).count().sortWithinPartitions(*FEATURE_COLUMNS)
    )
    model = _fit_kmeans(points.withColumns(features), num_clusters, seed)
    engagement_scores = [center.sum() for center in model.clusterCenters()]
    clusters_by_engagement = sorted(
        range(len(engagement_scores)), key=engagement_scores.__getitem__
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_engagement), F.col("prediction")) - 1
    )
    return model.transform(players.withColumns(features)).select(
        *PLAYER_KEYS, *FEATURE_COLUMNS, cluster_id.cast("int").alias("cluster_id")
    )
