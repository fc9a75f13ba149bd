"""Jobs for audience, retention and funnel analysis."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audience, funnels, retention, runs
from playtally.sources.tables import DataDir, read_events


def cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute day 1, 7, 14 and 30 retention for each install cohort."""
    return retention.cohort_retention(read_events(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a matrix of active users by cohort and exact day since install, from 0 to 30."""
    return retention.retention_matrix(read_events(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of players active on each day since install, among those observed that long."""
    return retention.retention_curve(read_events(spark, data_dir))


def retention_anomaly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all cohorts, flagging large ones with abnormally low day 1 retention."""
    return retention.retention_anomaly(read_events(spark, data_dir))


def rolling_audience(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and stickiness."""
    return audience.rolling_audience(read_events(spark, data_dir))


def churn_labels(
    spark: SparkSession, data_dir: DataDir, max_idle_days: int = audience.MAX_IDLE_DAYS
) -> DataFrame:
    """Label each player as churned if inactive beyond ``max_idle_days`` (two weeks by default)."""
    return audience.churn_labels(read_events(spark, data_dir), max_idle_days)


def session_hour_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare session starts by time of day with the expected distribution."""
    return audience.session_hour_profile(read_events(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the new-player funnel by platform and by traffic source."""
    return funnels.build_funnel_by_segment(read_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the new-player funnel in strict time order, with the elapsed time between steps."""
    return funnels.ordered_funnel(read_events(spark, data_dir))


def tutorial_steps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count players and skips at each tutorial step."""
    return funnels.summarize_tutorial_steps(read_events(spark, data_dir))


def top_event_types(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the 20 most frequent event names per run."""
    return runs.top_event_types(read_events(spark, data_dir))


def platform_country_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute users, events and revenue per platform and for the top 20 countries by users."""
    return runs.platform_country_mix(read_events(spark, data_dir))


def cohort_day_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count users per cohort and exact day since install, up to day 30, in long format."""
    return retention.cohort_day_users(read_events(spark, data_dir))


def funnel_overview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the new-player funnel in one row per run."""
    return funnels.funnel_overview(read_events(spark, data_dir))
