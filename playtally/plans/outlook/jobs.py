"""Jobs for curve fitting, forecasting and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import acquisition, forecasts, retention
from playtally.operators.models import player_types, returns
from playtally.sources.tables import DataDir, read_events, read_table


def retention_power_law(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a power law to each run's retention curve and evaluate it at days 60, 90 and 180."""
    curve = retention.retention_curve(read_events(spark, data_dir))
    return forecasts.fit_retention_power_law(curve)


def ltv_horizon(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each cohort's lifetime value at day 30 and extrapolate it to day 60."""
    return forecasts.forecast_cohort_ltv(read_events(spark, data_dir))


def ltv_sensitivity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the sensitivity of 30-day lifetime value to retention changes of a few points."""
    return forecasts.compute_ltv_sensitivity(read_events(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast 60 days of revenue from existing players and planned installs."""
    install_plan = read_table(spark, data_dir, "install_plan")
    return forecasts.forecast_revenue(read_events(spark, data_dir), install_plan)


def monte_carlo_revenue(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Simulate the install plan's revenue range under uncertain install volume and value."""
    install_plan = read_table(spark, data_dir, "install_plan")
    return acquisition.monte_carlo_revenue(read_events(spark, data_dir), install_plan)


def ab_uplift_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each player's return probability under every onboarding variant."""
    ab_variants = read_table(spark, data_dir, "ab_variants")
    return returns.predict_uplift(read_events(spark, data_dir), ab_variants)


def early_return_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each player's probability of being active after a week from first-day features."""
    return returns.early_return_model(read_events(spark, data_dir))


def player_type_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster players into six behavioural types."""
    return player_types.cluster_players(read_events(spark, data_dir))
