"""Jobs that report on traffic source volume, quality, fraud and cost."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import acquisition, fraud, traffic
from playtally.sources.tables import DataDir, read_events, read_table


def installs_by_source(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count daily installs and returning users per source."""
    return traffic.installs_by_source(read_events(spark, data_dir))


def install_decay_fit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the decay rate of each run's daily installs."""
    run_settings = read_table(spark, data_dir, "run_settings")
    return traffic.fit_install_decay(read_events(spark, data_dir), run_settings)


def source_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute retention, conversion and revenue per source, and rank the sources."""
    return traffic.source_quality(read_events(spark, data_dir))


def unit_economics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute lifetime value, acquisition cost and return on spend per source."""
    channel_costs = read_table(spark, data_dir, "channel_costs")
    return traffic.unit_economics(read_events(spark, data_dir), channel_costs)


def fraud_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute player return rates and session length per source."""
    return fraud.build_fraud_profile(read_events(spark, data_dir))


def install_spikes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count daily installs per source and flag anomalous spikes."""
    run_settings = read_table(spark, data_dir, "run_settings")
    return fraud.detect_install_spikes(read_events(spark, data_dir), run_settings)


def suspected_bots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every installed player with a flag for bot-like behaviour."""
    return fraud.flag_suspected_bots(read_events(spark, data_dir))


def clean_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute key metrics with and without install batches suspected of fraud."""
    batches = fraud.summarize_install_batches(read_events(spark, data_dir))
    return fraud.compute_clean_metrics(batches)


def fraud_cost(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the acquisition cost and revenue of each install batch suspected of fraud."""
    channel_costs = read_table(spark, data_dir, "channel_costs")
    batches = fraud.summarize_install_batches(read_events(spark, data_dir))
    return fraud.compute_fraud_cost(batches, channel_costs)


def acquisition_budget_plan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reallocate the install plan's budget across channels by forecast value, cost and fraud."""
    channel_costs = read_table(spark, data_dir, "channel_costs")
    install_plan = read_table(spark, data_dir, "install_plan")
    channel_values = acquisition.channel_value(read_events(spark, data_dir))
    return acquisition.budget_plan(channel_values, channel_costs, install_plan)


def cohort_source_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute day 1, 7 and 30 retention per source and daily install cohort."""
    return traffic.cohort_source_retention(read_events(spark, data_dir))


def channel_payback(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each source's acquisition cost payback period, in days since install."""
    channel_costs = read_table(spark, data_dir, "channel_costs")
    return acquisition.channel_payback(read_events(spark, data_dir), channel_costs)


def bot_share_by_source(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share and acquisition cost of suspected bot installs per source."""
    channel_costs = read_table(spark, data_dir, "channel_costs")
    return fraud.compute_bot_share(
        fraud.flag_suspected_bots(read_events(spark, data_dir)), channel_costs
    )
