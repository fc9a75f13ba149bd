"""Revenue and payer analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import funnels, lifetime, monetization, payers
from playtally.sources.tables import DataDir, read_events


def cohort_conversion(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the payer conversion rate of each install cohort."""
    return monetization.cohort_conversion(read_events(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate purchases, buyers and revenue per shop product."""
    return monetization.product_mix(read_events(spark, data_dir))


def vip_distribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count players per VIP level on each run's last day."""
    return monetization.vip_distribution(read_events(spark, data_dir))


def cohort_ltv(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute cumulative revenue per install, by cohort and days since install."""
    return monetization.cohort_ltv(read_events(spark, data_dir))


def revenue_channels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute daily purchase revenue and estimated ad revenue, with a rolling seven-day total."""
    return monetization.compute_revenue_by_channel(read_events(spark, data_dir))


def whale_concentration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the revenue share of the top 1%, 5% and 10% of payers."""
    return payers.whale_concentration(read_events(spark, data_dir))


def whale_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize spend, purchase frequency and products bought for the top 10% of payers."""
    return payers.whale_profile(read_events(spark, data_dir))


def payer_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute player and revenue shares per segment: non-payers, minnows, dolphins and whales."""
    return payers.segment_payers(read_events(spark, data_dir))


def first_purchase_lag(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count payers by time from install to first purchase."""
    return payers.compute_first_purchase_lag(read_events(spark, data_dir))


def payment_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the conversion funnel from opening the shop to completing a payment."""
    return funnels.build_payment_funnel(read_events(spark, data_dir))


def payment_failures(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count failed payments per product and reason, and the affected players who never converted."""
    return funnels.payment_failures(read_events(spark, data_dir))


def repeat_purchase_ladder(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute conversion to a first purchase, and from each purchase to the next."""
    return payers.repeat_purchase_ladder(read_events(spark, data_dir))


def ltv_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute cumulative revenue per install for each day since install, up to day 90.

    Each day includes only players who installed at least that many days earlier.
    """
    return lifetime.ltv_curve(read_events(spark, data_dir))
