"""Dataset builders for each dashboard. The first dataset returned is the dashboard's primary one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.events import is_purchase, is_session_start
from playtally.operators import (
    audience,
    funnels,
    monetization,
    retention,
    runs,
    traffic,
)
from playtally.operators.experiments import readouts
from playtally.operators.gameplay import progression
from playtally.operators.log import preaggregate_events, get_run_end_dates
from playtally.session import checkpoint_to_shared_folder


def retention_datasets(events: DataFrame) -> dict[str, DataFrame]:
    """Build the session activity, install and retention datasets."""
    return {
        "daily_sessions": audience.daily_sessions(events),
        "cohort_retention": retention.cohort_retention(events),
        "installs_by_source": traffic.installs_by_source(events),
        "retention_matrix": retention.retention_matrix(events),
    }


def monetization_datasets(events: DataFrame) -> dict[str, DataFrame]:
    """Build the revenue, conversion, product mix, VIP and LTV datasets.

    The event log is scanned once; only the snapshots from each run's last day are read again.
    """
    needs_daily_grain = is_session_start() | is_purchase()
    event_name = (
        F.when(needs_daily_grain, F.col("event_name")).otherwise("").alias("event_name")
    )
    preaggregated = checkpoint_to_shared_folder(
        preaggregate_events(
            events,
            event_name,
            F.when(needs_daily_grain, F.col("event_date")).alias("day"),
        )
    )
    return {
        "daily_revenue": monetization.compute_daily_revenue(preaggregated),
        "cohort_conversion": monetization.cohort_conversion(preaggregated),
        "product_mix": monetization.product_mix(preaggregated),
        "vip_distribution": monetization.vip_distribution(
            events, get_run_end_dates(preaggregated)
        ),
        "cohort_ltv": monetization.cohort_ltv(preaggregated),
    }


def experiment_datasets(events: DataFrame) -> dict[str, DataFrame]:
    """Build the per-variant summary and retention datasets for all experiments."""
    return {
        "variant_summary": readouts.summarize_variants(events),
        "ab_retention": readouts.compute_variant_retention(events),
    }


def funnel_datasets(events: DataFrame) -> dict[str, DataFrame]:
    """Build the install funnel, activity and acquisition datasets. Only stage wins are read twice."""
    preaggregated = checkpoint_to_shared_folder(
        preaggregate_events(events, "event_name", "platform", "country")
    )
    return {
        "install_funnel": funnels.build_install_funnel(preaggregated),
        "top_event_types": runs.top_event_types(preaggregated),
        "chapter_progress": progression.chapter_progress(events),
        "platform_country_mix": runs.platform_country_mix(preaggregated),
        "source_quality": traffic.source_quality(preaggregated),
        "retention_anomaly": retention.retention_anomaly(preaggregated),
    }


def run_comparison_datasets(events: DataFrame) -> dict[str, DataFrame]:
    """Build the overall and daily datasets for comparing the loaded runs."""
    return {
        "run_overview": runs.run_overview(events),
        "daily_active_users": audience.daily_active_users(events),
        "daily_sales": monetization.daily_sales(events),
    }


DASHBOARDS = {
    "retention": retention_datasets,
    "monetization": monetization_datasets,
    "experiments": experiment_datasets,
    "funnel": funnel_datasets,
    "runs": run_comparison_datasets,
}
