"""Jobs that refresh a dashboard's datasets and return its primary dataset."""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import health, runs
from playtally.operators.dashboards import DASHBOARDS
from playtally.operators.filters import EventFilter, compute_kpis_by_filter
from playtally.session import resolve_output_folder
from playtally.sources.datasets import publish_datasets
from playtally.sources.tables import DataDir, read_events

# The default selection for each dashboard filter control.
PRESETS = {
    "run": {"runs": ["baseline"]},
    "dates": {"first_date": date(2024, 1, 20), "last_date": date(2024, 3, 31)},
    "platform": {"platforms": ["android"]},
    "country": {"countries": ["US", "BR", "DE"]},
    "variant": {"variants": {"gacha_pity_display": "control"}},
    "source": {"sources": ["organic"]},
}


def _refresh_dashboard(
    spark: SparkSession, data_dir: DataDir, output: str | None, name: str
) -> DataFrame:
    datasets = DASHBOARDS[name](read_events(spark, data_dir))
    primary_df, *_ = publish_datasets(
        resolve_output_folder(spark, output) / f"{name}_dashboard", datasets
    ).values()
    return primary_df


def retention_dashboard(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Refresh the retention datasets and return daily users, sessions and session length."""
    return _refresh_dashboard(spark, data_dir, output, "retention")


def monetization_dashboard(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Refresh the monetization datasets and return daily revenue, payers, ARPDAU and ARPPU."""
    return _refresh_dashboard(spark, data_dir, output, "monetization")


def ab_tests_dashboard(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Refresh the experiment datasets and return a summary per test and variant."""
    return _refresh_dashboard(spark, data_dir, output, "experiments")


def funnel_dashboard(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Refresh the funnel and engagement datasets and return the funnel up to the first purchase."""
    return _refresh_dashboard(spark, data_dir, output, "funnel")


def run_comparison_dashboard(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Refresh the run comparison datasets and return size, retention and revenue per run."""
    return _refresh_dashboard(spark, data_dir, output, "runs")


def dashboard_filters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute KPIs with no filter, with each preset, and with all presets combined."""
    preset_filters = {
        name: EventFilter(**criteria) for name, criteria in PRESETS.items()
    }
    combined_filter = EventFilter(**ChainMap(*PRESETS.values()))
    events = read_events(spark, data_dir)
    return compute_kpis_by_filter(
        events, {"none": EventFilter(), **preset_filters, "combined": combined_filter}
    )


def scenario_deltas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each run's key metrics and their change from the baseline run."""
    return runs.compute_scenario_deltas(read_events(spark, data_dir))


def product_health_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each run's engagement, retention and payer mix with the healthy ranges."""
    return health.build_scorecard(read_events(spark, data_dir))
