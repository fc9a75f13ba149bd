"""Tests for the chart datasets that each dashboard writes alongside its main result."""

import pyarrow.parquet as pq
import pytest

from playtally.plans.dashboards import jobs
from playtally.sources.datasets import get_dataset_path
from tests.support import assert_same_records, query_duckdb_records

EXTRA_DATASETS = {
    jobs.retention_dashboard: [
        "cohort_retention",
        "installs_by_source",
        "retention_matrix",
    ],
    jobs.monetization_dashboard: [
        "cohort_conversion",
        "product_mix",
        "vip_distribution",
        "cohort_ltv",
    ],
    jobs.ab_tests_dashboard: ["ab_retention"],
    jobs.funnel_dashboard: [
        "top_event_types",
        "chapter_progress",
        "platform_country_mix",
        "source_quality",
        "retention_anomaly",
    ],
}


def read_dataset(folder, name: str) -> list[dict]:
    (dashboard_folder,) = folder.descendants(1)
    return pq.read_table(get_dataset_path(dashboard_folder, name)).to_pylist()


@pytest.mark.parametrize("refresh", EXTRA_DATASETS)
def test_datasets_match_reference_sql(spark, messy_dir, folder, refresh):
    refresh(spark, messy_dir, folder.path)
    for name in EXTRA_DATASETS[refresh]:
        assert_same_records(
            read_dataset(folder, name), query_duckdb_records(name, messy_dir)
        )


def test_run_comparison_daily_series_reflect_latest_refresh(
    spark, sample_dir, messy_dir, folder
):
    for data_dir in (sample_dir, messy_dir):
        jobs.run_comparison_dashboard(spark, data_dir, folder.path)
    daily_metrics = query_duckdb_records("monetization_dashboard", messy_dir)

    def select_nonzero_days(*metrics: str) -> list[dict]:
        columns = ("run_id", "event_date", *metrics)
        return [
            {name: row[name] for name in columns}
            for row in daily_metrics
            if row[metrics[-1]] > 0
        ]

    assert_same_records(
        read_dataset(folder, "daily_active_users"), select_nonzero_days("dau")
    )
    assert_same_records(
        read_dataset(folder, "daily_sales"),
        select_nonzero_days("revenue_usd", "paying_users"),
    )
