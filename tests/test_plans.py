"""Check the physical plan properties that jobs need to scale to a large event log."""

import inspect
import re
from datetime import date

import pytest

from playtally.operators import retention
from playtally.operators.dashboards import DASHBOARDS
from playtally.operators.filters import EventFilter
from playtally.plans.catalog import discover_jobs
from playtally.sources.event_table import EventTable
from playtally.sources.tables import read_events
from tests.support import setting

JOBS = discover_jobs()
MODELS = ("ab_uplift_model", "early_return_model", "player_type_clusters")
# These jobs return one row per entry of a broadcast settings table.
SETTINGS_DEPENDENT_JOBS = (
    "unit_economics",
    "promo_activity",
    "acquisition_budget_plan",
    "ab_uplift_model",
)
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that gets the physical plan of a job or DataFrame.

    Checkpointing truncates lineage, so it is disabled for everything except model jobs.
    """

    def get_physical_plan(job_or_df) -> str:
        if job_or_df not in MODELS:
            monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
        with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            (
                JOBS[job_or_df](spark, sample_dir)
                if isinstance(job_or_df, str)
                else job_or_df
            ).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plans_avoid_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|BatchEvalPython", plan)
    assert name in SETTINGS_DEPENDENT_JOBS or "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    assert "device_model" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles", "parses"),
    [
        ("cohort_retention", 2, 0),
        ("retention_matrix", 2, 0),
        ("product_mix", 2, 1),
        ("installs_by_source", 2, 1),
        ("balance_audit", 1, 1),
        ("pity_audit", 1, 1),
        ("login_streak_audit", 1, 1),
        ("purchase_ledger_audit", 1, 1),
        ("arena_rating_replay", 1, 1),
        ("player_progression", 1, 1),
    ],
)
def test_events_are_filtered_in_one_scan_and_parsed_at_most_once(
    plan_of, name, shuffles, parses
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[[^]]*(EqualTo|In)\(event_name", plan)
    assert (plan.count("Exchange"), plan.count("from_json")) == (shuffles, parses)


@pytest.mark.parametrize(
    "name", ["churn_labels", "promo_activity", "whale_concentration", "whale_profile"]
)
def test_joins_on_run_or_date_use_broadcast(spark, plan_of, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(name)
    assert "BroadcastHashJoin [run_id" in plan
    assert not re.search(r"SortMergeJoin \[run_id#\d+(, event_date#\d+)?]", plan)


def test_run_and_date_filters_prune_partitions(spark, sample_dir, folder, plan_of):
    table = EventTable(folder)
    table.append(read_events(spark, sample_dir))
    filtered_df = table.select(
        EventFilter(
            ["baseline"], date(2024, 2, 28), date(2024, 2, 29), countries=["US"]
        )
    )
    assert all(
        re.search("run_id=baseline/.*/event_month=202402/", uri)
        for uri in filtered_df.inputFiles()
    )
    plan = plan_of(retention.cohort_retention(filtered_df))
    assert re.search(r"PartitionFilters: \[[^]]*baseline", plan)
    assert re.search(r"PartitionFilters: \[[^]]*event_month", plan)
    assert "EqualTo(country,US)" in plan


def test_vip_distribution_scans_twice_and_pushes_down_date_filter(plan_of):
    plan = plan_of("vip_distribution")
    assert plan.count("FileScan") == 2
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(event_date", plan)


@pytest.mark.parametrize("name", ["funnel", "monetization"])
def test_only_one_dashboard_dataset_rescans_events(spark, sample_dir, name):
    datasets = DASHBOARDS[name](read_events(spark, sample_dir))
    assert sum(bool(df.inputFiles()) for df in datasets.values()) == 1
