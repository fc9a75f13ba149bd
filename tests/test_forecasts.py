"""Tests for curve fits and simulations (checked against brute force) and budget plan invariants."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playtally.operators import acquisition, forecasts
from playtally.plans.outlook import jobs
from playtally.plans.traffic.jobs import acquisition_budget_plan
from playtally.sources.tables import read_events, read_table
from tests.support import (
    create_df,
    install,
    select_sorted_tuples,
    make_purchase,
    collect_records,
    session,
    setting,
    query_duckdb_records,
)


def group_by_run(rows: list[dict]) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["run_id"]].append(row)
    return grouped


def test_fit_recovers_exact_power_law(spark):
    curves = {
        "steep": 30 * np.arange(1, 41) ** -0.7,
        "rising": np.arange(1.0, 6),
        "sparse": [9.0, 0, 4, 0],
    }
    points = [
        {"run_id": run_id, "day_n": day_n, "retention_pct": float(value)}
        for run_id, values in curves.items()
        for day_n, value in enumerate([100, *values])
    ]
    fits_df = forecasts.fit_retention_power_law(
        spark.createDataFrame(pa.Table.from_pylist(points))
    )
    rising, steep = select_sorted_tuples(
        fits_df, "run_id", "points", "a", "b", "d180_pct"
    )
    assert rising[1:] == pytest.approx((5, 3, 0, 3))
    assert steep[1:] == pytest.approx((40, 30, 0.7, 30 * 180**-0.7))


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_power_law_fit_is_no_worse_than_grid_search(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    curves = group_by_run(
        [
            row
            for row in query_duckdb_records("retention_curve", data_dir)
            if row["day_n"] >= 1
        ]
    )
    fits = {
        row["run_id"]: row
        for row in collect_records(jobs.retention_power_law(spark, data_dir))
    }
    assert fits.keys() == {
        run_id
        for run_id, rows in curves.items()
        if sum(row["returned"] > 0 for row in rows) >= 3
    }
    for run_id, fit in fits.items():
        days, observed = np.array(
            [(row["day_n"], row["retention_pct"]) for row in curves[run_id]]
        ).T
        basis = days ** -np.linspace(0, 5, 20_001)[:, None]
        scales = basis @ observed / (basis**2).sum(axis=1)
        min_grid_sse = ((scales[:, None] * basis - observed) ** 2).sum(axis=1).min()
        assert fit["points"] == len(days)
        assert (
            (fit["a"] * days ** -fit["b"] - observed) ** 2
        ).sum() <= min_grid_sse * (1 + 1e-12)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_monte_carlo_revenue_matches_larger_simulation(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rng = np.random.default_rng(1)
    sources_by_run = group_by_run(
        query_duckdb_records("planned_source_revenue", data_dir)
    )
    results = collect_records(jobs.monte_carlo_revenue(spark, data_dir))
    assert sorted(row["run_id"] for row in results) == sorted(sources_by_run)
    for row in results:
        base_revenues = np.array(
            [source["base"] for source in sources_by_run[row["run_id"]]]
        )
        size = (400_000, len(base_revenues))
        outcomes = (
            rng.uniform(0.7, 1.3, size) * rng.uniform(0.5, 1.5, size)
        ) @ base_revenues
        assert row["base_revenue"] == pytest.approx(base_revenues.sum())
        actual = [row[name] for name in ("mean_revenue", "p05", "p50", "p95")]
        assert actual == pytest.approx(
            [base_revenues.sum(), *np.quantile(outcomes, [0.05, 0.5, 0.95])], rel=0.01
        )


def test_simulation_is_independent_of_partitioning(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    plan_df = read_table(spark, sample_dir, "install_plan")
    expected = sorted(
        acquisition.monte_carlo_revenue(events_df, plan_df, scenarios=12_345).collect()
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = acquisition.monte_carlo_revenue(
            events_df.repartition(5), plan_df, scenarios=12_345
        ).collect()
    assert expected == sorted(actual)


def test_budget_is_reallocated_from_unprofitable_and_fraudulent_channels(spark):
    events = []
    for source, spend in {"good": 6, "poor": 1, "organic": 3}.items():
        for user in [f"{source}{i}" for i in range(100)]:
            events += [
                install(user, source),
                session(user, 1),
                make_purchase(user, spend),
            ]
    events += [install(f"bot{i}", "bots") for i in range(100)]
    channel_costs = [
        ("good", 2.0),
        ("poor", 2.0),
        ("bots", 2.0),
        ("untried", 2.0),
        ("organic", 0.0),
    ]
    plan_df = acquisition.budget_plan(
        acquisition.channel_value(create_df(spark, events)),
        create_df(spark, channel_costs, "channel_costs"),
        create_df(
            spark,
            [(events[0]["event_date"], source, 500) for source, _ in channel_costs],
            "install_plan",
        ),
    )
    assert select_sorted_tuples(
        plan_df, "install_source", "action", "recommended_installs"
    ) == [
        ("bots", "stop", 0),
        ("good", "increase", 1113),
        ("organic", "keep", 500),
        ("poor", "decrease", 387),
        ("untried", "keep", 500),
    ]


@pytest.mark.parametrize("tables", ["large_dir", "messy_dir"])
def test_reallocation_preserves_total_budget_without_reducing_expected_revenue(
    request, spark, tables
):
    for channels in group_by_run(
        collect_records(acquisition_budget_plan(spark, request.getfixturevalue(tables)))
    ).values():
        totals = {
            name: sum(row[name] or 0 for row in channels)
            for name in channels[0]
            if name.endswith("_usd")
        }
        assert totals["recommended_budget_usd"] == pytest.approx(
            totals["planned_budget_usd"]
        )
        assert totals["recommended_revenue_usd"] >= totals["planned_revenue_usd"] - 1e-6
        assert all((row["recommended_budget_usd"] or 0) >= 0 for row in channels)
