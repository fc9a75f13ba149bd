"""Tests for A/B statistics (checked against SQL and numerical integration) and rollout decisions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from playtally.operators.experiments import assignment, effects, rollout
from playtally.plans.experiments import jobs
from playtally.sources.datasets import get_dataset_path
from playtally.sources.tables import read_events
from tests.support import (
    assert_same_records,
    chi_square_tail,
    make_event,
    create_df,
    select_sorted_tuples,
    make_purchase,
    collect_records,
    session,
    query_duckdb_records,
    t_tails,
)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_p_value(row: dict, tail_fn, statistic: float | None, dof: int):
    assert row["p_value"] == (
        None if statistic is None else pytest.approx(tail_fn(statistic, dof), abs=1e-7)
    )


def test_sample_ratio_check(spark, data_dir):
    rows = collect_records(jobs.ab_sample_ratio_check(spark, data_dir))
    assert_same_records(
        drop_columns(rows, "p_value", "mismatch"),
        query_duckdb_records("sample_ratio_statistics", data_dir),
    )
    variant_counts = Counter((row["run_id"], row["test_name"]) for row in rows)
    for row in rows:
        assert_p_value(
            row,
            chi_square_tail,
            row["chi_square"],
            variant_counts[row["run_id"], row["test_name"]] - 1,
        )
        assert row["mismatch"] == (
            None if row["p_value"] is None else row["p_value"] <= 0.05
        )


def test_independence_tests(spark, data_dir, folder):
    rows = collect_records(jobs.ab_independence_tests(spark, data_dir, folder.path))
    assert_same_records(
        drop_columns(rows, "p_value"),
        query_duckdb_records("independence_statistics", data_dir),
    )
    for row in rows:
        assert_p_value(row, chi_square_tail, row["chi_square"], row["dof"])
    contingency_rows = pq.read_table(
        get_dataset_path(folder / "experiments", "cross_tables")
    ).to_pylist()
    assert_same_records(
        contingency_rows, query_duckdb_records("ab_group_composition", data_dir)
    )


def test_significance(spark, data_dir):
    rows = collect_records(jobs.ab_significance(spark, data_dir))
    assert_same_records(
        drop_columns(rows, "p_value"),
        query_duckdb_records("difference_statistics", data_dir),
    )
    for row in rows:
        assert_p_value(
            row, t_tails, row["t_stat"], row["users"] + row["control_users"] - 2
        )


@pytest.mark.parametrize("moments", [effects.revenue_moments, effects.veteran_moments])
def test_revenue_and_veteran_moments_match_sql(spark, data_dir, moments):
    expected = query_duckdb_records(moments.__name__, data_dir)
    assert expected
    assert_same_records(
        collect_records(moments(read_events(spark, data_dir))), expected
    )


def test_t_test_is_null_for_zero_variance_groups(spark):
    events = [
        make_purchase(f"{variant}{i}", 0.1, tests={"t": variant})
        for variant in ("control", "b")
        for i in range(7)
    ]
    significance_df = effects.compute_significance(
        effects.compute_variant_moments(create_df(spark, events))
    )
    assert (
        select_sorted_tuples(significance_df, "diff", "t_stat", "p_value")
        == [(0, None, None)] * 4
    )


def test_assignment_audit_allows_late_enrollment_but_flags_early_or_multiple_variants(
    spark,
):
    variants_df = create_df(
        spark, [("late", "a", 1, 1.0, True, 30, None)], "ab_variants"
    )
    events = [make_event("x", "fine"), make_event("x", "fine", 30, tests={"late": "a"})]
    events += [
        make_event("x", "early", age, tests={"late": "a"}) for age in (29, 30)
    ] * 2
    events += [make_event("x", "moved", tests={"other": variant}) for variant in "aA"]
    violations_df = assignment.audit_sticky_assignments(
        create_df(spark, events), variants_df
    )
    assert select_sorted_tuples(
        violations_df, "user_id", "variants", "events", "early_events"
    ) == [
        ("early", ["a"], 2, 1),
        ("moved", ["A", "a"], 2, 0),
    ]


def group(
    test_name: str, variant: str, num_players: int, num_retained: int, num_payers: int
) -> list[dict]:
    """Build events for a variant where ``num_retained`` players return on day 7 and ``num_payers`` spend $5."""
    users = [f"{test_name}-{variant}-{i}" for i in range(num_players)]
    assignments = {test_name: variant}
    sessions = [
        session(user, 7 if i < num_retained else 0, tests=assignments)
        for i, user in enumerate(users)
    ]
    return sessions + [
        make_purchase(user, 5, tests=assignments) for user in users[:num_payers]
    ]


def test_rollout_decisions(spark):
    treatments = {
        "winner": (400, 180, 42),
        "trade_off": (400, 180, 4),
        "noise": (400, 104, 43),
        "lopsided": (250, 200, 100),
        "switched_off": (400, 180, 42),
    }
    events = [
        row
        for test_name in treatments
        for row in group(test_name, "control", 400, 100, 40)
    ]
    events += [
        row
        for test_name, counts in treatments.items()
        for row in group(test_name, "new", *counts)
    ]
    variants = [
        (test_name, variant, 1, 0.5, test_name != "switched_off", None, None)
        for test_name in treatments
        for variant in ("control", "new")
    ]
    decisions_df = rollout.rollout_recommendation(
        create_df(spark, events), create_df(spark, variants, "ab_variants")
    )
    assert select_sorted_tuples(
        decisions_df, "test_name", "decision", "recommended_variant"
    ) == [
        ("lopsided", "fix_split", "control"),
        ("noise", "keep_testing", "control"),
        ("trade_off", "keep_control", "control"),
        ("winner", "roll_out", "new"),
    ]
