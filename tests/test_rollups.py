"""Test that incremental rollups match a full recomputation, regardless of how events are loaded."""

import pytest
from pyspark.sql import functions as F

from playtally.operators import rollups
from playtally.plans.rollups import jobs
from playtally.sources.event_table import EventTable
from playtally.sources.rollup_table import RollupTable
from playtally.sources.store import MAX_PARTITIONS, Store
from playtally.sources.tables import read_events
from tests.support import (
    assert_approx_counts,
    assert_same_records,
    list_data_files,
    make_event,
    create_df,
    select_sorted_tuples,
    collect_records,
    query_duckdb_records,
    stopped,
)

COUNT_COLUMNS = ("run_id", "event_count", "unique_users")

# Each entry is (approximate job, exact reference query, estimated columns).
APPROX_COUNT_JOBS = [
    (
        jobs.stream_events_daily,
        "rollup_events_daily",
        ("unique_users", "unique_sessions"),
    ),
    (
        jobs.rollup_monthly_merge,
        "exact_monthly_totals",
        ("unique_users", "unique_sessions"),
    ),
    (jobs.approx_rolling_audience, "exact_platform_audience", ("dau", "wau", "mau")),
    (
        jobs.stream_retention_states,
        "exact_cohort_returns",
        ("users_d0", "users_d1", "users_d7", "users_d30"),
    ),
]


@pytest.fixture
def exact(folder):
    return RollupTable(folder / "rollup", rollups.EXACT_DAILY_EVENTS)


@pytest.mark.parametrize("tables", ["large_dir", "messy_dir"])
@pytest.mark.parametrize(("job", "sql", "estimated"), APPROX_COUNT_JOBS)
def test_approx_counts_are_close_to_exact_counts(
    request, spark, tables, job, sql, estimated
):
    data_dir = request.getfixturevalue(tables)
    assert_approx_counts(
        collect_records(job(spark, data_dir)),
        query_duckdb_records(sql, data_dir),
        *estimated,
    )


def test_incremental_loads_match_full_recomputation(spark, messy_dir, exact):
    events_df = read_events(spark, messy_dir)
    for level in (2, 0, 2, 1, 9):
        exact.add_events(
            events_df.filter(F.col("vip_level") == level), f"level {level}"
        )
    merged = collect_records(rollups.estimate_sketches(exact.rollup, exact.read()))
    assert_same_records(merged, query_duckdb_records("rollup_events_daily", messy_dir))


def test_load_rewrites_only_affected_month_partitions(spark, exact, tmp_path):
    exact.add_events(
        create_df(
            spark,
            [make_event("x", run=run, age=age) for run in "ab" for age in (0, 40)],
        ),
        "first",
    )
    files_before = list_data_files(tmp_path)
    exact.add_events(
        create_df(
            spark, [make_event("x", run="a", age=0), make_event("x", run="b", age=40)]
        ),
        "second",
    )
    rewritten_partitions = {
        path.parts[-3:-1] for path in files_before - list_data_files(tmp_path)
    }
    assert rewritten_partitions == {
        ("run_id=a", "event_month=202403"),
        ("run_id=b", "event_month=202404"),
    }


def test_load_reads_members_only_for_affected_dates(
    spark, exact, tmp_path, monkeypatch, capsys
):
    exact.add_events(
        create_df(spark, [make_event("x", age=age) for age in (0, 1, 10)]), "first"
    )
    for path in list_data_files(tmp_path / "rollup" / "members"):
        if path.parent.name != "week=1":
            path.write_text("made unreadable by the test")
    original_count = rollups.Rollup.count
    monkeypatch.setattr(
        rollups.Rollup,
        "count",
        lambda self, members: members.explain() or original_count(self, members),
    )
    exact.add_events(
        create_df(spark, [make_event("x", user, age=1) for user in ("u1", "u2")]),
        "second",
    )
    assert "EqualTo(event_date,2024-03-02)" in capsys.readouterr().out
    assert select_sorted_tuples(exact.read(), *COUNT_COLUMNS) == [
        ("r", 1, 1),
        ("r", 1, 1),
        ("r", 3, 2),
    ]


def test_part_and_load_id_counts_stay_bounded_across_batches(spark, exact):
    for batch_id in range(MAX_PARTITIONS + 2):
        exact.add_events(
            create_df(spark, [make_event("x", f"u{batch_id % 3}")]), f"batch-{batch_id}"
        )
    store = Store.open(exact.folder)
    assert (
        len(store.parts("rows")),
        len(store.parts("members")),
        len(store.loads()),
    ) == (1, 2, 1)
    assert select_sorted_tuples(exact.read(), *COUNT_COLUMNS) == [
        ("r", MAX_PARTITIONS + 2, 3)
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_interrupted_load_retry_is_idempotent_after_another_load(
    spark, exact, restart, moment
):
    interrupted_df = create_df(spark, [make_event("x", "u1"), make_event("x", "u2")])
    with stopped(moment, "first"):
        exact.add_events(interrupted_df, "first")
    restart()
    exact.add_events(
        create_df(spark, [make_event("x", "u2"), make_event("x", "u3")]), "second"
    )
    exact.add_events(interrupted_df, "first")
    assert select_sorted_tuples(exact.read(), *COUNT_COLUMNS) == [("r", 4, 3)]


def test_delete_run_removes_aggregates_and_members(spark, exact):
    events_df = create_df(spark, [make_event("x", run=run) for run in "ab"])
    exact.add_events(events_df, "first")
    exact.delete_run("a")
    exact.add_events(events_df, "second")
    assert select_sorted_tuples(exact.read(), *COUNT_COLUMNS) == [
        ("a", 1, 1),
        ("b", 2, 1),
    ]


def test_rollup_syncs_appends_replacements_and_deletions(spark, folder, exact):
    event_table = EventTable(folder / "events")
    event_table.append(create_df(spark, [make_event("x", run=run) for run in "abc"]))
    exact.follow(event_table)

    event_table.append(create_df(spark, [make_event("x", run=run) for run in "ab"]))
    exact.follow(event_table)
    assert select_sorted_tuples(exact.read(), *COUNT_COLUMNS) == [
        ("a", 2, 1),
        ("b", 2, 1),
        ("c", 1, 1),
    ]

    event_table.replace_run(
        "b", create_df(spark, [make_event("x", user) for user in "xyz"])
    )
    event_table.delete_run("c")
    for _ in range(2):
        exact.follow(event_table)
        assert select_sorted_tuples(exact.read(), *COUNT_COLUMNS) == [
            ("a", 2, 1),
            ("b", 3, 3),
        ]


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    session_df = create_df(spark, [make_event("session_start")])
    many_users_df = session_df.withColumn(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(200_000)).cast("array<string>"))
    )
    daily_df = rollups.DAILY_AUDIENCE.summarize(
        rollups.DAILY_AUDIENCE.inputs(many_users_df)
    )
    sketch_bytes, estimate = daily_df.select(
        F.length("users"), F.hll_sketch_estimate("users")
    ).first()
    assert sketch_bytes < 10_000
    assert estimate == pytest.approx(200_000, rel=0.05)
