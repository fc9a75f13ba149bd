"""Test that every job with a reference SQL query matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.plans import SQL_FILES
from playtally.plans.catalog import discover_jobs
from tests.support import (
    assert_same_records,
    collect_records,
    query_duckdb_records,
    force_small_slices,
)

JOBS = discover_jobs()
SQL_FILE_BY_JOB = {name: name for name in JOBS if name in SQL_FILES} | {
    "stream_player_state": "latest_player_state"
}
ORDER_DEPENDENT_JOBS = [
    "ad_cap_audit",
    "arena_rating_replay",
    "balance_audit",
    "currency_stockpiles",
    "hero_performance",
    "login_streak_audit",
    "ordered_funnel",
    "pity_audit",
    "player_progression",
    "player_timeline_lookup",
    "purchase_ledger_audit",
    "session_gaps",
    "session_summary",
    "whale_concentration",
    "whale_profile",
]


def submit_jobs_concurrently(request, spark, data_dir):
    """Submit jobs for all selected tests using the fixture concurrently, since a small job uses only one core."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_records(job(spark, data_dir)), JOBS[name]
            )
            for name in [item.callspec.params["name"] for item in test_items]
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from submit_jobs_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy(request, spark, messy_dir):
    yield from submit_jobs_concurrently(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    yield from submit_jobs_concurrently(request, spark, empty_dir)


@pytest.fixture(scope="module")
def in_slices(request, spark, messy_dir):
    with force_small_slices(spark):
        yield from submit_jobs_concurrently(request, spark, messy_dir)


def assert_matches_sql(futures, job_name, data_dir):
    expected = query_duckdb_records(SQL_FILE_BY_JOB[job_name], data_dir)
    assert expected, "the tables give this job nothing to find"
    assert_same_records(futures[job_name].result(), expected)


@pytest.mark.parametrize("name", SQL_FILE_BY_JOB)
def test_on_sample_tables(on_sample, sample_dir, name):
    assert_matches_sql(on_sample, name, sample_dir)


@pytest.mark.parametrize("name", SQL_FILE_BY_JOB)
def test_on_messy_tables(on_messy, messy_dir, name):
    assert_matches_sql(on_messy, name, messy_dir)


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(on_empty, empty_dir, name):
    expected = (
        query_duckdb_records(SQL_FILE_BY_JOB[name], empty_dir)
        if name in SQL_FILE_BY_JOB
        else []
    )
    assert_same_records(on_empty[name].result(), expected)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_order_dependent_jobs_with_small_slices(in_slices, messy_dir, name):
    assert_matches_sql(in_slices, name, messy_dir)
