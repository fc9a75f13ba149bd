"""Test that stateful jobs incrementally process files added since their last run."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.plans import SQL_FILES
from playtally.plans.catalog import discover_jobs
from playtally.sources.tables import table_path
from tests.support import (
    assert_same_records,
    list_data_files,
    collect_records,
    query_duckdb_records,
)

JOBS = discover_jobs()
GROWING_TABLES = ("game_events", "event_lines", "flat_events")
STATEFUL_JOBS = [
    *(name for name in JOBS if name.startswith(("stream_", "rollup_", "load_"))),
    "approx_rolling_audience",
    "compact_event_table",
    "delete_run",
    "player_timeline_lookup",
    "replace_run",
    "team_workspace_comparison",
]


def append_input_files(source_dir: str, data_dir: Path, batch_id: int) -> None:
    """Append one file of sampled source rows to each growing table."""
    if batch_id == 0:
        shutil.copytree(
            source_dir,
            data_dir,
            ignore=lambda _, names: [f"{name}.parquet" for name in GROWING_TABLES],
        )
    for name in GROWING_TABLES:
        rows = pq.read_table(table_path(source_dir, name))
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            rows[batch_id :: max(len(rows) // 40, 3)], table_dir / f"{batch_id}.parquet"
        )


@pytest.fixture(scope="module")
def histories(request, spark, messy_dir, tmp_path_factory):
    """Map each selected job to a future of (incremental, expected) results after 1, 2 and 3 files and a rerun."""

    def run_incrementally(name: str, root: Path) -> list[tuple]:
        data_dir, results = str(root / "data"), []
        for batch_id in range(3):
            append_input_files(messy_dir, root / "data", batch_id)
            expected = (
                query_duckdb_records(name, data_dir)
                if name in SQL_FILES
                else collect_records(JOBS[name](spark, data_dir))
            )
            results.append(
                (
                    collect_records(JOBS[name](spark, data_dir, str(root / "output"))),
                    expected,
                )
            )
        return [
            *results,
            (
                collect_records(JOBS[name](spark, data_dir, str(root / "output"))),
                expected,
            ),
        ]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "histories" in item.fixturenames
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_incremental_output_matches_full_recompute(histories, name):
    for actual, expected in histories[name].result():
        assert_same_records(actual, expected)


def test_skips_processed_files_and_rejects_modified_files(spark, messy_dir, tmp_path):
    append_input_files(messy_dir, tmp_path / "data", 0)
    job_args = (spark, str(tmp_path / "data"), str(tmp_path / "output"))
    output_listings = []
    for _ in range(2):
        JOBS["rollup_monthly_merge"](*job_args)
        output_listings.append(list_data_files(tmp_path / "output"))
    assert output_listings[0] == output_listings[1]

    processed_file = tmp_path / "data" / "game_events.parquet" / "0.parquet"
    pq.write_table(pq.read_table(processed_file)[1:], processed_file)
    with pytest.raises(ValueError, match="has changed"):
        JOBS["rollup_monthly_merge"](*job_args)
