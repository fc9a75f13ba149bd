"""End-to-end tests for the CLI, from loading files to querying dashboards."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.cli import main
from playtally.plans.catalog import discover_jobs
from playtally.sources.datasets import get_dataset_path
from playtally.sources.event_table import EventTable
from tests.support import create_df, install, make_purchase, session


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command, asserts success and parses the printed table into rows."""

    def run_command(*args) -> list[list[str]]:
        assert main([str(arg) for arg in args]) == 0
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


@pytest.fixture
def table(spark, folder):
    """Create an event table with two runs and return its path. Run ``a`` has a duplicate purchase."""
    purchase = make_purchase("u1", 4.99, run="a", tests={"t": "x"})
    events = [
        install("u1", "ads", run="a"),
        purchase,
        purchase,
        install("u2", run="a"),
        session("u1", run="b"),
    ]
    EventTable(folder / "table").append(create_df(spark, events))
    return (folder / "table").path


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())


def test_all_jobs_are_documented():
    docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in docs] == []


def test_job_applies_settings_and_writes_output(run, sample_dir, folder):
    run(
        "run",
        "churn_labels",
        "--data",
        sample_dir,
        "--set",
        "max_idle_days",
        "3",
        "--output",
        folder.path,
    )
    labels = pq.read_table(
        get_dataset_path(folder / "results", "churn_labels")
    ).to_pylist()
    assert labels
    assert all(row["churned"] == (row["idle_days"] > 3) for row in labels)


def test_reports_run_on_filtered_event_table(run, table, sample_dir):
    assert run("run", "run_stats", "--table", table, "--source", "ads") == [
        ["a", "3", "1"]
    ]
    assert run("run", "run_stats", "--table", table, "--first-date", "2024-04-01") == []
    assert {
        row[0]
        for row in run("run", "unit_economics", "--table", table, "--data", sample_dir)
    } == {"a", "b"}
    assert [
        row[0]
        for row in run("run", "run_stats", "--data", sample_dir, "--run-id", "baseline")
    ] == ["baseline"]
    assert (
        main(["run", "unit_economics", "--table", table])
        == main(["run", "delete_run", "--table", table])
        == 1
    )


def test_export_can_be_reloaded(run, table, tmp_path):
    run("export", "--table", table, "--output", tmp_path / "out", "--run-id", "a")
    (export_dir,) = tmp_path.glob("out/*/run_id=*")
    target_args = ("--table", tmp_path / "copy", "--run-id", "c")

    assert run("load", export_dir / "file=events.jsonl.gz", *target_args) == [
        ["c", "4", "2"]
    ]
    for _ in range(2):
        run_stats = run(
            "load", export_dir / "file=events.parquet", *target_args, "--load-id", "x"
        )
        assert run_stats == [["c", "8", "2"]]
    assert run(
        "load", export_dir / "file=events.parquet", *target_args, "--replace"
    ) == [["c", "4", "2"]]


def test_rollup_refresh_reflects_deleted_run(run, table, tmp_path, restart, capsys):
    refresh_args = (
        "rollup",
        "event_counts",
        "--table",
        table,
        "--output",
        tmp_path / "counts",
    )
    assert len(run(*refresh_args)) == 3
    restart()
    assert run("delete-run", "--table", table, "--run-id", "a") == [["b", "1", "1"]]
    assert run(*refresh_args) == [["b", "2024-03-01", "session_start", "1"]]

    main(["leftovers", "--table", table])
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        "run_id=a"
    ]


def test_compaction_leaves_source_table_unchanged(run, table, tmp_path):
    assert run("compact", "--table", table, "--output", tmp_path / "compact")[0] == [
        "a",
        "3",
        "2",
    ]
    assert run("runs", "--table", table)[0] == ["a", "4", "2"]


def test_dashboard_applies_filters(run, table, tmp_path):
    filters = ("--source", "ads", "--platform", "ios", "--last-date", "2024-03-01")
    summary = run(
        "dashboard",
        "monetization",
        "--table",
        table,
        "--output",
        tmp_path / "board",
        *filters,
    )
    assert summary == [["a", "2024-03-01", "1", "2", "1", "9.98", "9.98", "9.98"]]


def test_dashboard_view_reflects_latest_refresh(spark, run, table, tmp_path):
    refresh_args = (
        "dashboard",
        "runs",
        "--table",
        table,
        "--output",
        tmp_path / "board",
        "--database",
        "charts",
    )
    for run_id in "ab":
        run(*refresh_args, "--run-id", run_id)
        assert [row.run_id for row in spark.table("charts.run_overview").collect()] == [
            run_id
        ]


def test_sql_command_queries_filtered_events(run, table):
    query = (
        "SELECT count(*), sum(json_number(event_properties, 'price_usd')) FROM events"
    )
    assert run("sql", query, "--table", table, "--variant", "t", "x") == [
        ["2", "9.980000"]
    ]


def test_ingest_processes_each_line_exactly_once(run, tmp_path):
    landing_dir = tmp_path / "arrivals" / "run 1+2"
    landing_dir.mkdir(parents=True)
    ingest_args = (
        "ingest",
        "--arrivals",
        landing_dir.parent,
        "--table",
        tmp_path / "table",
    )
    lines = [json.dumps({"event_id": event_id}) for event_id in "ab"]

    (landing_dir / "1.jsonl").write_text(
        f"{lines[0]}\nnot JSON, made up for the test\n"
    )
    assert run(*ingest_args) == [["run 1+2", "2", "1", "1", "0"]]
    (landing_dir / "2.jsonl.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert run(*ingest_args) == [["run 1+2", "4", "2", "1", "1"]]
    ((*_, file_name, line_text),) = run("quarantine", "--table", tmp_path / "table")
    assert (file_name, line_text) == (
        "run 1+2/1.jsonl",
        "not JSON, made up for the test",
    )


def test_stream_command_updates_rollup(spark, run, tmp_path):
    create_df(spark, [session("u1"), session("u2")]).write.parquet(
        str(tmp_path / "arrivals")
    )
    path_args = ("--arrivals", tmp_path / "arrivals", "--output", tmp_path / "audience")
    assert run("stream", "daily_audience", *path_args, "--files-per-batch", 1) == [
        ["r", "ios", "2024-03-01", "2", "2"]
    ]


def test_teams_start_with_empty_tables(run, tmp_path):
    run("teams", "--output", tmp_path, "--count", 2)
    assert run("runs", "--table", tmp_path / "team=team_02") == []


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("runs --table {}/typo", "There is no table"),
        ("load {0}/absent.parquet --table {0}/table --run-id r", "file not found"),
        ("run churn_labels --data {} --set colour red", "no setting colour"),
        ("run churn_labels --data {}", "PATH_NOT_FOUND"),
    ],
)
def test_invalid_arguments_fail_with_error_message(
    spark, tmp_path, capsys, command, message
):
    assert main(command.format(tmp_path).split()) == 1
    assert message in capsys.readouterr().err
