"""Load game events, keep their tables current and run reports on them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playtally import adhoc
from playtally.operators.dashboards import DASHBOARDS
from playtally.operators.filters import EventFilter
from playtally.operators.rollups import ROLLUPS, estimate_sketches
from playtally.operators.runs import compute_run_sizes
from playtally.plans.catalog import discover_jobs
from playtally.schema import STORED_EVENT_SCHEMA
from playtally.session import build_session
from playtally.sources.datasets import (
    get_dataset_path,
    register_dataset_view,
    publish_datasets,
)
from playtally.sources.event_table import EventTable, compact
from playtally.sources.export import FORMATS, RunExport
from playtally.sources.folder import Folder
from playtally.sources.inbox import FolderInbox
from playtally.sources.loader import LoadRequest
from playtally.sources.rollup_table import RollupTable
from playtally.sources.store import Store
from playtally.sources.tables import DataDir, GivenEvents, read_events
from playtally.sources.workspaces import TEAM_COUNT, team_names, team_table
from playtally.streaming.arrivals import read_parquet_stream, read_text_stream
from playtally.streaming.ingest import LineIngest
from playtally.streaming.rollups import maintain

Options = argparse.Namespace


def _open_table(spark: SparkSession, options: Options) -> EventTable:
    return EventTable.open(Folder(spark, options.table))


def _build_event_filter(options: Options) -> EventFilter:
    return EventFilter(
        runs=options.run_id,
        first_date=options.first_date,
        last_date=options.last_date,
        platforms=options.platform,
        countries=options.country,
        variants=dict(options.variant),
        sources=options.source,
    )


def _read_filtered_events(spark: SparkSession, options: Options) -> DataFrame:
    return _open_table(spark, options).select(_build_event_filter(options))


def _resolve_job_input(spark: SparkSession, options: Options) -> DataDir:
    if options.table:
        return GivenEvents(_read_filtered_events(spark, options), options.data)
    if not options.data:
        raise ValueError(
            "Name a folder of tables with --data, or an event table with --table."
        )
    event_filter = _build_event_filter(options)
    if not any(astuple(event_filter)):
        return options.data
    return GivenEvents(
        event_filter.apply(read_events(spark, options.data)), options.data
    )


def _show(df: DataFrame, options: Options) -> None:
    df.orderBy(*df.columns).show(options.rows, truncate=False)


def _show_runs(table: EventTable, options: Options) -> None:
    _show(compute_run_sizes(table.read()), options)


def _publish_datasets(
    folder: Folder, datasets: dict[str, DataFrame], options: Options
) -> DataFrame:
    first_dataset, *_ = publish_datasets(folder, datasets).values()
    for name in datasets:
        print(f"{name}: {get_dataset_path(folder, name)}")
        if options.database:
            register_dataset_view(folder, name, options.database)
    return first_dataset


def _parse_job_arguments(job: Callable, options: Options) -> dict:
    """Build the job's keyword arguments, casting each ``--set`` value to the type of its parameter's default."""
    parameters = inspect.signature(job).parameters
    kwargs = {"output": options.output} if "output" in parameters else {}
    for name, raw_value in options.set:
        default = parameters[name].default if name in parameters else None
        if not isinstance(default, str | int | tuple):
            raise ValueError(f"{job.__name__} has no setting {name}.")
        kwargs[name] = (
            tuple(raw_value.split(","))
            if isinstance(default, tuple)
            else type(default)(raw_value)
        )
    return kwargs


def run_job(spark: SparkSession, options: Options) -> None:
    """Run a job on a folder of tables, or a report on an event table."""
    job = discover_jobs()[options.job]
    result = job(
        spark, _resolve_job_input(spark, options), **_parse_job_arguments(job, options)
    )
    if options.output:
        result = _publish_datasets(
            Folder(spark, options.output) / "results", {options.job: result}, options
        )
    _show(result, options)


def run_sql(spark: SparkSession, options: Options) -> None:
    """Query the views events, players and player_variants with Spark SQL."""
    adhoc.register_views_and_functions(_read_filtered_events(spark, options))
    spark.sql(options.query).show(options.rows, truncate=False)


def list_runs(spark: SparkSession, options: Options) -> None:
    """Show event and user counts for each run in an event table."""
    _show_runs(_open_table(spark, options), options)


def list_quarantine(spark: SparkSession, options: Options) -> None:
    """Show the lines that could not be loaded into an event table."""
    _show(_open_table(spark, options).quarantined(), options)


def load(spark: SparkSession, options: Options) -> None:
    """Load a .jsonl.gz or .parquet file into an event table."""
    parent, separator, filename = options.file.rstrip("/").rpartition("/")
    inbox = FolderInbox(Folder(spark, parent if separator else "."))
    table = EventTable(Folder(spark, options.table))
    status = LoadRequest(filename, options.run_id, options.replace).apply(
        inbox, table, options.load_id
    )
    if status.is_refusal:
        raise ValueError(f"{options.file} was not loaded: {status.replace('_', ' ')}.")
    _show_runs(table, options)


def ingest(spark: SparkSession, options: Options) -> None:
    """Stream incoming JSON-lines files from per-run folders into an event table."""
    line_ingest = LineIngest(EventTable(Folder(spark, options.table)))
    line_stream = read_text_stream(spark, options.arrivals, options.files_per_batch)
    line_ingest.maintain(line_stream, options.interval).awaitTermination()
    _show(line_ingest.account(), options)


def delete_run(spark: SparkSession, options: Options) -> None:
    """Delete a run from an event table."""
    table = _open_table(spark, options)
    table.delete_run(options.run_id)
    _show_runs(table, options)


def list_leftovers(spark: SparkSession, options: Options) -> None:
    """List a table's unreferenced folders for manual cleanup."""
    for path in Store.open(Folder(spark, options.table)).leftovers():
        print(path)


def compact_table(spark: SparkSession, options: Options) -> None:
    """Compact an event table into a new, deduplicated table."""
    target = EventTable(Folder(spark, options.output))
    compact(_open_table(spark, options).read(), target)
    _show_runs(target, options)


def refresh_dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh a dashboard's datasets from an event table."""
    datasets = DASHBOARDS[options.dashboard](_read_filtered_events(spark, options))
    _show(_publish_datasets(Folder(spark, options.output), datasets, options), options)


def export_runs(spark: SparkSession, options: Options) -> None:
    """Export runs as JSON lines and Parquet, and check the files against their metadata."""
    formats = [options.format] if options.format else FORMATS
    events = _read_filtered_events(spark, options)
    output_folder = Folder(spark, options.output)
    export = RunExport.write(
        events, output_folder, formats, gzip=not options.uncompressed
    )
    _show(
        export.verified_counters().filter("stat = 'total_events'").drop("item"), options
    )
    print(export.folder.path)


def refresh_rollup(spark: SparkSession, options: Options) -> None:
    """Incrementally refresh a rollup from an event table."""
    table = RollupTable(Folder(spark, options.output), ROLLUPS[options.rollup])
    table.follow(_open_table(spark, options))
    _show(estimate_sketches(table.rollup, table.read()), options)


def stream_rollup(spark: SparkSession, options: Options) -> None:
    """Stream incoming Parquet event files from a folder and merge them into a rollup."""
    table = RollupTable(Folder(spark, options.output), ROLLUPS[options.rollup])
    event_stream = read_parquet_stream(
        spark, options.arrivals, STORED_EVENT_SCHEMA, options.files_per_batch
    )
    maintain(table, event_stream, options.interval).awaitTermination()
    _show(estimate_sketches(table.rollup, table.read()), options)


def set_up_teams(spark: SparkSession, options: Options) -> None:
    """Create an event table for each team. Existing tables keep their rows."""
    for team in team_names(options.count):
        print(team_table(Folder(spark, options.output), team).folder.path)


def _add_filter_arguments(parser: argparse.ArgumentParser) -> None:
    filters = parser.add_argument_group(
        "filters", "All but the dates can be given several times."
    )
    for flag in ("--run-id", "--platform", "--country", "--source"):
        filters.add_argument(flag, action="append", default=[])
    filters.add_argument(
        "--variant", action="append", default=[], nargs=2, metavar=("TEST", "VARIANT")
    )
    for flag in ("--first-date", "--last-date"):
        filters.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD")


def _add_streaming_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep polling, for instance every '5 minutes'"
    )
    parser.add_argument("--files-per-batch", type=int)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``action``."""
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs.")

    def add_command(
        name: str, action: Callable, *required_flags: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for flag in required_flags:
            sub.add_argument(flag, required=True)
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        return sub

    sub = add_command("run", run_job)
    sub.add_argument(
        "--data",
        help="the folder of input tables; with --table, of the settings tables",
    )
    sub.add_argument("--table", help="take the events from this event table")
    sub.add_argument("job", choices=discover_jobs(), metavar="JOB")
    sub.add_argument(
        "--output", help="keep the result and the job's tables in this folder"
    )
    sub.add_argument(
        "--set", action="append", default=[], nargs=2, metavar=("PARAMETER", "VALUE")
    )
    sub.add_argument(
        "--database",
        help="with --output, also keep a view of the result in this database",
    )
    _add_filter_arguments(sub)

    sub = add_command("sql", run_sql, "--table")
    sub.add_argument("query")
    _add_filter_arguments(sub)

    sub = add_command("load", load, "--table", "--run-id")
    sub.add_argument("file")
    sub.add_argument("--replace", action="store_true", help="replace the run's rows")
    sub.add_argument(
        "--load-id", help="a name under which repeating this load does not double it"
    )

    sub = add_command("dashboard", refresh_dashboard, "--table", "--output")
    sub.add_argument("dashboard", choices=DASHBOARDS)
    sub.add_argument(
        "--database", help="also keep a view of each dataset in this database"
    )
    _add_filter_arguments(sub)

    sub = add_command("export", export_runs, "--table", "--output")
    sub.add_argument("--format", choices=FORMATS, help="write only this format")
    sub.add_argument(
        "--uncompressed", action="store_true", help="do not gzip the JSON lines"
    )
    _add_filter_arguments(sub)

    sub = add_command("stream", stream_rollup, "--arrivals", "--output")
    sub.add_argument("rollup", choices=ROLLUPS)
    _add_streaming_arguments(sub)

    _add_streaming_arguments(add_command("ingest", ingest, "--arrivals", "--table"))
    add_command("rollup", refresh_rollup, "--table", "--output").add_argument(
        "rollup", choices=ROLLUPS
    )
    add_command("runs", list_runs, "--table")
    add_command("quarantine", list_quarantine, "--table")
    add_command("delete-run", delete_run, "--table", "--run-id")
    add_command("compact", compact_table, "--table", "--output")
    add_command("leftovers", list_leftovers, "--table")
    add_command("teams", set_up_teams, "--output").add_argument(
        "--count", type=int, default=TEAM_COUNT
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"playtally: {error}", file=sys.stderr)
        return 1
    return 0
