"""Jobs that load, update, export and inspect the stored event log."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import quality, runs
from playtally.operators.filters import EventFilter
from playtally.operators.gameplay.sessions import build_player_timelines
from playtally.operators.rollups import EVENT_COUNTS
from playtally.plans.experiments.jobs import ab_significance
from playtally.session import (
    run_concurrently,
    resolve_output_folder,
    create_scratch_folder,
    repartition_small_scan,
    staged,
)
from playtally.sources.event_table import EventTable, UserLookupTable, compact
from playtally.sources.export import RunExport
from playtally.sources.flatten import flatten_lines, flatten_rows, run_of_file
from playtally.sources.inbox import UnpackedInbox
from playtally.sources.intake import get_pending_loads, discover_file_batches
from playtally.sources.loader import RequestQueue
from playtally.sources.rollup_table import RollupTable
from playtally.sources.tables import DataDir, GivenEvents, read_events, read_table
from playtally.sources.workspaces import (
    TEAM_COUNT,
    side_by_side,
    team_names,
    team_table,
)

logger = logging.getLogger(__name__)

_DATE_FILTER = EventFilter(first_date=date(2024, 1, 20), last_date=date(2024, 2, 29))
_RUNS = ("baseline", "run_20240415_081204", "run_20240417_064418")
SELECTIONS = {
    "all": EventFilter(),
    "dates": _DATE_FILTER,
    "combined": replace(_DATE_FILTER, platforms=["android"], runs=_RUNS),
}


def _report_runs(table: EventTable) -> DataFrame:
    events = table.read()
    for run in sorted(runs.compute_run_sizes(events).collect()):
        logger.info("Run %r holds %d events of %d users.", *run)
    return events


def _append_pending_events(table: EventTable | UserLookupTable, data_dir: str) -> None:
    for events, load_id in get_pending_loads(table, data_dir):
        table.append(events, load_id)


def _roll_up_pending_events(table: RollupTable, data_dir: str) -> None:
    for events, load_id in get_pending_loads(table, data_dir):
        table.add_events(events, load_id)


def _load_lines(table: EventTable, data_dir: str) -> None:
    for packed_lines, load_id in get_pending_loads(table, data_dir, "event_lines"):
        inbox = UnpackedInbox(create_scratch_folder(table.folder.spark, "inbox"))
        inbox.unpack_lines(packed_lines)
        table.append(
            flatten_lines(inbox.lines().withColumn("run_id", run_of_file())), load_id
        )


def _load_rows(table: EventTable, data_dir: str) -> None:
    for packed_rows, load_id in get_pending_loads(table, data_dir, "flat_events"):
        inbox = UnpackedInbox(create_scratch_folder(table.folder.spark, "inbox"))
        inbox.unpack_rows(packed_rows)
        table.append(
            flatten_rows(inbox.rows().withColumn("run_id", run_of_file())), load_id
        )


def load_jsonl_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the nested JSON files packed in ``event_lines`` and return the event table."""
    table = EventTable(resolve_output_folder(spark, output) / "events")
    _load_lines(table, data_dir)
    return _report_runs(table)


def load_parquet_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the flat Parquet files packed in ``flat_events`` and return the event table."""
    table = EventTable(resolve_output_folder(spark, output) / "events")
    _load_rows(table, data_dir)
    return _report_runs(table)


def loaded_table_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report: Callable[[SparkSession, DataDir], DataFrame] = ab_significance,
    selections: Mapping[str, EventFilter] = SELECTIONS,
) -> DataFrame:
    """Load the event log and all pending files into one table, then run ``report`` on each selection."""
    table = EventTable(resolve_output_folder(spark, output) / "events")
    for load in (_append_pending_events, _load_lines, _load_rows):
        load(table, data_dir)
    results = (
        report(spark, GivenEvents(table.select(event_filter), data_dir)).select(
            F.lit(name).alias("selection"), "*"
        )
        for name, event_filter in selections.items()
    )
    return reduce(DataFrame.union, results)


def replace_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str = "more_whales",
) -> DataFrame:
    """Load the event log, overwrite one run from ``flat_events`` and return sizes per run and month."""
    table = EventTable(resolve_output_folder(spark, output) / "events")
    _append_pending_events(table, data_dir)
    replacement_events = read_table(spark, data_dir, "flat_events").withColumn(
        "run_id", F.lit(run_id)
    )
    table.replace_run(run_id, flatten_rows(replacement_events))
    return runs.compute_monthly_sizes(table.read())


def delete_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_ids: tuple[str, ...] = ("cheap_traffic", "never_loaded"),
) -> DataFrame:
    """Load the event and rollup tables, delete ``run_ids`` from both and return the remaining counts."""
    output_folder = resolve_output_folder(spark, output)
    table = EventTable(output_folder / "events")
    rollup = RollupTable(output_folder / "event_counts", EVENT_COUNTS)
    run_concurrently(
        spark,
        [
            partial(_append_pending_events, table, data_dir),
            partial(_roll_up_pending_events, rollup, data_dir),
        ],
    )
    for run_id in run_ids:
        table.delete_run(run_id)
        rollup.delete_run(run_id)
    rollup_counts = (
        rollup.read().groupBy("run_id").agg(F.sum("event_count").alias("rollup_events"))
    )
    return runs.compute_run_sizes(table.read()).join(rollup_counts, "run_id", "full")


def run_load_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Execute ``load_requests`` against the team tables and return the outcome of each request."""
    inbox = UnpackedInbox(create_scratch_folder(spark, "inbox"))
    unpack_jobs = [
        partial(inbox.unpack_lines, read_table(spark, data_dir, "event_lines")),
        partial(inbox.unpack_rows, read_table(spark, data_dir, "flat_events")),
    ]
    run_concurrently(spark, unpack_jobs)
    queue = RequestQueue(resolve_output_folder(spark, output), inbox)
    queue.run(read_table(spark, data_dir, "load_requests"))
    return queue.outcomes()


def team_workspace_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    teams: int = TEAM_COUNT,
) -> DataFrame:
    """Load each team's requested flat files into its own table and compare each with the baseline."""
    output_folder = resolve_output_folder(spark, output)
    names = team_names(teams)
    tables = {team: team_table(output_folder, team) for team in names}
    requested_files = (
        read_table(spark, data_dir, "load_requests")
        .filter(F.col("team").isin(names) & (F.col("run_id") != ""))
        .select("team", "run_id", "file_name")
        .distinct()
    )
    requested_events = read_table(spark, data_dir, "flat_events").join(
        requested_files, "file_name"
    )
    # The load ID covers both inputs, so the teams' runs are reloaded when either gets a new batch.
    input_tables = ("flat_events", "load_requests")
    load_id = " and ".join(
        f"{name}-{len(discover_file_batches(output_folder, data_dir, name))}"
        for name in input_tables
    )
    with staged(requested_events, "team") as staged_events:

        def load_team(team: str) -> None:
            tables[team].replace_runs(
                flatten_rows(staged_events.filter(F.col("team") == team)), load_id
            )

        run_concurrently(
            spark,
            [
                partial(load_team, team)
                for team in staged_events.agg(F.collect_set("team")).first()[0]
            ],
        )
    workspaces = {team: table.read() for team, table in tables.items()}
    workspaces[runs.SHARED_WORKSPACE] = read_events(spark, data_dir)
    return runs.compare_workspaces(side_by_side(workspaces), names)


def export_run_files(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Export every run as JSON Lines and Parquet, then read both back and return the verified counts."""
    export = RunExport.write(
        read_events(spark, data_dir), resolve_output_folder(spark, output)
    )
    logger.info("Exported to %s.", export.folder.path)
    return export.verified_counters()


def compact_event_table(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write a deduplicated event log and report how much duplicates inflated row counts and revenue."""
    events = read_events(spark, data_dir)
    table = EventTable(resolve_output_folder(spark, output) / "compacted")
    compact(events, table)
    return quality.measure_duplicate_inflation(events, table.read())


def player_timeline_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    user_id: str = "u_000005",
) -> DataFrame:
    """Load the event log into a user lookup table and return one user's events in time order."""
    table = UserLookupTable(resolve_output_folder(spark, output) / "events_by_user")
    _append_pending_events(table, data_dir)
    return build_player_timelines(table.events_of(user_id)).drop("user_id")


def validate_event_payloads(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count violations of the event taxonomy by event, field and violation type."""
    taxonomy = read_table(spark, data_dir, "payload_fields")
    return quality.count_payload_violations(
        repartition_small_scan(read_events(spark, data_dir)), taxonomy
    )


def payload_field_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the payload fields of each event type, with their data types and value ranges."""
    return quality.build_payload_field_catalog(
        repartition_small_scan(read_events(spark, data_dir))
    )


def run_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count events and users per run."""
    return runs.compute_run_sizes(read_events(spark, data_dir))


def settings_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find names that appear in events but not in the settings tables, and vice versa."""
    table_names = ("ab_variants", "channel_costs", "promo_calendar", "shop_products")
    settings = {name: read_table(spark, data_dir, name) for name in table_names}
    return quality.settings_coverage(read_events(spark, data_dir), **settings)


def event_inventory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every event type in the taxonomy or the log, with its row count, player count and dates."""
    taxonomy = read_table(spark, data_dir, "payload_fields")
    return quality.event_inventory(read_events(spark, data_dir), taxonomy)
