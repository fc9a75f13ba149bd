"""Batch and streaming jobs that build and query rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import rollups
from playtally.operators.activity import IDLE_MINUTES
from playtally.session import resolve_output_folder
from playtally.sources.event_table import EventTable
from playtally.sources.flatten import flatten_rows
from playtally.sources.folder import Folder
from playtally.sources.intake import get_pending_loads
from playtally.sources.rollup_table import RollupTable
from playtally.sources.tables import DataDir, read_events, read_table
from playtally.streaming.activity import ActivityLog
from playtally.streaming.arrivals import replay_as_stream
from playtally.streaming.ingest import LineIngest
from playtally.streaming.rollups import maintain


def _build_rollup(
    output_folder: Folder, data_dir: str, rollup: rollups.Rollup
) -> DataFrame:
    table = RollupTable(output_folder / rollup.name, rollup)
    for events, load_id in get_pending_loads(table, data_dir):
        table.add_events(events, load_id)
    return table.read()


def _stream_rollup(
    output_folder: Folder, data_dir: str, rollup: rollups.Rollup
) -> DataFrame:
    table = RollupTable(output_folder / f"live_{rollup.name}", rollup)
    maintain(
        table, replay_as_stream(table.folder, data_dir, needed=rollup.needed)
    ).awaitTermination()
    return table.read()


def rollup_events_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the exact daily event rollup from two loads that cover the same days and players."""
    rollup = rollups.EXACT_DAILY_EVENTS
    table = RollupTable(resolve_output_folder(spark, output) / rollup.name, rollup)
    in_first_load = F.substring("event_id", -1, 1).between("0", "9")
    for events, load_id in get_pending_loads(table, data_dir):
        table.add_events(events.filter(in_first_load), f"first part of {load_id}")
        table.add_events(events.filter(~in_first_load), load_id)
    return rollups.estimate_sketches(rollup, table.read())


def rollup_after_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str = "more_whales",
) -> DataFrame:
    """Sync daily event counts with the event table before and after reloading a run from ``flat_events``."""
    output_folder = resolve_output_folder(spark, output) / "reloaded"
    table = EventTable(output_folder / "events")
    counts = RollupTable(output_folder / "event_counts", rollups.EVENT_COUNTS)
    for events, load_id in get_pending_loads(table, data_dir):
        table.append(events, load_id)
    counts.follow(table)
    replacement_events = read_table(spark, data_dir, "flat_events").withColumn(
        "run_id", F.lit(run_id)
    )
    table.replace_run(run_id, flatten_rows(replacement_events))
    counts.follow(table)
    return rollups.estimate_sketches(counts.rollup, counts.read())


def rollup_monthly_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a stored daily rollup into monthly event totals and distinct user counts."""
    daily_rollup = _build_rollup(
        resolve_output_folder(spark, output), data_dir, rollups.SKETCHED_DAILY_EVENTS
    )
    return rollups.compute_monthly_totals(daily_rollup)


def approx_rolling_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per platform from stored sketches."""
    daily_sketches = _build_rollup(
        resolve_output_folder(spark, output), data_dir, rollups.DAILY_AUDIENCE
    )
    return rollups.estimate_rolling_active_users(daily_sketches)


def stream_events_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily event rollup from a stream, with approximate user and session counts."""
    states = _stream_rollup(
        resolve_output_folder(spark, output), data_dir, rollups.SKETCHED_DAILY_EVENTS
    )
    return rollups.estimate_sketches(rollups.SKETCHED_DAILY_EVENTS, states)


def stream_retention_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate returning user counts per cohort and platform from a stream."""
    states = _stream_rollup(
        resolve_output_folder(spark, output), data_dir, rollups.COHORT_RETURNS
    )
    return rollups.estimate_sketches(rollups.COHORT_RETURNS, states)


def stream_iap_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain exact daily totals of payment attempts, purchases, payers and revenue from a stream."""
    return rollups.compute_payment_stats(
        _stream_rollup(
            resolve_output_folder(spark, output), data_dir, rollups.DAILY_PAYMENTS
        )
    )


def stream_player_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each player's latest state snapshot from a stream."""
    return rollups.get_latest_player_states(
        _stream_rollup(
            resolve_output_folder(spark, output), data_dir, rollups.PLAYER_STATE
        )
    )


def stream_activity_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    idle_minutes: int = IDLE_MINUTES,
) -> DataFrame:
    """Sessionize the event stream into per-player activity windows, split by an inactivity gap."""
    activity = ActivityLog(
        resolve_output_folder(spark, output) / "activity", idle_minutes
    )
    activity.maintain(
        replay_as_stream(activity.folder, data_dir, needed=activity.needed)
    ).awaitTermination()
    return activity.stretches()


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest ``event_lines`` as a deduplicated stream and return a reconciliation of all input lines."""
    output_folder = resolve_output_folder(spark, output) / "ingested_events"
    ingest = LineIngest(EventTable(output_folder))
    ingest.maintain(
        replay_as_stream(output_folder, data_dir, "event_lines")
    ).awaitTermination()
    return ingest.account()


def latest_player_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each player's latest state snapshot from the event log without materializing a table."""
    snapshots = rollups.PLAYER_STATE.inputs(read_events(spark, data_dir))
    return rollups.get_latest_player_states(rollups.PLAYER_STATE.summarize(snapshots))
