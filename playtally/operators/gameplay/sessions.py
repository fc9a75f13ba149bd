"""Session reconciliation, gaps between sessions and player event timelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_session_start, named
from playtally.functions.numbers import all_of, sum_if
from playtally.functions.times import whole_seconds_between
from playtally.operators.series import Series, position, previous
from playtally.schema import PLAYER_KEYS, TIME_ORDER

SESSION_KEYS = (*PLAYER_KEYS, "session_id")

# Maps each total reported by a session end event to the recomputed column it must match.
REPORTED_TOTALS = {
    "session_duration_sec": "duration_sec",
    "events_count": "events",
    "stages_played": "stages",
    "gems_spent": "gems_spent",
    "gold_spent": "gold_spent",
}


def session_summary(events: DataFrame) -> DataFrame:
    """Recompute each session's totals and compare them with those reported by its last end event.

    ``status`` is ``ok``, ``mismatch`` (events were lost or the client miscounted) or ``no_end``.
    """
    session_events = events.filter(F.col("session_id") != "")
    is_end = named("session_end")
    fields = {
        "currency": payload.TEXT,
        **dict.fromkeys(["amount", *REPORTED_TOTALS], payload.INTEGER),
    }
    end_report = F.when(is_end, F.struct(*TIME_ORDER, *REPORTED_TOTALS)).alias("report")
    parsed_events = payload.with_payload_fields(
        session_events, named("economy_sink") | is_end, **fields
    ).select(*SESSION_KEYS, *TIME_ORDER, "event_name", "currency", "amount", end_report)
    # Using a Series lets deduplication and aggregation share a single shuffle. Sorting is fastest
    # with the highest-cardinality key first.
    keys = ("session_id", *PLAYER_KEYS)
    unique_events = Series.of(
        parsed_events,
        keys,
        ["event_id"],
        session_events.select(*SESSION_KEYS),
        distinct=True,
    ).rows()
    started_at = F.min("event_timestamp")
    ended_at = F.max("event_timestamp")
    totals = unique_events.groupBy(*keys).agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        whole_seconds_between(started_at, ended_at).alias("duration_sec"),
        F.count_if(~is_end).alias("events"),
        F.count_if(named("stage_start")).alias("stages"),
        sum_if(~is_end & (F.col("currency") == "gems"), "amount").alias("gems_spent"),
        sum_if(~is_end & (F.col("currency") == "gold"), "amount").alias("gold_spent"),
        F.bool_or(is_session_start()).alias("has_start"),
        F.max("report").alias("report"),
    )
    report = F.col("report")
    totals_match = all_of(
        report[field] == F.col(column) for field, column in REPORTED_TOTALS.items()
    )
    status = (
        F.when(report.isNull(), "no_end").when(totals_match, "ok").otherwise("mismatch")
    )
    return totals.select(
        *SESSION_KEYS,
        *totals.drop(*SESSION_KEYS, "report").columns,
        status.alias("status")
    )


def session_gaps(events: DataFrame) -> DataFrame:
    """Compute the gap before each session and compare it with the gap logged by the client.

    The gap is negative if sessions overlap, and null if the previous session has no end event.
    """
    boundary_events = events.filter(
        named("session_start", "session_end") & (F.col("session_id") != "")
    )
    logged_gap = payload.field("time_since_last_session_sec", payload.INTEGER)
    start_event = F.when(
        is_session_start(), F.struct(*TIME_ORDER, logged_gap.alias("logged_gap_sec"))
    )
    ended_at = F.when(~is_session_start(), F.col("event_timestamp"))
    sessions = (
        boundary_events.select(
            *SESSION_KEYS, start_event.alias("start"), ended_at.alias("ended_at")
        )
        .groupBy(*SESSION_KEYS)
        .agg(F.min("start").alias("start"), F.max("ended_at").alias("ended_at"))
        .filter(F.col("start").isNotNull())
        .select(
            *SESSION_KEYS, "start.event_timestamp", "start.logged_gap_sec", "ended_at"
        )
    )
    series = Series.of(
        sessions,
        PLAYER_KEYS,
        ["event_timestamp", "session_id"],
        boundary_events.select(*PLAYER_KEYS),
    )
    gap = whole_seconds_between("before.ended_at", "event_timestamp")
    return (
        series.with_running(
            session_index=position(), before=previous(F.struct("ended_at"))
        )
        .rows()
        .select(*SESSION_KEYS, "session_index", gap.alias("gap_sec"), "logged_gap_sec")
        .withColumn("agrees", F.col("gap_sec").eqNullSafe(F.col("logged_gap_sec")))
    )


def build_player_timelines(events: DataFrame) -> DataFrame:
    """Return each player's events with their chronological ``position``, for support and debugging."""
    detail_columns = [
        "event_name",
        "event_timestamp",
        "session_id",
        "days_since_install",
        "event_properties",
    ]
    series = Series.of(
        events.select(*PLAYER_KEYS, "event_id", *detail_columns),
        PLAYER_KEYS,
        TIME_ORDER,
        distinct=True,
    )
    numbered_events = series.with_running(position=position()).rows()
    return numbered_events.select(*PLAYER_KEYS, "event_id", "position", *detail_columns)
