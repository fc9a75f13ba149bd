"""Sessionize player activity by inactivity timeout rather than by logged session id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.events import is_session_start
from playtally.functions.numbers import false_if_null
from playtally.functions.times import epoch, seconds_between
from playtally.schema import PLAYER_KEYS

IDLE_MINUTES = 30


def activity_fragments(
    events: DataFrame, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Aggregate each player's events, including duplicates, by tumbling window (``slot``) of ``idle_minutes``.

    No gap within a slot can exceed the inactivity timeout, so this pre-aggregation preserves session
    boundaries, and fragments from different loads can be unioned.
    """
    slot = F.floor(
        F.floor(seconds_between(epoch(), "event_timestamp")) / (idle_minutes * 60)
    )
    return events.groupBy(*PLAYER_KEYS, slot.alias("slot")).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(is_session_start()).alias("session_starts"),
    )


def stretches(
    intervals: DataFrame, idle_minutes: int = IDLE_MINUTES, within: Sequence[str] = ()
) -> DataFrame:
    """Merge fragments and previously merged intervals that are at most ``idle_minutes`` apart.

    The ``within`` columns are additional partition keys. Even very active players have only a few
    intervals per slot, so the window needs no skew handling.
    """
    player_window = Window.partitionBy(*PLAYER_KEYS, *within).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "begins",
            ~false_if_null(
                seconds_between(prev_max_end, "started_at") <= idle_minutes * 60
            ),
        )
        .withColumn("stretch", F.count_if("begins").over(player_window))
        .groupBy(*PLAYER_KEYS, *within, "stretch")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("session_starts").alias("session_starts"),
        )
        .drop("stretch")
    )
