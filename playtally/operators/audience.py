"""Audience metrics: active users, session frequency, churn and time-of-day activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.distributions import chi_square_term
from playtally.functions.events import is_session_start, named
from playtally.functions.numbers import (
    safe_divide,
    rounded_ratio,
    sum_if,
    count_users_if,
)
from playtally.operators.joins import broadcast_if_small
from playtally.operators.log import deduplicate_events, get_run_end_dates
from playtally.schema import PLAYER_KEYS

# Window lengths in calendar days for daily, weekly and monthly active users.
AUDIENCE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# A player who is inactive for more than this many days counts as churned.
MAX_IDLE_DAYS = 14

# UTC hour ranges as (inclusive start hour, exclusive end hour, expected share of sessions).
DAY_PARTS = (
    (0, 7, 0.05),
    (7, 9, 0.15),
    (9, 12, 0.10),
    (12, 14, 0.20),
    (14, 18, 0.10),
    (18, 21, 0.25),
    (21, 24, 0.15),
)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count the distinct players who started a session, per run and day."""
    sessions = events.filter(is_session_start())
    return sessions.groupBy("run_id", "event_date").agg(
        F.count_distinct("user_id").alias("dau")
    )


def daily_sessions(events: DataFrame) -> DataFrame:
    """Compute active users, sessions per user and mean session minutes per run and day.

    A session is attributed to its start date, and its duration to its end date. Events are not
    deduplicated.
    """
    duration = payload.field(
        "session_duration_sec", payload.INTEGER_OR_ZERO, ~is_session_start()
    )
    daily_totals = (
        events.filter(named("session_start", "session_end"))
        .groupBy("run_id", "event_date")
        .agg(
            count_users_if(is_session_start()).alias("dau"),
            F.count_if(is_session_start()).alias("sessions"),
            F.count_if(~is_session_start()).alias("ends"),
            F.sum(duration).alias("seconds"),
        )
    )
    return daily_totals.withColumns(
        {
            "sessions_per_user": rounded_ratio("sessions", "dau", 2),
            "avg_session_min": rounded_ratio("seconds", F.col("ends") * 60, 2),
        }
    ).drop("ends", "seconds")


def rolling_audience(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each active day.

    Each window counts a player by their latest active date, which is valid until their next one.
    Active dates are aggregated by date and validity period before being exploded over the
    following days, so player-level rows are never multiplied by the window length.
    """
    active_dates = (
        events.filter(is_session_start()).select(*PLAYER_KEYS, "event_date").distinct()
    )
    next_active_date = F.lead("event_date").over(
        Window.partitionBy(*PLAYER_KEYS).orderBy("event_date")
    )
    valid_days = F.least(
        F.datediff(next_active_date, "event_date"),
        F.lit(max(AUDIENCE_WINDOW_DAYS.values())),
    )
    player_counts = (
        active_dates.withColumn("stands_for", valid_days)
        .groupBy("run_id", "event_date", "stands_for")
        .agg(F.count("*").alias("players"))
    )
    active_user_aggs = [
        sum_if(F.col("days_ago") < days, "players").alias(name)
        for name, days in AUDIENCE_WINDOW_DAYS.items()
    ]
    return (
        player_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy("run_id", F.date_add("event_date", "days_ago").alias("event_date"))
        .agg(*active_user_aggs)
        .filter(F.col("dau") > 0)
        .withColumn("sticky_factor", safe_divide("dau", "mau"))
    )


def churn_labels(events: DataFrame, max_idle_days: int = MAX_IDLE_DAYS) -> DataFrame:
    """Label players as churned if their last session is more than ``max_idle_days`` before the run's end."""
    players = (
        events.filter(is_session_start())
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.max("event_date").alias("last_session_date"),
            F.count_distinct("event_date").alias("active_days"),
        )
    )
    idle_days = F.datediff("run_end", "last_session_date")
    return (
        players.join(broadcast_if_small(get_run_end_dates(events)), "run_id")
        .withColumns({"idle_days": idle_days, "churned": idle_days > max_idle_days})
        .drop("run_end")
    )


def session_hour_profile(events: DataFrame) -> DataFrame:
    """Compare deduplicated session starts per hour range with the expected shares.

    A large ``chi_square`` suggests scripted traffic or a clock problem.
    """
    session_starts = deduplicate_events(
        events.filter(is_session_start()), F.hour("event_timestamp").alias("hour")
    )
    day_part_structs = [
        F.struct(
            F.lit(start_hour).alias("from_hour"),
            F.lit(end_hour).alias("to_hour"),
            F.count_if(F.col("hour").between(start_hour, end_hour - 1)).alias(
                "sessions"
            ),
            F.lit(share).alias("expected_share"),
        )
        for start_hour, end_hour, share in DAY_PARTS
    ]
    session_counts = (
        session_starts.groupBy("run_id")
        .agg(F.count("*").alias("total"), F.array(*day_part_structs).alias("parts"))
        .select("run_id", "total", F.inline("parts"))
    )
    term = chi_square_term(F.col("sessions"), F.col("total") * F.col("expected_share"))
    return session_counts.select(
        "run_id",
        "from_hour",
        "to_hour",
        "sessions",
        safe_divide("sessions", "total").alias("share"),
        "expected_share",
        F.sum(term).over(Window.partitionBy("run_id")).alias("chi_square"),
    )
