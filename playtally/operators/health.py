"""Game health scorecard that compares KPIs with benchmark ranges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_session_start, named
from playtally.functions.numbers import safe_divide, sum_if
from playtally.operators.audience import rolling_audience
from playtally.operators.payers import WHALE_THRESHOLD_USD
from playtally.operators.players import get_all_players, is_payer, is_retained
from playtally.schema import DEFAULT_DATE

# Inclusive (min, max) benchmark range of each metric for a game of this genre.
HEALTHY_RANGES = {
    "sessions_per_active_day": (2, 4),
    "session_minutes": (5, 15),
    "sticky_factor": (0.15, 0.25),
    "d1_retention": (35, 45),
    "d7_retention": (15, 20),
    "d30_retention": (5, 10),
    "non_payer_pct": (95, 98),
    "whale_revenue_pct": (50, 60),
}


def build_scorecard(
    events: DataFrame, ranges: Mapping[str, tuple[float, float]] = HEALTHY_RANGES
) -> DataFrame:
    """Return one row per run and metric in ``ranges``, with a ``verdict`` of low, healthy or high.

    Duplicate events are included, as in the dashboards. Events without a timestamp have no valid date
    and are excluded, as are unparseable session durations. Day-N retention counts only cohorts at
    least N days old at the end of the run; if there are none, its value and verdict are null.
    """
    dated_events = events.filter(F.col("event_date") != DEFAULT_DATE)
    duration = payload.field(
        "session_duration_sec", payload.INTEGER, named("session_end")
    )
    players = get_all_players(
        dated_events.withColumn("seconds", duration),
        F.count_if(is_session_start()).alias("sessions"),
        F.count("seconds").alias("timed_sessions"),
        F.sum("seconds").alias("seconds_played"),
        F.min(
            F.when(is_session_start(), F.nullif("cohort_date", F.lit(DEFAULT_DATE)))
        ).alias("cohort_date"),
        F.max("event_date").alias("last_seen"),
    )
    retention_days = (1, 7, 30)
    cohorts = players.groupBy("run_id", "cohort_date").agg(
        F.count("*").alias("players"),
        F.count_if(~is_payer()).alias("non_payers"),
        sum_if(F.col("spend") > WHALE_THRESHOLD_USD, "spend").alias("whale_spend"),
        F.max("last_seen").alias("last_seen"),
        *[
            F.sum(name).alias(name)
            for name in ("sessions", "timed_sessions", "seconds_played", "spend")
        ],
        *[
            F.count_if(is_retained(day)).alias(f"d{day}_users")
            for day in retention_days
        ],
    )
    cohort_age = F.datediff(
        F.max("last_seen").over(Window.partitionBy("run_id")), "cohort_date"
    )

    def compute_retention_pct(day: int) -> Column:
        is_eligible = F.col("age") >= day
        return safe_divide(
            sum_if(is_eligible, f"d{day}_users") * 100, sum_if(is_eligible, "players")
        )

    run_metrics = (
        cohorts.withColumn("age", cohort_age)
        .groupBy("run_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            safe_divide(F.sum("seconds_played"), F.sum("timed_sessions") * 60).alias(
                "session_minutes"
            ),
            safe_divide(F.sum("non_payers") * 100, F.sum("players")).alias(
                "non_payer_pct"
            ),
            safe_divide(F.sum("whale_spend") * 100, F.sum("spend")).alias(
                "whale_revenue_pct"
            ),
            *[
                compute_retention_pct(day).alias(f"d{day}_retention")
                for day in retention_days
            ],
        )
    )
    audience_metrics = (
        rolling_audience(dated_events)
        .groupBy("run_id")
        .agg(
            F.sum("dau").alias("active_days"),
            safe_divide(F.sum("dau"), F.sum("mau")).alias("sticky_factor"),
        )
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("metric_value"),
            F.lit(float(low)).alias("healthy_from"),
            F.lit(float(high)).alias("healthy_to"),
        )
        for metric, (low, high) in ranges.items()
    ]
    value = F.col("metric_value")
    verdict = (
        F.when(value < F.col("healthy_from"), "low")
        .when(value > F.col("healthy_to"), "high")
        .when(value.isNotNull(), "healthy")
    )
    return (
        run_metrics.join(audience_metrics, "run_id", "left")
        .withColumn("sessions_per_active_day", safe_divide("sessions", "active_days"))
        .select("run_id", F.inline(F.array(*metric_structs)))
        .withColumn("verdict", verdict)
    )
