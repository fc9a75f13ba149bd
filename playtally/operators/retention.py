"""Player retention by install cohort and days since install."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.events import is_session_start, named, revenue
from playtally.functions.numbers import zero_if_null, percent, safe_divide, sum_if
from playtally.operators.log import get_run_end_dates
from playtally.operators.players import with_install_claim
from playtally.schema import DEFAULT_DATE, PLAYER_KEYS

COHORT_KEYS = ("run_id", "cohort_date")
MATRIX_DAYS = 30
CURVE_DAYS = 90


def compute_retention_by(
    sessions: DataFrame,
    keys: Sequence[str],
    days: Sequence[int],
    exact_day: bool = False,
) -> DataFrame:
    """Compute ``users`` per group, plus ``dN_users`` and ``dN_retention`` for each day N in ``days``."""
    days_since_install = F.col("days_since_install")
    retention_conditions = {
        f"d{day}_users": (
            days_since_install == day if exact_day else days_since_install >= day
        )
        for day in days
    }
    return (
        sessions.groupBy(*keys, "user_id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in retention_conditions.items()
            ]
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("users"),
            *[F.count_if(name).alias(name) for name in retention_conditions],
        )
        .withColumns(
            {f"d{day}_retention": percent(f"d{day}_users", "users") for day in days}
        )
    )


def cohort_retention(
    events: DataFrame,
    days: Sequence[int] = (1, 7, 14, 30),
    chart_size_threshold: int = 100,
    exact_day: bool = False,
) -> DataFrame:
    """Compute retention by the cohort logged on each session, without adjusting for immature cohorts.

    With ``exact_day``, later sessions do not count toward day N. ``charted`` flags the cohorts that
    are large enough to plot.
    """
    return (
        compute_retention_by(
            events.filter(is_session_start()), COHORT_KEYS, days, exact_day
        )
        .withColumnRenamed("users", "d0_users")
        .withColumn("charted", F.col("d0_users") > chart_size_threshold)
    )


def retention_anomaly(
    events: DataFrame, size_threshold: int = 500, retention_threshold_pct: int = 15
) -> DataFrame:
    """Flag large cohorts with abnormally low day 1 retention, which usually indicates paid bot traffic."""
    users = F.col("users")
    is_anomaly = (users > size_threshold) & (
        F.col("d1_users") * 100 < users * retention_threshold_pct
    )
    return compute_retention_by(
        events.filter(is_session_start()), COHORT_KEYS, [1]
    ).select(
        *COHORT_KEYS,
        users.alias("cohort_size"),
        "d1_retention",
        F.when(is_anomaly, "ANOMALY").otherwise("OK").alias("status"),
    )


def cohort_day_users(events: DataFrame, last_day: int = MATRIX_DAYS) -> DataFrame:
    """Return the non-zero cells of :func:`retention_matrix` in long format, for heat maps."""
    return (
        events.filter(
            is_session_start() & F.col("days_since_install").between(0, last_day)
        )
        .groupBy(*COHORT_KEYS, F.col("days_since_install").alias("day_n"))
        .agg(F.count_distinct("user_id").alias("users"))
    )


def retention_matrix(events: DataFrame) -> DataFrame:
    """Count each cohort's active users on each day since install, as columns ``day_0`` to ``day_30``.

    A player's active days are packed into a bit mask, so only one row per player is shuffled.
    """
    sessions = events.filter(
        is_session_start() & F.col("days_since_install").between(0, MATRIX_DAYS)
    )
    days = range(MATRIX_DAYS + 1)
    return (
        sessions.groupBy(*COHORT_KEYS, "user_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, days_since_install)")).alias("ages"))
        .groupBy(*COHORT_KEYS)
        .agg(*[F.sum(F.getbit("ages", F.lit(day))).alias(f"day_{day}") for day in days])
    )


def build_cohort_days(events: DataFrame, last_day: int = CURVE_DAYS) -> DataFrame:
    """Build daily metrics per install cohort, with one row for every ``day_n`` from 0 to ``last_day``.

    Players are assigned to the cohort of their install; those without an install date are excluded.
    ``active`` and ``revenue`` (including duplicates) cover that exact day, and ``cum_revenue`` is
    the running total through it. ``observed_days`` is the cohort's age at the end of its run,
    which distinguishes days without activity from days not yet observed.
    """
    # Clamp days to [-1, last_day + 1] to bound the number of rows per player.
    day_n = F.least(F.greatest("days_since_install", F.lit(-1)), F.lit(last_day + 1))
    player_days = (
        with_install_claim(
            events.filter(named("session_start", "iap_purchase")), ["cohort_date"]
        )
        .groupBy(*PLAYER_KEYS, day_n.alias("day_n"))
        .agg(
            F.min("install").alias("claim"),
            F.bool_or(is_session_start()).alias("active"),
            F.sum(revenue()).alias("revenue"),
        )
        .withColumn("install", F.min("claim").over(Window.partitionBy(*PLAYER_KEYS)))
        .withColumn("cohort_date", F.col("install.cohort_date"))
        .filter(F.col("cohort_date") != DEFAULT_DATE)
    )
    cohorts = (
        player_days.groupBy(*COHORT_KEYS, "day_n")
        .agg(
            F.count_if(F.col("claim") == F.col("install")).alias("installs"),
            F.count_if("active").alias("active"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("entry", F.struct("day_n", F.struct("active", "revenue")))
        .groupBy(*COHORT_KEYS)
        .agg(
            F.sum("installs").alias("cohort_size"),
            sum_if(F.col("day_n") < 0, "revenue").alias("opening_revenue"),
            F.map_from_entries(F.collect_list("entry")).alias("days"),
        )
    )
    day_metrics = F.col("days")[F.col("day_n")]
    cumulative_window = Window.partitionBy(*COHORT_KEYS).orderBy("day_n")
    return (
        cohorts.withColumn("day_n", F.explode(F.sequence(F.lit(0), F.lit(last_day))))
        .withColumns(
            {
                "active": zero_if_null(day_metrics["active"]),
                "revenue": zero_if_null(day_metrics["revenue"]),
            }
        )
        .withColumn(
            "cum_revenue",
            F.col("opening_revenue") + F.sum("revenue").over(cumulative_window),
        )
        .join(get_run_end_dates(events), "run_id")
        .withColumn("observed_days", F.datediff("run_end", "cohort_date"))
        .drop("days", "opening_revenue", "run_end")
    )


def is_day_observed() -> Column:
    """Return whether a :func:`build_cohort_days` row falls on or before its run's end date."""
    return F.col("day_n") <= F.col("observed_days")


def retention_curve(events: DataFrame, last_day: int = CURVE_DAYS) -> DataFrame:
    """Compute the percentage of players active on each exact day since install.

    Players are ``eligible`` for day N only if they installed at least N days before their run ended,
    so recent installs do not bias the tail of the curve downward.
    """
    return (
        build_cohort_days(events, last_day)
        .filter(is_day_observed())
        .groupBy("run_id", "day_n")
        .agg(F.sum("cohort_size").alias("eligible"), F.sum("active").alias("returned"))
        .withColumn("retention_pct", safe_divide(F.col("returned") * 100, "eligible"))
    )
