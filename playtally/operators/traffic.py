"""Install attribution and player value by traffic source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_session_start
from playtally.functions.numbers import (
    cast_to_doubles,
    percent,
    safe_divide,
    rounded_ratio,
)
from playtally.operators.joins import cross_join_settings
from playtally.operators.log import get_run_end_dates, runs
from playtally.operators.players import get_installed_players, is_payer, is_retained
from playtally.schema import DEFAULT_DATE

SOURCE_KEYS = ("run_id", "install_source")
BATCH_KEYS = ("run_id", "cohort_date", "install_source")

# The install source for unpaid traffic.
ORGANIC = "organic"


def get_sessions_with_source(events: DataFrame) -> DataFrame:
    """Return session starts with ``install_source`` and ``is_first_session`` parsed from each payload."""
    return payload.with_payload_fields(
        events.filter(is_session_start()),
        is_first_session=payload.FLAG_OR_FALSE,
        install_source=payload.TEXT_OR_EMPTY,
    )


def get_scheduled_installs(events: DataFrame, run_settings: DataFrame) -> DataFrame:
    """Return first sessions whose cohort date is in the run's planned date range, adding ``run_day``."""
    return (
        get_sessions_with_source(events.filter(payload.may_contain_true()))
        .filter("is_first_session")
        .join(run_settings, "run_id")
        .withColumn("run_day", F.datediff("cohort_date", "start_date"))
        .filter((F.col("run_day") >= 0) & (F.col("run_day") < F.col("duration_days")))
    )


def installs_by_source(events: DataFrame, install_threshold: int = 10) -> DataFrame:
    """Count installs and returning users per day and source.

    The return ratio compares two different populations and can exceed 100%. It is a rough indicator of
    traffic quality, reported only for days with more than ``install_threshold`` installs.
    """
    group_keys = ["run_id", "event_date", "install_source"]
    daily_counts = (
        get_sessions_with_source(events)
        .groupBy(*group_keys, "user_id")
        .agg(
            F.bool_or("is_first_session").alias("installed"),
            F.max("days_since_install").alias("last_age"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if("installed").alias("installs"),
            F.count_if(is_retained(1)).alias("returning_users"),
        )
    )
    return_ratio = F.when(
        F.col("installs") > install_threshold, percent("returning_users", "installs")
    )
    return daily_counts.withColumn("return_ratio_pct", return_ratio)


def fit_install_decay(events: DataFrame, run_settings: DataFrame) -> DataFrame:
    """Fit ``initial_installs * exp(-decay_rate * day)`` to each run's daily installs by log-linear regression."""
    daily_installs = (
        get_scheduled_installs(events, run_settings)
        .groupBy("run_id", "run_day")
        .agg(F.count_distinct("user_id").alias("installs"))
    )
    return (
        daily_installs.groupBy("run_id")
        .agg(
            F.count("*").alias("days"),
            F.sum("installs").alias("installs"),
            (0.0 - F.regr_slope(F.ln("installs"), "run_day")).alias("decay_rate"),
            F.exp(F.regr_intercept(F.ln("installs"), "run_day")).alias(
                "initial_installs"
            ),
        )
        .filter(F.col("days") >= 2)
    )


def _rank_in_run(metric: str) -> Column:
    return F.rank().over(Window.partitionBy("run_id").orderBy(F.desc(metric)))


def source_quality(events: DataFrame) -> DataFrame:
    """Compute retention, conversion and revenue per install by source, and rank the sources in each run."""
    installs = F.count("*")
    retention_rates = [
        percent(F.count_if(is_retained(day)), installs).alias(f"d{day}_retention")
        for day in (1, 7, 30)
    ]
    return (
        get_installed_players(events)
        .groupBy(*SOURCE_KEYS)
        .agg(
            installs.alias("installs"),
            *retention_rates,
            percent(F.count_if(is_payer()), installs).alias("conversion_pct"),
            rounded_ratio(F.sum("spend"), installs, 2).alias("arpu"),
        )
        .withColumn("retention_rank", _rank_in_run("d7_retention"))
        .withColumn("arpu_rank", _rank_in_run("arpu"))
    )


def cohort_source_retention(
    events: DataFrame, retention_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute retention by cohort date and install source.

    Unlike the ratio in :func:`installs_by_source`, this tracks the same players over time. A rate
    is null until the cohort has been observed long enough. Installs without a cohort date are excluded.
    """
    observed_days = F.datediff("run_end", "cohort_date")
    retention_rates = [
        F.when(observed_days >= day, percent(f"d{day}_users", "installs")).alias(
            f"d{day}_retention"
        )
        for day in retention_days
    ]
    return (
        get_installed_players(events)
        .filter(F.col("cohort_date") != DEFAULT_DATE)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.count("*").alias("installs"),
            *[
                F.count_if(is_retained(day)).alias(f"d{day}_users")
                for day in retention_days
            ],
        )
        .join(get_run_end_dates(events), "run_id")
        .select(*BATCH_KEYS, "installs", *retention_rates)
    )


def unit_economics(events: DataFrame, channel_costs: DataFrame) -> DataFrame:
    """Compare revenue per install (LTV) with acquisition cost (CAC) for each run and source.

    Sources with a cost but no installs, or with installs but no cost data, are both included.
    """
    source_revenue = (
        get_installed_players(events)
        .groupBy(*SOURCE_KEYS)
        .agg(F.count("*").alias("installs"), F.sum("spend").alias("revenue"))
    )
    source_costs = cross_join_settings(runs(events), channel_costs)
    return (
        source_revenue.join(source_costs, list(SOURCE_KEYS), "full")
        .fillna(0, ["installs", "revenue"])
        .select(
            *SOURCE_KEYS,
            "installs",
            "revenue",
            safe_divide("revenue", "installs").alias("ltv"),
            "cac_usd",
            safe_divide(safe_divide("revenue", "installs"), "cac_usd").alias("roi"),
            (F.col("revenue") - compute_acquisition_cost("installs")).alias(
                "profit_usd"
            ),
        )
        .withColumns(cast_to_doubles("revenue", "profit_usd"))
    )


def compute_acquisition_cost(installs_column: str) -> Column:
    """Compute total acquisition cost as the install count times the row's ``cac_usd``."""
    return F.col(installs_column) * F.col("cac_usd")
