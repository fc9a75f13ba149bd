"""Observed lifetime value (LTV): cumulative revenue per install by age in days, with no fixed horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.events import is_purchase, revenue
from playtally.functions.numbers import zero_if_null, safe_divide
from playtally.operators.histograms import compute_reverse_cumulative_counts
from playtally.operators.joins import broadcast_if_small
from playtally.operators.log import get_run_end_dates
from playtally.operators.players import get_installs
from playtally.schema import DEFAULT_DATE, PLAYER_KEYS


def compute_ltv_by_age(
    players: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``eligible`` players, their ``revenue`` and cumulative ``ltv`` per group and ``day_n``.

    ``players`` must include the grouping ``keys``, each player's ``cohort_date`` and the group's
    ``first_day``. Each day's revenue, including duplicates, is divided by the number of players whose
    cohort has reached that age, so recent cohorts contribute to early days without diluting later ones.
    """
    player_revenue = (
        events.filter(is_purchase())
        .groupBy(*PLAYER_KEYS, F.col("days_since_install").alias("day_n"))
        .agg(F.sum(revenue()).alias("revenue"))
        .groupBy(*PLAYER_KEYS)
        .agg(F.collect_list(F.struct("day_n", "revenue")).alias("spending"))
    )
    max_age = F.datediff("run_end", "cohort_date")
    # Mark each player's last eligible day with a sentinel, their only entry with null revenue.
    last_day_marker = F.array(
        F.struct(max_age.alias("day_n"), F.lit(None).alias("revenue"))
    )
    histogram = (
        players.filter(F.col("cohort_date") != DEFAULT_DATE)
        .join(player_revenue, list(PLAYER_KEYS), "left")
        .join(broadcast_if_small(get_run_end_dates(events)), "run_id")
        .select(
            "*", F.inline(F.concat(last_day_marker, F.coalesce("spending", F.array())))
        )
        .filter(F.col("day_n") <= max_age)
        .groupBy(*keys, "first_day", "day_n")
        .agg(
            F.count_if(F.isnull("revenue")).alias("players"),
            F.sum("revenue").alias("revenue"),
        )
    )
    daily_revenue = zero_if_null(F.when(F.col("is_listed"), F.col("revenue"))).cast(
        "double"
    )
    return (
        compute_reverse_cumulative_counts(histogram, keys, "day_n", F.col("first_day"))
        .select(
            *keys,
            "day_n",
            F.col("reached").alias("eligible"),
            daily_revenue.alias("revenue")
        )
        .withColumn(
            "ltv",
            F.sum(safe_divide("revenue", "eligible")).over(
                Window.partitionBy(*keys).orderBy("day_n")
            ),
        )
    )


def ltv_curve(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`compute_ltv_by_age` to installs, grouped by run and the install columns in ``by``."""
    keys = ["run_id", *by]
    ltv_by_age = compute_ltv_by_age(
        get_installs(events, ["cohort_date", *by]).withColumn("first_day", F.lit(0)),
        events,
        keys,
    )
    return ltv_by_age.select(
        *keys,
        "day_n",
        "eligible",
        safe_divide("revenue", "eligible").alias("revenue_per_player"),
        "ltv"
    )
