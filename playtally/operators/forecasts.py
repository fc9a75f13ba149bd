"""Retention, lifetime value and revenue forecasts from historical cohorts."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null, safe_divide, sum_if
from playtally.operators.retention import (
    COHORT_KEYS,
    build_cohort_days,
    is_day_observed,
)

LTV_DAYS = 30
MAX_DECAY_EXPONENT = 5.0


def fit_retention_power_law(
    curve: DataFrame, horizons: Sequence[int] = (60, 90, 180)
) -> DataFrame:
    """Fit ``a * day ** -b`` to each run's retention curve and evaluate it at the ``horizons``.

    The squared error is computed on the raw percentages; a log-space fit would be dominated by
    the noisy tail and could not use its zeros. For a given ``b`` the optimal ``a`` has a closed form,
    so ``b`` is found by grid search and then refined by bisection on the error's gradient.
    """

    def fit_run(run_pdf: pd.DataFrame) -> pd.DataFrame:
        run_pdf = run_pdf.sort_values("day_n")
        log_days = np.log(run_pdf["day_n"].to_numpy())
        observed = run_pdf["retention_pct"].to_numpy()

        def fit_scale(b: float) -> tuple[float, np.ndarray]:
            decay = np.exp(-b * log_days)
            a = decay @ observed / (decay @ decay)
            return a, a * decay

        grid = np.linspace(0.0, MAX_DECAY_EXPONENT, 501)
        best_index = int(
            np.argmin([np.sum((fit_scale(b)[1] - observed) ** 2) for b in grid])
        )
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, len(grid) - 1)]
        for _ in range(60):
            middle = (low + high) / 2
            fitted = fit_scale(middle)[1]
            is_error_decreasing = (fitted - observed) @ (fitted * log_days) > 0
            low, high = (middle, high) if is_error_decreasing else (low, middle)
        result = (
            run_pdf[["run_id"]]
            .head(1)
            .assign(points=len(run_pdf), a=fit_scale(low)[0], b=low)
        )
        return result if np.count_nonzero(observed) >= 3 else result.head(0)

    fits = (
        curve.where(F.col("day_n") >= 1)
        .groupBy("run_id")
        .applyInPandas(fit_run, "run_id string, points bigint, a double, b double")
    )
    return fits.withColumns(
        {f"d{day}_pct": F.col("a") * F.pow(F.lit(day), -F.col("b")) for day in horizons}
    )


def forecast_cohort_ltv(events: DataFrame) -> DataFrame:
    """Compute each cohort's cumulative revenue per player at day 30 and extrapolate it to day 60.

    The forecast is a linear regression on the logarithm of cohort age, fitted to the observed days.
    """
    day = F.col("day_n")
    observed_days = F.col("observed_days")
    ltv = F.when(is_day_observed(), safe_divide("cum_revenue", "cohort_size"))
    regression_args = (ltv, F.log1p(day))
    forecast = F.regr_intercept(*regression_args) + F.regr_slope(
        *regression_args
    ) * F.log1p(F.lit(60))
    return (
        build_cohort_days(events, LTV_DAYS)
        .groupBy(*COHORT_KEYS, "cohort_size", "observed_days")
        .agg(
            F.max(F.when(day == LTV_DAYS, ltv)).alias("ltv_d30"),
            F.when(observed_days >= 1, forecast).alias("ltv_d60_forecast"),
        )
    )


def compute_ltv_sensitivity(events: DataFrame, max_shift_pp: int = 5) -> DataFrame:
    """Compute the change in 30-day lifetime value when retention shifts by whole percentage points.

    Lifetime value is modelled as revenue per active day times the expected number of active days.
    The shift applies to every day after the install day.
    """
    is_observed = is_day_observed()
    daily_metrics = (
        build_cohort_days(events, LTV_DAYS)
        .groupBy("run_id", "day_n")
        .agg(
            zero_if_null(
                safe_divide(
                    sum_if(is_observed, "active"), sum_if(is_observed, "cohort_size")
                )
            ).alias("rate"),
            F.sum("active").alias("active"),
            F.sum("revenue").alias("revenue"),
        )
    )
    shift, ltv = F.col("shift_pp"), F.col("ltv_d30")
    shifted_rate = F.least(
        F.greatest(F.col("rate") + shift / 100, F.lit(0.0)), F.lit(1.0)
    )
    active_days = F.sum(
        F.when(F.col("day_n") == 0, F.col("rate")).otherwise(shifted_rate)
    )
    arpdau = safe_divide(F.sum("revenue"), F.sum("active"))
    baseline_ltv = F.max(F.when(shift == 0, ltv)).over(Window.partitionBy("run_id"))
    return (
        daily_metrics.withColumn(
            "shift_pp", F.explode(F.sequence(F.lit(-max_shift_pp), F.lit(max_shift_pp)))
        )
        .groupBy("run_id", "shift_pp")
        .agg(arpdau.alias("arpdau"), (arpdau * active_days).alias("ltv_d30"))
        .withColumn("ltv_change", ltv - baseline_ltv)
    )


def compute_cohort_day_values(events: DataFrame) -> DataFrame:
    """Return cohort days with ``value``: the run's revenue at that age per player who reached it."""
    age_window = Window.partitionBy("run_id", "day_n")
    revenue = F.sum(F.when(is_day_observed(), F.col("revenue"))).over(age_window)
    player_count = F.sum(F.when(is_day_observed(), F.col("cohort_size"))).over(
        age_window
    )
    return build_cohort_days(events).withColumn(
        "value", zero_if_null(safe_divide(revenue, player_count))
    )


def forecast_revenue(
    events: DataFrame, install_plan: DataFrame, horizon_days: int = 60
) -> DataFrame:
    """Forecast daily revenue after each run's end, from existing players and planned installs.

    A player's expected spend at each age up to 90 days is the average spend of the run's players
    who reached that age. Each run thus serves as one scenario for the same install plan.
    """
    day = F.col("day_n")
    observed_days = F.col("observed_days")
    # Both maps hold one entry per day: spend by age, and player count by age at the run's end.
    scenarios = (
        compute_cohort_day_values(events)
        .groupBy("run_id", F.date_add("cohort_date", observed_days).alias("run_end"))
        .agg(
            F.map_from_entries(F.collect_set(F.struct(day, "value"))).alias("value_at"),
            F.map_from_entries(
                F.collect_set(F.struct(observed_days, "cohort_size"))
            ).alias("aged"),
        )
    )
    planned_installs = install_plan.groupBy("plan_date").agg(
        F.sum("installs").alias("installs")
    )
    days_ahead = F.col("days_ahead")
    revenue_per_player = F.col("value")
    existing_revenue = zero_if_null(
        F.sum(F.col("aged")[day - days_ahead] * revenue_per_player)
    )
    new_revenue = sum_if(days_ahead > day, F.col("installs") * revenue_per_player)
    return (
        scenarios.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
        )
        .select("*", F.explode("value_at").alias("day_n", "value"))
        .withColumn("plan_date", F.date_add("run_end", days_ahead - day))
        .join(planned_installs, "plan_date", "left")
        .groupBy("run_id", F.date_add("run_end", days_ahead).alias("forecast_date"))
        .agg(
            existing_revenue.alias("existing_revenue"),
            new_revenue.alias("new_revenue"),
            (existing_revenue + new_revenue).alias("total_revenue"),
        )
    )
