"""User acquisition planning: revenue simulation, payback periods and budget reallocation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.hashing import deterministic_uniform
from playtally.functions.numbers import false_if_null, zero_if_null, safe_divide, sum_if
from playtally.operators.forecasts import compute_cohort_day_values
from playtally.operators.fraud import summarize_install_batches
from playtally.operators.joins import cross_join_settings
from playtally.operators.lifetime import ltv_curve
from playtally.operators.players import get_installed_players
from playtally.operators.retention import COHORT_KEYS, is_day_observed
from playtally.operators.traffic import SOURCE_KEYS, compute_acquisition_cost
from playtally.session import checkpoint_to_shared_folder

# Ranges of the random multipliers applied to each source's planned installs and revenue per player.
VOLUME_RANGE = (0.7, 1.3)
VALUE_RANGE = (0.5, 1.5)

SCENARIOS_PER_BLOCK = 5_000

# Outcomes are quantized to multiples of this fraction of base revenue. This bounds the cardinality
# of the percentile input and makes the sum independent of row order.
OUTCOME_STEP = 0.0002


def planned_installs(install_plan: DataFrame) -> DataFrame:
    """Return the total ``planned_installs`` for each source."""
    total = zero_if_null(F.sum("installs")).alias("planned_installs")
    return install_plan.groupBy("install_source").agg(total)


def monte_carlo_revenue(
    events: DataFrame, install_plan: DataFrame, scenarios: int = 100_000, seed: int = 0
) -> DataFrame:
    """Simulate the plan's revenue and return its mean and 5th, 50th and 95th percentiles.

    A source's base revenue is its revenue per player times its planned installs. Each scenario scales
    it by volume and value multipliers drawn per source. Draws are hashes of the seed, source and
    scenario, so the result does not depend on partitioning or task retries.
    """
    base_revenues = (
        get_installed_players(events)
        .groupBy(*SOURCE_KEYS)
        .agg(safe_divide(F.sum("spend"), F.count("*")).alias("per_player"))
        .join(planned_installs(install_plan), "install_source", "left")
        .withColumn("base", F.col("per_player") * F.col("planned_installs"))
        .withColumn("key", F.xxhash64(F.lit(seed), *SOURCE_KEYS))
        .withColumn("source", F.when(F.col("base") != 0, F.struct("key", "base")))
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list("source")).alias("sources"))
    )

    def sum_over_sources(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "sources", F.lit(0.0), lambda acc, source: acc + term(source)
        )

    def simulate_revenue(source: Column) -> Column:
        hash_keys = (source["key"], F.col("scenario"))
        volume_factor = deterministic_uniform(
            *VOLUME_RANGE, *hash_keys, F.lit("volume")
        )
        value_factor = deterministic_uniform(*VALUE_RANGE, *hash_keys, F.lit("value"))
        return source["base"] * volume_factor * value_factor

    step = F.col("step")
    block_starts = F.sequence(
        F.lit(0), F.lit(scenarios - 1), F.lit(SCENARIOS_PER_BLOCK)
    )
    block_end = F.least(F.col("block") + SCENARIOS_PER_BLOCK, F.lit(scenarios)) - 1
    outcomes = (
        base_revenues.withColumn(
            "base_revenue", sum_over_sources(lambda source: source["base"])
        )
        .withColumn(
            "step",
            sum_over_sources(lambda source: F.abs(source["base"])) * OUTCOME_STEP,
        )
        .withColumn("block", F.explode(block_starts))
        .repartition(
            events.sparkSession.sparkContext.defaultParallelism, "run_id", "block"
        )
        .withColumn("scenario", F.explode(F.sequence("block", block_end)))
        .withColumn(
            "steps",
            zero_if_null(F.rint(safe_divide(sum_over_sources(simulate_revenue), step))),
        )
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = F.percentile("steps", list(quantiles.values()))
    return (
        outcomes.groupBy("run_id", "base_revenue", step)
        .agg(
            (F.avg("steps") * step).alias("mean_revenue"),
            *[(percentiles[i] * step).alias(name) for i, name in enumerate(quantiles)],
        )
        .drop("step")
    )


def channel_payback(events: DataFrame, channel_costs: DataFrame) -> DataFrame:
    """Return the first day since install on which each source's LTV covers its acquisition cost.

    ``payback_day`` is null if the source has no CAC or has not paid back within
    ``observed_days``.
    """
    is_paid_back = F.col("ltv") >= F.col("cac_usd")
    return (
        ltv_curve(events, by=["install_source"])
        .join(channel_costs, "install_source", "left")
        .groupBy(*SOURCE_KEYS, "cac_usd")
        .agg(
            F.max("eligible").alias("installs"),
            F.max("day_n").alias("observed_days"),
            F.max_by("ltv", "day_n").alias("ltv"),
            F.min(F.when(is_paid_back, F.col("day_n"))).alias("payback_day"),
        )
    )


def _cohort_maturity(events: DataFrame) -> DataFrame:
    """Return the fraction of a player's 90-day revenue expected by each cohort's current age."""
    maturity = safe_divide(sum_if(is_day_observed(), "value"), F.sum("value"))
    return (
        compute_cohort_day_values(events)
        .groupBy(*COHORT_KEYS)
        .agg(zero_if_null(maturity).alias("maturity"))
    )


def channel_value(events: DataFrame, prior_installs: int = 50) -> DataFrame:
    """Forecast 90-day revenue per paid install for each run and source.

    Installs are weighted by cohort maturity, the fraction of lifetime revenue expected so far.
    The estimate excludes fraudulent batches and is smoothed with a prior of ``prior_installs``
    average players, so that one whale cannot make a small source rank highest. It is then
    discounted by ``fraud_share``, because bot installs cost as much as real ones.
    """
    is_valid = ~F.col("is_bad")
    sources = (
        summarize_install_batches(events)
        .join(_cohort_maturity(events), list(COHORT_KEYS))
        .groupBy(*SOURCE_KEYS)
        .agg(
            F.sum("installs").alias("observed_installs"),
            safe_divide(sum_if(~is_valid, "installs"), F.sum("installs")).alias(
                "fraud_share"
            ),
            sum_if(is_valid, F.col("installs") * F.col("maturity")).alias("exposure"),
            sum_if(is_valid, "revenue").cast("double").alias("earned"),
        )
    )
    run_window = Window.partitionBy("run_id")
    average_ltv = zero_if_null(
        safe_divide(
            F.sum("earned").over(run_window), F.sum("exposure").over(run_window)
        )
    )
    smoothed_ltv = safe_divide(
        F.col("earned") + prior_installs * average_ltv,
        F.col("exposure") + prior_installs,
    )
    forecast_ltv = zero_if_null(smoothed_ltv) * (1 - F.col("fraud_share"))
    return sources.withColumn("forecast_ltv", forecast_ltv).drop("exposure", "earned")


def budget_plan(
    channel_values: DataFrame,
    channel_costs: DataFrame,
    install_plan: DataFrame,
    max_shift: float = 0.5,
    max_fraud_share: float = 0.5,
) -> DataFrame:
    """Reallocate the planned budget toward the channels with the best ROI, based on :func:`channel_value`.

    Channels whose fraud share exceeds ``max_fraud_share`` are stopped and their budget is
    redistributed. The remaining budgets are adjusted in proportion to each channel's deviation from
    the average ROI, by at most ``max_shift``, since ROI does not extrapolate to very different volumes.
    The total budget is preserved unless no eligible channel remains. Channels that are free, have no
    CAC or were not observed in the run keep their planned allocation.
    """
    channel_values = checkpoint_to_shared_folder(channel_values)
    plan_with_costs = planned_installs(install_plan).join(
        channel_costs, "install_source", "full"
    )
    channels = (
        cross_join_settings(channel_values.select("run_id").distinct(), plan_with_costs)
        .join(channel_values, list(SOURCE_KEYS), "full")
        .fillna(0, ["observed_installs", "planned_installs"])
        .withColumn("roi", safe_divide("forecast_ltv", "cac_usd"))
        .withColumn("planned_budget_usd", compute_acquisition_cost("planned_installs"))
    )
    roi = F.col("roi")
    planned = F.col("planned_budget_usd")
    budget = F.col("budget_usd")
    is_stopped = false_if_null(
        roi.isNotNull() & (F.col("fraud_share") > max_fraud_share)
    )
    is_adjustable = roi.isNotNull() & ~is_stopped & (planned > 0)

    def over_run(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("run_id"))

    adjustable_budget = over_run(F.sum(F.when(is_adjustable, planned)))
    freed_ratio = safe_divide(
        zero_if_null(over_run(F.sum(F.when(is_stopped, planned)))), adjustable_budget
    )
    average_roi = safe_divide(
        over_run(F.sum(F.when(is_adjustable, planned * roi))), adjustable_budget
    )
    max_roi_deviation = over_run(F.max(F.abs("lead")))
    shift = F.col("lead") * F.least(
        safe_divide(F.lit(max_shift), max_roi_deviation), F.lit(1.0)
    )
    installs = F.coalesce(safe_divide(budget, "cac_usd"), "planned_installs")
    budget_change = F.round(budget - planned, 2)
    action = (
        F.when(is_stopped, "stop")
        .when(budget_change > 0, "increase")
        .when(budget_change < 0, "decrease")
        .otherwise("keep")
    )
    return (
        channels.withColumn(
            "lead",
            F.when(is_adjustable, zero_if_null(safe_divide(roi, average_roi) - 1)),
        )
        .withColumn(
            "budget_usd",
            F.when(is_stopped, 0.0)
            .when(is_adjustable, planned * (1 + freed_ratio) * (1 + shift))
            .otherwise(planned),
        )
        .select(
            *SOURCE_KEYS,
            "observed_installs",
            "fraud_share",
            "forecast_ltv",
            "cac_usd",
            "roi",
            "planned_installs",
            "planned_budget_usd",
            action.alias("action"),
            budget.alias("recommended_budget_usd"),
            F.round(installs).cast("bigint").alias("recommended_installs"),
            (F.col("planned_installs") * F.col("forecast_ltv")).alias(
                "planned_revenue_usd"
            ),
            (installs * F.col("forecast_ltv")).alias("recommended_revenue_usd"),
        )
    )
