"""Treatment effects per variant: effect size, significance and segment breakdowns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.distributions import t_test_p_value
from playtally.functions.events import is_purchase, named, revenue
from playtally.functions.numbers import snap_to_zero, safe_divide, sum_if
from playtally.operators.experiments.groups import (
    CONTROL,
    VARIANT_KEYS,
    LATE_OFFER_TEST,
    TEST,
    VETERAN_AGE_DAYS,
    filter_veteran_events,
    explode_ab_tests_by_player,
    get_player_variants,
    get_players_in_test,
    with_monetization_totals,
    with_test_start_age,
    with_outcomes,
)
from playtally.operators.lifetime import compute_ltv_by_age
from playtally.operators.log import deduplicate_events
from playtally.operators.monetization import AD_VIEW_USD
from playtally.operators.players import (
    get_installed_players,
    get_installs,
    outcomes,
    is_payer,
    is_retained,
)
from playtally.operators.traffic import ORGANIC
from playtally.schema import PLAYER_KEYS

# Standard normal quantiles: the conventional 95% confidence interval, two-sided 5% significance, and 80% power.
Z_INTERVAL = 1.96
Z_SIGNIFICANCE = 1.959964
Z_POWER = 0.841621

# Rate differences below this tolerance are floating-point noise.
EPSILON = 1e-12


def _rate(condition: Column) -> Column:
    return safe_divide(F.count_if(condition), F.count("*"))


def _get_control_value(value: Column, variant_col: str, *partition_cols: str) -> Column:
    """Return ``value`` from the control row in each ``partition_cols`` window partition."""
    return F.max(F.when(F.col(variant_col) == CONTROL, value)).over(
        Window.partitionBy(*partition_cols)
    )


def compute_moments(
    players: DataFrame,
    metrics: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``users``, ``mean`` and population ``variance`` per variant and ``metric``.

    ``players`` must have one row per player, test and ``group_cols`` value, with every metric numeric
    and non-null. ``extra_aggs`` are additional aggregates to compute for each group.
    """
    moments = [
        F.struct(
            F.lit(name).alias("metric"),
            safe_divide(F.sum(value), F.count("*")).alias("mean"),
            # Merging partial variances can leave floating-point error even when all values are equal.
            F.when(F.min(value) < F.max(value), F.var_pop(value))
            .otherwise(0.0)
            .alias("variance"),
        )
        for name, value in metrics.items()
    ]
    return (
        players.groupBy(*VARIANT_KEYS, *group_cols)
        .agg(
            F.count("*").alias("users"),
            F.array(*moments).alias("moments"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
        .select(*VARIANT_KEYS, *group_cols, "users", *extra_aggs, F.inline("moments"))
    )


def _build_key_metrics(player_revenue: Column) -> dict[str, Column]:
    indicators = {"d1": is_retained(1), "d7": is_retained(7), "conversion": is_payer()}
    return {name: indicator.cast("int") for name, indicator in indicators.items()} | {
        "revenue": player_revenue
    }


def compute_variant_moments(events: DataFrame) -> DataFrame:
    """Apply :func:`compute_moments` to ``d1`` and ``d7`` retention, ``conversion`` and ``revenue``."""
    return compute_moments(
        with_outcomes(get_player_variants(events), events),
        _build_key_metrics(F.col("spend")),
    )


def revenue_moments(events: DataFrame, ad_view_usd: Decimal = AD_VIEW_USD) -> DataFrame:
    """Apply :func:`compute_moments` to ``ad_views``, ``iap_revenue`` and ``total_revenue`` (ads plus IAP)."""
    metrics = {
        "ad_views": F.col("ad_views"),
        "iap_revenue": F.col("spend"),
        "total_revenue": F.col("spend") + F.col("ad_views") * F.lit(ad_view_usd),
    }
    return compute_moments(
        with_monetization_totals(get_player_variants(events), events), metrics
    )


def veteran_moments(events: DataFrame, test_name: str = LATE_OFFER_TEST) -> DataFrame:
    """Apply :func:`compute_moments` to veterans' ``d60`` retention, ``conversion`` and ``revenue`` in a test.

    Events from before a player was eligible for the offer are excluded, as they would only add noise.
    """
    veteran_events = filter_veteran_events(events)
    players = get_players_in_test(veteran_events, test_name).withColumn(
        "test_name", F.lit(test_name)
    )
    metrics = {
        "d60": is_retained(60).cast("int"),
        "conversion": is_payer().cast("int"),
        "revenue": F.col("spend"),
    }
    return compute_moments(with_outcomes(players, veteran_events), metrics)


def compute_exposure_moments(
    events: DataFrame, ab_variants: DataFrame, ad_view_usd: Decimal = AD_VIEW_USD
) -> DataFrame:
    """Compute the :func:`compute_variant_moments` metrics from each test's start age onward.

    Only players exposed to a test at or after that age (days since install) are included. ``d1`` and
    ``d7`` are relative to that age, and ``revenue`` includes estimated ad revenue.
    """
    age = F.col("days_since_install")
    first_day = F.col("first_day")
    raw_exposures = events.groupBy(*PLAYER_KEYS, "ab_tests").agg(
        F.max(age).alias("last_seen")
    )
    exposed_players = (
        with_test_start_age(explode_ab_tests_by_player(raw_exposures), ab_variants)
        .filter(F.col("last_seen") >= first_day)
        .groupBy(*PLAYER_KEYS, "test_name", "first_day")
        .agg(F.max("variant").alias("variant"))
    )
    daily_outcomes = (
        events.filter(named("session_start", "iap_purchase", "ad_completed"))
        .groupBy(*PLAYER_KEYS, age)
        .agg(*outcomes(), F.count_if(named("ad_completed")).alias("ad_views"))
    )
    in_test_totals = [
        sum_if(age >= first_day, name).alias(name)
        for name in ("purchases", "spend", "ad_views")
    ]
    players = (
        exposed_players.join(daily_outcomes, list(PLAYER_KEYS), "left")
        .groupBy(*VARIANT_KEYS, "user_id")
        .agg(
            F.max(F.col("last_age").cast("bigint") - first_day).alias("last_age"),
            *in_test_totals,
        )
    )
    return compute_moments(
        players,
        _build_key_metrics(F.col("spend") + F.col("ad_views") * F.lit(ad_view_usd)),
    )


def _add_comparison_stats(
    moments: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    control = _get_control_value(
        F.struct("users", "mean", "variance"), "variant", *TEST, *group_cols, "metric"
    )
    n1, n0 = F.col("users"), F.col("control.users")
    v1 = F.col("variance")
    v0 = F.col("control.variance")
    is_comparable = (F.col("variant") != CONTROL) & (n1 >= 2) & (n0 >= 2)
    diff = F.when(is_comparable, F.col("mean") - F.col("control.mean"))
    margin_of_error = Z_INTERVAL * F.sqrt(v1 / n1 + v0 / n0)
    pooled_variance = safe_divide(n1 * v1 + n0 * v0, n1 + n0 - 2)
    t_stat = safe_divide(diff, F.sqrt(pooled_variance * (1 / n1 + 1 / n0)))
    return moments.withColumn("control", control).withColumns(
        {
            "control_users": n0,
            "control_mean": F.col("control.mean"),
            "diff": diff,
            "ci_low": diff - margin_of_error,
            "ci_high": diff + margin_of_error,
            "t_stat": t_stat,
            "p_value": t_test_p_value(t_stat, n1 + n0 - 2),
        }
    )


def compute_significance(moments: DataFrame) -> DataFrame:
    """Compute each variant's difference from control, with a 95% confidence interval and a t-test.

    Takes the output of :func:`compute_moments`. The t-test uses pooled variance. Groups with fewer
    than two players are excluded.
    """
    stat_cols = (
        "control_users",
        "control_mean",
        "diff",
        "ci_low",
        "ci_high",
        "t_stat",
        "p_value",
    )
    return (
        _add_comparison_stats(moments)
        .filter(F.col("diff").isNotNull())
        .select(*VARIANT_KEYS, "metric", "users", *stat_cols)
    )


def compare_to_control(moments: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`compute_significance` statistics and ``mean_value`` for every group, including control.

    The statistics are null where no comparison is possible.
    """
    comparison = _add_comparison_stats(moments, group_cols).withColumnRenamed(
        "mean", "mean_value"
    )
    return comparison.withColumns(
        snap_to_zero("mean_value", "diff", "ci_low", "ci_high")
    )


def run_power_analysis(
    moments: DataFrame, lifts_pct: Sequence[int] = (5, 10, 25)
) -> DataFrame:
    """Compute the sample size per group needed to detect relative lifts over control.

    Takes the output of :func:`compute_variant_moments`. The sample size assumes 5% two-sided
    significance and 80% power, and is compared with the smallest group.
    """
    control_rate = F.col("control_rate")
    target_rate = control_rate * (1 + F.col("lift_pct") / 100)
    variance_sum = control_rate * (1 - control_rate) + target_rate * (1 - target_rate)
    required_users = safe_divide(
        (Z_SIGNIFICANCE + Z_POWER) ** 2 * variance_sum,
        (target_rate - control_rate) ** 2,
    )
    return (
        moments.filter(F.col("metric").isin("d7", "conversion"))
        .groupBy(*TEST, "metric")
        .agg(
            F.max(F.when(F.col("variant") == CONTROL, F.col("mean"))).alias(
                "control_rate"
            ),
            F.min("users").alias("smallest_group"),
        )
        .filter(control_rate.isNotNull())
        .withColumn("lift_pct", F.explode(F.lit(list(lifts_pct))))
        .withColumn("required_users", F.when(target_rate <= 1, required_users))
        .select(
            *TEST,
            "metric",
            "lift_pct",
            "control_rate",
            "required_users",
            "smallest_group",
        )
        .withColumn("enough", F.col("smallest_group") >= F.col("required_users"))
    )


def compute_segment_effect(events: DataFrame) -> DataFrame:
    """Compute each variant's retention and difference from control for organic and paid installs."""
    segment = F.when(F.col("install_source") == ORGANIC, ORGANIC).otherwise("paid")
    retention_days = (1, 7)
    rates = (
        get_player_variants(events)
        .join(get_installed_players(events), list(PLAYER_KEYS))
        .groupBy(*TEST, segment.alias("segment"), "variant")
        .agg(
            F.count("*").alias("users"),
            *[_rate(is_retained(day)).alias(f"d{day}_rate") for day in retention_days],
        )
    )

    def compute_effect(rate: Column) -> Column:
        return rate - _get_control_value(rate, "variant", *TEST, "segment")

    return rates.withColumns(
        {
            f"d{day}_effect": compute_effect(F.col(f"d{day}_rate"))
            for day in retention_days
        }
    )


def compute_payer_age_effect(events: DataFrame) -> DataFrame:
    """Compute variant effects on sessions, pulls, ad views and revenue per active day, by segment.

    Each player-day is ``new`` or ``veteran`` based on days since install, and ``payer`` or
    ``non_payer`` based on whether the player purchased on an earlier day. Players in a segment are
    weighted equally, regardless of how many days they spent in it. Events are deduplicated.
    """
    age = F.col("days_since_install")
    event_by_metric = {
        "sessions": "session_start",
        "pulls": "gacha_summon",
        "ad_views": "ad_completed",
    }
    metrics = [*event_by_metric, "revenue"]
    metric_events = events.filter(named(*event_by_metric.values(), "iap_purchase"))
    player_days = (
        deduplicate_events(
            metric_events, "user_id", "event_name", age, revenue().alias("revenue")
        )
        .groupBy(*PLAYER_KEYS, age)
        .agg(
            *[
                F.count_if(named(event)).alias(metric)
                for metric, event in event_by_metric.items()
            ],
            F.sum("revenue").alias("revenue"),
            F.bool_or(is_purchase()).alias("paid"),
        )
    )
    first_purchase_age = F.min(F.when(F.col("paid"), age)).over(
        Window.partitionBy(*PLAYER_KEYS)
    )
    segments = F.array(
        F.when(age < VETERAN_AGE_DAYS, "new").otherwise("veteran"),
        F.when(first_purchase_age < age, "payer").otherwise("non_payer"),
    )
    players = (
        player_days.withColumn("segments", segments)
        .filter(F.col("sessions") > 0)
        .withColumn("segment", F.explode("segments"))
        .groupBy(*PLAYER_KEYS, "segment")
        .agg(
            *[
                safe_divide(F.sum(metric), F.count("*")).alias(metric)
                for metric in metrics
            ]
        )
        .join(get_player_variants(events), list(PLAYER_KEYS))
    )
    moments = compute_moments(
        players, {metric: F.col(metric) for metric in metrics}, ["segment"]
    )
    stat_cols = (
        "users",
        "mean_value",
        F.col("diff").alias("effect"),
        "ci_low",
        "ci_high",
    )
    return compare_to_control(moments, ["segment"]).select(
        *TEST, "segment", "variant", "metric", *stat_cols
    )


def compute_variant_ltv(events: DataFrame, ab_variants: DataFrame) -> DataFrame:
    """Compute each variant's LTV and difference from control by player age, from the test's start age."""
    players = get_player_variants(events).join(
        get_installs(events, ["cohort_date"]), list(PLAYER_KEYS)
    )
    ltv_by_age = compute_ltv_by_age(
        with_test_start_age(players, ab_variants), events, VARIANT_KEYS
    )
    ltv_diff = F.col("ltv") - _get_control_value(
        F.col("ltv"), "variant", *TEST, "day_n"
    )
    return ltv_by_age.withColumn("ltv_diff", ltv_diff).withColumns(
        snap_to_zero("revenue", "ltv", "ltv_diff")
    )


def compute_interaction_effect(events: DataFrame) -> DataFrame:
    """Compute the interaction between each pair of experiments as a difference in differences.

    Players are pre-aggregated by their combination of variants before tests are paired, so the
    pairing scales with the number of experiments rather than the number of players.
    """
    variant_combinations = (
        get_player_variants(events)
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("test_name", "variant"))).alias(
                "design"
            )
        )
    )
    totals = (
        with_outcomes(variant_combinations, events)
        .groupBy("run_id", "design")
        .agg(
            F.count("*").alias("users"),
            F.count_if(is_retained(7)).alias("d7"),
            F.count_if(is_payer()).alias("conversion"),
        )
    )
    metrics = ("d7", "conversion")
    pair_keys = ("run_id", "test_a", "test_b")
    cells = (
        totals.select("*", F.inline("design").alias("test_a", "variant_a"))
        .select("*", F.inline("design").alias("test_b", "variant_b"))
        .filter(F.col("test_a") < F.col("test_b"))
        .groupBy(*pair_keys, "variant_a", "variant_b")
        .agg(
            F.sum("users").alias("users"),
            *[
                safe_divide(F.sum(name), F.sum("users")).alias(f"{name}_rate")
                for name in metrics
            ],
        )
    )

    def compute_effect_of_b(rate: Column) -> Column:
        return rate - _get_control_value(rate, "variant_b", *pair_keys, "variant_a")

    def compute_diff_in_diff(effect: Column) -> Column:
        interaction = effect - _get_control_value(
            effect, "variant_a", *pair_keys, "variant_b"
        )
        both_treated = (F.col("variant_a") != CONTROL) & (F.col("variant_b") != CONTROL)
        return F.when(
            both_treated,
            F.when(F.abs(interaction) < EPSILON, 0.0).otherwise(interaction),
        )

    effects = {
        f"{name}_interaction": compute_effect_of_b(F.col(f"{name}_rate"))
        for name in metrics
    }
    return cells.withColumns(effects).withColumns(
        {name: compute_diff_in_diff(F.col(name)) for name in effects}
    )
