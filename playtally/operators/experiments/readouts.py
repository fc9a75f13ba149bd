"""Per-variant metrics: general summaries and experiment-specific readouts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_purchase, is_session_start, named
from playtally.functions.numbers import (
    zero_if_null,
    percent,
    safe_divide,
    rounded_ratio,
    sum_if,
)
from playtally.operators.experiments.effects import compare_to_control, compute_moments
from playtally.operators.experiments.groups import (
    ENERGY_TEST,
    VARIANT_KEYS,
    LATE_OFFER_TEST,
    ONBOARDING_TEST,
    PITY_TEST,
    STARTER_PRICE_TEST,
    get_exposures,
    get_test_exposures,
    filter_veteran_events,
    explode_ab_tests_by_player,
    get_players_in_test,
    with_monetization_totals,
    with_outcomes,
)
from playtally.operators.log import deduplicate_events
from playtally.operators.monetization import AD_VIEW_USD
from playtally.operators.players import outcomes, is_payer, is_retained
from playtally.operators.retention import compute_retention_by
from playtally.schema import PLAYER_KEYS

STARTER_PRODUCT = "starter_pack"
ENERGY_SINK = "energy_refill"
HIGH_PITY_THRESHOLD = 50

_COMPARISON_COLUMNS = ("diff", "ci_low", "ci_high", "p_value")


def compute_variant_retention(events: DataFrame) -> DataFrame:
    """Compute day 1 and day 7 retention per variant from the sessions logged under that variant."""
    last_session_ages = (
        events.filter(is_session_start())
        .groupBy(*PLAYER_KEYS, "ab_tests")
        .agg(F.max("days_since_install").alias("days_since_install"))
    )
    return compute_retention_by(
        explode_ab_tests_by_player(last_session_ages), VARIANT_KEYS, (1, 7)
    )


def summarize_variants(events: DataFrame) -> DataFrame:
    """Summarize retention, conversion, revenue and summons from the events logged under each variant.

    Any event type counts as activity for retention. Events are not deduplicated.
    """
    exposure_totals = events.groupBy(*PLAYER_KEYS, "ab_tests").agg(
        *outcomes(),
        F.max("days_since_install").alias("last_seen"),
        F.count_if(named("gacha_summon")).alias("pulls"),
    )
    player_totals = (
        explode_ab_tests_by_player(exposure_totals)
        .groupBy(*VARIANT_KEYS, "user_id")
        .agg(
            F.max("last_seen").alias("last_age"),
            *[F.sum(name).alias(name) for name in ("purchases", "spend", "pulls")],
        )
    )
    users = F.count("*")
    payers = F.count_if(is_payer())
    spend = F.sum("spend")
    return player_totals.groupBy(*VARIANT_KEYS).agg(
        users.alias("users"),
        payers.alias("payers"),
        F.sum("purchases").alias("purchases"),
        percent(F.count_if(is_retained(7)), users).alias("d7_retention"),
        percent(payers, users).alias("conversion_pct"),
        spend.cast("double").alias("revenue"),
        rounded_ratio(spend, users, 2).alias("arpu"),
        rounded_ratio(spend, payers, 2).alias("arppu"),
        F.sum("pulls").alias("total_pulls"),
        rounded_ratio(F.sum("pulls"), users, 2).alias("pulls_per_user"),
    )


def compute_variant_total_revenue(
    events: DataFrame, ad_view_usd: Decimal = AD_VIEW_USD
) -> DataFrame:
    """Compute purchase plus estimated ad revenue per player, to show whether ads cannibalize purchases.

    Each variant includes its players' activity over the whole run. Events are not deduplicated.
    """
    users = F.count("*")
    payers = F.count_if(is_payer())
    spend = F.sum("spend")
    ad_views = F.sum("ad_views")
    return (
        with_monetization_totals(get_exposures(events).distinct(), events)
        .groupBy(*VARIANT_KEYS)
        .agg(
            users.alias("total_users"),
            payers.alias("paying_users"),
            spend.cast("double").alias("total_revenue"),
            percent(payers, users, 4).alias("conversion_pct"),
            rounded_ratio(spend, payers, 2).alias("arppu"),
            rounded_ratio(spend, users, 4).alias("iap_arpu"),
            rounded_ratio(ad_views, users, 2).alias("avg_ad_views"),
            rounded_ratio(ad_views * F.lit(ad_view_usd), users, 4).alias("est_ad_arpu"),
        )
        .withColumn("total_arpu", F.round(F.col("iap_arpu") + F.col("est_ad_arpu"), 4))
    )


def build_late_offer_readout(
    events: DataFrame, test_name: str = LATE_OFFER_TEST
) -> DataFrame:
    """Compute conversion, revenue and day 60 retention per variant, using events from day 30 onward."""
    veteran_events = filter_veteran_events(events)
    exposed_players = get_test_exposures(veteran_events, test_name).distinct()
    users = F.count("*")
    payers = F.count_if(is_payer())
    return (
        with_outcomes(exposed_players, veteran_events)
        .groupBy("run_id", "variant")
        .agg(
            users.alias("users"),
            payers.alias("d30_payers"),
            F.count_if(is_retained(60)).alias("d60_users"),
            percent(payers, users).alias("d30_conversion"),
            safe_divide(F.sum("spend"), users).alias("revenue_per_user"),
        )
    )


def build_onboarding_readout(
    events: DataFrame, test_name: str = ONBOARDING_TEST
) -> DataFrame:
    """Compute tutorial completion, duration and day 1 sessions per variant from deduplicated events."""
    is_tutorial_complete = named("tutorial_complete")
    measures = ("total_duration_sec", "steps_skipped")
    onboarding_events = payload.with_payload_fields(
        events.filter(
            is_tutorial_complete
            | (is_session_start() & (F.col("days_since_install") == 1))
        ),
        is_tutorial_complete,
        **dict.fromkeys(measures, payload.INTEGER),
    )
    player_totals = (
        deduplicate_events(onboarding_events, "user_id", "event_name", *measures)
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.bool_or(is_tutorial_complete).alias("completed"),
            F.count_if(is_session_start()).alias("day1_sessions"),
            *[F.sum(name).alias(f"sum_{name}") for name in measures],
            *[F.count(name).alias(f"count_{name}") for name in measures],
        )
    )
    users = F.count("*")
    avg_duration, avg_skipped = (
        safe_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")) for name in measures
    )
    return (
        get_players_in_test(events, test_name)
        .join(player_totals, list(PLAYER_KEYS), "left")
        .groupBy("run_id", "variant")
        .agg(
            users.alias("users"),
            F.count_if("completed").alias("completers"),
            safe_divide(F.count_if("completed"), users).alias("completion_rate"),
            avg_duration.alias("avg_tutorial_sec"),
            avg_skipped.alias("avg_steps_skipped"),
            safe_divide(zero_if_null(F.sum("day1_sessions")), users).alias(
                "day1_sessions_per_user"
            ),
        )
    )


def get_starter_prices(
    ab_variants: DataFrame, test_name: str = STARTER_PRICE_TEST
) -> DataFrame:
    """Return the starter pack's ``offered_price`` for each ``variant`` of the price test."""
    test_variants = ab_variants.filter(F.col("test_name") == test_name)
    return test_variants.select("variant", F.col("price_usd").alias("offered_price"))


def build_starter_price_readout(
    events: DataFrame, ab_variants: DataFrame, test_name: str = STARTER_PRICE_TEST
) -> DataFrame:
    """Compute starter pack sales, repeat buyers and revenue per player at each price from deduplicated events."""
    purchases = payload.with_payload_fields(
        events.filter(is_purchase()),
        product_id=payload.TEXT,
        price_usd=payload.MONEY_OR_ZERO,
    )
    is_starter = F.col("product_id") == STARTER_PRODUCT
    buyers = (
        deduplicate_events(
            purchases, "user_id", "event_timestamp", "product_id", "price_usd"
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.min(F.when(is_starter, F.col("event_timestamp"))).alias("first_starter"),
            F.max("event_timestamp").alias("last_purchase"),
            sum_if(is_starter, "price_usd").alias("starter_spend"),
            F.sum("price_usd").alias("spend"),
        )
    )
    users = F.count("*")
    return (
        get_players_in_test(events, test_name)
        .join(buyers, list(PLAYER_KEYS), "left")
        .join(get_starter_prices(ab_variants, test_name), "variant", "left")
        .groupBy("run_id", "variant", "offered_price")
        .agg(
            users.alias("users"),
            F.count("first_starter").alias("starter_buyers"),
            F.count_if(F.col("last_purchase") > F.col("first_starter")).alias(
                "repeat_buyers"
            ),
            safe_divide(F.count("first_starter"), users).alias("starter_conversion"),
            safe_divide(zero_if_null(F.sum("starter_spend")), users).alias(
                "starter_revenue_per_user"
            ),
            safe_divide(zero_if_null(F.sum("spend")), users).alias("revenue_per_user"),
        )
    )


def build_energy_readout(events: DataFrame, test_name: str = ENERGY_TEST) -> DataFrame:
    """Compare each variant's sessions and energy refills per active day with control, using deduplicated events."""
    is_sink_event = named("economy_sink")
    parsed_events = payload.with_payload_fields(
        events.filter(is_session_start() | is_sink_event),
        is_sink_event,
        sink=payload.TEXT,
    )
    player_days = (
        deduplicate_events(
            parsed_events.filter(is_session_start() | (F.col("sink") == ENERGY_SINK)),
            "user_id",
            "event_name",
            "event_date",
        )
        .groupBy(*PLAYER_KEYS, "event_date")
        .agg(
            F.count_if(is_session_start()).alias("sessions"),
            F.count_if(is_sink_event).alias("refills"),
        )
    )
    metrics = {f"{name}_per_day": F.col(name) for name in ("sessions", "refills")}
    active_days = F.count_if(F.col("sessions") > 0)
    players = (
        player_days.groupBy(*PLAYER_KEYS)
        .agg(
            *[
                safe_divide(F.sum(name), active_days).alias(name)
                for name in ("sessions", "refills")
            ]
        )
        .dropna()
        .join(get_players_in_test(events, test_name), list(PLAYER_KEYS))
    )
    comparison = compare_to_control(
        compute_moments(players.withColumn("test_name", F.lit(test_name)), metrics)
    )
    return comparison.select(
        "run_id", "variant", "metric", "users", "mean_value", *_COMPARISON_COLUMNS
    )


def build_pity_readout(
    events: DataFrame,
    test_name: str = PITY_TEST,
    pity_threshold: int = HIGH_PITY_THRESHOLD,
) -> DataFrame:
    """Compare each variant with control on summons made at a pity counter of at least ``pity_threshold``.

    This is the range where displaying the counter should have an effect. Players with no summons
    count as zero. Events are deduplicated.
    """
    is_high_pity = (
        payload.field("pity_counter_before", payload.INTEGER_OR_ZERO) >= pity_threshold
    )
    summon_counts = (
        deduplicate_events(
            events.filter(named("gacha_summon")),
            "user_id",
            is_high_pity.alias("is_high"),
        )
        .groupBy(*PLAYER_KEYS)
        .agg(F.count("*").alias("all"), F.count_if("is_high").alias("high"))
    )
    players = (
        get_players_in_test(events, test_name)
        .join(summon_counts, list(PLAYER_KEYS), "left")
        .fillna(0)
    )
    moments = compute_moments(
        players.withColumn("test_name", F.lit(test_name)),
        {"high_pulls": F.col("high")},
        pulls=F.sum("all"),
        high_pulls=F.sum("high"),
        high_users=F.count_if(F.col("high") > 0),
    )
    metric_cols = (
        "users",
        "pulls",
        "high_pulls",
        "high_users",
        F.col("mean_value").alias("high_per_user"),
    )
    return compare_to_control(moments).select(
        "run_id", "variant", *metric_cols, *_COMPARISON_COLUMNS
    )
