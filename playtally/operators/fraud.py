"""Bot detection in paid traffic, and the impact of bots on costs and metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_purchase, is_session_start, named
from playtally.functions.numbers import (
    cast_to_doubles,
    percent,
    safe_divide,
    rounded_ratio,
    sum_if,
)
from playtally.operators.log import deduplicate_events
from playtally.operators.players import (
    get_installed_players,
    get_installs,
    is_payer,
    is_retained,
)
from playtally.operators.traffic import (
    BATCH_KEYS,
    ORGANIC,
    SOURCE_KEYS,
    compute_acquisition_cost,
    get_scheduled_installs,
)
from playtally.schema import PLAYER_KEYS

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def build_fraud_profile(events: DataFrame) -> DataFrame:
    """Compute retention and session length per source from completed sessions, including duplicates."""
    duration = payload.field("session_duration_sec", payload.INTEGER_OR_ZERO)
    session_stats = (
        events.filter(named("session_end"))
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.max("days_since_install").alias("last_age"),
            F.count("*").alias("sessions"),
            F.sum(duration).alias("seconds"),
        )
    )
    user_count = F.count("*")
    return (
        session_stats.join(get_installs(events), list(PLAYER_KEYS))
        .groupBy(*SOURCE_KEYS)
        .agg(
            user_count.alias("users"),
            percent(F.count_if(is_retained(1)), user_count).alias("d1_ret"),
            percent(F.count_if(is_retained(7)), user_count).alias("d7_ret"),
            rounded_ratio(F.sum("seconds"), F.sum("sessions"), 0).alias(
                "avg_session_sec"
            ),
        )
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    ) / 2


def detect_install_spikes(
    events: DataFrame,
    run_settings: DataFrame,
    score_threshold: float = 3.5,
    install_threshold: int = 10,
) -> DataFrame:
    """Compute a robust z-score for each source's daily installs and flag the outliers.

    The score uses the median and the median absolute deviation, which a spike cannot inflate.
    Days without installs count as zeros, so a source that appears for a single day stands out.
    """
    source_installs = (
        get_scheduled_installs(events, run_settings)
        .groupBy(*BATCH_KEYS, "duration_days")
        .agg(F.count_distinct("user_id").alias("installs"))
        .groupBy(*SOURCE_KEYS, "duration_days")
        .agg(F.collect_list(F.struct("cohort_date", "installs")).alias("days"))
    )
    zero_padding = F.array_repeat(
        F.lit(0).cast("bigint"), F.col("duration_days") - F.size("days")
    )
    daily_installs = F.concat("days.installs", zero_padding)
    median_installs = F.col("median_installs")
    score = (F.col("installs") - median_installs) / F.greatest(
        F.col("mad") * MAD_TO_SIGMA, F.lit(1.0)
    )
    return (
        source_installs.withColumn("median_installs", _median(daily_installs))
        .withColumn(
            "mad",
            _median(
                F.transform(
                    daily_installs, lambda count: F.abs(count - median_installs)
                )
            ),
        )
        .select(*SOURCE_KEYS, "median_installs", "mad", F.inline("days"))
        .select(*BATCH_KEYS, "installs", "median_installs", "mad", score.alias("score"))
        .withColumn(
            "is_spike",
            (F.col("score") > score_threshold)
            & (F.col("installs") > install_threshold),
        )
    )


def flag_suspected_bots(
    events: DataFrame, max_sessions: int = 2, max_session_sec: int = 300
) -> DataFrame:
    """Flag installs with only a few short sessions, no progress and no purchase.

    Events are deduplicated. The install source is reported but does not affect the flag.
    """
    duration = payload.field(
        "session_duration_sec", payload.INTEGER, named("session_end")
    )
    activity_events = events.filter(
        named("session_start", "session_end", "stage_complete", "iap_purchase")
    )
    player_activity = (
        deduplicate_events(
            activity_events, "user_id", "event_name", duration.alias("seconds")
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.count_if(is_session_start()).alias("sessions"),
            F.count_if(named("stage_complete")).alias("stages_completed"),
            F.count_if(is_purchase()).alias("purchases"),
            F.max("seconds").alias("longest_session_sec"),
        )
    )
    is_suspect = (
        (F.col("sessions") <= max_sessions)
        & F.coalesce(F.col("longest_session_sec") <= max_session_sec, F.lit(True))
        & (F.col("stages_completed") == 0)
        & ~is_payer()
    )
    return (
        get_installs(events, ["install_source"])
        .join(player_activity, list(PLAYER_KEYS))
        .withColumn("is_suspect", is_suspect)
    )


def compute_bot_share(players: DataFrame, channel_costs: DataFrame) -> DataFrame:
    """Estimate each source's bot installs and their cost from the output of :func:`flag_suspected_bots`.

    Real players also churn after one short session. The share of suspects among a run's organic
    installs is the baseline for that, so only the excess counts as ``estimated_bots``.
    """
    source_counts = players.groupBy(*SOURCE_KEYS).agg(
        F.count("*").alias("installs"), F.count_if("is_suspect").alias("suspects")
    )
    share = F.col("suspect_share")
    organic_share = F.max(F.when(F.col("install_source") == ORGANIC, share)).over(
        Window.partitionBy("run_id")
    )
    excess_share = F.when(share > organic_share, share - organic_share).when(
        share <= organic_share, 0.0
    )
    return (
        source_counts.withColumn("suspect_share", safe_divide("suspects", "installs"))
        .withColumn("estimated_bots", F.col("installs") * excess_share)
        .join(channel_costs, "install_source", "left")
        .withColumn("wasted_usd", compute_acquisition_cost("estimated_bots"))
        .select(
            *SOURCE_KEYS, "installs", "suspects", share, "estimated_bots", "wasted_usd"
        )
    )


def summarize_install_batches(
    events: DataFrame, install_threshold: int = 10, min_retention_pct: int = 15
) -> DataFrame:
    """Aggregate installs into one batch per source and install date.

    A batch is flagged ``is_bad`` if it has more than ``install_threshold`` players and fewer than
    ``min_retention_pct`` percent of them ever returned.
    """
    batches = (
        get_installed_players(events)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.count("*").alias("installs"),
            F.count_if(is_retained(1)).alias("returned"),
            F.count_if(is_retained(7)).alias("stayed_a_week"),
            F.count_if(is_payer()).alias("payers"),
            F.sum("spend").alias("revenue"),
        )
    )
    installs = F.col("installs")
    is_bad = (installs > install_threshold) & (
        F.col("returned") * 100 < installs * min_retention_pct
    )
    return batches.withColumn("is_bad", is_bad)


def compute_clean_metrics(batches: DataFrame) -> DataFrame:
    """Compute each run's KPIs over ``all`` and ``clean`` batches from :func:`summarize_install_batches`."""
    in_scope = (F.col("scope") == "all") | ~F.col("is_bad")
    player_count = sum_if(in_scope, "installs")
    revenue = sum_if(in_scope, "revenue")
    return (
        batches.withColumn("scope", F.explode(F.lit(["all", "clean"])))
        .groupBy("run_id", "scope")
        .agg(
            player_count.alias("players"),
            safe_divide(sum_if(in_scope, "returned"), player_count).alias("d1_rate"),
            safe_divide(sum_if(in_scope, "stayed_a_week"), player_count).alias(
                "d7_rate"
            ),
            safe_divide(sum_if(in_scope, "payers"), player_count).alias(
                "conversion_rate"
            ),
            revenue.cast("double").alias("revenue"),
            safe_divide(revenue, player_count).alias("arpu"),
        )
    )


def compute_fraud_cost(batches: DataFrame, channel_costs: DataFrame) -> DataFrame:
    """Compute cost, revenue and net loss for each batch flagged by :func:`summarize_install_batches`."""
    cost = compute_acquisition_cost("installs")
    return (
        batches.filter("is_bad")
        .join(channel_costs, "install_source", "left")
        .select(*BATCH_KEYS, "installs", "returned", cost.alias("cost_usd"), "revenue")
        .withColumns(
            {
                **cast_to_doubles("revenue"),
                "loss_usd": F.col("cost_usd") - F.col("revenue"),
            }
        )
    )
