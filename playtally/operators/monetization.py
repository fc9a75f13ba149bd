"""Revenue metrics by day, cohort, product and channel. Totals include duplicate events."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import (
    is_first_session,
    is_purchase,
    is_session_start,
    named,
    revenue,
)
from playtally.functions.numbers import (
    cast_to_doubles,
    percent,
    safe_divide,
    rounded_ratio,
)
from playtally.operators.log import get_run_end_dates
from playtally.operators.players import outcomes, is_payer
from playtally.operators.retention import COHORT_KEYS
from playtally.session import checkpoint_to_shared_folder

# Estimated USD per completed ad view, since the event log does not record ad revenue.
AD_VIEW_USD = Decimal("0.02")


def daily_sales(events: DataFrame) -> DataFrame:
    """Compute revenue and payer count per run for each day with a purchase."""
    return (
        events.filter(is_purchase())
        .groupBy("run_id", "event_date")
        .agg(
            F.sum(revenue()).cast("double").alias("revenue_usd"),
            F.count_distinct("user_id").alias("paying_users"),
        )
    )


def compute_daily_revenue(events: DataFrame) -> DataFrame:
    """Compute revenue, payer count, ARPDAU and ARPPU per run and day."""
    daily_totals = (
        events.filter(is_session_start() | is_purchase())
        .groupBy("run_id", "event_date", "user_id")
        .agg(*outcomes())
        .groupBy("run_id", "event_date")
        .agg(
            F.count("last_age").alias("dau"),
            F.sum("purchases").alias("transactions"),
            F.count_if(is_payer()).alias("paying_users"),
            F.sum("spend").alias("revenue_usd"),
        )
    )
    return daily_totals.withColumns(
        {
            "arpdau": rounded_ratio("revenue_usd", "dau", 4),
            "arppu": safe_divide("revenue_usd", "paying_users"),
            **cast_to_doubles("revenue_usd"),
        }
    )


def cohort_conversion(events: DataFrame) -> DataFrame:
    """Compute the percentage of each cohort with any purchase, and with one flagged as a first purchase."""
    is_first_purchase = payload.payload_flag("is_first_purchase", is_purchase())
    cohorts = (
        events.groupBy(*COHORT_KEYS, "user_id")
        .agg(
            F.bool_or(is_purchase()).alias("paid"),
            F.bool_or(is_first_purchase).alias("first"),
        )
        .groupBy(*COHORT_KEYS)
        .agg(
            F.count("*").alias("total_users"),
            F.count_if("paid").alias("paying_users"),
            F.count_if("first").alias("first_buyers"),
        )
    )
    return cohorts.withColumns(
        {
            "conversion_pct": percent("paying_users", "total_users"),
            "first_purchase_pct": percent("first_buyers", "total_users"),
        }
    )


def product_mix(events: DataFrame) -> DataFrame:
    """Compute purchases, buyers, revenue and mean price by the product ID and name in the payload."""
    purchases = payload.with_payload_fields(
        events.filter(is_purchase()),
        product_id=payload.TEXT_OR_EMPTY,
        product_name=payload.TEXT_OR_EMPTY,
        price_usd=payload.MONEY_OR_ZERO,
    )
    products = purchases.groupBy("run_id", "product_id", "product_name").agg(
        F.count("*").alias("purchases"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.sum("price_usd").alias("revenue_usd"),
    )
    return products.withColumns(
        {
            "avg_price": rounded_ratio("revenue_usd", "purchases", 2),
            **cast_to_doubles("revenue_usd"),
        }
    )


def vip_distribution(events: DataFrame, run_ends: DataFrame | None = None) -> DataFrame:
    """Count players per VIP level, using the state snapshots from each run's last day.

    ``run_ends`` is computed if omitted. Its dates are collected first to allow predicate pushdown.
    """
    run_ends = (
        checkpoint_to_shared_folder(get_run_end_dates(events))
        if run_ends is None
        else run_ends
    )
    end_dates = run_ends.agg(F.collect_set("run_end")).first()[0]
    return (
        events.filter(
            named("player_state_snapshot") & F.col("event_date").isin(end_dates)
        )
        .groupBy("run_id", "vip_level", F.col("event_date").alias("run_end"))
        .agg(F.count_distinct("user_id").alias("users"))
        .join(run_ends, ["run_id", "run_end"])
        .select("run_id", "vip_level", F.col("run_end").alias("snapshot_date"), "users")
    )


def cohort_ltv(events: DataFrame) -> DataFrame:
    """Compute cumulative revenue per install for each cohort and day since install with a purchase.

    The denominator is the full cohort size, including non-payers.
    """
    cohort_sizes = (
        events.filter(is_first_session())
        .groupBy(*COHORT_KEYS)
        .agg(F.count_distinct("user_id").alias("cohort_size"))
    )
    cohort_day_revenue = (
        events.filter(is_purchase())
        .groupBy(*COHORT_KEYS, "days_since_install")
        .agg(F.sum(revenue()).alias("revenue"))
    )
    cumulative_window = Window.partitionBy(*COHORT_KEYS).orderBy("days_since_install")
    return (
        cohort_day_revenue.join(cohort_sizes, list(COHORT_KEYS))
        .select(*COHORT_KEYS, "days_since_install", "cohort_size", "revenue")
        .withColumn("cum_revenue", F.sum("revenue").over(cumulative_window))
        .withColumn("ltv", rounded_ratio("cum_revenue", "cohort_size", 4))
        .withColumns(cast_to_doubles("revenue", "cum_revenue"))
    )


def compute_revenue_by_channel(
    events: DataFrame, ad_view_usd: Decimal = AD_VIEW_USD
) -> DataFrame:
    """Compute daily purchase revenue, estimated ad revenue and their rolling 7-day total."""
    ad_views = F.count_if(named("ad_completed"))
    rolling_7d_window = (
        Window.partitionBy("run_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return (
        events.filter(named("iap_purchase", "ad_completed"))
        .groupBy("run_id", "event_date")
        .agg(
            F.sum(revenue()).alias("iap_revenue"),
            ad_views.alias("ad_views"),
            (ad_views * F.lit(ad_view_usd)).alias("ad_revenue"),
        )
        .withColumn("total_revenue", F.col("iap_revenue") + F.col("ad_revenue"))
        .withColumn("ad_share", safe_divide("ad_revenue", "total_revenue"))
        .withColumn("revenue_7d", F.sum("total_revenue").over(rolling_7d_window))
        .withColumns(
            cast_to_doubles("iap_revenue", "ad_revenue", "total_revenue", "revenue_7d")
        )
    )
