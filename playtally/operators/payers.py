"""Payer metrics: spend segments, top spenders and purchase conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_purchase, revenue
from playtally.functions.numbers import cast_to_doubles, percent, safe_divide
from playtally.operators.histograms import compute_reverse_cumulative_counts
from playtally.operators.joins import broadcast_if_small
from playtally.operators.series import Series, position, running_sum
from playtally.schema import PLAYER_KEYS
from playtally.session import checkpoint_to_shared_folder

# Lower bounds on lifetime spend for the dolphin (inclusive) and whale (exclusive) segments.
DOLPHIN_THRESHOLD_USD = 10
WHALE_THRESHOLD_USD = 100


def _top_count(payer_count: Column, pct: Column | int) -> Column:
    """Return ``pct`` percent of ``payer_count``, rounded up."""
    return F.call_function("div", payer_count * pct + 99, F.lit(100))


def _order_by_spend_desc(df: DataFrame, *tiebreakers: str) -> Series:
    """Order each run's rows by descending ``spend``, without ranking a whole run in a single task."""
    return Series.of(
        df.withColumn("minus_spend", -F.col("spend")),
        ["run_id"],
        ["minus_spend", *tiebreakers],
    )


def whale_concentration(
    events: DataFrame, top_pcts: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute the top payers' share of each run's revenue, including duplicate events.

    Payers with equal spend are interchangeable here, so only the distinct amounts are sorted.
    """
    spend_histogram = checkpoint_to_shared_folder(
        events.filter(is_purchase())
        .groupBy(*PLAYER_KEYS)
        .agg(F.sum(revenue()).alias("spend"))
        .groupBy("run_id", "spend")
        .agg(F.count("*").alias("payers"))
    )
    payer_count = F.col("payers")
    totals = spend_histogram.groupBy("run_id").agg(
        F.sum(payer_count).alias("total_payers"),
        F.sum(payer_count * F.col("spend")).alias("total_revenue"),
    )
    ranked = (
        _order_by_spend_desc(spend_histogram)
        .with_running(reached=running_sum(payer_count))
        .rows()
    )
    remaining_count = F.col("top_payers") - (F.col("reached") - payer_count)
    included_count = F.greatest(F.least(payer_count, remaining_count), F.lit(0))
    return (
        ranked.join(broadcast_if_small(totals), "run_id")
        .withColumn("top_pct", F.explode(F.lit(list(top_pcts))))
        .withColumn("top_payers", _top_count(F.col("total_payers"), F.col("top_pct")))
        .groupBy("run_id", "top_pct", "total_payers", "top_payers", "total_revenue")
        .agg(F.sum(included_count * F.col("spend")).alias("top_revenue"))
        .withColumn("top_share_pct", percent("top_revenue", "total_revenue", 1))
        .withColumns(cast_to_doubles("total_revenue", "top_revenue"))
    )


def summarize_payer_purchases(events: DataFrame) -> DataFrame:
    """Summarize each payer's spend, purchase frequency and top product, including duplicate events."""
    purchases = payload.with_payload_fields(
        events.filter(is_purchase()),
        product_id=payload.TEXT_OR_EMPTY,
        price_usd=payload.MONEY_OR_ZERO,
    )
    return (
        purchases.groupBy(
            *PLAYER_KEYS, "product_id", "event_date", "days_since_install"
        )
        .agg(F.sum("price_usd").alias("spend"), F.count("*").alias("purchases"))
        .repartition(*PLAYER_KEYS)
        .withColumn(
            "on_product",
            F.sum("spend").over(Window.partitionBy(*PLAYER_KEYS, "product_id")),
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("event_date").alias("purchase_days"),
            F.min("days_since_install").alias("first_day"),
            F.max("days_since_install").alias("last_day"),
            F.min_by("product_id", F.struct(-F.col("on_product"), "product_id")).alias(
                "top_product"
            ),
        )
    )


def whale_profile(events: DataFrame, top_pct: int = 10) -> DataFrame:
    """Return :func:`summarize_payer_purchases` for each run's top payers, with their ``spend_rank``."""
    payers = checkpoint_to_shared_folder(summarize_payer_purchases(events))
    rank_cutoffs = payers.groupBy("run_id").agg(
        _top_count(F.count("*"), top_pct).alias("places")
    )
    ranked = (
        _order_by_spend_desc(payers, "user_id")
        .with_running(spend_rank=position())
        .rows()
    )
    return (
        ranked.join(broadcast_if_small(rank_cutoffs), "run_id")
        .filter(F.col("spend_rank") <= F.col("places"))
        .select(*PLAYER_KEYS, "spend_rank", *payers.drop(*PLAYER_KEYS).columns)
        .withColumns(cast_to_doubles("spend"))
    )


def segment_payers(events: DataFrame) -> DataFrame:
    """Segment each run's players into non-payers, minnows, dolphins and whales.

    Duplicate events count toward spend but not toward repeat-buyer status.
    """
    players = events.groupBy(*PLAYER_KEYS).agg(
        F.sum(revenue()).alias("spend"),
        F.count_distinct(F.when(is_purchase(), F.col("event_id"))).alias("purchases"),
    )
    segment = (
        F.when(F.col("purchases") == 0, "non_payer")
        .when(F.col("spend") < DOLPHIN_THRESHOLD_USD, "minnow")
        .when(F.col("spend") <= WHALE_THRESHOLD_USD, "dolphin")
        .otherwise("whale")
    )
    segments = players.groupBy("run_id", segment.alias("segment")).agg(
        F.count("*").alias("players"),
        F.count_if(F.col("purchases") >= 2).alias("repeat_buyers"),
        F.sum("spend").alias("revenue"),
    )
    run_window = Window.partitionBy("run_id")
    return segments.withColumns(
        {
            "player_share": safe_divide("players", F.sum("players").over(run_window)),
            "revenue_share": safe_divide("revenue", F.sum("revenue").over(run_window)),
        }
    ).withColumns(cast_to_doubles("revenue"))


def compute_first_purchase_lag(events: DataFrame) -> DataFrame:
    """Count payers by the number of days from install to first purchase."""
    return (
        events.filter(is_purchase())
        .groupBy(*PLAYER_KEYS)
        .agg(F.min("days_since_install").alias("days_to_first_purchase"))
        .groupBy("run_id", "days_to_first_purchase")
        .agg(F.count("*").alias("users"))
    )


def repeat_purchase_ladder(events: DataFrame) -> DataFrame:
    """Count the players who made at least N purchases, ignoring duplicate events.

    N ranges from 1 to the highest purchase count in the run. ``conversion`` is relative to the
    previous step, or to all players for the first step. It shows whether the game is weaker at
    converting payers or at retaining them.
    """
    purchase_count = (
        F.count_distinct(F.when(is_purchase(), F.col("event_id")))
        .cast("int")
        .alias("purchase_number")
    )
    players = events.groupBy(*PLAYER_KEYS).agg(purchase_count)
    histogram = players.groupBy("run_id", "purchase_number").agg(
        F.count("*").alias("players")
    )
    previous_step_count = F.lag("reached").over(
        Window.partitionBy("run_id").orderBy("purchase_number")
    )
    return (
        compute_reverse_cumulative_counts(
            histogram, ["run_id"], "purchase_number", F.lit(0)
        )
        .withColumn("conversion", safe_divide("reached", previous_step_count))
        .filter(F.col("purchase_number") > 0)
        .select(
            "run_id", "purchase_number", F.col("reached").alias("buyers"), "conversion"
        )
    )
