"""Rewarded ads: the completion funnel and daily cap violations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import named
from playtally.functions.numbers import safe_divide
from playtally.operators.log import build_event_series, deduplicate_events
from playtally.operators.series import position
from playtally.schema import PLAYER_KEYS

DAILY_AD_CAP = 5


def build_ad_funnel(events: DataFrame) -> DataFrame:
    """Count the ads offered, started, completed and skipped per placement and network.

    Opportunity events have no network, so a placement's opportunity count is repeated on each of its rows.
    """
    stages = ("opportunity", "started", "completed", "skipped")
    ad_events = payload.with_payload_fields(
        events.filter(named(*[f"ad_{stage}" for stage in stages])),
        placement=payload.TEXT_OR_EMPTY,
        ad_network=payload.TEXT_OR_EMPTY,
    )
    network = F.when(~named("ad_opportunity"), F.col("ad_network")).alias("ad_network")
    placement_window = Window.partitionBy("run_id", "placement")
    return (
        deduplicate_events(ad_events, "event_name", "placement", network)
        .groupBy("run_id", "placement", "ad_network")
        .agg(*[F.count_if(named(f"ad_{stage}")).alias(stage) for stage in stages])
        .withColumn(
            "placement_opportunities", F.sum("opportunity").over(placement_window)
        )
        .withColumn("networks", F.count("ad_network").over(placement_window))
        .filter(F.col("ad_network").isNotNull() | (F.col("networks") == 0))
        .fillna("", "ad_network")
        .select(
            "run_id",
            "placement",
            "ad_network",
            "placement_opportunities",
            *stages[1:],
            safe_divide("started", "placement_opportunities").alias("start_rate"),
            safe_divide("completed", "started").alias("completion_rate"),
            safe_divide("skipped", "started").alias("skip_rate"),
        )
    )


def ad_cap_audit(events: DataFrame, cap: int = DAILY_AD_CAP) -> DataFrame:
    """Return player-days with more than ``cap`` rewarded ads, along with the excess reward."""
    player_day_keys = [*PLAYER_KEYS, "days_since_install"]
    completed_ads = build_event_series(
        events.filter(named("ad_completed")),
        {"reward_amount": payload.INTEGER_OR_ZERO},
        keys=player_day_keys,
    )
    return (
        completed_ads.with_running(number=position())
        .rows()
        .filter(F.col("number") > cap)
        .groupBy(*player_day_keys)
        .agg(
            F.max("number").alias("ads"),
            F.min("event_timestamp").alias("first_excess_at"),
            F.sum("reward_amount").alias("excess_reward"),
        )
    )
