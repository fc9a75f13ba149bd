"""Activity metrics for summon banners and limited-time game events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_session_start, named, revenue
from playtally.functions.numbers import false_if_null, sum_if, count_users_if
from playtally.operators.gameplay.gacha import LEGENDARY
from playtally.operators.joins import cross_join_settings, broadcast_if_small
from playtally.operators.log import deduplicate_events, runs
from playtally.session import checkpoint_to_shared_folder

_DAY_KEYS = ("run_id", "event_date")


def _is_limited() -> Column:
    return F.col("promo_type") == "limited"


def _is_promo_active() -> Column:
    """Return whether the promotion is active on ``event_date``. The standard banner is always active."""
    in_date_range = F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    return false_if_null((F.col("promo_type") == "standard") | in_date_range)


def compute_banner_performance(
    events: DataFrame, promo_calendar: DataFrame
) -> DataFrame:
    """Aggregate summons, players, legendary heroes and spend over each banner's active period.

    ``inactive_pulls`` counts summons outside the banner's dates or on a banner missing from the calendar.
    """
    fields = {
        "banner_id": payload.TEXT_OR_EMPTY,
        "hero_rarity": payload.TEXT,
        "summon_cost_currency": payload.TEXT,
        "summon_cost_amount": payload.INTEGER,
    }
    summons = payload.with_payload_fields(
        events.filter(named("gacha_summon")), **fields
    )
    is_active = _is_promo_active()

    def sum_spend(currency: str) -> Column:
        return sum_if(
            is_active & (F.col("summon_cost_currency") == currency),
            "summon_cost_amount",
        )

    return (
        deduplicate_events(summons, "user_id", "event_date", *fields)
        .join(
            promo_calendar.withColumnRenamed("promo_id", "banner_id"),
            "banner_id",
            "left",
        )
        .groupBy("run_id", "banner_id", "promo_type")
        .agg(
            F.count_if(is_active).alias("pulls"),
            count_users_if(is_active).alias("users"),
            F.count_if(is_active & (F.col("hero_rarity") == LEGENDARY)).alias(
                "legendaries"
            ),
            sum_spend("gems").alias("gems_spent"),
            sum_spend("summon_tickets").alias("tickets_spent"),
            F.count_if(~is_active).alias("inactive_pulls"),
        )
    )


def _build_promo_schedule(run_dates: DataFrame, promo_calendar: DataFrame) -> DataFrame:
    """Return active promotions per run and date. ``leads`` flags the limited banner that started first."""
    sort_key = F.when(_is_limited(), F.struct("start_date", "promo_id"))
    is_earliest = sort_key == F.min(sort_key).over(Window.partitionBy(*_DAY_KEYS))
    active_promos = cross_join_settings(run_dates, promo_calendar).filter(
        _is_promo_active()
    )
    return active_promos.select(*_DAY_KEYS, "promo_id", is_earliest.alias("leads"))


def promo_activity(events: DataFrame, promo_calendar: DataFrame) -> DataFrame:
    """Aggregate active players, summons and revenue per run and promotion.

    An event counts towards every promotion active on its date. When limited banners overlap,
    ``leading_pulls`` attributes each summon only to the one that started first. Date ranges are
    expanded against the run's dates, so the events need only an equi-join.
    """
    run_dates = checkpoint_to_shared_folder(events.select(*_DAY_KEYS).distinct())
    activity_events = events.filter(
        named("session_start", "gacha_summon", "iap_purchase")
    )
    is_summon = named("gacha_summon")
    totals = (
        deduplicate_events(
            activity_events,
            "user_id",
            "event_date",
            "event_name",
            revenue().alias("revenue"),
        )
        .join(
            broadcast_if_small(_build_promo_schedule(run_dates, promo_calendar)),
            list(_DAY_KEYS),
        )
        .groupBy("run_id", "promo_id")
        .agg(
            count_users_if(is_session_start()).alias("active_users"),
            F.count_if(is_summon).alias("pulls"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.count_if(is_summon & F.col("leads")).alias("leading_pulls"),
        )
    )
    return (
        cross_join_settings(
            runs(run_dates), promo_calendar.select("promo_id", "promo_type")
        )
        .join(totals, ["run_id", "promo_id"], "left")
        .fillna(0)
        .withColumn("leading_pulls", F.when(_is_limited(), F.col("leading_pulls")))
        .drop("promo_type")
    )
