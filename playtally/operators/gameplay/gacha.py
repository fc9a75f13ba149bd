"""Gacha summon audits against the published drop rates and pity rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.distributions import chi_square_term
from playtally.functions.events import named
from playtally.functions.numbers import false_if_null, zero_if_null, safe_divide, sum_if
from playtally.operators.log import build_event_series, deduplicate_events
from playtally.operators.series import running_max_exclusive, position

LEGENDARY = "legendary"

# Published drop rates. After SOFT_PITY summons without a legendary hero, its probability rises with
# each summon, and after HARD_PITY it is guaranteed. Other rarities split the remainder by weight.
LEGENDARY_CHANCE = 0.02
SOFT_PITY = 75
SOFT_PITY_STEP = 0.05
HARD_PITY = 89
OTHER_RARITY_WEIGHTS = {"common": 60, "rare": 30, "epic": 8}


def pity_audit(events: DataFrame) -> DataFrame:
    """Return summons whose pity counter, trigger flag or guarantee contradicts the player's history.

    The pity counter (summons since the last legendary hero) is recomputed from outcomes alone.
    Summons in a multi-pull share a timestamp and are ordered by ``summon_index``.
    """
    fields = {
        "summon_index": payload.INTEGER_OR_ZERO,
        "hero_rarity": payload.TEXT_OR_EMPTY,
        "pity_counter_before": payload.INTEGER,
        "pity_counter_after": payload.INTEGER,
        "pity_triggered": payload.FLAG,
    }
    order_columns = ["event_timestamp", "summon_index", "event_id"]
    is_legendary = F.col("hero_rarity") == LEGENDARY
    summons = (
        build_event_series(
            events.filter(named("gacha_summon")), fields, order=order_columns
        )
        .with_running(number=position())
        .with_running(
            last_legendary=running_max_exclusive(F.when(is_legendary, F.col("number")))
        )
        .rows()
    )
    expected_before = F.col("number") - 1 - zero_if_null("last_legendary")
    expected_after = F.when(is_legendary, 0).otherwise(expected_before + 1)
    counter_ok = (F.col("pity_counter_before") == expected_before) & (
        F.col("pity_counter_after") == expected_after
    )
    trigger_ok = F.col("pity_triggered") == (
        is_legendary & (expected_before >= SOFT_PITY)
    )
    return summons.select(
        "run_id",
        "event_id",
        "user_id",
        expected_before.alias("expected_before"),
        expected_after.alias("expected_after"),
        false_if_null(counter_ok).alias("counter_ok"),
        false_if_null(trigger_ok).alias("trigger_ok"),
        (is_legendary | (expected_before < HARD_PITY)).alias("guarantee_ok"),
    ).filter(~(F.col("counter_ok") & F.col("trigger_ok") & F.col("guarantee_ok")))


def compute_gacha_rates(events: DataFrame) -> DataFrame:
    """Compare observed and expected pulls by rarity, per pity band and overall (band ``all``)."""
    summons = payload.with_payload_fields(
        events.filter(named("gacha_summon")),
        pity_counter_before=payload.INTEGER,
        hero_rarity=payload.TEXT,
    )
    pity_count = F.col("pity_counter_before")
    rarity = F.col("hero_rarity")
    pity_band = (
        F.when(pity_count < SOFT_PITY, "base")
        .when(pity_count < HARD_PITY, "soft")
        .otherwise("hard")
    )
    pity_boost = F.when(
        pity_count >= SOFT_PITY, (pity_count - SOFT_PITY + 1) * SOFT_PITY_STEP
    ).otherwise(0.0)
    legendary_rate = F.when(pity_count >= HARD_PITY, 1.0).otherwise(
        LEGENDARY_CHANCE + pity_boost
    )
    drop_rates = {
        name: (1 - legendary_rate) * weight / sum(OTHER_RARITY_WEIGHTS.values())
        for name, weight in OTHER_RARITY_WEIGHTS.items()
    } | {LEGENDARY: legendary_rate}
    rarity_stats = [
        F.struct(
            F.lit(name).alias("rarity"),
            sum_if(rarity == name, "count").alias("pulls"),
            safe_divide(sum_if(rarity == name, "count"), F.sum("count")).alias("share"),
            F.sum(F.col("count") * drop_rate).alias("expected_pulls"),
        )
        for name, drop_rate in drop_rates.items()
    ]
    term = chi_square_term(F.col("pulls"), F.col("expected_pulls"))
    return (
        deduplicate_events(
            summons.filter(pity_count.isNotNull() & rarity.isin(*drop_rates)),
            pity_count,
            rarity,
        )
        .groupBy("run_id", pity_count, rarity)
        .count()
        .withColumn("band", F.explode(F.array(pity_band, F.lit("all"))))
        .groupBy("run_id", "band")
        .agg(F.array(*rarity_stats).alias("rarities"))
        .select("run_id", "band", F.inline("rarities"))
        .withColumn(
            "chi_square", F.sum(term).over(Window.partitionBy("run_id", "band"))
        )
    )
