"""Experiment exposures and variant membership.

Every event carries the player's experiments as a JSON string that rarely changes. The log is
therefore reduced to each player's distinct strings before parsing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.events import named, variant_of
from playtally.functions.json_values import (
    with_pushdown_barrier,
    text_value,
    with_json_members,
)
from playtally.operators.joins import broadcast_if_small
from playtally.operators.log import deduplicate_events
from playtally.operators.players import get_all_players
from playtally.schema import PLAYER_KEYS

CONTROL = "control"
TEST = ("run_id", "test_name")
VARIANT_KEYS = (*TEST, "variant")

# Experiments with a dedicated readout.
ONBOARDING_TEST = "onboarding_length"
STARTER_PRICE_TEST = "starter_pack_price"
LATE_OFFER_TEST = "late_game_offer"
ENERGY_TEST = "energy_regen_rate"
PITY_TEST = "gacha_pity_display"

VETERAN_AGE_DAYS = 30


def explode_ab_tests(df: DataFrame) -> DataFrame:
    """Explode ``ab_tests`` into one row per ``test_name`` and ``variant``.

    Entries whose variant is not a non-empty string are dropped.
    """
    return (
        with_json_members(df, "ab_tests", "ab_tests")
        .select("*", F.explode("ab_tests").alias("test_name", "variant"))
        .withColumn("variant", with_pushdown_barrier(text_value(F.col("variant"))))
        .filter(F.col("variant") != "")
        .drop("ab_tests")
    )


def explode_ab_tests_by_player(df: DataFrame) -> DataFrame:
    """Repartition by player, then apply :func:`explode_ab_tests`.

    Intended for inputs with few rows per player. Repartitioning first avoids shuffling the exploded
    rows in downstream per-player operations.
    """
    return explode_ab_tests(df.repartition(*PLAYER_KEYS))


def get_exposures(events: DataFrame) -> DataFrame:
    """Return every test and variant each player was exposed to. The result may contain duplicates."""
    return explode_ab_tests_by_player(
        events.select(*PLAYER_KEYS, "ab_tests").distinct()
    )


def get_test_exposures(events: DataFrame, test_name: str) -> DataFrame:
    """Return the exposures for a single test. See :func:`get_exposures`."""
    raw_exposures = events.select(*PLAYER_KEYS, "ab_tests").distinct()
    return raw_exposures.select(
        *PLAYER_KEYS, with_pushdown_barrier(variant_of(test_name)).alias("variant")
    ).dropna()


def count_exposures(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct ``events`` per player, ``ab_tests`` string and any additional ``group_cols``."""
    return (
        deduplicate_events(events, "user_id", "ab_tests", *group_cols)
        .groupBy(*PLAYER_KEYS, "ab_tests", *group_cols)
        .agg(F.count("*").alias("events"))
    )


def get_player_variants(events: DataFrame) -> DataFrame:
    """Return one ``variant`` per player and test.

    Statistical tests need disjoint groups, so a player exposed to several variants is assigned
    to the one whose name sorts last.
    """
    return (
        get_exposures(events)
        .groupBy(*PLAYER_KEYS, "test_name")
        .agg(F.max("variant").alias("variant"))
    )


def get_players_in_test(events: DataFrame, test_name: str) -> DataFrame:
    """Return one ``variant`` per player for a single test. See :func:`get_player_variants`."""
    return (
        get_test_exposures(events, test_name)
        .groupBy(*PLAYER_KEYS)
        .agg(F.max("variant").alias("variant"))
    )


def with_test_start_age(df: DataFrame, ab_variants: DataFrame) -> DataFrame:
    """Add ``first_day``, the player age at which each test starts: its maximum ``min_days``, floored at 0."""
    start_ages = broadcast_if_small(
        ab_variants.groupBy("test_name").agg(F.max("min_days").alias("first_day"))
    )
    return df.join(start_ages, "test_name", "left").withColumn(
        "first_day", F.greatest("first_day", F.lit(0))
    )


def with_outcomes(players: DataFrame, events: DataFrame) -> DataFrame:
    """Add each player's ``last_age``, ``purchases`` and ``spend`` from ``events``."""
    player_outcomes = get_all_players(
        events.filter(named("session_start", "iap_purchase"))
    )
    return players.join(player_outcomes, list(PLAYER_KEYS), "left").fillna(
        0, ["purchases", "spend"]
    )


def with_monetization_totals(players: DataFrame, events: DataFrame) -> DataFrame:
    """Add each player's ``purchases``, ``spend`` and ``ad_views`` from ``events``, without deduplicating."""
    ad_views = F.count_if(named("ad_completed")).alias("ad_views")
    player_totals = get_all_players(
        events.filter(named("iap_purchase", "ad_completed")), ad_views
    )
    return players.join(player_totals, list(PLAYER_KEYS), "left").fillna(
        0, ["purchases", "spend", "ad_views"]
    )


def filter_veteran_events(events: DataFrame) -> DataFrame:
    """Keep events from ``VETERAN_AGE_DAYS`` after install onward, when the late-game offer applies."""
    return events.filter(F.col("days_since_install") >= VETERAN_AGE_DAYS)
