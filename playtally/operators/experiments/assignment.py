"""Hash-based variant assignment and validation of logged assignments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.hashing import md5_mod
from playtally.functions.json_values import text_value, with_json_members
from playtally.functions.numbers import safe_divide, sum_if
from playtally.operators.experiments.groups import (
    count_exposures,
    explode_ab_tests_by_player,
)
from playtally.operators.joins import events_of, cross_join_settings
from playtally.schema import PLAYER_KEYS

NUM_BUCKETS = 10_000


def assign_bucket(salt: Column, test_name: Column, user_id: Column) -> Column:
    """Return the user's bucket for a test, based on the MD5 hash of ``salt:test:user``."""
    hash_key = F.concat_ws(":", salt.cast("string"), test_name, user_id)
    return md5_mod(hash_key, NUM_BUCKETS).cast("int")


def traffic_splits(ab_variants: DataFrame) -> DataFrame:
    """Return each enabled test's ``split``: its ordered variants and their cumulative traffic shares."""
    cumulative_window = Window.partitionBy("test_name").orderBy("ordinal", "variant")
    test_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ab_variants.filter("enabled")
        .withColumn("share", safe_divide("weight", F.sum("weight").over(test_window)))
        .withColumn("ends_at", F.sum("share").over(cumulative_window))
        .groupBy("test_name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ordinal", "variant", "ends_at"))
            ).alias("split")
        )
    )


def assign(
    players: DataFrame, run_settings: DataFrame, ab_variants: DataFrame
) -> DataFrame:
    """Assign each row of ``players`` a ``bucket`` and ``variant`` for every enabled test."""
    candidates = F.filter(
        "split",
        lambda allocation: allocation["ends_at"] > F.col("bucket") / NUM_BUCKETS,
    )
    selected = F.coalesce(F.get(candidates, 0), F.element_at("split", -1))
    players_with_salt = players.join(run_settings.select("run_id", "ab_salt"), "run_id")
    return (
        cross_join_settings(players_with_salt, traffic_splits(ab_variants))
        .withColumn(
            "bucket",
            assign_bucket(F.col("ab_salt"), F.col("test_name"), F.col("user_id")),
        )
        .withColumn("variant", selected["variant"])
        .drop("ab_salt", "split")
    )


def check_assignments(
    events: DataFrame, run_settings: DataFrame, ab_variants: DataFrame
) -> DataFrame:
    """Return each player's expected variants and count distinct events logged with a different one."""
    exposure_counts = with_json_members(
        count_exposures(events).repartition(*PLAYER_KEYS), "logged", "ab_tests"
    )
    logged_variant = F.col("logged_variant")
    return (
        assign(exposure_counts, run_settings, ab_variants)
        .withColumn(
            "logged_variant",
            F.nullif(text_value(F.col("logged")[F.col("test_name")]), F.lit("")),
        )
        .groupBy(*PLAYER_KEYS, "test_name", "bucket", "variant")
        .agg(
            sum_if(logged_variant.isNotNull(), "events").alias("logged_events"),
            sum_if(logged_variant != F.col("variant"), "events").alias(
                "mismatched_events"
            ),
        )
    )


def _find_violations(exposure_counts: DataFrame, ab_variants: DataFrame) -> DataFrame:
    """Find variant switches and early exposures from event counts by player, ``ab_tests`` and age."""
    min_ages = ab_variants.groupBy("test_name").agg(F.max("min_days").alias("min_days"))
    is_early_exposure = F.col("days_since_install") < F.col("min_days")
    return (
        explode_ab_tests_by_player(exposure_counts)
        .join(min_ages, "test_name", "left")
        .groupBy(*PLAYER_KEYS, "test_name", "variant")
        .agg(
            F.sum("events").alias("events"),
            sum_if(is_early_exposure, "events").alias("early_events"),
        )
        .groupBy(*PLAYER_KEYS, "test_name")
        .agg(
            F.sort_array(F.collect_list("variant")).alias("variants"),
            F.sum("events").alias("events"),
            F.sum("early_events").alias("early_events"),
        )
        .filter((F.size("variants") > 1) | (F.col("early_events") > 0))
    )


def audit_sticky_assignments(events: DataFrame, ab_variants: DataFrame) -> DataFrame:
    """Find players who switched variants or entered a test before its ``min_days``.

    Duplicates do not affect which players are flagged, so the first pass skips deduplication. Only
    the events of the few flagged players are then shuffled and deduplicated for exact counts.
    """
    raw_counts = events.groupBy(*PLAYER_KEYS, "ab_tests").agg(
        F.min("days_since_install").alias("days_since_install"),
        F.count("*").alias("events"),
    )
    flagged_player_events = events_of(events, _find_violations(raw_counts, ab_variants))
    return _find_violations(
        count_exposures(flagged_player_events, "days_since_install"), ab_variants
    )
