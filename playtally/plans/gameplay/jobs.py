"""Gameplay analytics jobs and audits of client-reported state."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.gameplay import (
    ads,
    arena,
    economy,
    gacha,
    guilds,
    heroes,
    progression,
    promotions,
    purchases,
    sessions,
)
from playtally.sources.tables import DataDir, read_events, read_table


def session_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild each session from its events and reconcile it with the totals in its end event."""
    return sessions.session_summary(read_events(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the time gap before each session with the client-reported value."""
    return sessions.session_gaps(read_events(spark, data_dir))


def currency_flow(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the daily inflow and outflow of each currency, by reason."""
    return economy.compute_currency_flow(read_events(spark, data_dir))


def balance_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find currency transactions whose balance is inconsistent with the previous balance."""
    return economy.balance_audit(read_events(spark, data_dir))


def login_streak_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find daily logins whose streak or reward violates the game rules."""
    return economy.login_streak_audit(read_events(spark, data_dir))


def purchase_ledger_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check each payer's purchases and cumulative spend against the logged values."""
    return purchases.purchase_ledger_audit(read_events(spark, data_dir))


def offer_price_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find purchases whose charged price does not match an offered price."""
    shop_products = read_table(spark, data_dir, "shop_products")
    ab_variants = read_table(spark, data_dir, "ab_variants")
    return purchases.check_offer_prices(
        read_events(spark, data_dir), shop_products, ab_variants
    )


def ad_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the rewarded ad funnel, from opportunity to completion or skip."""
    return ads.build_ad_funnel(read_events(spark, data_dir))


def ad_cap_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find players who exceeded the daily cap on rewarded ads."""
    return ads.ad_cap_audit(read_events(spark, data_dir))


def pity_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find summons that are inconsistent with the player's recomputed pity counter."""
    return gacha.pity_audit(read_events(spark, data_dir))


def gacha_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare observed drop rates per hero rarity with the published rates."""
    return gacha.compute_gacha_rates(read_events(spark, data_dir))


def banner_performance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate summons, spend and legendary hero drops per banner."""
    promo_calendar = read_table(spark, data_dir, "promo_calendar")
    return promotions.compute_banner_performance(
        read_events(spark, data_dir), promo_calendar
    )


def promo_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate players, summons and revenue during each promotion."""
    promo_calendar = read_table(spark, data_dir, "promo_calendar")
    return promotions.promo_activity(read_events(spark, data_dir), promo_calendar)


def chapter_progress(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count players and completions per campaign chapter."""
    return progression.chapter_progress(read_events(spark, data_dir))


def player_progression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each player's furthest stage, invalid first clears and losing streaks."""
    return progression.player_progression(read_events(spark, data_dir))


def stage_difficulty(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute attempts, win rate and power shortfall per stage."""
    return progression.compute_stage_difficulty(read_events(spark, data_dir))


def level_path(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how many players reach each level, how long it takes and what it unlocks."""
    return progression.compute_level_progression(read_events(spark, data_dir))


def arena_rating_replay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each player's logged arena rating with the rating recomputed from the game rules."""
    return arena.arena_rating_replay(read_events(spark, data_dir))


def guild_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate daily joins, leaves and boss damage per guild."""
    return guilds.summarize_guild_activity(read_events(spark, data_dir))


def currency_stockpiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the currency balances of payers and non-payers by time since install."""
    return economy.currency_stockpiles(read_events(spark, data_dir))


def hero_performance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute summons, level-ups, team appearances and team win rate per hero."""
    return heroes.hero_performance(read_events(spark, data_dir))
