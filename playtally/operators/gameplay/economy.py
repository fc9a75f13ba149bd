"""The in-game economy: currency sources and sinks, balances and login rewards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_purchase, named
from playtally.functions.numbers import false_if_null, sum_if
from playtally.operators.histograms import summarize_distribution
from playtally.operators.log import build_event_series, deduplicate_events
from playtally.operators.series import previous, running_max
from playtally.schema import PLAYER_KEYS, TIME_ORDER

CURRENCIES = ("gold", "gems", "energy", "summon_tickets")

# Login rewards: gold by the day of a repeating calendar, or gems for each full week of a streak.
REWARD_CALENDAR_DAYS = 30
GOLD_PER_CALENDAR_DAY = 100
STREAK_BONUS_DAYS = 7
GEMS_PER_STREAK_WEEK = 50


def _filter_currency_transactions(events: DataFrame) -> DataFrame:
    return events.filter(named("economy_source", "economy_sink"))


def compute_currency_flow(events: DataFrame) -> DataFrame:
    """Compute daily inflow and outflow by currency and reason."""
    is_inflow = named("economy_source")
    transactions = payload.with_payload_fields(
        _filter_currency_transactions(events),
        currency=payload.TEXT_OR_EMPTY,
        source=payload.TEXT_OR_EMPTY,
        sink=payload.TEXT_OR_EMPTY,
        amount=payload.INTEGER_OR_ZERO,
    ).withColumn("reason", F.when(is_inflow, F.col("source")).otherwise(F.col("sink")))
    inflow = sum_if(is_inflow, "amount")
    outflow = sum_if(~is_inflow, "amount")
    return (
        deduplicate_events(
            transactions,
            "user_id",
            "event_name",
            "event_date",
            "currency",
            "reason",
            "amount",
        )
        .groupBy("run_id", "event_date", "currency", "reason")
        .agg(
            inflow.alias("inflow"),
            outflow.alias("outflow"),
            (inflow - outflow).alias("net"),
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def currency_stockpiles(events: DataFrame) -> DataFrame:
    """Summarize payer and non-payer balances by currency and age, from each player's latest snapshot at that age.

    Unparseable balances are dropped, and balances are not forward-filled to ages without a snapshot.
    """
    age = F.col("days_since_install")
    is_snapshot = named("player_state_snapshot")
    fields = {f"{currency}_balance": payload.INTEGER for currency in CURRENCIES}
    balance_cols = [
        F.col(f"{currency}_balance").alias(currency) for currency in CURRENCIES
    ]
    first_purchase_age = F.min(F.when(F.col("paid"), age)).over(
        Window.partitionBy(*PLAYER_KEYS)
    )
    group_keys = ["run_id", "days_since_install", "segment"]
    balances = (
        payload.with_payload_fields(
            events.filter(is_snapshot | is_purchase()), is_snapshot, **fields
        )
        .groupBy(*PLAYER_KEYS, age)
        .agg(
            F.max(F.when(is_snapshot, F.struct(*TIME_ORDER, *balance_cols))).alias(
                "last"
            ),
            F.bool_or(is_purchase()).alias("paid"),
        )
        .withColumn(
            "segment", F.when(first_purchase_age <= age, "payer").otherwise("non_payer")
        )
        .select(*group_keys, "last.*")
        .unpivot(group_keys, list(CURRENCIES), "currency", "balance")
        .dropna(subset="balance")
    )
    stats = summarize_distribution(
        balances,
        [*group_keys, "currency"],
        "balance",
        {"median_balance": 50, "p90_balance": 90},
    )
    return stats.withColumnRenamed("mean", "mean_balance")


def balance_audit(events: DataFrame) -> DataFrame:
    """Return currency transactions whose balance does not reconcile with the previous balance.

    Each check starts from the logged balance, so one missing event or exploit produces one discrepancy.
    """
    fields = {
        "currency": payload.TEXT,
        "amount": payload.INTEGER,
        "balance_after": payload.INTEGER,
    }
    series = build_event_series(
        _filter_currency_transactions(events),
        fields,
        ["event_name"],
        required=list(fields),
        keys=[*PLAYER_KEYS, "currency"],
    )
    signed_amount = F.when(named("economy_source"), F.col("amount")).otherwise(
        -F.col("amount")
    )
    return (
        series.with_running(balance_before=previous("balance_after"))
        .rows()
        .withColumn("expected_balance", F.col("balance_before") + signed_amount)
        .select(
            "run_id",
            "event_id",
            "user_id",
            "currency",
            "expected_balance",
            "balance_after",
        )
        .withColumn("discrepancy", F.col("balance_after") - F.col("expected_balance"))
        .filter(F.col("discrepancy") != 0)
    )


def login_streak_audit(events: DataFrame) -> DataFrame:
    """Return daily logins whose streak differs from the consecutive login days, or whose reward does not match it.

    On the day of install the client may still report a streak of 0, which is accepted.
    """
    fields = {
        "login_streak": payload.INTEGER,
        "reward_day": payload.INTEGER,
        "is_streak_bonus": payload.FLAG,
        "reward_currency": payload.TEXT,
        "reward_amount": payload.INTEGER,
    }
    age = F.col("days_since_install")
    streak = F.col("login_streak")
    starts_streak = ~false_if_null(age.cast("bigint") - F.col("previous_age") <= 1)
    logins = (
        build_event_series(
            events.filter(named("daily_login")),
            fields,
            order=["days_since_install", "event_id"],
        )
        .with_running(previous_age=previous(age))
        .with_running(streak_start=running_max(F.when(starts_streak, age)))
        .rows()
    )
    expected_streak = age.cast("bigint") - F.col("streak_start") + 1
    streak_ok = (streak == expected_streak) | ((streak == 0) & (age == 0))

    reward_day = F.pmod(streak - 1, F.lit(REWARD_CALENDAR_DAYS)) + 1
    is_bonus = streak % STREAK_BONUS_DAYS == 0
    gems = streak / STREAK_BONUS_DAYS * GEMS_PER_STREAK_WEEK
    gold = reward_day * GOLD_PER_CALENDAR_DAY
    reward_ok = (
        (F.col("reward_day") == reward_day)
        & (F.col("is_streak_bonus") == is_bonus)
        & (F.col("reward_currency") == F.when(is_bonus, "gems").otherwise("gold"))
        & (F.col("reward_amount") == F.when(is_bonus, gems).otherwise(gold))
    )
    return logins.select(
        "run_id",
        "event_id",
        "user_id",
        expected_streak.alias("expected_streak"),
        streak.alias("logged_streak"),
        false_if_null(streak_ok).alias("streak_ok"),
        false_if_null(reward_ok).alias("reward_ok"),
    ).filter(~(F.col("streak_ok") & F.col("reward_ok")))
