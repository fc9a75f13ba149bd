"""Test that audits pass on a valid event log and flag only the injected violations."""

from playtally.operators import quality
from playtally.operators.gameplay import (
    ads,
    economy,
    gacha,
    progression,
    purchases,
    sessions,
)
from tests.support import (
    make_event,
    create_df,
    select_sorted_tuples,
    make_purchase,
    session,
)


def make_summon_events(rarities: list[str]) -> list[dict]:
    """Build one multi-pull with valid pity counters and event IDs in reverse pull order."""
    payloads, pity_counter = [], 0
    for index, rarity in enumerate(rarities, start=1):
        is_legendary = rarity == "legendary"
        counters = {
            "pity_counter_before": pity_counter,
            "pity_counter_after": 0 if is_legendary else pity_counter + 1,
        }
        outcome = {
            "summon_index": index,
            "hero_rarity": rarity,
            "pity_triggered": is_legendary and pity_counter >= 75,
        }
        payloads.append(counters | outcome)
        pity_counter = counters["pity_counter_after"]
    return [make_event("gacha_summon", **fields) for fields in reversed(payloads)]


def make_login_event(
    age: int, streak: int, reward_day: int, currency: str, amount: int
) -> dict:
    rewards = {
        "reward_day": reward_day,
        "reward_currency": currency,
        "reward_amount": amount,
    }
    return make_event(
        "daily_login",
        age=age,
        login_streak=streak,
        is_streak_bonus=currency == "gems",
        **rewards,
    )


def test_pity_audit_accepts_valid_multi_pull_with_duplicates(spark):
    pulls = make_summon_events(
        ["rare"] * 3 + ["legendary"] + ["common"] * 80 + ["legendary", "epic"]
    )
    assert gacha.pity_audit(create_df(spark, pulls * 2)).isEmpty()


def test_pity_audit_flags_90th_pull_without_legendary(spark):
    findings_df = gacha.pity_audit(
        create_df(spark, make_summon_events(["common"] * 90))
    )
    assert select_sorted_tuples(
        findings_df, "expected_before", "counter_ok", "guarantee_ok"
    ) == [(89, True, False)]


def test_login_streak_resets_after_missed_day(spark):
    valid_logins = [
        make_login_event(0, 0, 30, "gems", 0),
        make_login_event(1, 2, 2, "gold", 200),
        make_login_event(3, 1, 1, "gold", 100),
    ]
    invalid_logins = [
        make_login_event(5, 7, 7, "gems", 50),
        make_login_event(6, 2, 2, "gold", 900),
    ]
    findings_df = economy.login_streak_audit(
        create_df(spark, valid_logins + invalid_logins)
    )
    assert select_sorted_tuples(
        findings_df, "expected_streak", "streak_ok", "reward_ok"
    ) == [(1, False, True), (2, True, False)]


def test_balance_audit_flags_missing_transaction_once(spark):
    transactions = [
        ("source", 100, 100),
        ("sink", 30, 70),
        ("source", 5, 575),
        ("sink", 75, 500),
    ]
    events = [
        make_event(
            f"economy_{direction}",
            currency="gold",
            amount=amount,
            balance_after=balance,
        )
        for direction, amount, balance in transactions
    ]
    events.insert(
        1, make_event("economy_source", currency="gems", amount=1, balance_after=9)
    )
    findings_df = economy.balance_audit(create_df(spark, events))
    assert select_sorted_tuples(findings_df, "expected_balance", "discrepancy") == [
        (75, 500)
    ]


def test_vip_level_thresholds_are_inclusive(spark):
    ledger_df = purchases.purchase_ledger_audit(
        create_df(
            spark, [make_purchase(price=price) for price in (4.99, 0.01, 9.99, 0.01)]
        )
    )
    assert select_sorted_tuples(ledger_df, "running_spend", "expected_vip") == [
        (4.99, 0),
        (5, 1),
        (14.99, 1),
        (15, 2),
    ]


def test_starter_pack_price_is_validated_against_ab_variant(spark):
    products_df = create_df(
        spark, [("starter_pack", "Starter", 1.29, 0)], "shop_products"
    )
    variants_df = create_df(
        spark,
        [("starter_pack_price", "cheap", 1, 1.0, True, None, 0.59)],
        "ab_variants",
    )
    cases = [("cheap", 0.59), ("cheap", 0.595), ("cheap", 1.29), ("unlisted", 1.29)]
    events = [
        make_purchase(
            price=price,
            product_id="starter_pack",
            tests={"starter_pack_price": variant},
        )
        for variant, price in cases
    ]
    findings_df = purchases.check_offer_prices(
        create_df(spark, events), products_df, variants_df
    )
    assert select_sorted_tuples(
        findings_df, "charged_usd", "expected_usd", "problem"
    ) == [(1.29, 0.59, "wrong_price")]


def test_ad_cap_audit_ignores_duplicates(spark):
    views = [make_event("ad_completed", "fair", reward_amount=20) for _ in range(5)] * 2
    views += [make_event("ad_completed", "greedy", reward_amount=20) for _ in range(7)]
    findings_df = ads.ad_cap_audit(create_df(spark, views))
    assert select_sorted_tuples(findings_df, "user_id", "ads", "excess_reward") == [
        ("greedy", 7, 40)
    ]


def test_overlapping_sessions_have_negative_gap(spark):
    second_session = {"session_id": "s2"}
    third_session = {"session_id": "s3"}
    events = [
        session(at="10:00"),
        make_event("session_end", at="10:20:00.900"),
        session(at="11:00", columns=third_session),
    ]
    events.append(
        session(at="10:15", columns=second_session, time_since_last_session_sec=-300)
    )
    gaps_df = sessions.session_gaps(create_df(spark, events))
    assert select_sorted_tuples(gaps_df, "session_index", "gap_sec", "agrees") == [
        (1, None, True),
        (2, -300, True),
        (3, None, True),
    ]


def test_session_reconciliation_flags_missing_events(spark):
    totals = {
        "session_duration_sec": 60,
        "events_count": 2,
        "stages_played": 0,
        "gems_spent": 5,
        "gold_spent": 0,
    }
    boundary_events = [
        session(at="10:00"),
        make_event("session_end", at="10:01:00.999", **totals),
    ]
    spend_event = make_event("economy_sink", at="10:00:30", currency="gems", amount=5)
    for events, status in (
        ([*boundary_events, spend_event, spend_event], "ok"),
        (boundary_events, "mismatch"),
        ([spend_event], "no_end"),
    ):
        assert select_sorted_tuples(
            sessions.session_summary(create_df(spark, events)), "status"
        ) == [(status,)]


def test_progression_counts_fail_streaks_and_false_first_clears(spark):
    event_names = {"w": "stage_complete", "f": "stage_fail"}
    events_df = create_df(
        spark,
        [
            make_event(event_names[outcome], chapter=1, stage=2, is_first_clear=True)
            for outcome in "fwfffwff"
        ],
    )
    columns = (
        "stages_cleared",
        "false_first_clears",
        "longest_fail_streak",
        "closing_fail_streak",
    )
    assert select_sorted_tuples(
        progression.player_progression(events_df), *columns
    ) == [(1, 1, 3, 2)]


def test_reports_each_payload_violation_type(spark):
    taxonomy_df = create_df(
        spark,
        [("buy", "price", "number", True), ("buy", "note", "string", False)],
        "payload_fields",
    )
    valid_events = [make_event("buy", price=1), make_event("buy", price=1.5, note=None)]
    invalid_events = [
        make_event("buy", price="1"),
        make_event("buy", price=None, extra=None),
        make_event("Buy", price=1),
    ]
    invalid_events.append(make_event("buy", columns={"event_properties": "[]"}))
    violations_df = quality.count_payload_violations(
        create_df(spark, valid_events + invalid_events), taxonomy_df
    )
    assert select_sorted_tuples(violations_df, "problem", "field_name") == [
        ("missing", "price"),
        ("not_an_object", ""),
        ("unexpected", "extra"),
        ("unknown_event", ""),
        ("wrong_type", "price"),
    ]
