"""End-to-end job tests on small event logs with hand-calculated expected results."""

import json
import random
from math import sqrt

import pytest
from pytest import approx

from playtally import adhoc
from playtally.operators.filters import EventFilter
from playtally.operators.gameplay.arena import arena_rating_replay
from playtally.plans.catalog import discover_jobs
from tests.support import (
    assert_same_records,
    date_after_launch,
    make_event,
    create_df,
    install,
    select_sorted_tuples,
    make_purchase,
    collect_records,
    session,
    query_duckdb_records,
    write_tables,
)

CONTROL, NEW = {"t": "control"}, {"t": "new"}

# Ann and Bob install from ads on launch day. Cy installs organically two days later, and the run ends on day 8.
_PURCHASE_EVENT = make_purchase("ann", 10, age=1, product_id="pouch")
SCENARIO_EVENTS = [
    install("ann", "ads", tests=CONTROL),
    make_event("tutorial_complete", "ann"),
    session("ann", 1),
    make_event(
        "iap_failed", "ann", 1, product_id="pouch", fail_reason="card", price_usd=10
    ),
    _PURCHASE_EVENT,
    _PURCHASE_EVENT,
    session("ann", 8),
    make_event("player_state_snapshot", "ann", 8, gold_balance=5),
    make_event("player_state_snapshot", "ann", 1, gold_balance=900),
    install("bob", "ads", tests=CONTROL),
    make_event(
        "iap_failed", "bob", product_id="pouch", fail_reason="card", price_usd=10
    ),
    install("cy", cohort=2, tests=NEW),
    make_event("stage_complete", "cy", cohort=2),
]
EXPECTED_SCENARIO_RESULTS = {
    "run_stats": ("events users", [(13, 3)]),
    "settings_coverage": (
        "name problem events",
        [
            ("pouch", "unlisted", 2),
            ("radio", "unused", 0),
            ("t/control", "unlisted", 2),
            ("t/new", "unlisted", 1),
        ],
    ),
    "event_inventory": (
        "event_name listed events players",
        [
            ("error", True, 0, 0),
            ("iap_failed", False, 2, 2),
            ("iap_purchase", False, 2, 1),
            ("player_state_snapshot", False, 2, 1),
            ("session_start", False, 5, 3),
            ("stage_complete", False, 1, 1),
            ("tutorial_complete", False, 1, 1),
        ],
    ),
    "latest_player_state": ("user_id gold_balance", [("ann", 5)]),
    "cohort_day_users": (
        "cohort_date day_n users",
        [
            (date_after_launch(0), 0, 2),
            (date_after_launch(0), 1, 1),
            (date_after_launch(0), 8, 1),
            (date_after_launch(2), 0, 1),
        ],
    ),
    "funnel_overview": (
        "installs tutorial gacha purchase pct_purchase",
        [(3, 1, 0, 1, 33.3)],
    ),
    "payment_failures": ("failures failed_usd users never_bought", [(2, 20, 2, 1)]),
    "cohort_source_retention": (
        "installs d1_retention d7_retention d30_retention",
        [(1, 0, None, None), (2, 50, 50, None)],
    ),
    "bot_share_by_source": (
        "install_source suspects estimated_bots wasted_usd",
        [("ads", 1, 1, 2), ("organic", 0, 0, 0)],
    ),
    "ab_group_sizes": (
        "variant users share",
        [("control", 2, 2 / 3), ("new", 1, 1 / 3)],
    ),
    "ab_group_composition": (
        "variant value share",
        [
            *[
                ("control", "US", 1),
                ("control", "ads", 1),
                ("control", "false", 0.5),
                ("control", "ios", 1),
            ],
            ("control", "true", 0.5),
            *[("new", value, 1) for value in ("US", "false", "ios", "organic")],
        ],
    ),
    "ltv_curve": (
        "day_n eligible ltv",
        [(0, 3, 0), *[(n, 3 if n <= 6 else 2, 20 / 3) for n in range(1, 9)]],
    ),
}


@pytest.fixture
def job(spark, tmp_path):
    def run_job(name: str, events: list[dict], **tables):
        return discover_jobs()[name](
            spark, write_tables(tmp_path, game_events=events, **tables)
        )

    return run_job


@pytest.mark.parametrize("name", EXPECTED_SCENARIO_RESULTS)
def test_three_player_scenario_matches_expected_results(job, name):
    costs = [("ads", 2.0), ("organic", 0.0), ("radio", 1.0)]
    taxonomy = [("error", "code", "string", True)]
    columns, expected = EXPECTED_SCENARIO_RESULTS[name]
    assert (
        select_sorted_tuples(
            job(name, SCENARIO_EVENTS, channel_costs=costs, payload_fields=taxonomy),
            *columns.split(),
        )
        == expected
    )


def test_rollup_recomputes_counts_for_reloaded_run(job):
    exported_events = [{"event_name": "new", "file_name": "a/events.parquet"}] * 3
    counts_df = job(
        "rollup_after_reload",
        [make_event("old", run=run_id) for run_id in ("more_whales", "r")],
        flat_events=exported_events,
    )
    assert select_sorted_tuples(counts_df, "run_id", "event_name", "event_count") == [
        ("more_whales", "new", 3),
        ("r", "old", 1),
    ]


def test_repeat_purchase_funnel_includes_every_purchase_number(job):
    events = [
        *(make_purchase("whale") for _ in range(31)),
        make_purchase("once"),
        session("never"),
        session("nor"),
    ]
    funnel_steps = select_sorted_tuples(
        job("repeat_purchase_ladder", events), "purchase_number", "buyers", "conversion"
    )
    assert funnel_steps == [
        (1, 2, 0.5),
        (2, 1, 0.5),
        *[(purchase_number, 1, 1) for purchase_number in range(3, 32)],
    ]


def test_channel_payback_detects_late_break_even(job):
    events = [install("u", "ads"), make_purchase("u", 10, age=100), session("u", 120)]
    payback_df = job("channel_payback", events, channel_costs=[("ads", 2.0)])
    assert select_sorted_tuples(payback_df, "observed_days", "ltv", "payback_day") == [
        (120, 10, 100)
    ]


def test_scorecard_retention_excludes_immature_cohorts(job):
    retention_df = job("product_health_scorecard", SCENARIO_EVENTS).filter(
        "metric LIKE 'd%retention'"
    )
    assert select_sorted_tuples(retention_df, "metric", "metric_value", "verdict") == [
        ("d1_retention", 100 / 3, "low"),
        ("d30_retention", None, None),
        ("d7_retention", 50, "high"),
    ]


def test_json_payload_with_trailing_text_is_invalid(spark, job):
    # The first three payloads are intentionally malformed.
    payloads = [
        '{"price_usd":5},{"x":1}',
        '{"price_usd":70}] junk',
        '{"price_usd":9},null]',
        '{"price_usd":1}',
    ]
    events = [
        make_event("iap_purchase", columns={"event_properties": payload})
        for payload in payloads
    ]
    assert select_sorted_tuples(job("product_mix", events), "revenue_usd") == [(1,)]
    taxonomy = [("iap_purchase", "price_usd", "number", True)]
    problems_df = job("validate_event_payloads", events, payload_fields=taxonomy)
    assert select_sorted_tuples(problems_df, "problem", "events") == [
        ("not_an_object", 3)
    ]
    adhoc.register_views_and_functions(create_df(spark, events))
    assert (
        spark.sql(
            "SELECT sum(json_number(event_properties, 'price_usd')) FROM events"
        ).first()[0]
        == 1
    )


# Two players per variant, with values 0, 2 vs. 2, 4: the mean difference is 2, and t = sqrt(2) on 2 degrees of freedom.
AMOUNTS = [("a", "control", 0), ("b", "control", 2), ("c", "new", 2), ("d", "new", 4)]
EXPECTED_COMPARISON = approx((2, 2 - 1.96, 2 + 1.96, 1 - sqrt(0.5)))
COMPARISON_COLUMNS = ("diff", "ci_low", "ci_high", "p_value")


def make_experiment_events(test_name: str, event_factory, age: int = 0) -> list[dict]:
    """Build one session and ``amount`` events from ``event_factory`` for each player in ``AMOUNTS``."""
    sessions = [
        session(user, age, tests={test_name: variant}) for user, variant, _ in AMOUNTS
    ]
    return sessions + [
        event_factory(user) for user, _, amount in AMOUNTS for _ in range(amount)
    ]


def test_ad_views_count_towards_total_revenue(job):
    significance_df = job(
        "ab_revenue_significance",
        make_experiment_events("t", lambda user: make_event("ad_completed", user)),
    )
    ad_views, iap_revenue, total_revenue = (
        row[1:]
        for row in select_sorted_tuples(significance_df, "metric", *COMPARISON_COLUMNS)
    )
    assert (ad_views, iap_revenue, total_revenue[0]) == (
        EXPECTED_COMPARISON,
        (0, 0, 0, None),
        approx(0.04),
    )


def test_late_game_offer_excludes_pre_experiment_purchases(job):
    events = make_experiment_events(
        "late_game_offer", lambda user: make_purchase(user, age=30), age=30
    )
    significance_df = job(
        "late_game_offer_significance", [*events, make_purchase("a", 500, age=29)]
    )
    assert select_sorted_tuples(
        significance_df.filter("metric = 'revenue'"), *COMPARISON_COLUMNS
    ) == [EXPECTED_COMPARISON]
    assert select_sorted_tuples(significance_df, "metric", "diff")[:2] == [
        ("conversion", 0.5),
        ("d60", 0),
    ]


def test_refills_per_active_day(job):
    events = make_experiment_events(
        "energy_regen_rate",
        lambda user: make_event("economy_sink", user, 5, sink="energy_refill"),
    )
    readout_df = job(
        "energy_regen_readout",
        [*events, *events, make_event("economy_sink", "a", sink="shop")],
    )
    assert select_sorted_tuples(
        readout_df, "metric", "variant", "users", "mean_value", "diff"
    ) == [
        ("refills_per_day", "control", 2, 1, None),
        ("refills_per_day", "new", 2, 3, 2),
        ("sessions_per_day", "control", 2, 1, None),
        ("sessions_per_day", "new", 2, 1, 0),
    ]
    assert select_sorted_tuples(readout_df.dropna(), *COMPARISON_COLUMNS) == [
        EXPECTED_COMPARISON
    ]


def test_only_summons_at_high_pity_are_compared(job):
    events = make_experiment_events(
        "gacha_pity_display",
        lambda user: make_event("gacha_summon", user, pity_counter_before=50),
    )
    events += [
        make_event("gacha_summon", "a", pity_counter_before=49),
        make_event("x", "e", tests={"gacha_pity_display": "z"}),
    ]
    readout_df = job("pity_display_readout", events * 2)
    assert select_sorted_tuples(
        readout_df,
        "variant",
        "users",
        "pulls",
        "high_pulls",
        "high_users",
        "high_per_user",
    ) == [
        ("control", 2, 3, 2, 1, 1),
        ("new", 2, 6, 6, 2, 3),
        ("z", 1, 0, 0, 0, 0),
    ]
    assert select_sorted_tuples(readout_df.dropna(), *COMPARISON_COLUMNS) == [
        EXPECTED_COMPARISON
    ]


def test_rollout_includes_ad_revenue_and_excludes_pre_experiment_purchases(job):
    events, variants = [], []
    for variant in ("control", "new"):
        variants += [
            ("ads", variant, 1, 0.5, True, None, None),
            ("late", variant, 1, 0.5, True, 30, None),
        ]
        for i in range(40):
            ad_viewer, late_game_user = (
                f"viewer {variant} {i}",
                f"veteran {variant} {i}",
            )
            events += [
                session(ad_viewer, tests={"ads": variant}),
                session(late_game_user, 30, tests={"late": variant}),
            ]
            amount = i % 3 + 5 * (variant == "new")
            events += [make_event("ad_completed", ad_viewer) for _ in range(amount)] + [
                make_purchase(late_game_user, amount, age=29)
            ]
    recommendations_df = job("rollout_recommendation", events, ab_variants=variants)
    assert select_sorted_tuples(recommendations_df, "test_name", "decision") == [
        ("ads", "roll_out"),
        ("late", "keep_testing"),
    ]


def test_loaded_table_reports_include_rows_from_all_sources(spark, tmp_path):
    jsonl_event = {
        "event_name": "iap_purchase",
        "user_id": "c",
        "event_properties": {"price_usd": 2},
    }
    jsonl_event["event_timestamp"] = f"{date_after_launch(0)}T13:00:00Z"
    flat_event = make_purchase("d", 4) | {
        "cohort_date": str(date_after_launch(0)),
        "file_name": "r/events.parquet",
    }
    sessions = [session(user, tests={"t": variant}) for user, variant, _ in AMOUNTS]
    data_dir = write_tables(
        tmp_path,
        game_events=[*sessions, make_purchase("b", 2), make_purchase("a", 8, age=40)],
        event_lines=[
            (1, "r/events.jsonl.gz", json.dumps(jsonl_event)),
            (2, "r/events.jsonl.gz", "broken on purpose"),
        ],
        flat_events=[flat_event],
    )
    selections = {
        "all": EventFilter(),
        "march": EventFilter(last_date=date_after_launch(30)),
        "none": EventFilter(["absent"]),
    }
    significance_df = discover_jobs()["loaded_table_reports"](
        spark, data_dir, selections=selections
    ).filter("metric = 'revenue'")
    unfiltered_row, march_row = select_sorted_tuples(
        significance_df, "selection", *COMPARISON_COLUMNS
    )
    assert (unfiltered_row[1], march_row[1:]) == (-2, EXPECTED_COMPARISON)


@pytest.mark.parametrize("chunk_battles", [1, 8, 400])
def test_chunked_rating_replay_matches_full_replay(spark, tmp_path, chunk_battles):
    rng = random.Random(1)
    battle_count = 5 * chunk_battles
    histories = {
        "lucky": [rng.random() < 0.7 for _ in range(battle_count)],
        "even": [i % 2 for i in range(battle_count - 1)],
    }
    battles = [
        make_event(
            "arena_battle_end", user, result="win" if won else "lose", rating_change=16
        )
        for user, results in histories.items()
        for won in results[:900]
    ]
    expected = query_duckdb_records(
        "arena_rating_replay", write_tables(tmp_path, game_events=battles)
    )
    assert_same_records(
        collect_records(arena_rating_replay(create_df(spark, battles), chunk_battles)),
        expected,
    )
