"""Test common edge cases in game metrics against hand-calculated results."""

from datetime import date

from playtally.operators import (
    audience,
    fraud,
    funnels,
    monetization,
    payers,
    retention,
    runs,
    traffic,
)
from playtally.operators.filters import EventFilter
from tests.support import (
    date_after_launch,
    make_event,
    create_df,
    install,
    select_sorted_tuples,
    make_purchase,
    session,
)


def test_same_user_id_in_two_runs_counts_as_two_players(spark):
    events_df = create_df(
        spark,
        [install(run="baseline"), install(run="b"), make_purchase(price=3, run="b")],
    )
    arpu_df = runs.compute_scenario_deltas(events_df).filter("metric = 'arpu'")
    assert select_sorted_tuples(
        arpu_df, "run_id", "metric_value", "delta", "delta_pct"
    ) == [("b", 3, 3, None), ("baseline", 0, 0, None)]


def test_cohort_retention_defaults_to_rolling_and_matrix_uses_exact_day(spark):
    events_df = create_df(
        spark, [install("u1"), install("u2"), install("u3"), session("u1", age=9)]
    )
    rolling_df = retention.cohort_retention(events_df)
    assert select_sorted_tuples(
        rolling_df, "d0_users", "d1_retention", "d7_retention", "d14_retention"
    ) == [(3, 33.33, 33.33, 0)]
    exact_day_df = retention.cohort_retention(events_df, days=[7, 9], exact_day=True)
    assert select_sorted_tuples(exact_day_df, "d7_users", "d9_users") == [(0, 1)]
    assert select_sorted_tuples(
        retention.retention_matrix(events_df), "day_0", "day_1", "day_7", "day_9"
    ) == [(3, 0, 0, 1)]


def test_retention_curve_excludes_immature_cohorts(spark):
    events_df = create_df(
        spark, [install("old"), session("old", age=7), install("young", cohort=4)]
    )
    curve_df = retention.retention_curve(events_df).filter("day_n IN (3, 4, 7, 8)")
    assert select_sorted_tuples(curve_df, "day_n", "eligible", "retention_pct") == [
        (3, 2, 0),
        (4, 1, 0),
        (7, 1, 100),
    ]


def test_anomaly_detection_uses_unrounded_retention(spark):
    def make_cohort(cohort_day: int, size: int, retained_count: int) -> list[dict]:
        return [
            session(f"u{user}", int(user < retained_count), cohort=cohort_day)
            for user in range(size)
        ]

    events_df = create_df(
        spark,
        make_cohort(0, 1007, 151) + make_cohort(1, 1000, 150) + make_cohort(2, 500, 0),
    )
    actual = select_sorted_tuples(
        retention.retention_anomaly(events_df), "cohort_size", "d1_retention", "status"
    )
    assert actual == [(500, 0, "OK"), (1000, 15, "OK"), (1007, 15, "ANOMALY")]


def test_rolling_windows_count_calendar_days(spark):
    user_days = [("a", 0), ("b", 6), ("b", 7), ("c", 29), ("c", 30)]
    daily_df = audience.rolling_audience(
        create_df(spark, [session(user, age) for user, age in user_days])
    )
    assert [
        row[1:] for row in select_sorted_tuples(daily_df, "event_date", "wau", "mau")
    ] == [(1, 1), (2, 2), (1, 2), (1, 3), (1, 2)]


def test_session_spanning_midnight_attributes_duration_to_end_date(spark):
    end_event = make_event("session_end", age=1, at="00:10", session_duration_sec=1200)
    daily_df = audience.daily_sessions(
        create_df(
            spark, [session(at="23:50"), end_event, make_event("session_end", age=1)]
        )
    )
    assert select_sorted_tuples(
        daily_df, "event_date", "dau", "sessions_per_user", "avg_session_min"
    ) == [
        (date_after_launch(0), 1, 1, None),
        (date_after_launch(1), 0, None, 10),
    ]


def test_revenue_includes_only_completed_purchases_with_valid_price(spark):
    attempts = [
        make_event(name, price_usd=50) for name in ("iap_initiated", "iap_failed")
    ]
    purchases = [
        make_purchase(price=0.1),
        make_purchase(price=0.2),
        make_purchase("u2", price="n/a"),
    ]
    daily_df = monetization.compute_daily_revenue(
        create_df(spark, attempts + purchases)
    )
    assert select_sorted_tuples(
        daily_df, "transactions", "paying_users", "revenue_usd", "arpdau"
    ) == [(3, 2, 0.3, None)]


def test_ltv_is_per_install_not_per_payer(spark):
    events_df = create_df(
        spark,
        [
            *map(install, ["u1", "u2", "u3"]),
            make_purchase(price=1),
            make_purchase(price=5, age=4),
        ],
    )
    assert select_sorted_tuples(
        monetization.cohort_ltv(events_df), "days_since_install", "ltv"
    ) == [(0, 0.3333), (4, 2)]


def test_purchases_are_attributed_to_first_install(spark):
    events = [
        install(source="ads"),
        install(source="organic", age=3),
        make_purchase(price=8, age=5),
        make_purchase("lost"),
    ]
    sources_df = traffic.source_quality(create_df(spark, events))
    assert select_sorted_tuples(sources_df, "install_source", "installs", "arpu") == [
        ("ads", 1, 8)
    ]


def test_spend_ties_do_not_inflate_top_payer_count(spark):
    events_df = create_df(
        spark, [make_purchase(f"u{i:03d}", 10 if i < 12 else 1) for i in range(101)]
    )
    concentration = select_sorted_tuples(
        payers.whale_concentration(events_df), "top_pct", "top_payers", "top_revenue"
    )
    assert concentration == [(1, 2, 20), (5, 6, 60), (10, 11, 110)]
    assert select_sorted_tuples(
        payers.whale_profile(events_df), "spend_rank", "user_id"
    )[-1] == (11, "u010")


def test_payer_segments_use_exact_thresholds_and_ignore_duplicates(spark):
    prices = {
        "minnow": [9.99],
        "dolphin": [0.1] * 100,
        "top dolphin": [100],
        "whale": [100.01],
    }
    events = [
        make_purchase(user, price) for user in prices for price in prices[user]
    ] + [make_purchase("copied")] * 2
    segments = select_sorted_tuples(
        payers.segment_payers(create_df(spark, events)),
        "segment",
        "players",
        "repeat_buyers",
    )
    assert segments == [("dolphin", 2, 1), ("minnow", 2, 0), ("whale", 1, 0)]


def test_only_ordered_funnel_enforces_step_order(spark):
    steps = [
        install(at="10:00"),
        make_purchase(at="10:01"),
        make_event("gacha_summon", at="10:05"),
    ]
    events_df = create_df(spark, [*steps, make_event("tutorial_complete", at="10:05")])
    assert select_sorted_tuples(
        funnels.build_install_funnel(events_df), "step_order", "users"
    ) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    ordered_funnel = select_sorted_tuples(
        funnels.ordered_funnel(events_df), "step_order", "users", "avg_seconds"
    )
    assert ordered_funnel == [(1, 1, None), (2, 1, 300), (3, 1, 0), (4, 0, None)]


def test_single_day_source_is_flagged_as_spike_and_excluded_from_clean_metrics(spark):
    legitimate_users = [
        (f"u{cohort}-{i}", cohort) for cohort in range(5) for i in range(12)
    ]
    events = [install(user, cohort=cohort) for user, cohort in legitimate_users]
    events += [
        session(user, 1, cohort=cohort) for user, cohort in legitimate_users[::2]
    ]
    events = create_df(
        spark, events + [install(f"bot{i}", "reseller", cohort=2) for i in range(60)]
    )

    spikes_df = fraud.detect_install_spikes(
        events, create_df(spark, [("r", 1, date_after_launch(0), 5)], "run_settings")
    )
    assert select_sorted_tuples(
        spikes_df.filter("is_spike"), "cohort_date", "install_source", "score"
    ) == [(date_after_launch(2), "reseller", 60)]
    metrics_df = fraud.compute_clean_metrics(fraud.summarize_install_batches(events))
    assert select_sorted_tuples(metrics_df, "scope", "players", "d1_rate") == [
        ("all", 120, 0.25),
        ("clean", 60, 0.5),
    ]


def test_source_filter_matches_installs_outside_date_range(spark):
    events_df = create_df(
        spark,
        [install("u1", "ads"), install("u2"), session("u1", 20), session("u2", 20)],
    )
    filtered_df = EventFilter(first_date=date(2024, 3, 10), sources=["ads"]).apply(
        events_df
    )
    assert select_sorted_tuples(filtered_df, "user_id", "days_since_install") == [
        ("u1", 20)
    ]
    assert filtered_df.columns == events_df.columns
