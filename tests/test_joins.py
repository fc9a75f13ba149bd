"""Test that joins return the same rows above and below the broadcast threshold."""

import pytest

from playtally.operators import joins
from playtally.plans.catalog import discover_jobs
from tests.support import (
    assert_same_records,
    make_event,
    create_df,
    collect_records,
    query_duckdb_records,
)


@pytest.mark.parametrize(
    ("name", "limit"),
    [("churn_labels", 2), ("promo_activity", 20), ("whale_profile", 2)],
)
def test_lookup_above_broadcast_threshold_is_not_truncated(
    spark, messy_dir, monkeypatch, name, limit
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", limit)
    assert_same_records(
        collect_records(discover_jobs()[name](spark, messy_dir)),
        query_duckdb_records(name, messy_dir),
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_filters_events_by_player_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_PLAYERS", limit)
    player_events = [
        make_event("x", "u1", age=9, at=event_time)
        for event_time in ("02:30", "02:31", "19:00")
    ]
    events_df = create_df(
        spark,
        [
            *player_events,
            player_events[0],
            make_event("x", "u2"),
            make_event("x", "u1", run="other"),
        ],
    )
    assert_same_records(
        collect_records(joins.events_of(events_df, create_df(spark, player_events))),
        [*player_events, player_events[0]],
    )


def test_cross_join_supports_large_settings_table(spark):
    assert (
        joins.cross_join_settings(
            spark.range(2), spark.range(150_000).toDF("setting")
        ).count()
        == 300_000
    )
