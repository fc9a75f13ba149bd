"""Test that slicing splits skewed keys evenly without changing running values."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playtally.operators import series
from playtally.operators.gameplay import arena
from playtally.operators.series import SLICE_COLUMN, Series
from tests.support import (
    assert_same_records,
    make_event,
    create_df,
    select_sorted_tuples,
    collect_records,
    force_small_slices,
)


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with mostly null values.

    One hot key holds a third of the rows, two keys are medium-sized, and the rest are small.
    """
    rng = random.Random(3)
    rows_per_key = {"hot": 300, "warm": 60, "mild": 26, "edge": 25} | {
        f"k{i}": 5 for i in range(100)
    }
    return [
        {"key": key, "at": i, "value": rng.choice([None, None, rng.randrange(-99, 99)])}
        for key, row_count in rows_per_key.items()
        for i in range(row_count)
    ]


def reference_running_values(rows: list[dict]) -> list[dict]:
    result = []
    for _, group_rows in groupby(rows, lambda row: row["key"]):
        seen, previous, peak = [], None, None
        for position, row in enumerate(group_rows, start=1):
            earlier_max = max(seen, default=None)
            seen += [] if row["value"] is None else [row["value"]]
            peak = sum(seen) if peak is None else max(peak, sum(seen))
            running_values = {
                "position": position,
                "total": sum(seen),
                "low": min(seen, default=None),
            }
            result.append(
                row
                | running_values
                | {"earlier_max": earlier_max, "previous": previous, "peak": peak}
            )
            previous = row["at"]
    return result


def with_running_values(spark, rows: list[dict], **options) -> Series:
    unordered_df = spark.createDataFrame(
        pa.Table.from_pylist(random.Random(4).sample(rows, len(rows)))
    )
    return (
        Series.of(unordered_df, ["key"], ["at"], **options)
        .with_running(
            position=series.position(),
            total=series.running_sum("value"),
            low=series.running_min("value"),
            earlier_max=series.running_max_exclusive("value"),
            previous=series.previous("at"),
        )
        .with_running(peak=series.running_max("total"))
    )


def test_short_series_use_unsliced_window(spark, rows):
    result = with_running_values(spark, rows + rows[::3], distinct=True)
    assert result.sliced is None
    assert_same_records(collect_records(result.rows()), reference_running_values(rows))


def test_long_series_are_split_into_balanced_slices(spark, rows):
    with force_small_slices(spark):
        result = with_running_values(spark, rows)
    assert_same_records(collect_records(result.rows()), reference_running_values(rows))
    assert select_sorted_tuples(result.sliced.select("key").distinct(), "key") == [
        ("hot",),
        ("mild",),
        ("warm",),
    ]
    assert (
        result.sliced.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] <= 40
    )


def test_distinct_deduplicates_heavily_repeated_row(spark, rows):
    with force_small_slices(spark):
        result = with_running_values(spark, rows + [rows[-1]] * 500, distinct=True)
    assert_same_records(collect_records(result.rows()), reference_running_values(rows))


def test_all_keys_are_sliced_when_skewed_key_count_exceeds_limit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(series, "MAX_LISTED_KEYS", 2)
    with force_small_slices(spark):
        result = with_running_values(spark, rows)
    assert result.short.isEmpty()
    assert_same_records(collect_records(result.rows()), reference_running_values(rows))


def test_sliced_arena_replay_matches_unsliced_at_both_rating_limits(spark):
    outcomes = [1] * 600 + [0] * 1100 + [1, 0, 1] * 20
    rating, mismatch_count = 1000, 0
    for won in outcomes:
        rating_change = int(32 * (won - 1 / (1 + 10 ** ((1000 - rating) / 400))))
        rating = rating + rating_change
        mismatch_count = mismatch_count + (rating_change != 1)
    battles_df = create_df(
        spark,
        [
            make_event("arena_battle_end", result="win" * won, rating_change=1)
            for won in outcomes
        ],
    )

    unsliced_df = arena.arena_rating_replay(battles_df)
    with force_small_slices(spark):
        sliced_df = arena.arena_rating_replay(battles_df)
    assert select_sorted_tuples(
        unsliced_df, "replayed_rating", "deviating_battles"
    ) == [(rating, mismatch_count)]
    assert_same_records(collect_records(sliced_df), collect_records(unsliced_df))
