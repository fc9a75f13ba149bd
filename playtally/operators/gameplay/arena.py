"""Recompute arena Elo ratings by replaying each player's battles.

Each update depends on the current rating, but a history can still be replayed in independent chunks.
Updates are monotonic: given the same battles, two ratings never cross and quickly converge.
Replaying the battles just before a chunk from the minimum and maximum rating therefore leaves few
candidate start ratings, usually one. The chunk is replayed from each, and the results are chained.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import named
from playtally.functions.numbers import safe_divide, sum_if
from playtally.operators.log import build_event_series
from playtally.operators.series import position, running_sum
from playtally.schema import PLAYER_KEYS

# Elo parameters. Every opponent is assumed to have the starting rating.
START_RATING = 1000
K_FACTOR = 32
ELO_SCALE = 400

# At this gap from the starting rating, any change that would widen it is under one point and truncates to 0.
SATURATION_RATING_GAP = math.ceil(ELO_SCALE * math.log10(K_FACTOR - 1))
LOWEST_RATING = START_RATING - SATURATION_RATING_GAP
HIGHEST_RATING = START_RATING + SATURATION_RATING_GAP

BATTLES_PER_CHUNK = 4096


def _build_replay_state(rating: Column, deviations: Column) -> Column:
    return F.struct(
        rating.cast("bigint").alias("replayed_rating"),
        deviations.cast("bigint").alias("deviating_battles"),
    )


def _apply_battle(state: Column, battle: Column) -> Column:
    rating = state["replayed_rating"]
    win_probability = 1 / (1 + F.pow(F.lit(10.0), (START_RATING - rating) / ELO_SCALE))
    expected_change = (K_FACTOR * (battle["wins"] - win_probability)).cast("bigint")
    is_deviation = (expected_change != battle["rating_change"]).cast("int")
    return _build_replay_state(
        rating + expected_change, state["deviating_battles"] + is_deviation
    )


def _replay_battles(battles_col: str, start_rating: Column) -> Column:
    return F.aggregate(
        battles_col, _build_replay_state(start_rating, F.lit(0)), _apply_battle
    )


def _apply_chunk(state: Column, chunk: Column) -> Column:
    outcome = chunk["outcomes"][
        (state["replayed_rating"] - chunk["lowest"]).cast("int")
    ]
    return _build_replay_state(
        outcome["replayed_rating"],
        state["deviating_battles"] + outcome["deviating_battles"],
    )


def _build_chunks(battles: DataFrame, chunk_size: int) -> DataFrame:
    """Return one row per chunk with its totals and ``outcomes`` for each candidate start rating from ``lowest`` up."""
    chunk_index = F.floor((F.col("battles") - 1) / chunk_size)
    offset = (F.col("battles") - 1) % chunk_size
    overlaps_next_chunk = (offset >= chunk_size * 3 // 4).cast("int")
    in_chunk = F.col("chunk") == chunk_index
    battle = F.struct("battles", "wins", "rating_change")

    def compute_start_bound(rating_bound: int) -> Column:
        lead_in_rating = _replay_battles("lead_in", F.lit(rating_bound))[
            "replayed_rating"
        ]
        return F.when(F.col("chunk") == 0, START_RATING).otherwise(lead_in_rating)

    start_ratings = F.sequence("lowest", compute_start_bound(HIGHEST_RATING))
    return (
        battles.withColumn(
            "chunk",
            F.explode(F.sequence(chunk_index, chunk_index + overlaps_next_chunk)),
        )
        .groupBy(*PLAYER_KEYS, "chunk")
        .agg(
            F.max("battles").alias("battles"),
            F.max("gained").alias("gained"),
            *[sum_if(in_chunk, name).alias(name) for name in ("wins", "rating_change")],
            F.sort_array(F.collect_list(F.when(in_chunk, battle))).alias("own"),
            F.sort_array(F.collect_list(F.when(~in_chunk, battle))).alias("lead_in"),
        )
        .withColumn("lowest", compute_start_bound(LOWEST_RATING))
        .withColumn(
            "outcomes",
            F.transform(start_ratings, lambda rating: _replay_battles("own", rating)),
        )
    )


def arena_rating_replay(
    events: DataFrame, chunk_size: int = BATTLES_PER_CHUNK
) -> DataFrame:
    """Return each player's logged and recomputed rating, and the number of battles whose changes differ."""
    fields = {"result": payload.TEXT_OR_EMPTY, "rating_change": payload.INTEGER_OR_ZERO}
    series = build_event_series(events.filter(named("arena_battle_end")), fields)
    battles = series.with_running(
        battles=position(), gained=running_sum("rating_change")
    ).rows()
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("chunk", "lowest", "outcomes"))
    )
    return (
        _build_chunks(
            battles.withColumn("wins", (F.col("result") == "win").cast("bigint")),
            chunk_size,
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.max("battles").alias("battles"),
            F.sum("wins").alias("wins"),
            safe_divide(F.sum("wins"), F.max("battles")).alias("win_rate"),
            (START_RATING + F.sum("rating_change")).alias("logged_rating"),
            (START_RATING + F.greatest(F.max("gained"), F.lit(0))).alias("peak_rating"),
            F.aggregate(
                sorted_chunks,
                _build_replay_state(F.lit(START_RATING), F.lit(0)),
                _apply_chunk,
            ).alias("replayed"),
        )
        .select("*", "replayed.*")
        .drop("replayed")
    )
