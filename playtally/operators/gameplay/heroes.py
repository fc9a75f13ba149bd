"""Hero acquisition, upgrade and performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import named
from playtally.functions.numbers import safe_divide, sum_if, count_users_if
from playtally.operators.log import build_event_series, deduplicate_events
from playtally.operators.series import previous
from playtally.schema import PLAYER_KEYS

# Sentinel ID that no real hero uses. Added to every team to count a run's total attempts in the same pass.
_ANY_HERO = ""


def _explode_team_heroes(events: DataFrame) -> DataFrame:
    """Return one row per team hero for each stage start and each outcome directly following its start."""
    is_start = named("stage_start")
    stage_series = build_event_series(
        events.filter(named("stage_start", "stage_complete", "stage_fail")),
        {"stage_id": payload.TEXT, "hero_ids": payload.TEXT_LIST},
        ["event_name"],
        keys=[*PLAYER_KEYS, "session_id"],
    )
    team = F.array_union(F.coalesce("hero_ids", F.array()), F.array(F.lit(_ANY_HERO)))
    stage_events = stage_series.with_running(
        start=previous(F.struct("stage_id", F.when(is_start, team).alias("team")))
    ).rows()
    hero_ids = F.when(is_start, team).when(
        F.col("start.stage_id") == F.col("stage_id"), F.col("start.team")
    )
    return stage_events.select(
        *PLAYER_KEYS, "event_name", F.explode(hero_ids).alias("hero_id")
    )


def hero_performance(events: DataFrame) -> DataFrame:
    """Compute summons, level-ups, gold spent on level-ups, pick rate and win rate per hero.

    A stage start is matched to an outcome only if it is the session's next stage event and has
    the same stage ID. Events are deduplicated.
    """
    start_count, win_count, loss_count = (
        F.count_if(named(f"stage_{step}")) for step in ("start", "complete", "fail")
    )
    hero_events = payload.with_payload_fields(
        events.filter(named("gacha_summon", "hero_levelup")),
        hero_id=payload.TEXT,
        gold_spent=payload.INTEGER,
    ).filter(F.col("hero_id") != _ANY_HERO)
    hero_stats = (
        deduplicate_events(hero_events, "event_name", "hero_id", "gold_spent")
        .unionByName(_explode_team_heroes(events), allowMissingColumns=True)
        .groupBy("run_id", "hero_id")
        .agg(
            F.count_if(named("gacha_summon")).alias("summons"),
            F.count_if(named("hero_levelup")).alias("levelups"),
            sum_if(named("hero_levelup"), "gold_spent").alias("gold_spent"),
            start_count.alias("attempts"),
            count_users_if(named("stage_start")).alias("users"),
            win_count.alias("wins"),
            loss_count.alias("losses"),
        )
    )
    rates = {
        "pick_rate": safe_divide(
            "attempts", F.max("attempts").over(Window.partitionBy("run_id"))
        ),
        "win_rate": safe_divide("wins", F.col("wins") + F.col("losses")),
    }
    return hero_stats.withColumns(rates).filter(F.col("hero_id") != _ANY_HERO)
