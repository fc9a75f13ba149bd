"""Campaign and player level progression metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import named
from playtally.functions.numbers import zero_if_null, safe_divide
from playtally.functions.times import seconds_between
from playtally.operators.log import build_event_series, deduplicate_events
from playtally.operators.series import running_sum
from playtally.schema import PLAYER_KEYS, TIME_ORDER

STAGE_FIELDS = {"chapter": payload.INTEGER, "stage": payload.INTEGER}


def chapter_progress(events: DataFrame) -> DataFrame:
    """Count players, stage completions and players who progressed no further, per chapter.

    ``completions`` is a dashboard total, so it includes duplicate events.
    """
    chapter = payload.field("chapter", payload.INTEGER_OR_ZERO).alias("chapter")
    player_chapters = (
        events.filter(named("stage_complete")).groupBy(*PLAYER_KEYS, chapter).count()
    )
    max_chapter = F.max("chapter").over(Window.partitionBy(*PLAYER_KEYS))
    return (
        player_chapters.withColumn("is_highest", F.col("chapter") == max_chapter)
        .groupBy("run_id", "chapter")
        .agg(
            F.count("*").alias("users_reached"),
            F.sum("count").alias("completions"),
            F.count_if("is_highest").alias("users_highest"),
        )
    )


def player_progression(events: DataFrame) -> DataFrame:
    """Compute each player's wins, furthest stage, invalid first-clear flags and losing streaks."""
    is_win = named("stage_complete")
    attempts = (
        build_event_series(
            events.filter(named("stage_complete", "stage_fail")),
            STAGE_FIELDS | {"is_first_clear": payload.FLAG_OR_FALSE},
            ["event_name"],
            required=list(STAGE_FIELDS),
        )
        .with_running(wins_so_far=running_sum(is_win.cast("int")))
        .rows()
    )
    # The running win count groups each win with the losses after it. Losses before any win get a null stage.
    streaks = attempts.groupBy(*PLAYER_KEYS, F.col("wins_so_far").alias("wins")).agg(
        F.count_if(~is_win).alias("fails"),
        *[
            F.max(F.when(is_win, F.col(name))).alias(name)
            for name in (*STAGE_FIELDS, "is_first_clear")
        ],
    )
    valid_first_clears = F.min_by("is_first_clear", "wins").cast("int")
    player_stages = streaks.groupBy(*PLAYER_KEYS, *STAGE_FIELDS).agg(
        F.max("wins").alias("wins"),
        F.sum("fails").alias("fails"),
        F.max("fails").alias("longest"),
        F.max_by("fails", "wins").alias("closing"),
        (F.count_if("is_first_clear") - valid_first_clears).alias("false_claims"),
    )
    furthest_stage = F.max(F.struct(*STAGE_FIELDS))
    return player_stages.groupBy(*PLAYER_KEYS).agg(
        F.max("wins").alias("wins"),
        F.sum("fails").alias("fails"),
        F.count("stage").alias("stages_cleared"),
        furthest_stage["chapter"].alias("best_chapter"),
        furthest_stage["stage"].alias("best_stage"),
        zero_if_null(F.sum("false_claims")).alias("false_first_clears"),
        F.max("longest").alias("longest_fail_streak"),
        F.max_by("closing", "wins").alias("closing_fail_streak"),
    )


def compute_stage_difficulty(events: DataFrame) -> DataFrame:
    """Compute attempts, win rate, stars and losing teams' power ratio per stage to find difficulty spikes."""
    is_win = named("stage_complete")
    is_loss = named("stage_fail")
    stage_events = payload.with_payload_fields(
        events.filter(named("stage_start", "stage_complete", "stage_fail")),
        **STAGE_FIELDS,
        **dict.fromkeys(("stars", "team_power", "required_power"), payload.INTEGER),
    ).dropna(subset=list(STAGE_FIELDS))
    stars = F.when(is_win, F.col("stars")).alias("stars")
    power_ratio = F.when(
        is_loss & (F.col("required_power") > 0),
        safe_divide("team_power", "required_power"),
    )
    return (
        deduplicate_events(
            stage_events,
            "user_id",
            "event_name",
            *STAGE_FIELDS,
            stars,
            power_ratio.alias("power"),
        )
        .groupBy("run_id", *STAGE_FIELDS)
        .agg(
            F.format_string("ch%02d_st%02d", *STAGE_FIELDS).alias("stage_id"),
            F.count_if(named("stage_start")).alias("attempts"),
            F.count_if(is_win).alias("wins"),
            F.count_if(is_loss).alias("fails"),
            F.count_distinct("user_id").alias("users"),
            safe_divide(F.count_if(is_win), F.count_if(is_win | is_loss)).alias(
                "win_rate"
            ),
            F.avg("stars").alias("avg_stars"),
            F.avg("power").alias("avg_fail_power_ratio"),
        )
    )


def compute_level_progression(events: DataFrame) -> DataFrame:
    """Compute each level's player count, average time to reach it and unlocked features."""
    level_keys = ["run_id", "new_level"]
    level_ups = payload.with_payload_fields(
        events.filter(named("player_levelup")),
        new_level=payload.INTEGER,
        unlocked_features=payload.TEXT_LIST,
    ).dropna(subset="new_level")
    first_level_ups = (
        level_ups.groupBy(*PLAYER_KEYS, "new_level")
        .agg(F.min(F.struct(*TIME_ORDER, "days_since_install")).alias("first"))
        .select(*PLAYER_KEYS, "new_level", "first.*")
    )
    level_window = Window.partitionBy(*PLAYER_KEYS).orderBy("new_level")
    seconds_from_previous = F.when(
        F.lag("new_level").over(level_window) + 1 == F.col("new_level"),
        seconds_between(F.lag("event_timestamp").over(level_window), "event_timestamp"),
    )
    level_stats = (
        first_level_ups.withColumn("climb", seconds_from_previous)
        .groupBy(*level_keys)
        .agg(
            F.count("*").alias("users"),
            F.avg("days_since_install").alias("avg_days"),
            safe_divide(F.sum("climb"), F.count("climb") * 3600).alias(
                "avg_hours_from_previous"
            ),
        )
    )
    unlocks = (
        level_ups.select(
            *level_keys, F.explode_outer("unlocked_features").alias("feature")
        )
        .groupBy(*level_keys)
        .agg(F.sort_array(F.collect_set("feature")).alias("unlocked_features"))
    )
    return level_stats.join(unlocks, level_keys)
