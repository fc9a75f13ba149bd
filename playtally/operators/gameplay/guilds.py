"""Guild activity metrics: joins, leaves and boss attacks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import named
from playtally.functions.numbers import sum_if
from playtally.operators.log import deduplicate_events

GUILD_KEYS = ("run_id", "guild_id")


def summarize_guild_activity(events: DataFrame) -> DataFrame:
    """Aggregate joins, leaves, boss attacks and cumulative distinct members per guild and day.

    The cumulative distinct count is a running sum of first joins, which avoids collecting member lists.
    """
    event_names = {
        "joins": "guild_join",
        "leaves": "guild_leave",
        "attacks": "guild_boss_attack",
    }
    guild_events = payload.with_payload_fields(
        events.filter(named(*event_names.values())),
        guild_id=payload.TEXT,
        damage_dealt=payload.INTEGER,
    ).filter(F.col("guild_id") != "")
    join_date = F.when(F.col("joins") > 0, F.col("event_date"))
    player_days = (
        deduplicate_events(
            guild_events,
            "user_id",
            "event_name",
            "event_date",
            "guild_id",
            "damage_dealt",
        )
        .groupBy(*GUILD_KEYS, "user_id", "event_date")
        .agg(
            *[
                F.count_if(named(name)).alias(metric)
                for metric, name in event_names.items()
            ],
            sum_if(named(event_names["attacks"]), "damage_dealt").alias("damage"),
        )
        .withColumn(
            "first_join",
            F.min(join_date).over(Window.partitionBy(*GUILD_KEYS, "user_id")),
        )
    )
    cumulative_window = Window.partitionBy(*GUILD_KEYS).orderBy("event_date")
    return (
        player_days.groupBy(*GUILD_KEYS, "event_date")
        .agg(
            *[F.sum(metric).alias(metric) for metric in event_names],
            F.count_if(F.col("attacks") > 0).alias("attackers"),
            F.sum("damage").alias("damage"),
            F.count_if(F.col("first_join") == F.col("event_date")).alias("newcomers"),
        )
        .withColumn("members_ever", F.sum("newcomers").over(cumulative_window))
        .drop("newcomers")
    )
