"""Join helpers that check the size of a typically small table before broadcasting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.schema import PLAYER_KEYS
from playtally.session import checkpoint_to_shared_folder

MAX_LOOKUP_ROWS = 100_000
MAX_BROADCAST_PLAYERS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a table with low-cardinality keys, such as per-run totals, and broadcast it if small.

    Shuffling on so few keys would send a whole run to one task, and Spark cannot estimate how small
    an aggregate of the event log will be. A larger table is checkpointed instead, leaving a regular
    join whose skewed partitions adaptive query execution can split.
    """
    head = rows.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if len(head) > MAX_LOOKUP_ROWS:
        return checkpoint_to_shared_folder(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def events_of(events: DataFrame, players: DataFrame) -> DataFrame:
    """Filter events to the given players. Triggers a Spark job to count the players.

    A small player set is broadcast. Otherwise the event hour is added to the join key to reduce
    skew from high-volume accounts.
    """
    players = checkpoint_to_shared_folder(players.select(*PLAYER_KEYS).distinct())
    if players.count() <= MAX_BROADCAST_PLAYERS:
        return events.join(F.broadcast(players), list(PLAYER_KEYS), "left_semi").select(
            *events.columns
        )
    events_with_hour = events.withColumn(
        "hour", F.date_trunc("hour", "event_timestamp")
    )
    player_hours = (
        events_with_hour.select(*PLAYER_KEYS, "hour")
        .distinct()
        .join(players, list(PLAYER_KEYS), "left_semi")
    )
    return events_with_hour.join(
        player_hours, player_hours.columns, "left_semi"
    ).select(*events.columns)


def cross_join_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a manually maintained config table, such as experiments or promotions.

    Spark broadcasts the table if its measured size allows, and uses a Cartesian product otherwise.
    """
    return rows.join(settings)
