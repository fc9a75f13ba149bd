"""Incremental sessionization of player events into activity periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import epoch, seconds_between
from playtally.operators.activity import IDLE_MINUTES, activity_fragments, stretches
from playtally.schema import PLAYER_KEYS, STORED_EVENT_SCHEMA
from playtally.sources.folder import Folder
from playtally.sources.store import TableLayout, Store, create_empty_df
from playtally.streaming.arrivals import start_foreach_batch

_WEEK_SECONDS = 7 * 24 * 3600


def _week_index(timestamp_col: str, offset_seconds: int = 0) -> Column:
    return F.floor(
        (F.floor(seconds_between(epoch(), timestamp_col)) + offset_seconds)
        / _WEEK_SECONDS
    ).cast("int")


class ActivityLog:
    """Activity periods partitioned by run and week. A batch re-merges only the affected weeks.

    Spark's session windows require a watermark, which would drop late sessions. Here, an event that
    arrives weeks late can still extend a period or merge two.
    """

    def __init__(self, folder: Folder, idle_minutes: int = IDLE_MINUTES):
        self.folder = folder
        self.idle_minutes = idle_minutes
        self._store = Store(folder, f"activity with pauses of {idle_minutes} minutes")
        schema = self._stretches_of(
            create_empty_df(folder.spark, STORED_EVENT_SCHEMA)
        ).schema
        self._weekly = TableLayout("stretches", schema, partition_by=("run_id", "week"))

    @staticmethod
    def needed(events: DataFrame) -> DataFrame:
        """Select the columns required for sessionization."""
        return events.select(*PLAYER_KEYS, "event_name", "event_timestamp")

    def add_events(self, events: DataFrame, load_id: str) -> None:
        """Merge events into the stored periods, unless ``load_id`` has already been committed."""
        if load_id not in self._store.loads():
            self._store.upsert(
                self._weekly, self._stretches_of(events), self._joined_per_week, load_id
            )

    def maintain(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges ``events`` into the log."""
        return start_foreach_batch(
            self.needed(events), self.folder, self.add_events, trigger_interval
        )

    def stretches(self) -> DataFrame:
        """Return all activity periods, including open ones. Only those near a week boundary are shuffled."""
        stored_df = self._store.read(self._weekly).drop("week")
        # A fragment can extend almost one idle timeout into the next week, and be continued one timeout later.
        margin_seconds = 2 * 60 * self.idle_minutes
        near_boundary = _week_index("started_at", -margin_seconds) != _week_index(
            "ended_at", margin_seconds
        )
        return stored_df.filter(~near_boundary).unionByName(
            stretches(stored_df.filter(near_boundary), self.idle_minutes)
        )

    def _stretches_of(self, events: DataFrame) -> DataFrame:
        fragments = activity_fragments(events, self.idle_minutes)
        return self._joined_per_week(
            fragments.withColumn("week", _week_index("started_at"))
        )

    def _joined_per_week(self, fragments: DataFrame) -> DataFrame:
        return stretches(fragments, self.idle_minutes, within=["week"])
