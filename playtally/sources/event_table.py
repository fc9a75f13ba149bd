"""The event table, including quarantined lines, and a copy optimized for user lookups."""

import math
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType

from playtally.functions.events import event_month
from playtally.operators.filters import EventFilter
from playtally.schema import (
    EVENT_KEY,
    LINE_FIELDS,
    STORED_EVENT_SCHEMA,
    TIME_ORDER,
    extend_schema,
)
from playtally.sources.folder import Folder
from playtally.sources.store import TableLayout, Store, partition_of

# Small pages and a bloom filter on user_id let readers skip most of a sorted file.
_DATA_SKIPPING_OPTIONS = {
    "parquet.page.row.count.limit": "4096",
    "parquet.bloom.filter.enabled#user_id": "true",
    "parquet.bloom.filter.expected.ndv#user_id": "100000",
}

# Quarantined lines are a partition of the same table, so a file is loaded in one pass and one commit.
_EVENTS_LAYOUT = TableLayout(
    "events",
    extend_schema(
        STORED_EVENT_SCHEMA,
        **LINE_FIELDS,
        quarantined=BooleanType(),
        event_month=IntegerType(),
    ),
    partition_by=("run_id", "quarantined", "event_month"),
    sort_by=("event_name", "user_id", *TIME_ORDER),
    options=_DATA_SKIPPING_OPTIONS,
)
_EVENTS_BY_USER_LAYOUT = TableLayout(
    "events",
    extend_schema(STORED_EVENT_SCHEMA, user_bucket=LongType()),
    partition_by=("user_bucket",),
    sort_by=("user_id",),
    options=_DATA_SKIPPING_OPTIONS,
)
_BUCKET_COUNT_FILE = "_BUCKETS"

# Rows per compaction task. The maximum is about 300 MB, which can be sorted without spilling.
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 10_000, 400_000
_ID_BUCKETS = 4096


class EventTable:
    """Events partitioned by run and month, and sorted by event name, user and time.

    Nearly every report filters on event name, so this order lets scans skip most pages. Loads
    sort each file independently, without a shuffle; :func:`compact` sorts the table globally.
    Any write that is given a ``load_id`` is idempotent.
    """

    PURPOSE = "events"

    def __init__(self, folder: Folder):
        self.folder = folder
        self._store = Store(folder, self.PURPOSE)

    @classmethod
    def open(cls, folder: Folder) -> "EventTable":
        """Open an existing table. Raises if there is none, so a mistyped path is not read as an empty table."""
        if Store.open(folder).purpose != cls.PURPOSE:
            raise ValueError(f"{folder.path} is not an event table.")
        return cls(folder)

    def create(self) -> "EventTable":
        """Create the table if it does not exist."""
        self._store.create()
        return self

    def has_load(self, load_id: str | None) -> bool:
        """Return whether ``load_id`` has been committed."""
        return load_id in self._store.loads()

    def deliveries(self) -> set[str]:
        """Return the path prefix of each delivery, i.e. each (write, run) pair, still in the table."""
        return {
            part.partition("/quarantined=")[0]
            for part in self._store.parts(_EVENTS_LAYOUT.name)
        }

    def read(self, *deliveries: str) -> DataFrame:
        """Read the stored events, optionally restricted to the given :meth:`deliveries`."""
        df = self._store.read(_EVENTS_LAYOUT, deliveries or None)
        return df.filter("NOT quarantined").selectExpr(*STORED_EVENT_SCHEMA.names)

    def select(self, event_filter: EventFilter) -> DataFrame:
        """Read the events matching the filter, pruning run and month partitions before listing files."""
        first_month, last_month = event_filter.months()
        parts = [
            part
            for part in self._store.parts(_EVENTS_LAYOUT.name)
            for run_id, _, month in [partition_of(part)]
            if first_month <= int(month) <= last_month
            and run_id in (event_filter.runs or [run_id])
        ]
        df = self._store.read(_EVENTS_LAYOUT, parts).filter(
            ~F.col("quarantined")
            & F.col("event_month").between(first_month, last_month)
        )
        return event_filter.apply(
            df.selectExpr(*STORED_EVENT_SCHEMA.names),
            self.read() if event_filter.sources else None,
        )

    def quarantined(self) -> DataFrame:
        """Return the lines that failed to load, which are retained for repair."""
        return (
            self._store.read(_EVENTS_LAYOUT)
            .filter("quarantined")
            .select("run_id", *LINE_FIELDS)
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append events in the stored schema, or the output of :func:`~playtally.sources.flatten.flatten_lines`."""
        if not self.has_load(load_id):
            self._store.commit(add=self._write(df), load_id=load_id)

    def replace_run(
        self, run_id: str, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Overwrite an entire run with ``df``, including months that ``df`` does not cover."""
        if not self.has_load(load_id):
            new_parts = self._write(df.withColumn("run_id", F.lit(run_id)))
            self._store.commit(
                add=new_parts, drop=self._store.parts_of_run(run_id), load_id=load_id
            )

    def replace_runs(self, df: DataFrame, load_id: str | None = None) -> None:
        """Fully overwrite every run that appears in ``df``."""
        if not self.has_load(load_id):
            new_parts = self._write(df)
            run_ids = {partition_of(part)[0] for part in new_parts}
            stale_parts = [
                part
                for part in self._store.parts(_EVENTS_LAYOUT.name)
                if partition_of(part)[0] in run_ids
            ]
            self._store.commit(add=new_parts, drop=stale_parts, load_id=load_id)

    def delete_run(self, run_id: str, load_id: str | None = None) -> None:
        """Delete a run's events and quarantined lines."""
        if not self.has_load(load_id):
            self._store.commit(drop=self._store.parts_of_run(run_id), load_id=load_id)

    def _write(self, df: DataFrame) -> list[str]:
        if "quarantined" not in df.columns:
            df = df.selectExpr(*STORED_EVENT_SCHEMA.names, "false AS quarantined")
        return self._store.write(
            _EVENTS_LAYOUT, df.withColumn("event_month", event_month())
        )


def _deduplicate_skewed_buckets(events: DataFrame) -> tuple[DataFrame, int]:
    """Drop duplicates that would skew a range partition. Return the events and their estimated count.

    Event ids hash uniformly, so heavy duplication shows up as an oversized bucket. Only those
    buckets are deduplicated here, where map-side aggregation shrinks them before the shuffle.
    """
    bucket = F.pmod(F.xxhash64(*EVENT_KEY), F.lit(_ID_BUCKETS))
    sizes = dict(events.groupBy(bucket).count().collect())
    baseline = min(sizes.get(bucket_id, 0) for bucket_id in range(_ID_BUCKETS))
    excess_rows = {
        bucket_id: size - baseline
        for bucket_id, size in sizes.items()
        if size - baseline > MAX_RANGE_ROWS
    }
    if excess_rows:
        is_skewed = bucket.isin(*excess_rows)
        events = events.filter(~is_skewed).union(events.filter(is_skewed).distinct())
    return events, sum(sizes.values()) - sum(excess_rows.values())


def compact(events: DataFrame, target: EventTable) -> None:
    """Deduplicate events and write them to files with non-overlapping sort key ranges.

    Runs with the same id in ``target`` are overwritten, so calling this again refreshes it.
    Duplicates land in the same range partition, so one shuffle both sorts and deduplicates.
    The range key ends with the event id, so even the most active user is distributed evenly.
    """
    events, row_count = _deduplicate_skewed_buckets(events)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / MAX_RANGE_ROWS),
        min(row_count // MIN_RANGE_ROWS, parallelism),
        1,
    )
    # The month must be a column for Spark to recognize that duplicates are already co-located.
    df = events.withColumn("event_month", event_month())
    target.replace_runs(
        df.repartitionByRange(
            num_partitions, "run_id", "event_month", *_EVENTS_LAYOUT.sort_by
        ).distinct()
    )


class UserLookupTable:
    """A copy of the event log clustered by user.

    Rows are bucketed by a hash of the user id; the size of the first load sets the bucket count.
    Within a bucket, files are sorted by user and have bloom filters, so a lookup reads only a few
    pages. A bucket skewed by a very active user is written by multiple tasks.
    """

    MIN_BUCKETS, MAX_BUCKETS = 16, 8192

    def __init__(self, folder: Folder):
        self.folder = folder
        self._store = Store(folder, "events by user")

    def has_load(self, load_id: str | None) -> bool:
        """Return whether ``load_id`` has been committed."""
        return load_id in self._store.loads()

    def append(self, events: DataFrame, load_id: str | None = None) -> None:
        """Append events, unless ``load_id`` has already been committed."""
        if self.has_load(load_id):
            return
        if self.folder.read_note(_BUCKET_COUNT_FILE) is None:
            num_buckets = min(
                max(events.rdd.getNumPartitions(), self.MIN_BUCKETS), self.MAX_BUCKETS
            )
            self.folder.write_note(_BUCKET_COUNT_FILE, str(num_buckets))
        bucketed_df = events.withColumn(
            "user_bucket", F.crc32(F.encode("user_id", "UTF-8")) % self._buckets()
        )
        self._store.commit(
            add=self._store.write_balanced(_EVENTS_BY_USER_LAYOUT, bucketed_df),
            load_id=load_id,
        )

    def events_of(self, user_id: str) -> DataFrame:
        """Return a user's events across all runs, pruning other buckets before listing files."""
        bucket = str(zlib.crc32(user_id.encode()) % self._buckets())
        parts = [
            part
            for part in self._store.parts(_EVENTS_BY_USER_LAYOUT.name)
            if partition_of(part) == (bucket,)
        ]
        return (
            self._store.read(_EVENTS_BY_USER_LAYOUT, parts)
            .filter(F.col("user_id") == user_id)
            .drop("user_bucket")
        )

    def _buckets(self) -> int:
        return int(self.folder.read_note(_BUCKET_COUNT_FILE) or self.MIN_BUCKETS)
