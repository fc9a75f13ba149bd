"""A materialized rollup that merges each load exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.rollups import Rollup
from playtally.schema import STORED_EVENT_SCHEMA
from playtally.sources.event_table import EventTable
from playtally.sources.folder import Folder
from playtally.sources.store import TableLayout, Store, create_empty_df, partition_of

_RETRACTED_PREFIX = "withdrawn "


def _with_week_of_month(df: DataFrame) -> DataFrame:
    """Add the week of the month. Week 4 extends to the end of the month."""
    return df.withColumn(
        "week", F.least(F.ceil(F.dayofmonth("event_date") / 7), F.lit(4))
    )


class RollupTable:
    """A table with one row per :class:`Rollup` group. A load rewrites only the affected partitions.

    For exact distinct counts, a second table stores each load's partial aggregates with their group
    members. It is partitioned by week and sorted by date, so a load reads back only the affected dates.
    """

    def __init__(self, folder: Folder, rollup: Rollup):
        self.folder = folder
        self.rollup = rollup
        self._store = Store(folder, rollup.name)
        empty_df = rollup.summarize(
            rollup.inputs(create_empty_df(folder.spark, STORED_EVENT_SCHEMA))
        )
        self._rows = TableLayout(
            "rows", rollup.count(empty_df).schema, rollup.partition_by, rollup.keys
        )
        if rollup.exact_distinct:
            partition_cols = [*rollup.partition_by, "week"]
            self._members = TableLayout(
                "members",
                _with_week_of_month(empty_df).schema,
                partition_cols,
                sort_by=["event_date"],
            )

    def read(self) -> DataFrame:
        """Read the rollup rows, including their aggregation state."""
        return self._store.read(self._rows)

    def has_load(self, load_id: str | None) -> bool:
        """Return whether ``load_id`` has been committed."""
        return load_id in self._store.loads()

    def add_events(self, events: DataFrame, load_id: str) -> None:
        """Merge events into the table, unless ``load_id`` has already been committed."""
        self.add_inputs(self.rollup.inputs(events), load_id)

    def add_inputs(self, inputs: DataFrame, load_id: str) -> None:
        """Like :meth:`add_events`, for events already transformed by the rollup's ``inputs``."""
        if self.has_load(load_id):
            return
        if self.rollup.exact_distinct:
            self._recount(self.rollup.summarize(inputs), load_id)
        else:
            self._store.upsert(
                self._rows, self.rollup.summarize(inputs), self.rollup.merge, load_id
            )

    def delete_run(self, run_id: str, load_id: str | None = None) -> None:
        """Delete a run from the rollup."""
        if not self.has_load(load_id):
            self._store.commit(drop=self._store.parts_of_run(run_id), load_id=load_id)

    def follow(self, event_table: EventTable) -> None:
        """Incrementally sync with the appends, overwrites and deletes in an event table.

        Only new events are read. A rollup synced this way must not be loaded by any other means.
        """
        current_deliveries = event_table.deliveries()
        merged_deliveries = {
            load_id
            for load_id in self._store.loads()
            if not load_id.startswith(_RETRACTED_PREFIX)
        }
        # Runs are only ever removed in full, so one missing delivery invalidates the whole run.
        for delivery in merged_deliveries - current_deliveries:
            self.delete_run(partition_of(delivery)[0], _RETRACTED_PREFIX + delivery)
        for delivery in sorted(current_deliveries - merged_deliveries):
            self.add_events(event_table.read(delivery), delivery)

    def _recount(self, summary: DataFrame, load_id: str) -> None:
        """Write a load's partial aggregates and recount the affected dates, scanning the load only once."""
        store = self._store
        new_parts = store.write_balanced(self._members, _with_week_of_month(summary))
        affected_weeks = set(map(partition_of, new_parts))
        affected_dates = (
            store.read(self._members, new_parts)
            .agg(F.collect_set("event_date"))
            .first()[0]
        )
        date_filter = F.col("event_date").isin(affected_dates)
        members_df = store.read(
            self._members,
            new_parts + store.parts_in(self._members.name, affected_weeks),
        )
        rollup_df = self.rollup.count(members_df.filter(date_filter))
        if stale_parts := store.parts_in(
            self._rows.name, {week[:-1] for week in affected_weeks}
        ):
            week_filter = F.concat_ws("/", *self._members.partition_by).isin(
                *map("/".join, affected_weeks)
            )
            unchanged_df = _with_week_of_month(
                store.read(self._rows, stale_parts)
            ).filter(~(week_filter & date_filter))
            rollup_df = rollup_df.unionByName(unchanged_df.drop("week"))
        store.commit(
            add=new_parts + store.write_balanced(self._rows, rollup_df),
            drop=stale_parts,
            load_id=load_id,
        )
        store.fold(self._members, lambda df: _with_week_of_month(self.rollup.merge(df)))
