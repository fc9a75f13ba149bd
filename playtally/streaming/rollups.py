"""Incremental updates to a rollup table from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtally.sources.rollup_table import RollupTable
from playtally.streaming.arrivals import start_foreach_batch


def maintain(
    table: RollupTable, events_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start merging a stream of events into ``table``.

    Filters and projections are applied before ``foreachBatch`` so Spark can push them down to the scan.
    """
    return start_foreach_batch(
        table.rollup.inputs(events_df), table.folder, table.add_inputs, interval
    )
