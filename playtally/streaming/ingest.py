"""Streaming ingestion of JSON lines that stores each event exactly once."""

import json

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.schema import EVENT_KEY
from playtally.session import repartition_small_scan, staged
from playtally.sources.event_table import EventTable
from playtally.sources.flatten import flatten_lines, run_of_file
from playtally.sources.id_index import IdIndex
from playtally.streaming.arrivals import start_foreach_batch

_ROW_OVERHEAD_BYTES = 32

_INGEST_STATS_SCHEMA = "run_id string, received bigint, good bigint"


class LineIngest:
    """Load an event table from rows with ``line_id``, ``file_name`` and ``line_text``.

    Events are deduplicated against the table's ID index, so duplicates are detected however late
    they arrive. Lines without a valid event ID cannot be deduplicated and are quarantined.
    """

    def __init__(self, table: EventTable):
        self.table = table.create()
        self._ids = IdIndex(table)
        self._receipts = (table.folder / "receipts").create()

    def maintain(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of lines."""
        return start_foreach_batch(
            lines_df, self.table.folder, self.add_lines, interval
        )

    def add_lines(self, lines_df: DataFrame, load_id: str) -> None:
        """Ingest one batch. Idempotent for a given ``load_id``."""
        if self.table.has_load(load_id):
            return
        lines_with_run_df = repartition_small_scan(lines_df).withColumn(
            "run_id", run_of_file()
        )
        with staged(flatten_lines(lines_with_run_df, require_id=True)) as parsed_df:
            run_stats = self._receipt(parsed_df, load_id)
            valid_df = parsed_df.filter("NOT quarantined")
            new_events_df = valid_df.dropDuplicates(list(EVENT_KEY))
            if self.table.deliveries():
                run_ids = {run.run_id for run in run_stats}
                id_bytes = sum(run.id_bytes for run in run_stats)
                new_events_df = new_events_df.join(
                    self._ids.known_among(valid_df, run_ids, id_bytes),
                    list(EVENT_KEY),
                    "left_anti",
                )
            self._ids.append(
                new_events_df.unionByName(parsed_df.filter("quarantined")), load_id
            )

    def account(self) -> DataFrame:
        """Return received, stored, quarantined and duplicate line counts per run.

        Assumes nothing else has been loaded into the table.
        """
        stats_df = self.table.folder.spark.read.schema(_INGEST_STATS_SCHEMA).json(
            self._receipts.path
        )
        stored_df = self.table.read().selectExpr("run_id", "1 AS stored")
        quarantined_df = self.table.quarantined().selectExpr(
            "run_id", "1 AS quarantined"
        )
        return (
            stats_df.unionByName(stored_df, allowMissingColumns=True)
            .unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("run_id")
            .agg(
                F.sum("received").alias("received"),
                F.count("stored").alias("stored"),
                F.count("quarantined").alias("quarantined"),
                (F.sum("good") - F.count("stored")).alias("duplicates"),
            )
        )

    def _receipt(self, parsed_df: DataFrame, load_id: str) -> list[Row]:
        """Compute per-run statistics for a batch and save them for :meth:`account`."""
        id_bytes = (
            F.octet_length("run_id") + F.octet_length("event_id") + _ROW_OVERHEAD_BYTES
        )
        stats_df = parsed_df.groupBy("run_id").agg(
            F.count("*").alias("received"),
            F.count_if(~F.col("quarantined")).alias("good"),
            F.sum(id_bytes).alias("id_bytes"),
        )
        run_stats = stats_df.collect()
        stats_file = f"{load_id}.json"
        if self._receipts.read_note(stats_file) is None:
            self._receipts.write_note(
                stats_file, "\n".join(json.dumps(run.asDict()) for run in run_stats)
            )
        return run_stats
