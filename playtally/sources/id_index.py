"""An index of event ids, used to detect duplicates without scanning the event table."""

import hashlib
import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from playtally.schema import EVENT_KEY, build_struct
from playtally.session import checkpoint_to_shared_folder
from playtally.sources.event_table import EventTable
from playtally.sources.store import BATCH_PREFIX, TableLayout, Store, partition_of

NUM_BUCKETS = 8
MAX_BROADCAST_ID_BYTES = 64 * 2**20

_INDEX_LAYOUT = TableLayout(
    "ids",
    build_struct(run_id=StringType(), event_id=StringType(), bucket=LongType()),
    partition_by=("run_id", "bucket"),
)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_buckets))


def _batch_load_id(deliveries: set[str]) -> str:
    return (
        BATCH_PREFIX
        + hashlib.sha256("\n".join(sorted(deliveries)).encode()).hexdigest()
    )


class IdIndex:
    """Event ids partitioned by run and hash bucket and kept compacted. Lookups scan but never shuffle them."""

    def __init__(self, table: EventTable):
        self._table = table
        self._store = Store(table.folder / "ids", "event ids")

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows to the event table and add their ids to the index."""
        self._catch_up()
        existing_deliveries = self._table.deliveries()
        self._table.append(df, load_id)
        self._record(self._table.deliveries() - existing_deliveries, replacing=[])

    def known_among(
        self, events: DataFrame, run_ids: Collection[str], id_bytes: int
    ) -> DataFrame:
        """Return the keys in ``events`` that are already indexed for ``run_ids``.

        The incoming keys are broadcast and joined to the index. If ``id_bytes`` exceeds the broadcast
        limit, they are split into chunks, each of which reads only the buckets it can match.
        """
        self._catch_up()
        num_chunks = 2 ** math.ceil(
            math.log2(max(id_bytes / MAX_BROADCAST_ID_BYTES, 1))
        )
        parts = [
            part
            for part in self._store.parts(_INDEX_LAYOUT.name)
            if partition_of(part)[0] in run_ids
        ]
        index_df = self._store.read(_INDEX_LAYOUT, parts)

        def find_existing_keys(chunk: int) -> DataFrame:
            keys_df = F.broadcast(
                events.filter(_hash_bucket(num_chunks) == chunk)
                .select(*EVENT_KEY)
                .distinct()
            )
            pruned_df = index_df.filter(
                F.col("bucket") % num_chunks == chunk % NUM_BUCKETS
            )
            return checkpoint_to_shared_folder(
                pruned_df.select(*EVENT_KEY).join(keys_df, list(EVENT_KEY), "left_semi")
            )

        return reduce(DataFrame.union, map(find_existing_keys, range(num_chunks)))

    def _catch_up(self) -> None:
        """Rebuild the index if the table was modified directly or a job failed between the two writes."""
        current_deliveries = self._table.deliveries()
        if _batch_load_id(current_deliveries) not in self._store.loads():
            self._record(
                current_deliveries, replacing=self._store.parts(_INDEX_LAYOUT.name)
            )

    def _record(self, deliveries: set[str], replacing: list[str]) -> None:
        ids_df = self._table.read(*deliveries).select(
            *EVENT_KEY, _hash_bucket(NUM_BUCKETS).alias("bucket")
        )
        new_parts = (
            self._store.write_balanced(_INDEX_LAYOUT, ids_df) if deliveries else []
        )
        self._store.commit(
            add=new_parts,
            drop=replacing,
            load_id=_batch_load_id(self._table.deliveries()),
        )
        self._store.fold(_INDEX_LAYOUT)
