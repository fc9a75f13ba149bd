"""Parquet tables with atomic commits.

Overwriting Parquet in place is not atomic, and appending is not idempotent. Instead, every write
goes to a new directory, and a numbered commit file then records which partition directories, or
*parts*, make up the tables and which loads they contain::

    _commits/0000000002.json
    events/write=3f9c…/run_id=baseline/event_month=202401/part-….parquet

A job that fails before committing leaves the tables unchanged, and one that fails afterwards finds
its load id already recorded on retry. Assumes a single writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.session import staged
from playtally.sources.folder import Folder, literal_path, parse_partition_value

_COMMITS_DIR = "_commits"

# Only the latest commit is needed, but a reader may be about to open one that has just been superseded.
_MAX_RETAINED_COMMITS = 10

# A stream only replays its last micro-batch, so only the latest load id with this prefix is retained.
BATCH_PREFIX = "batch-"

# Maximum number of parts per partition. :meth:`Store.fold` compacts partitions that exceed it.
MAX_PARTITIONS = 8


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout. A write creates one part per combination of ``partition_by`` values."""

    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _Commit:
    """The contents of a commit file: a full snapshot of the store at version ``number``."""

    purpose: str
    number: int = 0
    parts: Sequence[str] = ()
    loads: Sequence[str] = ()


def _read_latest_commit(folder: Folder) -> _Commit | None:
    commits_dir = folder / _COMMITS_DIR
    file_names = commits_dir.names()
    return (
        _Commit(**json.loads(commits_dir.read_note(file_names[-1])))
        if file_names
        else None
    )


def partition_of(part: str) -> tuple[str, ...]:
    """Return a part's partition values as strings."""
    return tuple(parse_partition_value(segment) for segment in part.split("/")[2:])


def _append_load_id(load_ids: Sequence[str], load_id: str) -> list[str]:
    is_batch = load_id.startswith(BATCH_PREFIX)
    return [
        *(
            existing
            for existing in load_ids
            if not (is_batch and existing.startswith(BATCH_PREFIX))
        ),
        load_id,
    ]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_partition_dirs(parts: Iterable[str]) -> set[str]:
    """Return each part's directory and its ancestors, up to and including the ``write=`` directory."""
    paths = [part.split("/") for part in parts]
    return {
        "/".join(segments[:depth])
        for segments in paths
        for depth in range(2, len(segments) + 1)
    }


def _sort_for_write(layout: TableLayout, df: DataFrame) -> DataFrame:
    if not layout.sort_by:
        return df
    # Hide the partition columns from the optimizer, which drops constant columns from the sort. The
    # writer would then not recognize the ordering and would replace it with its own, coarser sort.
    partition_expr = f"inline(array(struct({', '.join(layout.partition_by)})))"
    data_cols = [name for name in df.columns if name not in layout.partition_by]
    return df.selectExpr(*data_cols, partition_expr).sortWithinPartitions(
        *layout.partition_by, *layout.sort_by
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Store:
    """Tables that share a directory and commit log. Accessing them with a different ``purpose`` raises."""

    def __init__(self, folder: Folder, purpose: str):
        self.folder = folder
        self.purpose = purpose

    @classmethod
    def open(cls, folder: Folder) -> "Store":
        """Open an existing store, taking its purpose from the latest commit."""
        commit = _read_latest_commit(folder)
        if commit is None:
            raise FileNotFoundError(f"There is no table in {folder.path}.")
        return cls(folder, commit.purpose)

    def create(self) -> None:
        """Create the store if it does not exist."""
        if self._latest().number == 0:
            self.commit()

    def loads(self) -> set[str]:
        """Return the committed load ids."""
        return set(self._latest().loads)

    def parts(self, table: str) -> list[str]:
        """Return a table's parts as of the latest commit."""
        return [part for part in self._latest().parts if part.startswith(f"{table}/")]

    def parts_of_run(self, run_id: str) -> list[str]:
        """Return a run's parts across all tables, which must be partitioned by ``run_id`` first."""
        return [
            part for part in self._latest().parts if partition_of(part)[0] == run_id
        ]

    def parts_in(self, table: str, partitions: set[tuple[str, ...]]) -> list[str]:
        """Return a table's parts in the given partitions."""
        return [part for part in self.parts(table) if partition_of(part) in partitions]

    def read(
        self, layout: TableLayout, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table's latest snapshot, or only the given ``parts``."""
        parts = self.parts(layout.name) if parts is None else parts
        if not parts:
            return create_empty_df(self.folder.spark, layout.schema)
        escaped_paths = [literal_path((self.folder / part).path) for part in parts]
        reader = self.folder.spark.read.schema(layout.schema)
        df = reader.option("basePath", (self.folder / layout.name).path).parquet(
            *escaped_paths
        )
        return df.fillna("", list(layout.partition_by)).selectExpr(*layout.schema.names)

    def write(self, layout: TableLayout, df: DataFrame) -> list[str]:
        """Write ``df`` to new parts, which are not visible to readers until committed."""
        target = (self.folder / layout.name).new_child("write=")
        writer = _sort_for_write(layout, df).write.options(**layout.options)
        writer.parquet(target.path, partitionBy=list(layout.partition_by))
        return [
            self._relative(part)
            for part in target.descendants(len(layout.partition_by))
        ]

    def write_balanced(self, layout: TableLayout, df: DataFrame) -> list[str]:
        """Rebalance and :meth:`write`, so small partitions get one file and large ones are split across tasks."""
        return self.write(layout, df.hint("rebalance", *layout.partition_by))

    def upsert(
        self,
        layout: TableLayout,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        load_id: str,
    ) -> None:
        """Rewrite the partitions affected by ``df``, applying ``merge`` to the union of new and existing rows."""
        if not self.parts(layout.name):
            self.commit(add=self.write_balanced(layout, df), load_id=load_id)
            return
        with staged(df) as df:
            affected_partitions = df.select(*layout.partition_by).distinct().collect()
            stale_parts = self.parts_in(
                layout.name, {tuple(map(str, values)) for values in affected_partitions}
            )
            merged_df = merge(df.unionByName(self.read(layout, stale_parts)))
            self.commit(
                add=self.write_balanced(layout, merged_df),
                drop=stale_parts,
                load_id=load_id,
            )

    def fold(
        self,
        layout: TableLayout,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact each partition with more than ``MAX_PARTITIONS`` parts into one part, applying ``merge``."""
        parts = self.parts(layout.name)
        part_counts = Counter(map(partition_of, parts))
        if fragmented_parts := [
            part for part in parts if part_counts[partition_of(part)] > MAX_PARTITIONS
        ]:
            self.commit(
                add=self.write_balanced(
                    layout, merge(self.read(layout, fragmented_parts))
                ),
                drop=fragmented_parts,
            )

    def commit(
        self,
        add: Iterable[str] = (),
        drop: Iterable[str] = (),
        load_id: str | None = None,
    ) -> None:
        """Atomically add and drop parts.

        Dropped parts are deleted if this application wrote them. Others are orphaned; see :meth:`leftovers`.
        """
        previous_commit = self._latest()
        dropped_parts = set(drop)
        new_commit = _Commit(
            self.purpose,
            previous_commit.number + 1,
            parts=sorted({*previous_commit.parts, *add} - dropped_parts),
            loads=(
                previous_commit.loads
                if load_id is None
                else _append_load_id(previous_commit.loads, load_id)
            ),
        )
        commits_dir = self.folder / _COMMITS_DIR
        commits_dir.write_note(
            _commit_file_name(new_commit.number), json.dumps(asdict(new_commit))
        )
        (
            commits_dir / _commit_file_name(new_commit.number - _MAX_RETAINED_COMMITS)
        ).discard_if_made_here()
        for relative_path in _get_partition_dirs(dropped_parts) - _get_partition_dirs(
            new_commit.parts
        ):
            (self.folder / relative_path).discard_if_made_here()

    def leftovers(self) -> list[str]:
        """List orphaned directories that no table references. They are safe to delete while no job is writing."""
        parts = set(self._latest().parts)
        referenced_dirs = _get_partition_dirs(parts)

        def find_orphans(folder: Folder) -> list[str]:
            relative_path = self._relative(folder)
            if relative_path in parts:
                return []
            if relative_path not in referenced_dirs:
                return [folder.path]
            return [
                path for child in folder.descendants(1) for path in find_orphans(child)
            ]

        write_dirs = [
            folder
            for folder in self.folder.descendants(2)
            if folder.name.startswith("write=")
        ]
        return [path for write_dir in write_dirs for path in find_orphans(write_dir)]

    def _latest(self) -> _Commit:
        commit = _read_latest_commit(self.folder) or _Commit(self.purpose)
        if commit.purpose != self.purpose:
            raise FileExistsError(
                f"{self.folder.path} holds {commit.purpose}, not {self.purpose}."
            )
        return commit

    def _relative(self, folder: Folder) -> str:
        return folder.path.removeprefix(f"{self.folder.path}/")
