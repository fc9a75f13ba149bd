"""File tracking for incremental ingestion of append-only input tables."""

import json
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.schema import TABLE_SCHEMAS
from playtally.sources.folder import Folder, literal_path
from playtally.sources.tables import table_path


class LoadTarget(Protocol):
    """A stored table that tracks its committed load ids."""

    folder: Folder

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""


@dataclass(frozen=True)
class FileBatch:
    """The new files discovered by one job run, loaded together under ``load_id``."""

    load_id: str
    table: Folder
    schema: StructType
    files: list[str]

    def rows(self) -> DataFrame:
        """Read the files in this batch."""
        reader = self.table.spark.read.schema(self.schema)
        if self.files != [self.table.path]:
            reader = reader.option("basePath", self.table.path)
        return reader.parquet(*map(literal_path, self.files))


def _list_file_metadata(table: Folder) -> dict[str, list[int]]:
    """Return each file's size and modification time, without reading its contents."""
    files = table.spark.read.load(
        literal_path(table.path), "binaryFile", recursiveFileLookup=True
    )
    return dict(
        files.select(
            "path", F.array("length", F.unix_millis("modificationTime"))
        ).collect()
    )


def discover_file_batches(
    target_dir: Folder, data_dir: str, name: str
) -> list[FileBatch]:
    """Return all file batches of an input table, adding a final batch for any new files.

    Each batch's manifest is saved in ``target_dir`` before loading, so a restarted job sees the same batches.
    Loaded rows cannot be retracted, so this raises if a tracked file has been modified or deleted.
    """
    spark = target_dir.spark
    log_dir = target_dir / "_shipments" / name
    table = Folder(spark, Folder(spark, table_path(data_dir, name)).uri)
    manifests = [json.loads(log_dir.read_note(file)) for file in log_dir.names()]
    new_files = _list_file_metadata(table)
    for manifest in manifests:
        for path, metadata in manifest["files"].items():
            if (
                manifest["table"] == table.path
                and new_files.pop(path, None) != metadata
            ):
                raise ValueError(
                    f"{path} has changed since it was loaded into {target_dir.path}. Use a new folder."
                )
    if new_files:
        manifests.append({"table": table.path, "files": new_files})
        log_dir.write_note(f"{len(manifests):010d}.json", json.dumps(manifests[-1]))
    return [
        FileBatch(
            f"{name}-{number}",
            Folder(spark, manifest["table"]),
            TABLE_SCHEMAS[name],
            sorted(manifest["files"]),
        )
        for number, manifest in enumerate(manifests, 1)
    ]


def get_pending_loads(
    target: LoadTarget, data_dir: str, name: str = "game_events"
) -> list[tuple[DataFrame, str]]:
    """Return the DataFrame and load id of each batch not yet committed to ``target``."""
    pending = (
        batch
        for batch in discover_file_batches(target.folder, data_dir, name)
        if not target.has_load(batch.load_id)
    )
    return [(batch.rows(), batch.load_id) for batch in pending]
