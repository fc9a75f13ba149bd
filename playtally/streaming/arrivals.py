"""File-based streaming sources and a foreachBatch sink for writing micro-batches to a table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playtally.schema import TABLE_SCHEMAS
from playtally.sources.folder import Folder, literal_path
from playtally.sources.inbox import LINE_END
from playtally.sources.intake import discover_file_batches
from playtally.sources.store import BATCH_PREFIX

REPLAY_BATCHES = 3


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Override maxFileAge: by default, Spark ignores files over a week older than the latest file seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from text files in the subdirectories of ``path``."""
    lines_df = _create_stream_reader(spark, files_per_batch).text(
        f"{path}/*", lineSep=LINE_END
    )
    # Spark reports file paths as URIs, where "+" is literal. Escape it so it is not decoded as a space.
    encoded_name = F.replace(
        F.substring_index("_metadata.file_path", "/", -2), F.lit("+"), F.lit("%2B")
    )
    return lines_df.select(
        F.url_decode(encoded_name).alias("file_name"), F.col("value").alias("line_text")
    )


def replay_as_stream(
    state_dir: Folder,
    data_dir: str,
    table_name: str = "game_events",
    needed: Callable[[DataFrame], DataFrame] = lambda df: df,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read an input table as a stream, whether it is a single file or a growing directory.

    Files not yet tracked in ``state_dir`` are filtered and projected by ``needed``, then staged there
    as part files for roughly ``num_batches`` micro-batches. The stream reads the staged files, so a
    resumed query sees the same files, followed by any staged by later calls.
    """
    staging_dir = state_dir / "arrivals"
    part_files = []
    for file_batch in discover_file_batches(state_dir, data_dir, table_name):
        if not (staging_dir / file_batch.load_id).exists():
            df = needed(file_batch.rows())
            temp_dir = staging_dir.new_child("_draft-")
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches / 2)
            ).parquet(temp_dir.path)
            staging_dir.rename(temp_dir.name, file_batch.load_id)
        part_files = (staging_dir / file_batch.load_id).names()
    source_glob = f"{literal_path(staging_dir.path)}/{table_name}-*"
    return read_parquet_stream(
        state_dir.spark,
        source_glob,
        TABLE_SCHEMAS[table_name],
        math.ceil(len(part_files) / num_batches),
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table_dir: Folder,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a load ID stable across replays.

    The checkpoint is stored in the target table's directory, ``table_dir``, so the two stay in sync.
    With an ``interval`` such as ``"5 minutes"``, the query keeps polling; otherwise it stops after
    processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"{BATCH_PREFIX}{batch_id}"
            )
        )
        .option("checkpointLocation", (table_dir / "_progress").path)
        .trigger(**trigger)
        .start()
    )
