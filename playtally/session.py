"""Helpers for Spark session setup, the shared working folder and concurrent job execution."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playtally.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Per-player rows compress so well that a small shuffle block can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes query plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches share much of their generated code, so cache it to compile it only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Create a session with the library defaults and ``settings`` overrides, or return the active one.

    The defaults only affect performance. Results are the same in any session.
    """
    builder = SparkSession.builder.appName("playtally").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder shared by all executors."
            )
        path = (
            Folder(spark, f"file:{tempfile.gettempdir()}")
            .temporary_child("playtally")
            .path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary subfolder of the shared folder that is deleted when the application exits."""
    return get_shared_folder(spark).temporary_child(prefix)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder for a job's tables: ``output`` if given, otherwise a scratch folder."""
    return Folder(spark, output) if output else create_scratch_folder(spark, "job")


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so executor loss cannot recompute and change them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the shared folder and yield a DataFrame that reads them back.

    Like :func:`checkpoint_to_shared_folder`, but the files are deleted when the context exits.
    """
    folder = get_shared_folder(rows.sparkSession).new_child("staged-")
    try:
        rows.write.partitionBy(*partition_by).parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.discard_if_made_here()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan that has fewer partitions than cores before expensive per-row processing.

    This happens with small files and with gzip, which is not splittable. Larger scans are unchanged.
    """
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.hint("rebalance")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
