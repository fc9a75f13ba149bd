"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.schema import TABLE_SCHEMAS


@dataclass(frozen=True)
class GivenEvents:
    """An events DataFrame, e.g. from a stored table, that reports can use in place of a data directory.

    Any settings tables that a report needs are read from ``settings_dir``.
    """

    events: DataFrame
    settings_dir: str | None = None


DataDir = str | GivenEvents


def table_path(data_dir: DataDir, name: str) -> str:
    """Return a table's path, which can be a single file or a directory."""
    if not isinstance(data_dir, GivenEvents):
        return f"{data_dir}/{name}.parquet"
    if name == "game_events":
        raise ValueError("This job loads files, so it cannot run on a stored table.")
    if data_dir.settings_dir is None:
        raise ValueError(f"This job also needs a data folder with the table {name}.")
    return table_path(data_dir.settings_dir, name)


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference pass."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the event log."""
    return (
        data_dir.events
        if isinstance(data_dir, GivenEvents)
        else read_table(spark, data_dir, "game_events")
    )
