"""Publish reports as Parquet datasets for dashboards and notebooks."""

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from playtally.session import run_concurrently
from playtally.sources.folder import Folder
from playtally.sources.store import TableLayout, Store

_DATASETS_PURPOSE = "datasets"


def publish_datasets(
    folder: Folder, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the given datasets and return DataFrames that read the new versions.

    The commit is atomic, so a dashboard never mixes two refreshes and a failed refresh changes nothing.
    """
    invalid_names = [
        name for name in datasets if not name.isidentifier() or name.startswith("_")
    ]
    if invalid_names:
        raise ValueError(f"Dataset names must be plain words: {invalid_names}")
    store = Store(folder, _DATASETS_PURPOSE)
    old_parts = [part for name in datasets for part in store.parts(name)]
    layouts = [TableLayout(name, df.schema) for name, df in datasets.items()]
    write_jobs = [
        partial(store.write, layout, datasets[layout.name]) for layout in layouts
    ]
    new_parts = run_concurrently(folder.spark, write_jobs)
    store.commit(add=chain(*new_parts), drop=old_parts)
    return {
        layout.name: store.read(layout, parts)
        for layout, parts in zip(layouts, new_parts)
    }


def get_dataset_path(folder: Folder, name: str) -> str:
    """Return the path of the plain Parquet folder that holds a dataset's current version."""
    parts = Store(folder, _DATASETS_PURPOSE).parts(name)
    if not parts:
        raise FileNotFoundError(f"There is no dataset {name} in {folder.path}.")
    return (folder / parts[0]).path


def register_dataset_view(folder: Folder, name: str, database: str) -> None:
    """Create or replace a catalog view over a dataset's current version, giving charts a stable name."""
    spark = folder.spark
    quoted_database = _quote_identifier(database)
    dataset_uri = Folder(spark, get_dataset_path(folder, name)).uri
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_database}.{_quote_identifier(name)} AS SELECT * FROM parquet.{_quote_identifier(dataset_uri)}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
