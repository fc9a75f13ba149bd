"""Helpers for building small test inputs and comparing results. All players and events are synthetic."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.operators.series import SLICE_ROWS_SETTING
from playtally.plans import render_standalone_sql
from playtally.schema import TABLE_SCHEMAS
from playtally.sources.store import Store
from playtally.sources.tables import table_path

LAUNCH_DATE = date(2024, 3, 1)

_id_counter = itertools.count()


def date_after_launch(days: int) -> date:
    """Return the launch date plus the given number of days."""
    return LAUNCH_DATE + timedelta(days=days)


def make_event(
    name,
    user="u1",
    age=0,
    cohort=0,
    at="12:00:00",
    run="r",
    tests=None,
    columns=None,
    **payload,
):
    """Build a ``game_events`` row for a player who installed ``cohort`` days after launch."""
    timestamp = datetime.fromisoformat(f"{date_after_launch(cohort + age)} {at}")
    return {
        "run_id": run,
        "event_id": f"e{next(_id_counter):07d}",
        "event_name": name,
        "event_timestamp": timestamp,
        "user_id": user,
        "session_id": "s1",
        "device_id": "d1",
        "platform": "ios",
        "os_version": "17",
        "app_version": "1.0",
        "device_model": "Phone",
        "country": "US",
        "language": "en",
        "player_level": 1,
        "vip_level": 0,
        "total_spent_usd": 0.0,
        "days_since_install": age,
        "cohort_date": date_after_launch(cohort),
        "current_chapter": 1,
        "ab_tests": json.dumps(tests or {}),
        "event_properties": json.dumps(payload),
        "event_date": timestamp.date(),
    } | (columns or {})


def install(user="u1", source="organic", **details):
    """Build the ``session_start`` event for a player's first session."""
    return make_event(
        "session_start", user, is_first_session=True, install_source=source, **details
    )


def session(user="u1", age=0, **details):
    """Build a ``session_start`` event for a returning player."""
    return make_event("session_start", user, age, is_first_session=False, **details)


def make_purchase(user="u1", price=1.0, age=0, **details):
    """Build an event for a completed in-app purchase."""
    return make_event("iap_purchase", user, age, price_usd=price, **details)


def create_arrow_table(name: str, rows) -> pa.Table:
    """Create an Arrow table with the named input table's schema from dicts or tuples in column order."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, rows, name="game_events") -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files in a directory."""
    return set(directory.rglob("part-*.parquet"))


@contextmanager
def setting(spark, name: str, value: str):
    """Temporarily set a Spark session config, unsetting it on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def force_small_slices(spark):
    """Lower the slice size so that small inputs exercise the sliced code path for long series."""
    return setting(spark, SLICE_ROWS_SETTING, "25")


@contextmanager
def stopped(moment: str, load: str | None = None):
    """Inject a failure just ``before`` or ``after`` ``load`` is committed and assert that it is raised."""
    original_commit = Store.commit

    def failing_commit(store, add=(), drop=(), load_id=None):
        if load_id != load or moment == "after":
            original_commit(store, add, drop, load_id)
        if load_id == load:
            raise RuntimeError("stopped by the test")

    with (
        mock.patch.object(Store, "commit", failing_commit),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts."""
    return [row.asDict() for row in df.collect()]


def select_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def query_duckdb_records(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(render_standalone_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(record: dict) -> tuple:
    non_float_values = [
        repr(value) for value in record.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in record.values() if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match within floating-point tolerance, ignoring row order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_approx_counts(
    actual: list[dict], expected: list[dict], *approx_columns: str
) -> None:
    """Assert that ``approx_columns`` are within 5% or 1 in 99% of rows and other columns match exactly."""

    def index_by_exact_columns(rows: list[dict]) -> dict:
        return {
            tuple(row[name] for name in row if name not in approx_columns): row
            for row in rows
        }

    actual_by_key = index_by_exact_columns(actual)
    expected_by_key = index_by_exact_columns(expected)
    assert len(actual) == len(expected) > 0
    assert actual_by_key.keys() == expected_by_key.keys()
    within_tolerance = [
        all(
            abs(actual_by_key[key][name] - row[name])
            <= max(0.05 * row[name], min(row[name], 1))
            for name in approx_columns
        )
        for key, row in expected_by_key.items()
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def _integrate_density(density, upper_bound: float) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(300)
    return float(weights @ density((nodes + 1) * upper_bound / 2) * upper_bound / 2)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the upper-tail chi-square p-value by integrating the chi density up to ``sqrt(statistic)``."""
    log_scale = (1 - dof / 2) * math.log(2) - math.lgamma(dof / 2)
    upper_bound = max(math.sqrt(statistic), 1e-12)
    return 1 - _integrate_density(
        lambda x: np.exp(log_scale + (dof - 1) * np.log(x) - x * x / 2), upper_bound
    )


def t_tails(statistic: float, dof: int) -> float:
    """Compute the two-tailed p-value by integrating the density of Student's t distribution."""
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * _integrate_density(
        lambda x: scale * (1 + x * x / dof) ** (-(dof + 1) / 2), abs(statistic)
    )
