"""Tests for loading files into the event table. The malformed lines are synthetic test data."""

import gzip
import json
import logging
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from playtally.plans.loading import jobs
from playtally.schema import DEFAULT_DATE, DEVICE_FIELDS, JSON_FIELDS
from playtally.sources.event_table import EventTable
from playtally.sources.tables import table_path
from tests.support import assert_same_records, select_sorted_tuples, collect_records

UNIX_EPOCH = datetime(1970, 1, 1)

parse_json_exact = partial(json.loads, parse_float=Decimal)


def convert_or_default(convert, value, default):
    try:
        return default if isinstance(value, bool) else convert(value)
    except (TypeError, ValueError):
        return default


def as_object(value) -> dict:
    return value if isinstance(value, dict) else {}


def as_text(value) -> str:
    return str(value) if type(value) in (str, int, Decimal) else ""


def reference_flatten_event(run_id: str, event: dict) -> dict:
    """Flatten a nested event with standard library parsers, as a reference for the Spark loader."""
    user_properties = as_object(event.get("user_properties"))
    timestamp = convert_or_default(
        datetime.fromisoformat, event.get("event_timestamp"), UNIX_EPOCH
    )

    def get_int_property(name: str) -> int:
        return int(convert_or_default(float, user_properties.get(name), 0))

    return {
        "run_id": run_id,
        "event_id": as_text(event.get("event_id")),
        "event_name": as_text(event.get("event_name")),
        "event_timestamp": timestamp.replace(
            tzinfo=None, microsecond=timestamp.microsecond // 1000 * 1000
        ),
        "user_id": as_text(event.get("user_id")),
        "session_id": as_text(event.get("session_id")),
        **{
            name: as_text(as_object(event.get("device")).get(name))
            for name in DEVICE_FIELDS
        },
        "player_level": get_int_property("player_level"),
        "vip_level": get_int_property("vip_level"),
        "total_spent_usd": float(
            np.float32(
                convert_or_default(float, user_properties.get("total_spent_usd"), 0)
            )
        ),
        "days_since_install": get_int_property("days_since_install"),
        "cohort_date": convert_or_default(
            date.fromisoformat,
            as_text(user_properties.get("cohort_date"))[:10],
            DEFAULT_DATE,
        ),
        "current_chapter": get_int_property("current_chapter"),
        **{
            name: {} if event.get(name) is None else event[name] for name in JSON_FIELDS
        },
        "event_date": timestamp.date(),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_jsonl_load_matches_python_reference(request, spark, folder, caplog, tables):
    data_dir = request.getfixturevalue(tables)
    expected, rejected = [], []
    for line in pq.read_table(table_path(data_dir, "event_lines")).to_pylist():
        event = convert_or_default(parse_json_exact, line["line_text"], None)
        if isinstance(event, dict):
            expected.append(
                reference_flatten_event(line["file_name"].split("/")[0], event)
            )
        else:
            rejected.append((line["file_name"], line["line_text"] or ""))

    with caplog.at_level(logging.INFO, "playtally"):
        loaded_rows = collect_records(
            jobs.load_jsonl_files(spark, data_dir, folder.path)
        )

    actual = [
        row | {name: parse_json_exact(row[name]) for name in JSON_FIELDS}
        for row in loaded_rows
    ]
    assert_same_records(actual, expected)
    assert select_sorted_tuples(
        EventTable(folder / "events").quarantined(), "file_name", "line_text"
    ) == sorted(rejected)
    assert len(caplog.messages) == len({row["run_id"] for row in expected})


@pytest.mark.parametrize(
    "job", [jobs.load_parquet_files, jobs.replace_run, jobs.delete_run]
)
def test_job_is_idempotent(spark, messy_dir, folder, restart, job):
    first_result = collect_records(job(spark, messy_dir, folder.path))
    restart()
    assert_same_records(
        collect_records(job(spark, messy_dir, folder.path)), first_result
    )
