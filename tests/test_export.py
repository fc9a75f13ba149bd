"""Round-trip tests for run exports. The malformed JSON is synthetic test data."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.schema import FLAT_EVENT_SCHEMA, JSON_FIELDS
from playtally.sources.export import RunExport
from playtally.sources.folder import Folder
from playtally.sources.tables import read_events
from tests.support import (
    assert_same_records,
    list_data_files,
    make_event,
    create_df,
    install,
    select_sorted_tuples,
    collect_records,
)


@pytest.fixture(scope="module")
def messy_export(spark, messy_dir, tmp_path_factory):
    return RunExport.write(
        read_events(spark, messy_dir), Folder(spark, tmp_path_factory.mktemp("export"))
    )


def parse_json_or_text(text: str):
    """Parse ``text`` as JSON, returning it unchanged if it is malformed."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def decode_json_fields(events_df) -> list[dict]:
    return [
        row | {name: parse_json_or_text(row[name]) for name in JSON_FIELDS}
        for row in collect_records(events_df)
    ]


def test_parquet_round_trip_is_exact(spark, messy_dir, messy_export):
    assert_same_records(
        collect_records(messy_export.read("parquet")),
        collect_records(read_events(spark, messy_dir)),
    )


def test_jsonl_export_preserves_json_column_values(spark, messy_dir, messy_export):
    files = Path(messy_export.folder.path).rglob("part-*.gz")
    columns = ["event_id", *JSON_FIELDS]
    records = [
        json.loads(line)
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    actual = [{name: record[name] for name in columns} for record in records]
    assert_same_records(
        actual, decode_json_fields(read_events(spark, messy_dir).select(*columns))
    )


def test_jsonl_round_trip_preserves_events(spark, messy_dir, messy_export):
    expected_df = read_events(spark, messy_dir).replace("null", "{}", list(JSON_FIELDS))
    assert_same_records(
        decode_json_fields(messy_export.read("jsonl")), decode_json_fields(expected_df)
    )


def test_files_are_readable_without_spark(spark, folder):
    event = install(
        source="ünïque",
        at="08:15:00.500",
        tests={"t": "a"},
        columns={"device_model": 'a"}'},
    )
    run_dir = (
        Path(RunExport.write(create_df(spark, [event]), folder).folder.path)
        / "run_id=r"
    )

    (jsonl_path,) = run_dir.glob("file=events.jsonl.gz/*.gz")
    nested_event = json.loads(gzip.decompress(jsonl_path.read_bytes()))
    assert nested_event["event_timestamp"] == "2024-03-01T08:15:00.500000Z"
    assert nested_event["device"]["device_model"] == 'a"}'
    assert nested_event["user_properties"]["cohort_date"] == "2024-03-01"
    assert nested_event["ab_tests"] == {"t": "a"}

    parquet_file = pq.ParquetFile(*list_data_files(run_dir))
    assert parquet_file.schema.names == FLAT_EVENT_SCHEMA.names
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"

    (metadata_path,) = run_dir.glob("file=metadata.json/*.json")
    metadata = json.loads(metadata_path.read_bytes())
    assert metadata["last_event_date"] == "2024-03-01"
    assert {"stat": "installs_by_source", "item": "ünïque", "total": 1} in metadata[
        "counters"
    ]


def test_exports_single_uncompressed_format(spark, folder):
    multiline_event = make_event("x", columns={"event_properties": '{\n "a": 1\n}'})
    export = RunExport.write(
        create_df(spark, [multiline_event]), folder, ["jsonl"], gzip=False
    )
    assert (export.folder / "run_id=r").names() == [
        "file=events.jsonl",
        "file=metadata.json",
    ]
    totals_df = export.verified_counters().filter("stat = 'total_events'")
    assert select_sorted_tuples(totals_df, "format", "total") == [("jsonl", 1)]


def test_large_run_is_split_into_part_files(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("playtally.sources.export.LINES_PER_PART", 2)
    RunExport.write(
        create_df(spark, [make_event("x") for _ in range(41)]), folder, ["jsonl"]
    )
    line_counts = [
        len(gzip.decompress(path.read_bytes()).splitlines())
        for path in tmp_path.rglob("part-*.gz")
    ]
    assert (sum(line_counts), max(line_counts)) == (41, 2)


def test_verification_detects_missing_file(spark, folder, tmp_path):
    export = RunExport.write(
        create_df(spark, [make_event("x", run=run_id) for run_id in "ab"]), folder
    )
    list_data_files(tmp_path).pop().unlink()
    with pytest.raises(ValueError, match="contradicts its metadata"):
        export.verified_counters()
