"""Test that table updates are atomic and never delete files written by another process."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.schema import STORED_EVENT_SCHEMA
from playtally.sources.datasets import get_dataset_path, publish_datasets
from playtally.sources.event_table import EventTable, UserLookupTable, compact
from playtally.sources.store import Store
from tests.support import (
    assert_same_records,
    list_data_files,
    make_event,
    create_df,
    select_sorted_tuples,
    collect_records,
    stopped,
)

EDGE_CASE_RUN_NAMES = [
    "",
    "007",
    "a/b",
    "../up",
    "it's",
    "trial 1/α",
    "50%",
    "%41",
    "a+b",
    "{x}",
    "}",
    "*",
    "x=y",
    " ",
]


@pytest.fixture
def table(spark, folder):
    """Return a table with runs ``old`` and ``other``, each with one event in March and one in May."""
    table = EventTable(folder)
    table.append(
        create_df(
            spark,
            [
                make_event("x", run=run, age=age)
                for run in ("old", "other")
                for age in (0, 70)
            ],
        )
    )
    return table


def test_events_are_partitioned_by_run_and_month(table, tmp_path):
    partitions = {
        (path.parts[-4], path.parts[-2]) for path in list_data_files(tmp_path)
    }
    assert partitions == {
        (f"run_id={run}", f"event_month={month}")
        for run in ("old", "other")
        for month in (202403, 202405)
    }
    assert table.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in STORED_EVENT_SCHEMA
    ]


def test_append_is_idempotent_only_with_load_id(spark, folder):
    table = EventTable(folder)
    events_df = create_df(spark, [make_event("x")])
    for load_id in ("monday", "monday", None, None):
        table.append(events_df, load_id)
    assert table.read().count() == 3


def test_replace_run_drops_month_partitions_missing_from_new_data(
    spark, table, tmp_path
):
    other_run_files = {
        path for path in list_data_files(tmp_path) if "run_id=other" in path.parts
    }
    for _ in range(2):
        table.replace_run("old", create_df(spark, [make_event("new", run="any")]))
        assert select_sorted_tuples(table.read(), "run_id", "event_name") == [
            ("old", "new"),
            ("other", "x"),
            ("other", "x"),
        ]
    assert other_run_files < list_data_files(tmp_path)


def test_replace_run_accepts_subset_of_same_run(table):
    table.replace_run(
        "old", table.read().filter("run_id = 'old' AND days_since_install = 70")
    )
    assert select_sorted_tuples(
        table.read().filter("run_id = 'old'"), "days_since_install"
    ) == [(70,)]


def test_delete_run_removes_files_written_by_current_process(table, tmp_path):
    for run_id in ("old", "old", "Other", "other ", "absent"):
        table.delete_run(run_id)
    assert select_sorted_tuples(table.read(), "run_id") == [("other",)] * 2
    assert not list(tmp_path.rglob("run_id=old"))
    assert Store.open(table.folder).leftovers() == []


def test_delete_run_leaves_files_from_previous_process_as_orphans(
    table, tmp_path, restart
):
    files_before = list_data_files(tmp_path)
    restart()
    table.delete_run("old")
    assert select_sorted_tuples(table.read(), "run_id") == [("other",)] * 2
    assert list_data_files(tmp_path) == files_before

    (orphan_dir,) = Store.open(table.folder).leftovers()
    assert Path(orphan_dir).name == "run_id=old"
    shutil.rmtree(orphan_dir)
    assert table.read().count() == 2


def test_discard_deletes_only_folders_created_by_current_process(folder, tmp_path):
    (tmp_path / "precious").mkdir()
    owned_folder = folder.new_child("work-").create()
    for unowned_folder in (folder, folder / "precious", owned_folder / "../precious"):
        unowned_folder.discard_if_made_here()
    owned_folder.discard_if_made_here()
    assert folder.names() == ["precious"]


def test_write_note_does_not_overwrite_existing_file(folder):
    folder.write_note("note", "first")
    with pytest.raises(FileExistsError):
        folder.write_note("note", "second")
    assert folder.read_note("note") == "first"


def test_interrupted_replace_run_leaves_table_unchanged(spark, table):
    replacement_df = create_df(spark, [make_event("new")])
    with stopped("before"):
        table.replace_run("old", replacement_df)
    assert select_sorted_tuples(table.read(), "event_name") == [("x",)] * 4
    assert len(Store.open(table.folder).leftovers()) == 1

    table.replace_run("old", replacement_df)
    assert select_sorted_tuples(table.read(), "event_name") == [
        ("new",),
        ("x",),
        ("x",),
    ]


def test_run_id_accepts_arbitrary_strings(spark, folder):
    table = EventTable(folder / "inner")
    table.append(
        create_df(spark, [make_event("x", run=run) for run in EDGE_CASE_RUN_NAMES])
    )
    remaining_runs = sorted(EDGE_CASE_RUN_NAMES)
    while remaining_runs:
        assert [
            run for (run,) in select_sorted_tuples(table.read(), "run_id")
        ] == remaining_runs
        table.delete_run(remaining_runs.pop())
    assert table.read().count() == 0
    assert folder.names() == ["inner"]


def test_store_type_mismatch_and_missing_table_raise_errors(spark, table):
    with pytest.raises(FileExistsError, match="holds events"):
        publish_datasets(table.folder, {"report": spark.range(1)})
    with pytest.raises(FileNotFoundError):
        EventTable.open(table.folder / "typo")


def test_compaction_deduplicates_events_and_all_files_are_sorted(
    spark, folder, tmp_path
):
    rows = [
        make_event(name, user, at=event_time)
        for event_time in ("13:00", "09:00")
        for user in "ba"
        for name in "yx"
    ]
    rows.append(rows[0] | {"run_id": "second"})
    compacted_table = EventTable(folder / "once")
    recompacted_table = EventTable(folder / "twice")
    compact(create_df(spark, rows + [rows[0]] * 20), compacted_table)
    compact(compacted_table.read(), recompacted_table)

    assert_same_records(collect_records(recompacted_table.read()), rows)
    EventTable(folder / "loaded").replace_run(
        "constant", create_df(spark, rows).coalesce(1)
    )
    for path in list_data_files(tmp_path):
        arrow_table = pq.ParquetFile(path).read(
            ["event_name", "user_id", "event_timestamp"]
        )
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in arrow_table.column_names]
        )


def test_compaction_shuffles_events_once(spark, folder, capsys, monkeypatch):
    monkeypatch.setattr(EventTable, "replace_runs", lambda _, df: df.explain())
    compact(
        create_df(spark, [make_event("x"), make_event("y")] * 2), EventTable(folder)
    )
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("copies", [1, 2000])
def test_compacted_files_have_bounded_size_and_disjoint_ranges(
    spark, folder, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr("playtally.sources.event_table.MAX_RANGE_ROWS", 50)
    rows = [make_event("x") for _ in range(600)]
    table = EventTable(folder)
    compact(create_df(spark, rows + rows[::7] + [rows[300]] * copies), table)

    ids_per_file = sorted(
        pq.ParquetFile(path).read()["event_id"].to_pylist()
        for path in list_data_files(tmp_path)
    )
    assert [event_id for ids in ids_per_file for event_id in ids] == [
        row["event_id"] for row in rows
    ]
    assert max(map(len, ids_per_file)) <= 75


def test_compaction_removes_skewed_duplicates_before_range_partitioning(
    spark, folder, monkeypatch
):
    rows = [make_event("x") for _ in range(100)]
    events_df = create_df(spark, rows + [rows[0]] * 2000)
    row_counts = []
    original_repartition = type(events_df).repartitionByRange

    def count_and_repartition(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr("playtally.sources.event_table.MAX_RANGE_ROWS", 50)
    monkeypatch.setattr(type(events_df), "repartitionByRange", count_and_repartition)
    compact(events_df, EventTable(folder))
    assert row_counts == [100]


def test_user_lookup_reads_one_bucket(spark, folder):
    rows = [
        make_event("x", f"ü{number}", run=run) for number in range(40) for run in "ab"
    ]
    table = UserLookupTable(folder)
    table.append(create_df(spark, rows))
    user_events_df = table.events_of("ü5")

    assert_same_records(
        collect_records(user_events_df), [row for row in rows if row["user_id"] == "ü5"]
    )
    assert table.events_of("nobody").count() == 0
    assert len({Path(uri).parent.name for uri in user_events_df.inputFiles()}) == 1
    assert len({path.parent.name for path in list_data_files(Path(folder.path))}) > 10


def test_refresh_replaces_only_specified_datasets(spark, folder):
    publish_datasets(folder, {"daily": spark.range(5), "other": spark.range(7)})
    refreshed = publish_datasets(folder, {"daily": spark.range(2)})

    assert refreshed["daily"].count() == 2
    assert len((folder / "daily").names()) == 1
    assert [
        pq.read_table(get_dataset_path(folder, name)).num_rows
        for name in ("daily", "other")
    ] == [2, 7]


def test_failed_refresh_leaves_all_datasets_unchanged(spark, folder):
    publish_datasets(folder, {"sound": spark.range(5), "broken": spark.range(5)})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_datasets(
            folder,
            {
                "sound": spark.range(1),
                "broken": spark.range(1).selectExpr("1 / id AS x"),
            },
        )
    assert pq.read_table(get_dataset_path(folder, "sound")).num_rows == 5


def test_dataset_name_cannot_be_a_path(spark, folder):
    with pytest.raises(ValueError, match="plain words"):
        publish_datasets(folder, {"../elsewhere": spark.range(1)})
