"""Test exactly-once stream processing. The malformed lines used here are synthetic test data."""

import json

import pyarrow.parquet as pq
import pytest

from playtally.operators import rollups
from playtally.plans.rollups import jobs
from playtally.schema import STORED_EVENT_SCHEMA
from playtally.sources.event_table import EventTable
from playtally.sources.rollup_table import RollupTable
from playtally.streaming.activity import ActivityLog
from playtally.streaming.arrivals import (
    start_foreach_batch,
    replay_as_stream,
    read_parquet_stream,
)
from playtally.streaming.ingest import LineIngest
from playtally.streaming.rollups import maintain
from tests.support import (
    create_arrow_table,
    assert_same_records,
    make_event,
    create_df,
    select_sorted_tuples,
    collect_records,
    query_duckdb_records,
    stopped,
)


class EventFileSource:
    """A streaming source directory that receives one Parquet file of events at a time."""

    def __init__(self, spark, path):
        path.mkdir()
        self.spark, self.path = spark, path

    def deliver(self, *events):
        pq.write_table(
            create_arrow_table("game_events", events),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )
        return read_parquet_stream(self.spark, str(self.path), STORED_EVENT_SCHEMA)


@pytest.fixture
def arrivals(spark, tmp_path):
    return EventFileSource(spark, tmp_path / "game_events.parquet")


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize(
    "job",
    [jobs.stream_iap_stats, jobs.stream_activity_windows, jobs.stream_ingest_lines],
)
def test_stream_resumes_after_interruption(
    spark, messy_dir, folder, restart, job, moment
):
    with stopped(moment, "batch-1"):
        job(spark, messy_dir, folder.path)
    restart()
    assert_same_records(
        collect_records(job(spark, messy_dir, folder.path)),
        query_duckdb_records(job.__name__, messy_dir),
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_splits_table_into_micro_batches_then_reads_only_new_files(
    arrivals, folder, files
):
    def collect_batch_sizes() -> list[int]:
        batch_sizes = []
        stream_df = replay_as_stream(folder / "home", folder.path)
        start_foreach_batch(
            stream_df,
            folder / "home",
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        ).awaitTermination()
        return batch_sizes

    for _ in range(files):
        arrivals.deliver(*[make_event("x") for _ in range(6 // files)])
    assert collect_batch_sizes() == [2, 2, 2]
    assert collect_batch_sizes() == []
    arrivals.deliver(make_event("x"))
    assert collect_batch_sizes() == [1]


def test_late_snapshot_does_not_overwrite_newer_state(arrivals, folder):
    table = RollupTable(folder / "state", rollups.PLAYER_STATE)
    newer = make_event("player_state_snapshot", age=30, gold_balance=7, guild_id=None)
    older = make_event(
        "player_state_snapshot", age=2, gold_balance=900, guild_id="left since"
    )
    for snapshot in (newer, older):
        maintain(table, arrivals.deliver(snapshot)).awaitTermination()
    assert select_sorted_tuples(
        rollups.get_latest_player_states(table.read()), "gold_balance", "guild_id"
    ) == [(7, None)]


def test_late_event_merges_two_session_windows(arrivals, folder):
    activity_log = ActivityLog(folder / "activity")
    event_times = ("10:00:00", "11:00:00", "11:30:00.001")
    on_time_events = [
        *[make_event("x", at=event_time) for event_time in event_times],
        make_event("x", age=50),
    ]
    activity_log.maintain(arrivals.deliver(*on_time_events)).awaitTermination()
    assert select_sorted_tuples(activity_log.stretches(), "events") == [(1,)] * 4

    activity_log.maintain(
        arrivals.deliver(make_event("session_start", at="10:30:00"))
    ).awaitTermination()
    assert select_sorted_tuples(
        activity_log.stretches(), "events", "session_starts"
    ) == [(1, 0), (1, 0), (3, 1)]


def test_session_window_spans_week_boundaries(spark, folder):
    activity_log = ActivityLog(folder, idle_minutes=1000)
    for event_time in ("06:00", "18:00"):
        activity_log.add_events(
            create_df(
                spark,
                [make_event("x", age=age, at=event_time) for age in (*range(20), 22)],
            ),
            event_time,
        )
    assert select_sorted_tuples(activity_log.stretches(), "events") == [(2,), (40,)]


def test_deduplication_accounts_for_external_appends_and_deletes(spark, folder):
    ingest = LineIngest(EventTable(folder))
    ingest.table.append(create_df(spark, [make_event("x", columns={"event_id": "a"})]))
    lines_df = create_df(
        spark,
        [(1, "r/f", '{"event_id": "a"}'), (2, "r/f", '{"event_id": "b"}')],
        "event_lines",
    )
    for batch_id in range(2):
        ingest.add_lines(lines_df, f"batch-{batch_id}")
        assert select_sorted_tuples(ingest.table.read(), "event_id") == [("a",), ("b",)]
        ingest.table.delete_run("r")


def test_existing_activity_log_rejects_different_session_gap(spark, folder):
    ActivityLog(folder, idle_minutes=30).add_events(
        create_df(spark, [make_event("x")]), "first"
    )
    with pytest.raises(FileExistsError, match="30 minutes"):
        ActivityLog(folder, idle_minutes=5).stretches()


@pytest.mark.parametrize("broadcast_bytes", [40, 2**20])
def test_duplicates_are_dropped_regardless_of_lateness(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "playtally.sources.id_index.MAX_BROADCAST_ID_BYTES", broadcast_bytes
    )
    ingest = LineIngest(EventTable(folder))
    original = json.dumps({"event_id": "a", "event_timestamp": "2024-03-01T00:00:00Z"})
    late_duplicate = json.dumps(
        {"event_timestamp": "2024-09-01T00:00:00Z", "event_id": "a"}
    )
    batches = [
        [(1, "r/f", original), (2, "r/f", original), (3, "r/f", '{"event_id": ')],
        [
            (4, "r/g", late_duplicate),
            (5, "r/g", '{"event_id": "A"}'),
            (6, "other/f", original),
            (7, "r/g", None),
        ],
    ]
    for batch_id in (0, 1, 1):
        ingest.add_lines(
            create_df(spark, batches[batch_id], "event_lines"), f"batch-{batch_id}"
        )

    ingest_counts = select_sorted_tuples(
        ingest.account(), "run_id", "received", "stored", "quarantined", "duplicates"
    )
    assert ingest_counts == [("other", 1, 1, 0, 0), ("r", 6, 2, 2, 2)]
    assert select_sorted_tuples(ingest.table.quarantined(), "line_id", "line_text") == [
        (3, '{"event_id": '),
        (7, None),
    ]
