"""Test where jobs store intermediate results and that task failures do not change them."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from playtally.operators import rollups
from playtally.operators.gameplay import economy
from playtally.session import (
    CHECKPOINT_SETTING,
    checkpoint_to_shared_folder,
    run_concurrently,
    create_scratch_folder,
    repartition_small_scan,
    staged,
)
from playtally.sources.event_table import EventTable
from playtally.sources.rollup_table import RollupTable
from playtally.sources.tables import read_events
from tests.support import (
    assert_same_records,
    collect_records,
    query_duckdb_records,
    force_small_slices,
)


@pytest.fixture
def unreliable_events(spark, messy_dir):
    """Return the messy event log as a DataFrame whose tasks each fail partway through their first attempt."""

    def fail_once(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost, as the test intends")
            yield batch[len(batch) // 2 :]

    events_df = read_events(spark, messy_dir)
    return events_df.mapInArrow(fail_once, events_df.schema)


def test_intermediate_results_are_written_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_to_shared_folder(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3
    assert Path(create_scratch_folder(spark, "test").path).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_spark, "test")


def test_scan_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    parallel_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(parallel_df) is parallel_df
    assert repartition_small_scan(parallel_df.coalesce(1)).count() == 100


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_retried_tasks_write_each_row_exactly_once(
    spark, messy_dir, unreliable_events, folder
):
    event_table = EventTable(folder / "events")
    rollup_table = RollupTable(folder / "rollup", rollups.EXACT_DAILY_EVENTS)
    event_table.append(unreliable_events)
    rollup_table.add_events(unreliable_events, "all")
    assert_same_records(
        collect_records(event_table.read()),
        collect_records(read_events(spark, messy_dir)),
    )
    merged = collect_records(
        rollups.estimate_sketches(rollup_table.rollup, rollup_table.read())
    )
    assert_same_records(merged, query_duckdb_records("rollup_events_daily", messy_dir))


def test_sliced_series_is_correct_after_task_retries(
    spark, messy_dir, unreliable_events
):
    with force_small_slices(spark):
        audit_records = collect_records(economy.balance_audit(unreliable_events))
    assert_same_records(audit_records, query_duckdb_records("balance_audit", messy_dir))


def test_sliced_series_is_correct_after_shuffle_output_loss(spark, messy_dir):
    with force_small_slices(spark):
        audit_df = economy.balance_audit(read_events(spark, messy_dir))
    # Simulate executor loss. A local session has only one executor, so all shuffle output is lost.
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_records(
        collect_records(audit_df), query_duckdb_records("balance_audit", messy_dir)
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
    assert not any(path.exists() for path in files)
