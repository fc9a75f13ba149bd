"""Skew-tolerant running aggregates over ordered series.

A window partitioned by key sends all of the key's rows to one task, and a shared account or a bot can
produce a third of the log. :class:`Series` first counts rows per key. Non-skewed keys use a regular
window. Skewed keys are range-partitioned into consecutive slices of about equal size; each slice is
windowed independently and then combined with a one-row aggregate of the preceding slices. Both paths
give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.functions.numbers import all_of, as_column, zero_if_null
from playtally.session import checkpoint_to_shared_folder

SLICE_ROWS_SETTING = "spark.playtally.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000

# One row per slice is broadcast, so cap the slice count and let the slices grow instead.
MAX_SLICES = 100_000

# Above this many skewed keys, all keys are treated as skewed.
MAX_LISTED_KEYS = 10_000

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed slice by slice.

    ``within`` evaluates it over a window, ``summarize`` aggregates a whole slice given its sort key,
    ``gather`` merges the aggregates of preceding slices, and ``combine`` merges that carry-over value
    with the value computed within the slice.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    gather: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _build_running_aggregate(
    agg_func: Callable, value: Column | str, combine: Callable, up_to: int = 0
) -> RunningAggregate:
    def aggregate_over(window: WindowSpec) -> Column:
        return agg_func(value).over(
            window.rowsBetween(Window.unboundedPreceding, up_to)
        )

    return RunningAggregate(
        aggregate_over, lambda order: agg_func(value), agg_func, combine
    )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum through the current row, treating nulls as 0."""
    return _build_running_aggregate(
        F.sum, zero_if_null(value), lambda carry, current: zero_if_null(carry) + current
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value through the current row."""
    return _build_running_aggregate(F.max, value, F.greatest)


def running_max_exclusive(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value before the current row."""
    return _build_running_aggregate(F.max, value, F.greatest, up_to=-1)


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value through the current row."""
    return _build_running_aggregate(F.min, value, F.least)


def position() -> RunningAggregate:
    """Return the 1-based row number within the series."""
    return running_sum(F.lit(1))


def previous(value: Column | str) -> RunningAggregate:
    """Return the previous row's value, or null for the first row. Wrap nullable values in a struct."""
    column = as_column(value)
    return RunningAggregate(
        within=lambda window: F.lag(column).over(window),
        summarize=lambda order: F.max_by(column, order),
        gather=F.last,
        combine=lambda carry, current: F.coalesce(current, carry),
    )


def _find_skewed_keys(keys_df: DataFrame, threshold: int) -> tuple[Column, int]:
    """Return a predicate matching every key with more than ``threshold`` rows, and their total row count.

    The predicate uses one IN list per column so it can be pushed down to the file scan. It may also
    match non-skewed keys, which is harmless.
    """
    skewed_counts = (
        keys_df.groupBy(*keys_df.columns).count().filter(F.col("count") > threshold)
    )
    skewed_keys = skewed_counts.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 1)
    if len(skewed_keys) > MAX_LISTED_KEYS:
        return F.lit(True), keys_df.count()
    is_skewed = all_of(
        F.col(name).isin({key[name] for key in skewed_keys}) for name in keys_df.columns
    )
    return is_skewed, sum(key["count"] for key in skewed_keys)


def _deduplicate_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows, reusing the shuffle and sort that the series already requires."""
    window = Window.partitionBy(*keys).orderBy(*order)
    is_first = F.row_number().over(window) == F.rank().over(window)
    return rows.withColumn("_first", is_first).filter("_first").drop("_first")


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, with skewed keys split into slices."""

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        distinct: bool = False,
    ) -> Series:
        """Build series from ``rows``. Keys must not be null. Triggers a Spark job to count rows per key.

        ``sized_by`` is a cheaper DataFrame to count, such as the raw events behind ``rows``. It must
        consist of a subset of the key columns and have at least as many rows for each of their values.
        With ``distinct``, duplicate rows are dropped; no other rows may then tie in ``order``.
        """
        spark = rows.sparkSession
        rows_per_slice = int(
            spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        is_skewed, skewed_row_count = _find_skewed_keys(
            rows.select(*keys) if sized_by is None else sized_by, rows_per_slice
        )
        regular_df = rows.filter(~is_skewed)
        skewed_df = rows.filter(is_skewed)
        if distinct:
            regular_df = _deduplicate_rows(regular_df, keys, order)
            skewed_df = skewed_df.distinct()
        if skewed_row_count == 0:
            return cls(keys, order, regular_df)
        num_slices = max(
            math.ceil(skewed_row_count / rows_per_slice),
            spark.sparkContext.defaultParallelism,
        )
        sliced_df = skewed_df.repartitionByRange(
            min(num_slices, MAX_SLICES), *keys, *order
        )
        # Every job resamples the range bounds, so checkpoint the slices to keep them stable on reuse.
        return cls(
            keys,
            order,
            regular_df,
            checkpoint_to_shared_folder(
                sliced_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
            ),
        )

    def with_running(self, **aggregates: RunningAggregate) -> Series:
        """Add running aggregates as new columns, which later calls can reference."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        regular_df = self.short.withColumns(
            {name: aggregate.within(window) for name, aggregate in aggregates.items()}
        )
        sliced_df = None if self.sliced is None else self._across_slices(aggregates)
        return replace(self, short=regular_df, sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows, with the running aggregates added so far."""
        return (
            self.short
            if self.sliced is None
            else self.short.unionByName(self.sliced.drop(SLICE_COLUMN))
        )

    def _across_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        running_columns = {
            name: aggregate.combine(F.col("_carried")[name], aggregate.within(window))
            for name, aggregate in aggregates.items()
        }
        carry_df = F.broadcast(checkpoint_to_shared_folder(self._carried(aggregates)))
        joined_df = self.sliced.join(carry_df, [*self.keys, SLICE_COLUMN], "left")
        return joined_df.withColumns(running_columns).drop("_carried")

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute carry-over values from preceding slices. Only one series can cross each slice boundary."""
        order = F.struct(*self.order)
        slice_summaries = self.sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[
                aggregate.summarize(order).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_columns = [
            aggregate.gather(name).over(preceding_window).alias(name)
            for name, aggregate in aggregates.items()
        ]
        return (
            slice_summaries.withColumns(
                {
                    "_carried": F.struct(*carry_columns),
                    "_continues": F.row_number().over(slice_window) > 1,
                }
            )
            .filter("_continues")
            .select(*self.keys, SLICE_COLUMN, "_carried")
        )
