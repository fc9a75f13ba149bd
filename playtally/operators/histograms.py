"""Reading cumulative figures off counts per level, which are far fewer than the players counted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import safe_divide
from playtally.operators.series import Series, running_sum
from playtally.session import checkpoint_to_shared_folder


def compute_reverse_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], level: str, lowest: Column
) -> DataFrame:
    """From the ``players`` who got exactly to each ``level``, those who ``reached`` it or went beyond.

    Every level from ``lowest`` on gets a row. ``is_listed`` marks those that the histogram had.
    """
    downwards = Window.partitionBy(*keys).orderBy(F.desc(level))
    levels = F.sequence(
        F.col(level), F.coalesce(F.lead(level).over(downwards) + 1, lowest)
    )
    return (
        histogram.filter(F.col(level) >= lowest)
        .withColumns(
            {
                "reached": F.sum("players").over(downwards),
                "levels": levels,
                "listed": F.col(level),
            }
        )
        .withColumn(level, F.explode("levels"))
        .withColumn("is_listed", F.col(level) == F.col("listed"))
        .drop("players", "levels", "listed")
    )


def summarize_distribution(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Per group: its ``players``, their ``mean``, and the least values with so many percent at or below.

    The percentiles are exact, yet no group is gathered in one task. This runs a counting job.
    """
    histogram = checkpoint_to_shared_folder(rows.groupBy(*keys, value).count())
    total = F.sum(F.col(value).cast("decimal(19,0)") * F.col("count"))
    groups = histogram.groupBy(*keys).agg(
        F.sum("count").alias("players"),
        safe_divide(total, F.sum("count")).alias("mean"),
    )
    ranked = (
        Series.of(histogram, keys, [value])
        .with_running(so_far=running_sum("count"))
        .rows()
    )
    least = [
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("players") * percent, F.col(value))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.join(groups, list(keys)).groupBy(*keys, "players", "mean").agg(*least)
