"""Event log transformations shared across reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_purchase, is_session_start
from playtally.operators.series import Series
from playtally.schema import EVENT_KEY, PLAYER_KEYS, TIME_ORDER


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event with ``run_id``, ``event_id`` and ``columns``.

    Duplicates are identical in every column, so a distinct over the narrow projection removes
    them. Duplicates within the same partition are dropped before the shuffle.
    """
    return events.select(*EVENT_KEY, *columns).distinct()


def preaggregate_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate each player's events by ``keys``, with the event count in ``rows``.

    ``keys`` must produce an ``event_name`` column. Aggregated rows have the maximum event date and days
    since install, and a null ID, timestamp and payload. Only purchases and potential first sessions keep
    their detail, so player, install and revenue reports give the same results on this much smaller log.
    """
    needs_detail = is_purchase() | is_session_start() & payload.may_contain_true()
    detail_columns = [
        F.when(needs_detail, F.col(name)).alias(name)
        for name in (*TIME_ORDER, "event_properties")
    ]
    max_aggs = [
        F.max(name).alias(name) for name in ("event_date", "days_since_install")
    ]
    event_counts = events.groupBy(
        *PLAYER_KEYS, "cohort_date", *keys, *detail_columns
    ).agg(F.count("*").alias("rows"), *max_aggs)
    unit_counts = F.array_repeat(F.lit(1).cast("bigint"), F.col("rows").cast("int"))
    return event_counts.withColumn(
        "rows", F.explode(F.when(is_purchase(), unit_counts).otherwise(F.array("rows")))
    )


def build_event_series(
    events: DataFrame,
    fields: Mapping[str, payload.FieldType],
    columns: Sequence[str] = (),
    required: Sequence[str] = (),
    keys: Sequence[str] = PLAYER_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> Series:
    """Build an ordered, deduplicated event series per player, with payload ``fields`` and ``columns``.

    Events are dropped if any ``required`` field is null after parsing.
    """
    parsed_events = payload.with_payload_fields(events, **fields).dropna(
        subset=list(required)
    )
    output_columns = dict.fromkeys(["event_id", *keys, *order, *fields, *columns])
    return Series.of(
        parsed_events.select(*output_columns),
        keys,
        order,
        sized_by=events.select(*PLAYER_KEYS),
        distinct=True,
    )


def runs(events: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` values in ``events``."""
    return events.select("run_id").distinct()


def get_run_end_dates(events: DataFrame) -> DataFrame:
    """Return each run's latest event date, across all event types, as ``run_end``."""
    return events.groupBy("run_id").agg(F.max("event_date").alias("run_end"))
