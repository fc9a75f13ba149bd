"""Incrementally mergeable rollups of the event log, and queries over them.

Distinct counts are not additive, so a rollup stores them either as bounded-size sketches or as
exact counts, for which its table tracks the IDs already counted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import event_month, is_purchase, named, revenue
from playtally.functions.hashing import distinct_sketch, merged_distinct_estimate
from playtally.functions.numbers import cast_to_doubles, sum_if
from playtally.operators.audience import AUDIENCE_WINDOW_DAYS
from playtally.schema import PLAYER_KEYS, TIME_ORDER


@dataclass(frozen=True)
class MergeableAggregate:
    """Functions to build a partial aggregate from events and to merge partial aggregates."""

    build: Callable[[str], Column]
    merge: Callable[[str], Column]


SUM_AGGREGATE = MergeableAggregate(F.sum, F.sum)
MAX_AGGREGATE = MergeableAggregate(F.max, F.max)
SKETCH_AGGREGATE = MergeableAggregate(distinct_sketch, F.hll_union_agg)


@dataclass(frozen=True)
class Rollup:
    """The definition of a rollup.

    A rollup reads ``columns`` from the events, filtered by ``event_names`` if given. ``prepare`` is a
    row-wise transform that produces the partition and key columns, plus one column per entry in
    ``states`` and ``exact_distinct``. Exact distinct counts require ``event_date`` in ``keys``.
    """

    name: str
    columns: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str]
    keys: Sequence[str]
    states: Mapping[str, MergeableAggregate]
    exact_distinct: Sequence[str] = ()
    event_names: Sequence[str] = ()

    @property
    def group(self) -> list[str]:
        """The grouping columns that uniquely identify a rollup row."""
        return [*self.partition_by, *self.keys]

    def needed(self, events: DataFrame) -> DataFrame:
        """Select the event rows and columns that the rollup depends on."""
        filtered_events = (
            events.filter(named(*self.event_names)) if self.event_names else events
        )
        return filtered_events.select(
            *dict.fromkeys([*PLAYER_KEYS, "event_name", *self.keys, *self.columns])
        )

    def inputs(self, events: DataFrame) -> DataFrame:
        """Prepare the unaggregated input rows. Also supports streaming DataFrames."""
        return self.prepare(self.needed(events)).select(
            *self.group, *self.states, *self.exact_distinct
        )

    def summarize(self, input_df: DataFrame) -> DataFrame:
        """Compute partial aggregates per group and combination of ``exact_distinct`` values, if any."""
        agg_exprs = [
            aggregate.build(name).alias(name) for name, aggregate in self.states.items()
        ]
        return input_df.groupBy(*self.group, *self.exact_distinct).agg(*agg_exprs)

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates, in any order. Equivalent to aggregating all their inputs at once."""
        return partials.groupBy(*self.group, *self.exact_distinct).agg(
            *self._merged_states(partials)
        )

    def count(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group, with exact distinct counts."""
        distinct_counts = [
            F.count_distinct(name).alias(name) for name in self.exact_distinct
        ]
        return partials.groupBy(*self.group).agg(
            *self._merged_states(partials), *distinct_counts
        )

    def _merged_states(self, partials: DataFrame) -> list[Column]:
        schema = partials.schema
        return [
            aggregate.merge(name).cast(schema[name].dataType).alias(name)
            for name, aggregate in self.states.items()
        ]


USER_BUCKETS = 16

_RUN_MONTH_KEYS = ("run_id", "event_month")
_EVENT_KEYS = ("event_date", "event_name", "platform", "country")
_PAYMENT_KEYS = ("event_date", "platform", "country")
_RETENTION_DAYS = {"users_d1": 1, "users_d7": 7, "users_d30": 30}


def _prepare_event_counts(events: DataFrame) -> DataFrame:
    return events.withColumns({"event_month": event_month(), "event_count": F.lit(1)})


def _prepare_daily_events(events: DataFrame) -> DataFrame:
    column_renames = {"user_id": "unique_users", "session_id": "unique_sessions"}
    return _prepare_event_counts(events).withColumnsRenamed(column_renames)


def _prepare_daily_audience(sessions: DataFrame) -> DataFrame:
    prepared_sessions = sessions.withColumns(
        {"event_month": event_month(), "sessions": F.lit(1)}
    )
    return prepared_sessions.withColumnRenamed("user_id", "users")


def _prepare_cohort_returns(sessions: DataFrame) -> DataFrame:
    user_id = F.col("user_id")
    days_since_install = F.col("days_since_install")
    retained_users = {
        name: F.when(days_since_install >= day, user_id)
        for name, day in _RETENTION_DAYS.items()
    }
    return sessions.withColumns(
        {"sessions": F.lit(1), "users_d0": user_id, **retained_users}
    )


def _prepare_daily_payments(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {
            "event_month": event_month(),
            "attempts": F.lit(1),
            "purchases": is_purchase().cast("int"),
            "revenue_usd": revenue(),
            "attempting_users": F.col("user_id"),
            "paying_users": F.when(is_purchase(), F.col("user_id")),
        }
    )


def _prepare_player_state(snapshots: DataFrame) -> DataFrame:
    fields = dict.fromkeys(
        ("gold_balance", "gems_balance", "team_power", "arena_rating"), payload.INTEGER
    )
    fields["guild_id"] = payload.TEXT
    parsed = payload.with_payload_fields(
        snapshots, **fields, heroes_by_rarity=payload.integer_member("legendary")
    )
    legendary_heroes = F.col("heroes_by_rarity").alias("legendary_heroes")
    # Structs compare field by field, so the max struct holds all fields of the latest snapshot.
    state = F.struct(
        *TIME_ORDER, "player_level", "vip_level", *fields, legendary_heroes
    )
    return parsed.withColumns(
        {
            "state": state,
            "user_bucket": F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)),
        }
    )


EVENT_COUNTS = Rollup(
    name="event_counts",
    columns=(),
    prepare=_prepare_event_counts,
    partition_by=_RUN_MONTH_KEYS,
    keys=("event_date", "event_name"),
    states={"event_count": SUM_AGGREGATE},
)
EXACT_DAILY_EVENTS = Rollup(
    name="exact_daily_events",
    columns=("session_id",),
    prepare=_prepare_daily_events,
    partition_by=_RUN_MONTH_KEYS,
    keys=_EVENT_KEYS,
    states={"event_count": SUM_AGGREGATE},
    exact_distinct=("unique_users", "unique_sessions"),
)
SKETCHED_DAILY_EVENTS = Rollup(
    name="daily_events",
    columns=("session_id",),
    prepare=_prepare_daily_events,
    partition_by=_RUN_MONTH_KEYS,
    keys=_EVENT_KEYS,
    states={
        "event_count": SUM_AGGREGATE,
        "unique_users": SKETCH_AGGREGATE,
        "unique_sessions": SKETCH_AGGREGATE,
    },
)
DAILY_AUDIENCE = Rollup(
    name="daily_audience",
    event_names=("session_start",),
    columns=(),
    prepare=_prepare_daily_audience,
    partition_by=_RUN_MONTH_KEYS,
    keys=("platform", "event_date"),
    states={"sessions": SUM_AGGREGATE, "users": SKETCH_AGGREGATE},
)
COHORT_RETURNS = Rollup(
    name="cohort_returns",
    event_names=("session_start",),
    columns=("days_since_install",),
    prepare=_prepare_cohort_returns,
    partition_by=("run_id",),
    keys=("cohort_date", "platform"),
    states={
        "sessions": SUM_AGGREGATE,
        "users_d0": SKETCH_AGGREGATE,
        **dict.fromkeys(_RETENTION_DAYS, SKETCH_AGGREGATE),
    },
)
DAILY_PAYMENTS = Rollup(
    name="daily_payments",
    event_names=("iap_initiated", "iap_failed", "iap_purchase"),
    columns=("event_properties",),
    prepare=_prepare_daily_payments,
    partition_by=_RUN_MONTH_KEYS,
    keys=_PAYMENT_KEYS,
    states={
        "attempts": SUM_AGGREGATE,
        "purchases": SUM_AGGREGATE,
        "revenue_usd": SUM_AGGREGATE,
    },
    exact_distinct=("attempting_users", "paying_users"),
)
PLAYER_STATE = Rollup(
    name="player_state",
    event_names=("player_state_snapshot",),
    columns=(*TIME_ORDER, "player_level", "vip_level", "event_properties"),
    prepare=_prepare_player_state,
    partition_by=("run_id", "user_bucket"),
    keys=("user_id",),
    states={"state": MAX_AGGREGATE},
)
ROLLUPS = {
    rollup.name: rollup
    for rollup in (
        EVENT_COUNTS,
        EXACT_DAILY_EVENTS,
        SKETCHED_DAILY_EVENTS,
        DAILY_AUDIENCE,
        COHORT_RETURNS,
        DAILY_PAYMENTS,
        PLAYER_STATE,
    )
}


def estimate_sketches(rollup: Rollup, rollup_df: DataFrame) -> DataFrame:
    """Replace each sketch column in a rollup with its distinct count estimate."""
    metric_columns = [
        (
            F.hll_sketch_estimate(name).alias(name)
            if aggregate is SKETCH_AGGREGATE
            else F.col(name)
        )
        for name, aggregate in rollup.states.items()
    ]
    return rollup_df.select(
        "run_id", *rollup.keys, *metric_columns, *rollup.exact_distinct
    )


def compute_payment_stats(rollup_df: DataFrame) -> DataFrame:
    """Return metrics for all payment events and for completed purchases from ``DAILY_PAYMENTS``."""
    count_columns = ("attempts", "attempting_users", "purchases", "paying_users")
    return rollup_df.select(
        "run_id", *_PAYMENT_KEYS, *count_columns, "revenue_usd"
    ).withColumns(cast_to_doubles("revenue_usd"))


def get_latest_player_states(rollup_df: DataFrame) -> DataFrame:
    """Flatten each player's latest snapshot from ``PLAYER_STATE`` into columns."""
    flattened = rollup_df.select(*PLAYER_KEYS, "state.*")
    return flattened.select(
        *PLAYER_KEYS, "event_id", *flattened.drop(*PLAYER_KEYS, "event_id").columns
    )


def compute_monthly_totals(rollup_df: DataFrame) -> DataFrame:
    """Aggregate ``SKETCHED_DAILY_EVENTS`` by month and event, merging sketches for distinct counts."""
    return rollup_df.groupBy(*_RUN_MONTH_KEYS, "event_name").agg(
        F.sum("event_count").alias("event_count"),
        F.size(F.collect_set("event_date")).cast("bigint").alias("active_days"),
        merged_distinct_estimate("unique_users").alias("unique_users"),
        merged_distinct_estimate("unique_sessions").alias("unique_sessions"),
    )


def estimate_rolling_active_users(rollup_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per platform from ``DAILY_AUDIENCE``."""
    days_ago = F.col("days_ago")
    window_estimates = [
        merged_distinct_estimate(F.when(days_ago < days, F.col("users"))).alias(name)
        for name, days in AUDIENCE_WINDOW_DAYS.items()
    ]
    day_offsets = F.sequence(F.lit(0), F.lit(max(AUDIENCE_WINDOW_DAYS.values()) - 1))
    return (
        rollup_df.withColumn("days_ago", F.explode(day_offsets))
        .groupBy(
            "run_id", "platform", F.date_add("event_date", days_ago).alias("event_date")
        )
        .agg(sum_if(days_ago == 0, "sessions").alias("sessions"), *window_estimates)
        .filter(F.col("sessions") > 0)
    )
