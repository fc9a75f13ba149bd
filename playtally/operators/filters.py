"""Dashboard filters, applied to the event log before any report is computed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.events import is_session_start, variant_of
from playtally.functions.numbers import all_of, zero_if_null
from playtally.operators.joins import events_of
from playtally.operators.players import get_installs, outcomes, is_payer, is_retained
from playtally.schema import PLAYER_KEYS


def _build_isin_filter(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(*values) if values else F.lit(True)


@dataclass(frozen=True)
class EventFilter:
    """Filter criteria for events. Empty criteria match all rows.

    Dates are inclusive. ``variants`` maps test names to the variant on the event itself, while
    ``sources`` matches the player's install source, even if the install event is filtered out.
    """

    runs: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None
    platforms: Sequence[str] = ()
    countries: Sequence[str] = ()
    variants: Mapping[str, str] = field(default_factory=dict)
    sources: Sequence[str] = ()

    def months(self) -> tuple[int, int]:
        """Return the first and last month of the date range as YYYYMM integers, such as 202403."""
        first_month = (
            self.first_date.year * 100 + self.first_date.month
            if self.first_date
            else -(2**31)
        )
        return first_month, (
            self.last_date.year * 100 + self.last_date.month
            if self.last_date
            else 2**31 - 1
        )

    def keeps_event(self) -> Column:
        """Return the row-level predicate, which can be pushed down to the file scan."""
        conditions = [
            _build_isin_filter("run_id", self.runs),
            _build_isin_filter("platform", self.platforms),
            _build_isin_filter("country", self.countries),
        ]
        if self.first_date:
            conditions.append(F.col("event_date") >= self.first_date)
        if self.last_date:
            conditions.append(F.col("event_date") <= self.last_date)
        return all_of(conditions)

    def keeps_variants(self) -> Column:
        """Return the predicate on ``ab_tests``."""
        return all_of(
            variant_of(test) == variant for test, variant in self.variants.items()
        )

    def keeps_player(self) -> Column:
        """Return the predicate on the player's ``install_source``."""
        return _build_isin_filter("install_source", self.sources)

    def apply(
        self, events: DataFrame, all_events: DataFrame | None = None
    ) -> DataFrame:
        """Return the matching events. If ``events`` is prefiltered, pass ``all_events`` to look up installs."""
        filtered_events = events.filter(self.keeps_event() & self.keeps_variants())
        if not self.sources:
            return filtered_events
        run_events = (events if all_events is None else all_events).filter(
            _build_isin_filter("run_id", self.runs)
        )
        return events_of(
            filtered_events, get_installs(run_events).filter(self.keeps_player())
        )


def compute_kpis_by_filter(
    events: DataFrame, filters: Mapping[str, EventFilter]
) -> DataFrame:
    """Compute event, session, player, payer and revenue totals per named filter, including duplicates.

    All filters share one pass: each player's rows are pre-aggregated by the row-level predicates
    they match, and the variant and source predicates are evaluated only on those aggregates.
    """
    match_flags = [
        event_filter.keeps_event().alias(f"meets_{n}")
        for n, event_filter in enumerate(filters.values())
    ]
    matched_names = [
        F.when(
            F.col(f"meets_{n}")
            & event_filter.keeps_variants()
            & event_filter.keeps_player(),
            name,
        )
        for n, (name, event_filter) in enumerate(filters.items())
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("events", "sessions", "purchases", "spend")
    ]
    kpis = (
        events.groupBy(*PLAYER_KEYS, "ab_tests", *match_flags)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_session_start()).alias("sessions"),
            *outcomes(),
        )
        .join(get_installs(events), list(PLAYER_KEYS), "left")
        .withColumn("filter_name", F.explode(F.array_compact(F.array(*matched_names))))
        .groupBy("filter_name", *PLAYER_KEYS)
        .agg(*sum_exprs, F.max("last_age").alias("last_age"))
        .groupBy("filter_name")
        .agg(
            F.sum("events").alias("events"),
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("players"),
            F.count_if(is_payer()).alias("payers"),
            F.count_if(is_retained(7)).alias("d7_players"),
            F.sum("spend").cast("double").alias("revenue"),
        )
    )
    filter_names = events.sparkSession.tvf.explode(F.lit(list(filters))).toDF(
        "filter_name"
    )
    return filter_names.join(kpis, "filter_name", "left").withColumns(
        {name: zero_if_null(name) for name in kpis.columns[1:]}
    )
