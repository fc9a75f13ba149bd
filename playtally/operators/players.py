"""Player-level aggregation, the first step of most reports.

Aggregating to one row per player first lets map-side partial aggregation reduce high-volume
accounts, and turns several conditional distinct counts into plain counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import (
    is_purchase,
    is_session_start,
    named,
    revenue,
    session_age,
)
from playtally.functions.numbers import false_if_null
from playtally.schema import PLAYER_KEYS, TIME_ORDER

INSTALL_COLUMNS = ("cohort_date", "install_source")


def outcomes() -> list[Column]:
    """Return player aggregates: ``last_age`` (days from install to last session), ``purchases``, ``spend``.

    Purchases and spend include duplicate events.
    """
    return [
        F.max(session_age()).alias("last_age"),
        F.count_if(is_purchase()).alias("purchases"),
        F.sum(revenue()).alias("spend"),
    ]


def is_retained(day: int) -> Column:
    """Return whether a player had a session at least ``day`` days after install. Requires :func:`outcomes`."""
    return false_if_null(F.col("last_age") >= day)


def is_payer() -> Column:
    """Return whether a player made a purchase, regardless of price. Requires :func:`outcomes`."""
    return F.col("purchases") > 0


def get_all_players(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return every player with any event, with their :func:`outcomes` and ``extra_aggregates``."""
    return events.groupBy(*PLAYER_KEYS).agg(*outcomes(), *extra_aggregates)


def with_install_claim(
    events: DataFrame, columns: Sequence[str] = INSTALL_COLUMNS
) -> DataFrame:
    """Add an ``install`` struct of time, ID and ``columns`` to first-session events, null on other rows.

    Reinstalls are also flagged as first sessions. A player's earliest one is their original install.
    """
    parsed = payload.with_payload_fields(
        events,
        is_session_start() & payload.may_contain_true(),
        is_first_session=payload.FLAG_OR_FALSE,
        install_source=payload.TEXT_OR_EMPTY,
    )
    install_candidate = F.when(
        F.col("is_first_session"), F.struct(*TIME_ORDER, *columns)
    )
    # Finding the earliest install requires a sort, so null out already parsed payloads to sort less data.
    unparsed_payload = F.when(~is_session_start(), F.col("event_properties"))
    return parsed.withColumns(
        {"install": install_candidate, "event_properties": unparsed_payload}
    )


def _aggregate_installs(
    install_candidates: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        install_candidates.groupBy(*PLAYER_KEYS)
        .agg(F.min("install").alias("install"), *aggregates)
        .filter(F.col("install").isNotNull())
        .withColumns({name: F.col("install")[name] for name in columns})
        .drop("install")
    )


def get_installs(
    events: DataFrame, columns: Sequence[str] = INSTALL_COLUMNS
) -> DataFrame:
    """Return players with a logged install, with ``columns`` from that session start event."""
    install_candidates = with_install_claim(events.filter(is_session_start()), columns)
    return _aggregate_installs(install_candidates.filter("is_first_session"), columns)


def get_installed_players(
    events: DataFrame,
    columns: Sequence[str] = INSTALL_COLUMNS,
    flag_events: Sequence[str] = (),
) -> DataFrame:
    """Return players with a logged install, with the install's ``columns`` and their :func:`outcomes`.

    Only session events carry a traffic source, so this is how purchases are attributed to a source.
    Each name in ``flag_events`` adds a boolean column indicating whether the player has that event.
    """
    relevant_events = events.filter(
        named("session_start", "iap_purchase", *flag_events)
    )
    flags = [F.bool_or(named(name)).alias(name) for name in flag_events]
    return _aggregate_installs(
        with_install_claim(relevant_events, columns), columns, *outcomes(), *flags
    )
