"""Row-level predicates and derived columns for events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.json_values import parse_object, text_value
from playtally.schema import build_struct


def named(*names: str) -> Column:
    """Return whether ``event_name`` is one of ``names``."""
    return F.col("event_name").isin(*names)


def is_session_start() -> Column:
    """Return whether the event is a session start."""
    return named("session_start")


def is_purchase() -> Column:
    """Return whether the event is a completed in-app purchase."""
    return named("iap_purchase")


def is_first_session() -> Column:
    """Return whether the event starts a session that the client flagged as the player's first."""
    return payload.payload_flag("is_first_session", is_session_start())


def reported_traffic_source() -> Column:
    """Return a first session's traffic source (empty if missing or invalid), or null for other events."""
    return F.when(
        is_first_session(), payload.field("install_source", payload.TEXT_OR_EMPTY)
    )


def session_age() -> Column:
    """Return ``days_since_install`` for session starts, or null for other events."""
    return F.when(is_session_start(), F.col("days_since_install"))


def revenue() -> Column:
    """Return the event's revenue in USD: the price for a purchase with a valid price, otherwise 0."""
    return payload.field("price_usd", payload.MONEY_OR_ZERO, is_purchase())


def event_month() -> Column:
    """Return the month of ``event_date`` as a YYYYMM integer, such as 202403."""
    return F.year("event_date") * 100 + F.month("event_date")


def variant_of(test_name: str) -> Column:
    """Return the event's variant for an experiment in ``ab_tests``, or null unless it is a non-empty string."""
    parsed = parse_object(
        F.col("ab_tests"), build_struct(**{test_name: payload.TEXT.parsed_as})
    )
    return F.nullif(text_value(parsed[test_name]), F.lit(""))
