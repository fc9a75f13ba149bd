"""Typed access to the JSON payload in ``event_properties``.

A field is *unreadable* if it is absent, null or of another type, or if the payload is not a JSON
object. Numbers and booleans in quotes are read. The plain types below give null for an unreadable
field, and the ``_OR_`` types give a default.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, VariantType

from playtally.functions.json_values import (
    with_pushdown_barrier,
    parse_with_sentinel,
    text_value,
    extract_complete_object,
)
from playtally.schema import build_struct

# Money is summed as decimals, so totals do not depend on the order in which rows are added.
DOLLARS = DecimalType(18, 6)


@dataclass(frozen=True)
class FieldType:
    """What the JSON parser should hand over for a field, and how that becomes a typed value."""

    parsed_as: DataType
    convert: Callable[[Column], Column]

    def with_default(self, default: object) -> FieldType:
        """The same type, with ``default`` in place of unreadable values."""
        return FieldType(
            self.parsed_as, lambda raw: F.coalesce(self.convert(raw), F.lit(default))
        )


def _parse_text_list(value: Column) -> Column:
    return F.array_compact(F.transform(value.try_cast("array<variant>"), text_value))


def integer_member(name: str) -> FieldType:
    """The type of an object field of which only the integer member ``name`` is wanted."""
    return FieldType(
        build_struct(**{name: StringType()}), lambda raw: raw[name].try_cast("bigint")
    )


TEXT = FieldType(VariantType(), text_value)
TEXT_LIST = FieldType(VariantType(), _parse_text_list)
INTEGER = FieldType(StringType(), lambda raw: raw.try_cast("bigint"))
MONEY = FieldType(StringType(), lambda raw: raw.try_cast(DOLLARS.simpleString()))
FLAG = FieldType(
    StringType(), lambda raw: F.when(raw.isin("true", "false"), raw == "true")
)

TEXT_OR_EMPTY = TEXT.with_default("")
INTEGER_OR_ZERO = INTEGER.with_default(0)
MONEY_OR_ZERO = MONEY.with_default(0)
FLAG_OR_FALSE = FieldType(StringType(), lambda raw: raw.eqNullSafe("true"))


def _parse_payload(fields: dict[str, FieldType], only: Column | None) -> Column:
    schema = build_struct(**{name: kind.parsed_as for name, kind in fields.items()})
    text = F.col("event_properties")
    return parse_with_sentinel(text if only is None else F.when(only, text), schema)


def field(name: str, kind: FieldType, only: Column | None = None) -> Column:
    """One payload field as an expression. For several fields, and for ``only``, see :func:`with_fields`."""
    return kind.convert(
        extract_complete_object(_parse_payload({name: kind}, only))[name]
    )


def may_contain_true() -> Column:
    """A cheap test that fails only if no field can be true, not even one spelled with escapes."""
    text = F.col("event_properties")
    return text.contains("true") | text.contains("\\u")


def payload_flag(name: str, only: Column | None = None) -> Column:
    """Whether a payload field is true. Most payloads in which it is not are never parsed."""
    return field(
        name,
        FLAG_OR_FALSE,
        may_contain_true() if only is None else only & may_contain_true(),
    )


def with_payload_fields(
    events: DataFrame, only: Column | None = None, /, **fields: FieldType
) -> DataFrame:
    """Add a column for each named payload field, parsing every payload a single time.

    If ``only`` is given, rows that fail it are not parsed and their fields count as unreadable.
    """
    parsed = _parse_payload(fields, only)
    typed = {
        name: kind.convert(extract_complete_object(F.col("_payload"))[name])
        for name, kind in fields.items()
    }
    return (
        events.withColumn("_payload", with_pushdown_barrier(parsed))
        .withColumns(typed)
        .drop("_payload")
    )
