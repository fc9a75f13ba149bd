"""Ratios, exact rounding and conditional aggregates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def false_if_null(condition: Column) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Divide integers or decimals and round half up, returning null if the denominator is zero.

    Regular division rounds its own result, which can cause double-rounding errors. Truncating
    the quotient to one extra digit with integer division avoids them.
    """
    divisor = as_column(denominator)
    scaled = as_column(numerator).cast("decimal(28,6)") * 10 ** (digits + 1)
    truncated = F.call_function("div", scaled, F.when(divisor != 0, divisor))
    return F.round(truncated, -1) / float(10 ** (digits + 1))


def percent(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up."""
    return rounded_ratio(as_column(part) * 100, total, digits)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over matching rows, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def count_users_if(condition: Column) -> Column:
    """Count distinct user ids over matching rows."""
    return F.count_distinct(F.when(condition, F.col("user_id")))


def cast_to_doubles(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts exact decimal totals to doubles for report output."""
    return {name: F.col(name).cast("double") for name in names}


def snap_to_zero(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces floating-point cancellation residuals with 0."""
    return {
        name: F.when(F.abs(name) < FLOAT_TOLERANCE, 0.0).otherwise(F.col(name))
        for name in names
    }
