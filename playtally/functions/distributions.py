"""Tail probabilities for significance tests.

Spark SQL has no special functions, so these expressions call Apache Commons Math, which ships
with Spark. This avoids the need for a Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# P-values below this threshold are numerically unreliable and are reported as 0.
MIN_P_VALUE = 1e-9

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _tail_probability(
    class_name: str, method_name: str, is_defined: Column, *args: Column
) -> Column:
    p_value = F.java_method(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"),
        F.lit(method_name),
        *[arg.cast("double") for arg in args],
    ).cast("double")
    return F.when(is_defined, F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))


def chi_square_term(observed: Column, expected: Column) -> Column:
    """Return one cell's contribution to Pearson's chi-square statistic, or null if ``expected`` is zero."""
    return F.try_divide((observed - expected) ** 2, expected)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or null if ``dof`` is not positive."""
    is_defined = statistic.isNotNull() & (dof > 0)
    return _tail_probability(
        "Gamma", "regularizedGammaQ", is_defined, dof / 2, statistic / 2
    )


def t_test_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-tailed p-value from Student's t distribution, or null if ``dof`` is not positive."""
    is_defined = statistic.isNotNull() & (dof > 0)
    x = dof / (dof + statistic**2)
    return _tail_probability(
        "Beta", "regularizedBeta", is_defined, x, dof / 2, F.lit(0.5)
    )
