"""Chi-square checks that experiment groups are balanced, to run before interpreting effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.distributions import chi_square_p_value, chi_square_term
from playtally.functions.numbers import zero_if_null, safe_divide
from playtally.operators.experiments.groups import (
    VARIANT_KEYS,
    TEST,
    explode_ab_tests,
    get_player_variants,
)
from playtally.operators.players import get_installed_players, get_installs, is_payer
from playtally.schema import PLAYER_KEYS

CONTINGENCY_TABLE_KEYS = (*TEST, "attribute")


def count_users_per_variant(events: DataFrame) -> DataFrame:
    """Count the ``users`` in each variant, with every player in one variant per test."""
    return (
        get_player_variants(events)
        .groupBy(*VARIANT_KEYS)
        .agg(F.count("*").alias("users"))
    )


def compute_enrolment(events: DataFrame) -> DataFrame:
    """Count the players enrolled in each variant, based only on their first session.

    The treatment cannot affect these counts, so an uneven ``share`` is due to the assignment.
    """
    return (
        explode_ab_tests(
            get_installs(events, ["ab_tests"]).groupBy("run_id", "ab_tests").count()
        )
        .groupBy(*VARIANT_KEYS)
        .agg(F.sum("count").alias("users"))
        .withColumn(
            "share",
            safe_divide("users", F.sum("users").over(Window.partitionBy(*TEST))),
        )
    )


def check_sample_ratio(
    variant_sizes: DataFrame, ab_variants: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Test the output of :func:`count_users_per_variant` against the configured traffic split.

    A sample ratio mismatch (SRM) means that assignment or logging is broken. A test with a single
    variant or a non-positive weight cannot be evaluated and gets null results.
    """
    variant_weights = ab_variants.select("test_name", "variant", "weight")
    observed_counts = (
        variant_sizes.join(variant_weights, ["test_name", "variant"], "left_semi")
        .groupBy(*TEST)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("variant", "users"))).alias(
                "sizes"
            )
        )
    )
    test_window = Window.partitionBy(*TEST)
    dof = F.count("*").over(test_window) - 1
    share = safe_divide("weight", F.sum("weight").over(test_window))
    expected = F.when(
        (dof > 0) & (F.min("weight").over(test_window) > 0),
        F.sum("users").over(test_window) * share,
    )
    term = chi_square_term(F.col("users"), F.col("expected_users"))
    return (
        observed_counts.join(variant_weights, "test_name")
        .withColumn("users", zero_if_null(F.col("sizes")[F.col("variant")]))
        .select(
            *VARIANT_KEYS, "users", expected.alias("expected_users"), dof.alias("dof")
        )
        .withColumn("chi_square", F.sum(term).over(test_window))
        .withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.col("dof")))
        .withColumn("mismatch", F.col("p_value") <= alpha)
        .drop("dof")
    )


def cross_tables(events: DataFrame) -> DataFrame:
    """Count each variant's installed players by platform, country, source and conversion status.

    ``share`` is the fraction of the variant's players with that attribute value.
    """
    attributes = get_installed_players(
        events, ["platform", "country", "install_source"]
    ).withColumns(
        {"source": F.col("install_source"), "converted": is_payer().cast("string")}
    )
    variant_window = Window.partitionBy(*CONTINGENCY_TABLE_KEYS, "variant")
    return (
        get_player_variants(events)
        .join(attributes, list(PLAYER_KEYS))
        .unpivot(
            list(VARIANT_KEYS),
            ["platform", "country", "source", "converted"],
            "attribute",
            "value",
        )
        .groupBy(*CONTINGENCY_TABLE_KEYS, "variant", "value")
        .agg(F.count("*").alias("users"))
        .withColumn("share", safe_divide("users", F.sum("users").over(variant_window)))
    )


def run_independence_tests(cells: DataFrame) -> DataFrame:
    """Run Pearson's test of independence on each table from :func:`cross_tables`.

    An empty cell contributes its expected count to the statistic. These sum to the total minus the
    expected counts of the non-empty cells, so empty cells never need to be materialized.
    """

    def total_by(*columns: str):
        return (
            F.sum("users")
            .over(Window.partitionBy(*CONTINGENCY_TABLE_KEYS, *columns))
            .cast("decimal(14,0)")
        )

    cells_with_margins = cells.withColumns(
        {"total": total_by(), "margins": total_by("variant") * total_by("value")}
    )
    total = F.max("total")
    nonempty_contribution = F.sum(
        chi_square_term(F.col("users"), safe_divide("margins", "total"))
    )
    empty_contribution = safe_divide(total * total - F.sum("margins"), total)
    dof = (F.count_distinct("variant") - 1) * (F.count_distinct("value") - 1)
    return (
        cells_with_margins.groupBy(*CONTINGENCY_TABLE_KEYS)
        .agg(
            F.sum("users").alias("users"),
            dof.cast("int").alias("dof"),
            F.when(dof > 0, nonempty_contribution + empty_contribution).alias(
                "chi_square"
            ),
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.col("dof")))
    )
