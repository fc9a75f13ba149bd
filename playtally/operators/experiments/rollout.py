"""Rollout recommendations based on experiment statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null, safe_divide
from playtally.operators.experiments.balance import check_sample_ratio
from playtally.operators.experiments.effects import (
    Z_INTERVAL,
    compute_exposure_moments,
    compute_significance,
)
from playtally.operators.experiments.groups import CONTROL, VARIANT_KEYS, TEST
from playtally.session import checkpoint_to_shared_folder

# Weight of each metric's relative lift in a variant's score.
METRIC_WEIGHTS = {"d1": 0.15, "d7": 0.30, "conversion": 0.15, "revenue": 0.40}

# Prior standard deviation of the relative lift. Noisier estimates shrink toward 0.
PLAUSIBLE_LIFT = 0.10

# Stricter than a readout's 5%, which would reject one in twenty valid experiments.
SAMPLE_RATIO_MISMATCH_ALPHA = 0.001


def _score_variants(
    test_results: DataFrame, weights: Mapping[str, float], alpha: float
) -> DataFrame:
    """Return each variant's lifts, their weighted ``score``, and the metrics it improved or harmed."""
    lift = safe_divide("diff", "control_mean")
    lift_std_error = safe_divide(
        (F.col("ci_high") - F.col("diff")) / Z_INTERVAL, "control_mean"
    )
    shrunk_lift = zero_if_null(
        lift * PLAUSIBLE_LIFT**2 / (PLAUSIBLE_LIFT**2 + lift_std_error**2)
    )
    weight = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))[
        F.col("metric")
    ]
    num_comparisons = F.count("*").over(Window.partitionBy(*TEST))

    def list_significant_metrics(direction: int):
        is_significant_change = F.col("significant") & (F.signum("diff") == direction)
        return F.concat_ws(
            ", ",
            F.sort_array(
                F.collect_list(F.when(is_significant_change, F.col("metric")))
            ),
        )

    return (
        test_results.filter(F.col("metric").isin(*weights))
        .withColumn("significant", F.col("p_value") * num_comparisons <= alpha)
        .groupBy(*VARIANT_KEYS)
        .agg(
            F.sum(weight * shrunk_lift).alias("score"),
            list_significant_metrics(1).alias("improved"),
            list_significant_metrics(-1).alias("harmed"),
            *[
                F.max(F.when(F.col("metric") == m, lift)).alias(f"{m}_lift")
                for m in weights
            ],
        )
    )


def rollout_recommendation(
    events: DataFrame,
    ab_variants: DataFrame,
    weights: Mapping[str, float] = METRIC_WEIGHTS,
    alpha: float = 0.05,
) -> DataFrame:
    """Return a rollout decision and supporting metrics for each run and enabled experiment.

    Each experiment is measured from the player age at which it begins, and its revenue includes ads.
    A variant wins if it significantly improves a metric, significantly harms none, and has a
    non-negative weighted lift. ``alpha`` is Bonferroni-corrected over all comparisons in the experiment.
    The ``challenger`` is the highest-scoring winner, or the top-ranked variant if none wins.

    ``decision`` is ``fix_split`` on a sample ratio mismatch, ``roll_out`` if the challenger wins,
    ``keep_control`` if every variant harms a metric, and otherwise ``keep_testing``.
    """
    enabled_variants = ab_variants.filter("enabled")
    all_moments = compute_exposure_moments(events, ab_variants)
    moments = checkpoint_to_shared_folder(
        all_moments.join(enabled_variants, ["test_name", "variant"], "left_semi")
    )
    sample_ratio_checks = (
        check_sample_ratio(
            moments.select(*VARIANT_KEYS, "users").distinct(),
            enabled_variants,
            SAMPLE_RATIO_MISMATCH_ALPHA,
        )
        .groupBy(*TEST)
        .agg(F.sum("users").alias("users"), F.bool_or("mismatch").alias("broken_split"))
    )
    is_harmless = F.col("harmed") == ""
    is_winner = is_harmless & (F.col("improved") != "") & (F.col("score") >= 0)
    rank_window = Window.partitionBy(*TEST).orderBy(
        ~is_winner, ~is_harmless, F.desc("score"), "variant"
    )
    challengers = (
        _score_variants(compute_significance(moments), weights, alpha)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
    )

    def build_outcome(decision: str, reason_template: str, *format_cols: str):
        reason = F.format_string(reason_template, *format_cols)
        return F.struct(F.lit(decision).alias("decision"), reason.alias("reason"))

    outcome = (
        F.when(
            F.col("broken_split"),
            build_outcome("fix_split", "group sizes contradict the split"),
        )
        .when(
            F.isnull("variant"),
            build_outcome("keep_testing", "too few players to compare"),
        )
        .when(
            is_winner,
            build_outcome(
                "roll_out", "%s improves %s and harms nothing", "variant", "improved"
            ),
        )
        .when(
            ~is_harmless,
            build_outcome("keep_control", "even %s harms %s", "variant", "harmed"),
        )
        .otherwise(
            build_outcome("keep_testing", "no variant is clearly better than control")
        )
    )
    should_roll_out = F.col("outcome.decision") == "roll_out"
    return (
        sample_ratio_checks.join(challengers, list(TEST), "left")
        .withColumn("outcome", outcome)
        .select(
            *TEST,
            F.when(should_roll_out, F.col("variant"))
            .otherwise(CONTROL)
            .alias("recommended_variant"),
            "outcome.*",
            "users",
            F.col("variant").alias("challenger"),
            "score",
            *[f"{metric}_lift" for metric in weights],
        )
    )
