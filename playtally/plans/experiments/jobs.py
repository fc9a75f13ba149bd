"""Jobs for A/B experiment analysis, from assignment to the rollout decision."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.experiments import (
    assignment,
    balance,
    effects,
    readouts,
    rollout,
)
from playtally.session import resolve_output_folder
from playtally.sources.datasets import publish_datasets
from playtally.sources.tables import DataDir, read_events, read_table


def ab_assignment(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write each player's hash-based variant assignments, along with mismatches in the logged events."""
    run_settings = read_table(spark, data_dir, "run_settings")
    ab_variants = read_table(spark, data_dir, "ab_variants")
    assignments = assignment.check_assignments(
        read_events(spark, data_dir), run_settings, ab_variants
    )
    published = publish_datasets(
        resolve_output_folder(spark, output) / "experiments",
        {"assignments": assignments},
    )
    return published["assignments"]


def ab_sticky_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit for players who switched variants or enrolled in a test too soon after install."""
    ab_variants = read_table(spark, data_dir, "ab_variants")
    return assignment.audit_sticky_assignments(
        read_events(spark, data_dir), ab_variants
    )


def ab_sample_ratio_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check for sample ratio mismatch between group sizes and the configured traffic split."""
    ab_variants = read_table(spark, data_dir, "ab_variants")
    group_sizes = balance.count_users_per_variant(read_events(spark, data_dir))
    return balance.check_sample_ratio(group_sizes, ab_variants)


def ab_independence_tests(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write contingency tables of variant by platform, country, source and conversion, and test independence."""
    contingency_tables = balance.cross_tables(read_events(spark, data_dir))
    published = publish_datasets(
        resolve_output_folder(spark, output) / "experiments",
        {"cross_tables": contingency_tables},
    )
    return balance.run_independence_tests(published["cross_tables"])


def ab_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute day 1 and day 7 retention per variant."""
    return readouts.compute_variant_retention(read_events(spark, data_dir))


def ab_total_revenue(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute purchase plus estimated ad revenue per player for each variant."""
    return readouts.compute_variant_total_revenue(read_events(spark, data_dir))


def late_game_offer_readout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the late-game offer test results for players at least 30 days past install."""
    return readouts.build_late_offer_readout(read_events(spark, data_dir))


def onboarding_test_readout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report tutorial completion, tutorial duration and next-day sessions per onboarding variant."""
    return readouts.build_onboarding_readout(read_events(spark, data_dir))


def starter_price_readout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report starter pack sales and revenue per player at each price point."""
    ab_variants = read_table(spark, data_dir, "ab_variants")
    return readouts.build_starter_price_readout(
        read_events(spark, data_dir), ab_variants
    )


def ab_significance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute differences from control, with 95% confidence intervals and t-tests."""
    moments = effects.compute_variant_moments(read_events(spark, data_dir))
    return effects.compute_significance(moments)


def ab_power_analysis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each experiment's required and actual sample size per group."""
    moments = effects.compute_variant_moments(read_events(spark, data_dir))
    return effects.run_power_analysis(moments)


def ab_segment_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each variant's effect on retention separately for organic and paid traffic."""
    return effects.compute_segment_effect(read_events(spark, data_dir))


def ab_interaction_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute interaction effects between concurrent experiments."""
    return effects.compute_interaction_effect(read_events(spark, data_dir))


def rollout_recommendation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recommend a variant to roll out for each experiment, with the reason."""
    ab_variants = read_table(spark, data_dir, "ab_variants")
    return rollout.rollout_recommendation(read_events(spark, data_dir), ab_variants)


def ab_group_sizes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each variant's initial enrolment and its share of the test's players."""
    return balance.compute_enrolment(read_events(spark, data_dir))


def ab_group_composition(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each variant by platform, country, source and payer status."""
    return balance.cross_tables(read_events(spark, data_dir))


def ab_revenue_significance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test each variant's effect on ad views, purchase revenue and combined ad and purchase revenue."""
    return effects.compute_significance(
        effects.revenue_moments(read_events(spark, data_dir))
    )


def late_game_offer_significance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test the effect of late-game offers on conversion, revenue and day 60 retention."""
    return effects.compute_significance(
        effects.veteran_moments(read_events(spark, data_dir))
    )


def energy_regen_readout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the effect of the energy regeneration rate on sessions and refills per active day."""
    return readouts.build_energy_readout(read_events(spark, data_dir))


def pity_display_readout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether showing the pity counter increases summons when the counter is high."""
    return readouts.build_pity_readout(read_events(spark, data_dir))


def ab_lifetime_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each variant's lifetime value by day since install, and its lift over control."""
    return effects.compute_variant_ltv(
        read_events(spark, data_dir), read_table(spark, data_dir, "ab_variants")
    )


def ab_payer_age_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each variant's effect on daily engagement and spend, by player tenure and payer status."""
    return effects.compute_payer_age_effect(read_events(spark, data_dir))
