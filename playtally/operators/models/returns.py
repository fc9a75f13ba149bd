"""Models that predict player retention."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import named, variant_of
from playtally.functions.numbers import false_if_null, zero_if_null, sum_if
from playtally.operators.experiments.groups import CONTROL, ONBOARDING_TEST
from playtally.operators.joins import cross_join_settings, broadcast_if_small
from playtally.operators.log import deduplicate_events, get_run_end_dates
from playtally.operators.players import get_installed_players, is_retained
from playtally.schema import PLAYER_KEYS
from playtally.session import checkpoint_to_shared_folder

# Hash categorical features into a fixed-size vector so the model size is independent of the data.
NUM_HASHED_FEATURES = 2048

# The L2 penalty corresponds to a normal prior on each coefficient and weakens as the sample grows.
COEFFICIENT_PRIOR_SD = 0.5

FIRST_DAY_ACTIONS = (
    "session_start",
    "tutorial_step",
    "tutorial_complete",
    "stage_complete",
    "stage_fail",
    "player_levelup",
    "hero_levelup",
    "gacha_summon",
    "shop_view",
    "ad_completed",
    "iap_purchase",
)


def _with_return_probability(
    df: DataFrame,
    train_filter: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``p_return`` from a logistic regression of ``returned``, fit on rows matching ``train_filter``.

    Identical training rows are aggregated into one weighted row because the optimizer makes many passes.
    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(categorical_cols),
        outputCol="hashed",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )

    def encode_features(raw_df: DataFrame) -> DataFrame:
        return assembler.transform(hasher.transform(raw_df))

    train_df = checkpoint_to_shared_folder(
        df.filter(train_filter)
        .groupBy(*categorical_cols, *numeric_cols, "returned")
        .count()
    )
    total_count, returned_count = train_df.agg(
        zero_if_null(F.sum("count")), sum_if(F.col("returned"), "count")
    ).first()
    if returned_count in (0, total_count):
        return df.withColumn(
            "p_return", F.lit((returned_count + 1) / (total_count + 2))
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (total_count * COEFFICIENT_PRIOR_SD**2),
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        encode_features(train_df).withColumn("label", F.col("returned").cast("double"))
    )
    scored = model.transform(encode_features(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("p_return")
    )


def predict_uplift(
    events: DataFrame, ab_variants: DataFrame, test_name: str = ONBOARDING_TEST
) -> DataFrame:
    """Predict each player's return probability under every variant, and its ``uplift`` over control.

    A single model is trained on each install's ``assigned`` variant. It uses only pre-treatment
    covariates: platform, country and source. The variant is crossed with platform and source so
    that the treatment effect can vary across them.
    """
    covariate_cols = ["platform", "country", "install_source"]
    players = get_installed_players(events, [*covariate_cols, "ab_tests"]).select(
        *PLAYER_KEYS,
        *covariate_cols,
        variant_of(test_name).alias("given"),
        is_retained(1).alias("returned"),
    )
    variants = ab_variants.filter(F.col("test_name") == test_name).select("variant")
    interactions = {
        f"variant_and_{covariate}": F.concat_ws("/", "variant", covariate)
        for covariate in ("platform", "install_source")
    }
    player_variants = cross_join_settings(
        checkpoint_to_shared_folder(players), variants
    ).withColumns(
        {"assigned": false_if_null(F.col("variant") == F.col("given")), **interactions}
    )
    scored = _with_return_probability(
        player_variants, F.col("assigned"), [*covariate_cols, "variant", *interactions]
    )
    control_probability = F.max(F.when(F.col("variant") == CONTROL, F.col("p_return")))
    uplift = F.col("p_return") - control_probability.over(
        Window.partitionBy(*PLAYER_KEYS)
    )
    return scored.select(
        *PLAYER_KEYS,
        "variant",
        "assigned",
        "returned",
        "p_return",
        uplift.alias("uplift"),
    )


def _build_first_day_features(events: DataFrame) -> DataFrame:
    """Return each player's log-transformed action counts and seconds played on install day."""
    duration = payload.field(
        "session_duration_sec", payload.INTEGER, named("session_end")
    )
    first_day_events = events.filter(named("session_end", *FIRST_DAY_ACTIONS)).filter(
        "days_since_install = 0"
    )
    return (
        deduplicate_events(
            first_day_events, "user_id", "event_name", duration.alias("seconds")
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            *[
                F.log1p(F.count_if(named(name))).alias(name)
                for name in FIRST_DAY_ACTIONS
            ],
            F.log1p(sum_if(F.col("seconds") > 0, "seconds")).alias("seconds"),
        )
    )


def early_return_model(events: DataFrame, day: int = 7) -> DataFrame:
    """Predict each player's probability of being retained at ``day``, using only install-day features.

    Players who installed too recently to have a label are excluded. Of the rest, the 20% whose ID
    ends in 0 or 5 are scored but ``held_out`` of training, so that accuracy can be measured.
    """
    categorical_cols = ["platform", "install_source"]
    numeric_cols = [*FIRST_DAY_ACTIONS, "seconds"]
    # If the original install is missing, a later reinstall is used. Mask its attributes to avoid leakage.
    is_install_day = F.col("days_since_install") == 0
    players = (
        get_installed_players(
            events, [*categorical_cols, "cohort_date", "days_since_install"]
        )
        .join(_build_first_day_features(events), list(PLAYER_KEYS), "left")
        .join(broadcast_if_small(get_run_end_dates(events)), "run_id")
        .filter(F.datediff("run_end", "cohort_date") >= day)
        .select(
            *PLAYER_KEYS,
            is_retained(day).alias("returned"),
            F.substring("user_id", -1, 1).isin("0", "5").alias("held_out"),
            *[
                F.when(is_install_day, F.col(name)).alias(name)
                for name in categorical_cols
            ],
            *[zero_if_null(name).alias(name) for name in numeric_cols],
        )
    )
    scored = _with_return_probability(
        checkpoint_to_shared_folder(players),
        ~F.col("held_out"),
        categorical_cols,
        numeric_cols,
    )
    return scored.select(*PLAYER_KEYS, "returned", "held_out", "p_return")
