"""Install-to-purchase, tutorial and payment funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_first_session, is_purchase, named
from playtally.functions.numbers import zero_if_null, percent, safe_divide
from playtally.functions.times import seconds_between
from playtally.operators.log import deduplicate_events, runs
from playtally.operators.players import get_installed_players, is_payer
from playtally.operators.series import Series, running_min
from playtally.schema import PLAYER_KEYS

# Funnel events that follow the install, in their expected order.
MILESTONES = ("tutorial_complete", "gacha_summon", "iap_purchase")


def count_users_per_step(events: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """Count the players who completed each step in any order, with one row per run and one column per step."""
    step_flags = [F.bool_or(condition).alias(step) for step, condition in steps.items()]
    return (
        events.groupBy(*PLAYER_KEYS)
        .agg(*step_flags)
        .groupBy("run_id")
        .agg(*[F.count_if(step).alias(step) for step in steps])
    )


def funnel_overview(events: DataFrame) -> DataFrame:
    """Count the players who installed, finished the tutorial, summoned and purchased, in one row per run.

    Steps are counted independently, so a missing event does not exclude a player from later steps.
    """
    milestone_steps = dict(
        zip(("tutorial", "gacha", "purchase"), map(named, MILESTONES))
    )
    counts = count_users_per_step(
        events, {"installs": is_first_session(), **milestone_steps}
    )
    return counts.withColumns(
        {f"pct_{step}": percent(step, "installs", 1) for step in milestone_steps}
    )


def build_install_funnel(events: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`funnel_overview` to one row per step, for funnel charts."""
    labels = {
        "installs": "Install",
        "tutorial": "Tutorial Complete",
        "gacha": "First Gacha",
        "purchase": "First Purchase",
    }
    step_structs = [
        F.struct(
            F.lit(order).alias("step_order"),
            F.lit(label).alias("step"),
            F.col(step).alias("users"),
        )
        for order, (step, label) in enumerate(labels.items(), start=1)
    ]
    return (
        funnel_overview(events)
        .select("run_id", "installs", F.inline(F.array(*step_structs)))
        .withColumn("pct_of_install", percent("users", "installs", 1))
        .drop("installs")
    )


def build_payment_funnel(events: DataFrame) -> DataFrame:
    """Count the players who viewed the shop and those who initiated, completed or failed a payment."""
    steps = {
        "shop_viewers": named("shop_view"),
        "initiated": named("iap_initiated"),
        "purchased": is_purchase(),
        "failed": named("iap_failed"),
    }
    return count_users_per_step(events, steps).withColumns(
        {
            "shop_to_init_pct": percent("initiated", "shop_viewers"),
            "init_to_purchase_pct": percent("purchased", "initiated"),
            "shop_to_purchase_pct": percent("purchased", "shop_viewers"),
        }
    )


def payment_failures(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated payment failures and their USD value by product and reason.

    ``never_bought`` counts the affected players who have no purchase of that product at all.
    """
    product_keys = ["run_id", "product_id"]
    payments = payload.with_payload_fields(
        events.filter(named("iap_failed", "iap_purchase")),
        product_id=payload.TEXT_OR_EMPTY,
        fail_reason=payload.TEXT_OR_EMPTY,
        price_usd=payload.MONEY_OR_ZERO,
    )
    buyers = payments.filter(is_purchase()).select(
        *product_keys, "user_id", F.lit(True).alias("bought")
    )
    return (
        deduplicate_events(
            payments.filter(~is_purchase()),
            "user_id",
            "product_id",
            "fail_reason",
            "price_usd",
        )
        .groupBy(*product_keys, "fail_reason", "user_id")
        .agg(F.count("*").alias("failures"), F.sum("price_usd").alias("failed_usd"))
        .join(buyers.distinct(), [*product_keys, "user_id"], "left")
        .groupBy(*product_keys, "fail_reason")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("failed_usd").cast("double").alias("failed_usd"),
            F.count("*").alias("users"),
            F.count_if(F.isnull("bought")).alias("never_bought"),
        )
    )


def build_funnel_by_segment(events: DataFrame) -> DataFrame:
    """Build the install funnel segmented by install platform and, separately, by install source."""
    steps = {
        "tutorial": F.col("tutorial_complete"),
        "gacha": F.col("gacha_summon"),
        "purchase": is_payer(),
    }
    return (
        get_installed_players(
            events,
            ["platform", "install_source"],
            ["tutorial_complete", "gacha_summon"],
        )
        .withColumns({**steps, "source": F.col("install_source")})
        .unpivot(["run_id", *steps], ["platform", "source"], "dimension", "segment")
        .groupBy("run_id", "dimension", "segment")
        .agg(
            F.count("*").alias("installs"),
            *[F.count_if(step).alias(step) for step in steps],
        )
        .withColumns({f"pct_{step}": percent(step, "installs", 1) for step in steps})
    )


def ordered_funnel(
    events: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Build the funnel from install through distinct ``milestones``, which must occur in time order.

    A step is reached at its first event that is not earlier than the previous step. ``avg_seconds``
    is the mean time between the two.
    """
    event_names = ["session_start", *milestones]
    step = F.when(is_first_session(), 1)
    for order, name in enumerate(milestones, start=2):
        step = step.when(named(name), order)
    funnel_events = events.filter(named(*event_names))
    step_events = funnel_events.select(
        *PLAYER_KEYS, "event_timestamp", step.alias("step")
    ).dropna()

    series = Series.of(
        step_events,
        PLAYER_KEYS,
        ["event_timestamp", "step"],
        funnel_events.select(*PLAYER_KEYS),
        distinct=True,
    )
    reached_cols = [f"reached_{order}" for order in range(1, len(event_names) + 1)]
    summaries, previous_col = [], None
    for order, (name, reached_col) in enumerate(
        zip(event_names, reached_cols), start=1
    ):
        is_eligible = F.col(previous_col).isNotNull() if previous_col else F.lit(True)
        reached_at = F.when(
            (F.col("step") == order) & is_eligible, F.col("event_timestamp")
        )
        series = series.with_running(**{reached_col: running_min(reached_at)})
        total_seconds = (
            F.sum(seconds_between(previous_col, reached_col))
            if previous_col
            else F.lit(None)
        )
        user_count = F.count(reached_col)
        summaries.append(
            F.struct(
                user_count.alias("users"),
                safe_divide(total_seconds, user_count).alias("avg_seconds"),
            )
        )
        previous_col = reached_col

    run_summaries = (
        series.rows()
        .groupBy(*PLAYER_KEYS)
        .agg(*[F.min(reached_col).alias(reached_col) for reached_col in reached_cols])
        .groupBy("run_id")
        .agg(F.array(*summaries).alias("steps"))
    )
    summary = F.get("steps", F.col("index"))
    return (
        runs(events)
        .join(run_summaries, "run_id", "left")
        .select("*", F.posexplode(F.lit(event_names)).alias("index", "event_name"))
        .select(
            "run_id",
            (F.col("index") + 1).alias("step_order"),
            "event_name",
            zero_if_null(summary["users"]).alias("users"),
            summary["avg_seconds"].alias("avg_seconds"),
        )
    )


def summarize_tutorial_steps(events: DataFrame) -> DataFrame:
    """Count players and skips (including duplicates) per tutorial step, to show where new players drop off."""
    steps = payload.with_payload_fields(
        events.filter(named("tutorial_step")),
        step_number=payload.INTEGER_OR_ZERO,
        step_name=payload.TEXT_OR_EMPTY,
        is_skipped=payload.FLAG_OR_FALSE,
    )
    return steps.groupBy("run_id", "step_number", "step_name").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if("is_skipped").alias("skipped"),
    )
