"""Per-run summary statistics and scenario comparisons against a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.events import reported_traffic_source, event_month, revenue
from playtally.functions.numbers import (
    cast_to_doubles,
    percent,
    safe_divide,
    rounded_ratio,
)
from playtally.operators.players import get_all_players, outcomes, is_payer, is_retained
from playtally.schema import PLAYER_KEYS
from playtally.session import checkpoint_to_shared_folder

BASELINE_RUN = "baseline"
SHARED_WORKSPACE = "shared"
RETENTION_DAYS = (1, 7, 30)


def compute_run_sizes(events: DataFrame) -> DataFrame:
    """Count rows and distinct users per run for the post-load report."""
    return events.groupBy("run_id").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )


def compute_monthly_sizes(events: DataFrame) -> DataFrame:
    """Compute the row count, distinct users and date range per run and month."""
    return events.groupBy("run_id", event_month().alias("event_month")).agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def compute_run_counters(events: DataFrame) -> DataFrame:
    """Count events, users and installs per run, plus events by name and installs by source.

    Each ``stat`` is a row count or a distinct user count, so one pass computes every ``total``.
    """

    def build_counter(
        stat: str, item: Column, row_count: Column, distinct_id: Column
    ) -> Column:
        columns = {
            "stat": F.lit(stat),
            "item": item,
            "rows": row_count,
            "member": distinct_id,
        }
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    user_id = F.col("user_id")
    row_count = F.col("count")
    source = F.col("source")
    empty_item = F.lit("")
    zero_count = F.lit(0)
    null_id = F.lit(None).cast("string")
    counters = F.array(
        build_counter("total_events", empty_item, row_count, null_id),
        build_counter("events_by_type", F.col("event_name"), row_count, null_id),
        build_counter("unique_users", empty_item, zero_count, user_id),
        build_counter(
            "total_installs",
            empty_item,
            zero_count,
            F.when(source.isNotNull(), user_id),
        ),
        build_counter("installs_by_source", source, zero_count, user_id),
    )
    return (
        events.groupBy(
            *PLAYER_KEYS, "event_name", reported_traffic_source().alias("source")
        )
        .count()
        .select("run_id", F.inline(counters))
        .dropna(subset="item")
        .groupBy("run_id", "stat", "item")
        .agg((F.sum("rows") + F.count_distinct("member")).alias("total"))
    )


def compute_run_totals(events: DataFrame) -> DataFrame:
    """Compute the counts and exact revenue for each run's key metrics, including duplicate events."""
    players = get_all_players(
        events,
        F.count("*").alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return players.groupBy("run_id").agg(
        F.sum("events").alias("total_events"),
        F.count("*").alias("total_users"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (F.datediff(F.max("last_date"), F.min("first_date")) + 1).alias("days"),
        F.sum("purchases").alias("total_purchases"),
        F.count_if(is_payer()).alias("paying_users"),
        F.sum("spend").alias("revenue"),
        F.count("last_age").alias("d0_users"),
        *[
            F.count_if(is_retained(day)).alias(f"d{day}_users")
            for day in RETENTION_DAYS
        ],
    )


def run_overview(events: DataFrame) -> DataFrame:
    """Summarize the size, date range, revenue and retention of each run."""
    return compute_run_totals(events).select(
        "run_id",
        "total_events",
        "total_users",
        "first_date",
        "last_date",
        "days",
        "total_purchases",
        "paying_users",
        F.col("revenue").cast("double"),
        percent("paying_users", "total_users").alias("conversion_pct"),
        rounded_ratio("revenue", "total_users", 2).alias("arpu"),
        "d0_users",
        *[
            percent(f"d{day}_users", "d0_users").alias(f"d{day}_retention")
            for day in RETENTION_DAYS
        ],
    )


def compute_scenario_deltas(
    events: DataFrame, baseline: str = BASELINE_RUN
) -> DataFrame:
    """Return one row per run and key metric, with its absolute and relative change from ``baseline``."""
    metrics = {
        "users": F.col("total_users").cast("double"),
        "revenue": F.col("revenue").cast("double"),
        "arpu": safe_divide("revenue", "total_users"),
        "conversion_pct": safe_divide(F.col("paying_users") * 100, "total_users"),
        "d1_retention": safe_divide(F.col("d1_users") * 100, "d0_users"),
        "d7_retention": safe_divide(F.col("d7_users") * 100, "d0_users"),
    }
    metric_value = F.col("metric_value")
    baseline_value = F.max(F.when(F.col("run_id") == baseline, metric_value))
    return (
        compute_run_totals(events)
        .withColumns(metrics)
        .unpivot("run_id", list(metrics), "metric", "metric_value")
        .withColumn("baseline_value", baseline_value.over(Window.partitionBy("metric")))
        .withColumn("delta", metric_value - F.col("baseline_value"))
        .withColumn("delta_pct", safe_divide(F.col("delta") * 100, "baseline_value"))
    )


def compare_workspaces(
    events: DataFrame, teams: Sequence[str], baseline: str = BASELINE_RUN
) -> DataFrame:
    """Compare the runs of every workspace with the shared workspace's ``baseline`` run.

    ``events`` must have a ``workspace`` column. Any of the ``teams`` without events gets one zero-filled row.
    """
    totals = checkpoint_to_shared_folder(
        events.groupBy("workspace", *PLAYER_KEYS)
        .agg(*outcomes(), F.count("*").alias("events"))
        .groupBy("workspace", "run_id")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("users"),
            F.count_if(is_payer()).alias("payers"),
            F.sum("spend").cast("double").alias("revenue"),
            safe_divide(F.sum("spend"), F.count("*")).alias("arpu"),
        )
    )
    is_baseline = (F.col("workspace") == SHARED_WORKSPACE) & (
        F.col("run_id") == baseline
    )
    team_workspaces = events.sparkSession.tvf.explode(F.lit(list(teams))).toDF(
        "workspace"
    )
    return (
        totals.join(team_workspaces, "workspace", "full")
        .fillna({"run_id": "", "events": 0, "users": 0, "payers": 0, "revenue": 0.0})
        .withColumn(
            "arpu_delta",
            F.col("arpu") - totals.filter(is_baseline).select("arpu").scalar(),
        )
    )


def _row_count(events: DataFrame) -> Column:
    """Return an event count aggregate for a raw log or :func:`~playtally.operators.log.preaggregate_events` output."""
    return F.sum("rows") if "rows" in events.columns else F.count("*")


def top_event_types(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent event names per run. Counts include duplicate events."""
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc("event_count"), "event_name"
    )
    return (
        events.groupBy("run_id", "event_name")
        .agg(_row_count(events).alias("event_count"))
        .select(
            "run_id",
            "event_name",
            F.row_number().over(rank_window).alias("position"),
            "event_count",
        )
        .filter(F.col("position") <= top_n)
    )


def platform_country_mix(events: DataFrame, top_countries: int = 20) -> DataFrame:
    """Compute users, events and revenue for every platform and each run's top countries by users.

    Each event is attributed to its own device, so a player who switched appears in several segments.
    """
    rank_window = Window.partitionBy("run_id", "dimension").orderBy(
        F.desc("users"), "segment"
    )
    return (
        events.groupBy(*PLAYER_KEYS, "platform", "country")
        .agg(_row_count(events).alias("events"), F.sum(revenue()).alias("revenue"))
        .unpivot(
            [*PLAYER_KEYS, "events", "revenue"],
            ["platform", "country"],
            "dimension",
            "segment",
        )
        .groupBy("run_id", "dimension", "segment")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.sum("events").alias("events"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {**cast_to_doubles("revenue"), "place": F.row_number().over(rank_window)}
        )
        .filter((F.col("dimension") == "platform") | (F.col("place") <= top_countries))
        .drop("place")
    )
