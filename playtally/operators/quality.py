"""Data quality checks: payload profiling, taxonomy validation and the impact of duplicate events."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import event_month, named, revenue
from playtally.functions.json_values import json_type, with_json_members
from playtally.functions.numbers import (
    as_column,
    false_if_null,
    zero_if_null,
    safe_divide,
)
from playtally.operators.experiments.groups import explode_ab_tests
from playtally.schema import PLAYER_KEYS


def _build_field_struct(field_name: Column, field_type: Column) -> Column:
    return F.struct(field_name.alias("name"), field_type.alias("type"))


def _build_violation_struct(field_name: Column, problem: Column | str) -> Column:
    return F.struct(field_name.alias("field_name"), F.lit(problem).alias("problem"))


def _build_expected_schemas(payload_fields: DataFrame) -> DataFrame:
    """Build each event's sorted ``fields`` with optional fields all populated, all null or all absent."""
    name = F.col("field_name")
    optional_mode = F.col("optional_fields")
    typed_field = _build_field_struct(name, F.col("field_type"))
    null_field = _build_field_struct(name, F.lit("null"))
    field = F.when(F.col("is_required") | (optional_mode == "given"), typed_field).when(
        optional_mode == "null", null_field
    )
    return (
        payload_fields.withColumn(
            "optional_fields", F.explode(F.lit(["given", "null", "absent"]))
        )
        .groupBy("event_name", optional_mode)
        .agg(F.sort_array(F.collect_list(field)).alias("fields"))
    )


def _find_field_violations() -> Column:
    """Return the violations in a row's ``fields``, given the event's ``listed`` and ``required`` fields."""

    def check_field(field: Column) -> Column:
        expected_type = F.col("listed")[field["name"]]
        actual_type = field["type"]
        is_compatible = actual_type.isin("null", expected_type) | (
            (actual_type == "integer") & (expected_type == "number")
        )
        problem = F.when(expected_type.isNull(), "unexpected").otherwise("wrong_type")
        return F.when(
            expected_type.isNull() | ~is_compatible,
            _build_violation_struct(field["name"], problem),
        )

    non_null_names = F.filter("fields", lambda field: field["type"] != "null")["name"]
    missing = F.transform(
        F.array_except("required", non_null_names),
        lambda name: _build_violation_struct(name, "missing"),
    )
    return (
        F.when(
            F.isnull("listed"),
            F.array(_build_violation_struct(F.lit(""), "unknown_event")),
        )
        .when(
            F.isnull("fields"),
            F.array(_build_violation_struct(F.lit(""), "not_an_object")),
        )
        .otherwise(
            F.array_union(F.array_compact(F.transform("fields", check_field)), missing)
        )
    )


def count_payload_violations(events: DataFrame, payload_fields: DataFrame) -> DataFrame:
    """Count rows that violate the event taxonomy by field and problem, with an example event ID for each.

    An invalid row is an ``unknown_event``, is ``not_an_object``, or has fields that are ``missing``,
    of the ``wrong_type`` or ``unexpected``. Type checks are strict: a quoted number is a string. Nearly
    all rows match one of a few expected schemas, so only the rest are validated field by field.
    """
    taxonomy = payload_fields.groupBy("event_name").agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "field_type"))).alias(
            "listed"
        ),
        F.collect_list(F.when(F.col("is_required"), F.col("field_name"))).alias(
            "required"
        ),
    )
    entries = F.map_entries("members")
    fields = F.sort_array(
        F.transform(
            entries,
            lambda entry: _build_field_struct(entry["key"], json_type(entry["value"])),
        )
    )
    return (
        with_json_members(events, "members", "event_properties")
        .select("run_id", "event_name", "event_id", fields.alias("fields"))
        .join(
            _build_expected_schemas(payload_fields),
            ["event_name", "fields"],
            "left_anti",
        )
        .join(taxonomy, "event_name", "left")
        .select("run_id", "event_name", "event_id", F.inline(_find_field_violations()))
        .groupBy("run_id", "event_name", "field_name", "problem")
        .agg(F.count("*").alias("events"), F.min("event_id").alias("example_event_id"))
    )


def build_payload_field_catalog(events: DataFrame) -> DataFrame:
    """Profile each event's payload fields across all runs, with their types and value ranges.

    ``fill_rate`` is the fraction of the event's rows, including duplicates, with that field and type.
    """
    # The outer explode keeps rows without fields, so counting first entries gives the event's row count.
    events = with_json_members(events, "members", "event_properties")
    entries = F.posexplode_outer("members")
    value_type = F.col("json_type")
    value = F.col("value")
    distinct_strings = F.count_distinct(
        F.when(value_type == "string", value.cast("string"))
    )
    event_row_count = F.sum("first_entries").over(Window.partitionBy("event_name"))
    return (
        events.select("event_name", entries.alias("place", "field_name", "value"))
        .withColumn(
            "json_type", F.replace(json_type(value), F.lit("integer"), F.lit("number"))
        )
        .withColumn("number", F.when(value_type == "number", value.cast("double")))
        .groupBy("event_name", "field_name", "json_type")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~false_if_null(F.col("place") > 0)).alias("first_entries"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.when(value_type == "string", distinct_strings).alias("distinct_strings"),
        )
        .withColumn("first_entries", safe_divide("events", event_row_count))
        .withColumnRenamed("first_entries", "fill_rate")
        .dropna(subset="field_name")
    )


def event_inventory(events: DataFrame, payload_fields: DataFrame) -> DataFrame:
    """List every event name in the log or taxonomy with its row count, player count and date range.

    Counts span all runs and include duplicates. A name that is not ``listed`` indicates a client bug,
    and a listed name without events indicates missing instrumentation.
    """
    event_stats = events.groupBy("event_name").agg(
        F.count("*").alias("events"),
        F.count_distinct(*PLAYER_KEYS).alias("players"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    taxonomy_events = payload_fields.select(
        "event_name", F.lit(True).alias("listed")
    ).distinct()
    return taxonomy_events.join(event_stats, "event_name", "full").fillna(
        {"listed": False, "events": 0, "players": 0}
    )


def measure_duplicate_inflation(
    raw_events: DataFrame, deduplicated_events: DataFrame
) -> DataFrame:
    """Compare row counts and revenue per run and month before and after deduplication."""
    month = event_month().alias("event_month")
    raw_totals = (
        raw_events.groupBy("run_id", month, "event_id")
        .agg(F.count("*").alias("copies"), F.sum(revenue()).alias("revenue"))
        .groupBy("run_id", "event_month")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count_if(F.col("copies") > 1).alias("repeated_events"),
            F.sum("revenue").cast("double").alias("revenue_before"),
        )
    )
    deduplicated_totals = deduplicated_events.groupBy("run_id", month).agg(
        F.count("*").alias("rows_after"),
        F.sum(revenue()).cast("double").alias("revenue_after"),
    )
    return raw_totals.join(
        deduplicated_totals, ["run_id", "event_month"], "left"
    ).select(
        "run_id",
        "event_month",
        "rows_before",
        "rows_after",
        "repeated_events",
        "revenue_before",
        "revenue_after",
    )


def settings_coverage(
    events: DataFrame,
    ab_variants: DataFrame,
    channel_costs: DataFrame,
    promo_calendar: DataFrame,
    shop_products: DataFrame,
) -> DataFrame:
    """Find variants, sources, banners and products that appear only in the log or only in the settings.

    An ``unlisted`` name is silently dropped from every report that joins its settings table. An
    ``unused`` name is a stale or misspelled entry. The ``events`` count includes duplicates.
    """

    def select_names(
        df: DataFrame, kind: str, name: Column | str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), as_column(name).alias("name"), *extra_cols
        )

    def count_field_values(event_name: str, field: str, kind: str) -> DataFrame:
        parsed = payload.with_payload_fields(
            events.filter(named(event_name)), **{field: payload.TEXT}
        )
        return select_names(
            parsed.groupBy(field).count().dropna(), kind, field, "count"
        )

    variant = F.concat_ws("/", "test_name", "variant")
    observed_dfs = [
        select_names(
            explode_ab_tests(events.groupBy("ab_tests").count()),
            "variant",
            variant,
            "count",
        ),
        count_field_values("session_start", "install_source", "source"),
        count_field_values("gacha_summon", "banner_id", "banner"),
        count_field_values("iap_purchase", "product_id", "product"),
    ]
    settings_dfs = [
        select_names(ab_variants, "variant", variant),
        select_names(channel_costs, "source", "install_source"),
        select_names(
            promo_calendar.filter(F.col("promo_type").isin("standard", "limited")),
            "banner",
            "promo_id",
        ),
        select_names(shop_products, "product", "product_id"),
    ]
    is_listed = F.bool_or(F.isnull("count"))
    event_count = zero_if_null(F.sum("count"))
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            observed_dfs + settings_dfs,
        )
        .groupBy("kind", "name")
        .agg(
            F.when(~is_listed, "unlisted")
            .when(event_count == 0, "unused")
            .alias("problem"),
            event_count.alias("events"),
        )
        .dropna(subset="problem")
    )
