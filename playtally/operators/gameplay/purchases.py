"""Audits of real-money purchases: sequence numbers, VIP levels and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import payload
from playtally.functions.events import is_purchase, variant_of
from playtally.functions.numbers import sum_columns, false_if_null
from playtally.operators.experiments.groups import STARTER_PRICE_TEST
from playtally.operators.experiments.readouts import STARTER_PRODUCT, get_starter_prices
from playtally.operators.log import build_event_series, deduplicate_events
from playtally.operators.series import position, running_sum

# Minimum lifetime spend in USD for VIP levels 1 to 10.
VIP_THRESHOLDS_USD = (5, 15, 30, 50, 100, 200, 500, 1000, 2000, 5000)

PRICE_TOLERANCE_USD = 0.005


def purchase_ledger_audit(events: DataFrame) -> DataFrame:
    """Validate the logged purchase sequence and VIP level against each payer's running count and spend."""
    fields = {
        "price_usd": payload.MONEY_OR_ZERO,
        "purchase_number": payload.INTEGER,
        "is_first_purchase": payload.FLAG,
    }
    ledger = build_event_series(
        events.filter(is_purchase()), fields, ["vip_level"]
    ).with_running(expected_number=position(), running_spend=running_sum("price_usd"))
    expected_number = F.col("expected_number")
    running_spend = F.col("running_spend")
    expected_vip = sum_columns(
        (running_spend >= threshold).cast("int") for threshold in VIP_THRESHOLDS_USD
    )
    sequence_ok = (F.col("purchase_number") == expected_number) & (
        F.col("is_first_purchase") == (expected_number == 1)
    )
    return ledger.rows().select(
        "run_id",
        "event_id",
        "user_id",
        expected_number,
        running_spend.cast("double"),
        expected_vip.alias("expected_vip"),
        (F.col("vip_level") == expected_vip).alias("vip_ok"),
        false_if_null(sequence_ok).alias("sequence_ok"),
    )


def check_offer_prices(
    events: DataFrame, shop_products: DataFrame, ab_variants: DataFrame
) -> DataFrame:
    """Return purchases with an unknown product, a missing price or a price that differs from the offer.

    The starter pack's expected price comes from the event's A/B variant, falling back to the list price.
    """
    purchases = payload.with_payload_fields(
        events.filter(is_purchase()),
        product_id=payload.TEXT_OR_EMPTY,
        price_usd=payload.MONEY,
    )
    variant = F.when(
        F.col("product_id") == STARTER_PRODUCT, variant_of(STARTER_PRICE_TEST)
    )
    list_prices = shop_products.select(
        "product_id", F.col("price_usd").alias("list_price")
    )
    charged_price = F.col("price_usd")
    expected_price = F.coalesce("offered_price", "list_price")
    failure_reason = (
        F.when(expected_price.isNull(), "unknown_product")
        .when(charged_price.isNull(), "no_price")
        .when(
            F.abs(charged_price - expected_price.cast(payload.DOLLARS))
            > PRICE_TOLERANCE_USD,
            "wrong_price",
        )
    )
    invalid_purchases = (
        purchases.withColumn("variant", variant)
        .join(list_prices, "product_id", "left")
        .join(get_starter_prices(ab_variants), "variant", "left")
        .withColumns(
            {
                "charged_usd": charged_price.cast("double"),
                "expected_usd": expected_price,
                "problem": failure_reason,
            }
        )
        .dropna(subset="problem")
    )
    return deduplicate_events(
        invalid_purchases,
        "user_id",
        "product_id",
        "charged_usd",
        "expected_usd",
        "problem",
    )
