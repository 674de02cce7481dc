"""Payment reports. Items and payments are aggregated per order before joining to avoid fan-out."""

from pyspark.sql import DataFrame

from starmart.functions.dates import month_start
from starmart.functions.measures import AMOUNT_TYPE, percent, total
from starmart.functions.text import coalesce_or_unknown
from starmart.operators.allocation import allocate
from starmart.operators.frames import named_columns
from starmart.operators.joins import drill_across
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN, FACT_PAYMENTS
from starmart.scratch import materialize

_WIDE_AMOUNT_TYPE = "decimal(24, 2)"


def _join_billed_and_paid(mart: Mart, how: str) -> DataFrame:
    billed = mart.items_per_order(
        item_count="count(*)",
        price_total=total("price"),
        freight_total=total("freight_value"),
    )
    paid = mart.payments_per_order(
        payment_count="count(*)", paid_total=total("payment_value")
    )
    return drill_across([billed, paid], "order_id", how)


def order_balances(mart: Mart) -> DataFrame:
    """Return billed and paid totals per order. A positive ``balance`` is an overpayment."""
    return _join_billed_and_paid(mart, "full").selectExpr(
        "order_id",
        "item_count",
        "payment_count",
        "price_total",
        "freight_total",
        "paid_total",
        f"CAST(paid_total - price_total - freight_total AS {AMOUNT_TYPE}) AS balance",
    )


def join_fan_out_impact(mart: Mart) -> DataFrame:
    """Compare true totals with those inflated by an item-to-payment join, without running it."""
    return _join_billed_and_paid(mart, "inner").agg(
        *named_columns(
            order_count="count(*)",
            multiplied_orders="count_if(item_count > 1 OR payment_count > 1)",
            item_rows=total("item_count", "bigint"),
            payment_rows=total("payment_count", "bigint"),
            paired_rows=total("item_count * payment_count", "bigint"),
            max_payments="coalesce(max(payment_count), 0)",
            true_price=total("price_total", _WIDE_AMOUNT_TYPE),
            paired_price=total("price_total * payment_count", _WIDE_AMOUNT_TYPE),
            true_payment=total("paid_total", _WIDE_AMOUNT_TYPE),
            paired_payment=total("paid_total * item_count", _WIDE_AMOUNT_TYPE),
        )
    )


def monthly_payment_mix(mart: Mart) -> DataFrame:
    """Break down the amount paid in each purchase month by payment type."""
    columns = [
        "order_id",
        "purchase_date",
        "payment_type",
        "payment_installments",
        "payment_value",
    ]
    group_columns = named_columns(
        month=month_start("purchase_date"),
        payment_type=coalesce_or_unknown("payment_type"),
    )
    return (
        mart.sold()
        .purchased_in(CALENDAR_SPAN)
        .facts(FACT_PAYMENTS, columns)
        .groupBy(*group_columns)
        .agg(
            *named_columns(
                payment_count="count(*)",
                order_count="count(DISTINCT order_id)",
                installment_payments="count_if(payment_installments > 1)",
                paid_total=total("payment_value"),
            )
        )
        .selectExpr("*", "sum(paid_total) OVER (PARTITION BY month) AS month_total")
        .withColumn("share_percent", percent("paid_total", "month_total"))
        .drop("month_total")
    )


def allocate_payments_to_items(mart: Mart) -> DataFrame:
    """Allocate each order's payments to its items in proportion to price plus freight."""
    id_columns = ["order_id", "order_item_id", "product_id", "seller_id"]
    items = mart.items(*id_columns, "price", "freight_value").selectExpr(
        *id_columns,
        "greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0) AS weight",
    )
    paid = mart.payments_per_order(amount=total("payment_value"))
    return allocate(materialize(items), paid, "order_id", "order_item_id").drop(
        "weight"
    )
