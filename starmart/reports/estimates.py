"""Approximate reports built from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from starmart.functions.dates import month_start
from starmart.functions.measures import distinct_sketch
from starmart.operators.frames import named_columns
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN

BUYER_SKETCHES = "monthly_buyer_sketches"

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def monthly_buyer_sketches(mart: Mart) -> DataFrame:
    """Compute the exact item count and an HLL sketch of distinct buyers per category and month."""
    sold_mart = mart.sold().purchased_in(CALENDAR_SPAN)
    items = sold_mart.items("category", "purchase_date", "customer_unique_id")
    return items.groupBy(
        "category", *named_columns(month=month_start("purchase_date"))
    ).agg(
        *named_columns(
            item_count="count(*)", buyers=distinct_sketch("customer_unique_id")
        )
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge :func:`monthly_buyer_sketches` to estimate distinct buyers by month, year and overall."""
    period_expr = (
        "explode(array(left(string(month), 7), string(year(month)), 'all')) AS period"
    )
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("category", "period")
        .agg(
            *named_columns(
                item_count="sum(item_count)",
                approx_buyers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )


def price_quantiles(mart: Mart) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price of sold items in each category."""
    quantiles_expr = (
        f"percentile_approx(price, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        mart.sold()
        .items("category", "price")
        .filter("price IS NOT NULL")
        .groupBy("category")
        .agg(*named_columns(item_count="count(*)", prices=quantiles_expr))
        .selectExpr(
            "category",
            "item_count",
            "prices[0] AS p50",
            "prices[1] AS p90",
            "prices[2] AS p99",
        )
    )
