"""Delivery performance reports. Items are aggregated to order grain to avoid double counting."""

from pyspark.sql import DataFrame

from starmart.functions.casts import read_integer
from starmart.functions.dates import is_late, month_start
from starmart.functions.measures import AMOUNT_TYPE, SHARE_TYPE, percent, total
from starmart.functions.text import coalesce_or_unknown
from starmart.operators.frames import named_columns
from starmart.operators.series import build_calendar
from starmart.plans.conformed import get_current_orders, is_sold
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN, DIM_SELLER
from starmart.sources.staging import REVIEWS, Staging

OUTCOME_DATES = ("delivered_date", "estimated_delivery_date")

# Maps each stage to its (start, end) date columns.
STAGES = {
    "approval": ("purchase_date", "approved_date"),
    "handling": ("approved_date", "shipped_date"),
    "transit": ("shipped_date", "delivered_date"),
    "total": ("purchase_date", "delivered_date"),
}


def _with_late_percent(counts: DataFrame, total_column: str) -> DataFrame:
    return counts.withColumn(
        "late_percent", percent("late_orders", total_column, SHARE_TYPE)
    )


def late_rate(mart: Mart) -> DataFrame:
    """Return the overall late rate of orders of any status with delivered and estimated dates."""
    orders = mart.items_per_order(*OUTCOME_DATES).select(*named_columns(late=is_late()))
    counts = orders.agg(
        *named_columns(orders_with_dates="count(late)", late_orders="count_if(late)")
    )
    return _with_late_percent(counts, "orders_with_dates")


def late_rate_by_route(mart: Mart) -> DataFrame:
    """Compute the late rate by seller state and delivery state; an order counts once per route."""
    order_routes = mart.items_per_order(
        "seller_state", "delivery_state", *OUTCOME_DATES
    ).select(
        "order_id",
        *named_columns(
            seller_state=coalesce_or_unknown("seller_state"),
            customer_state=coalesce_or_unknown("delivery_state"),
            late=is_late(),
        ),
    )
    counts = (
        order_routes.filter("late IS NOT NULL")
        .distinct()
        .groupBy("seller_state", "customer_state")
        .agg(*named_columns(order_count="count(*)", late_orders="count_if(late)"))
    )
    return _with_late_percent(counts, "order_count")


def seller_scorecard(mart: Mart) -> DataFrame:
    """Report sales, buyers, cancellations and late rate per seller, including those with no orders.

    Aggregating by order, then by buyer, then by seller replaces five distinct counts with sums.
    """
    orders = mart.items_per_order(
        "seller_id",
        "customer_unique_id",
        "order_status",
        *OUTCOME_DATES,
        price="sum(price)",
    ).withColumns({"sold": is_sold(), "late": is_late()})
    per_buyer = orders.groupBy("seller_id", "customer_unique_id").agg(
        *named_columns(
            sales=total("IF(sold, price, NULL)"),
            sold_orders="count_if(sold)",
            buyer_count="least(count_if(sold), 1)",
            canceled_orders="count_if(NOT sold)",
            orders_with_dates="count(late)",
            late_orders="count_if(late)",
        )
    )
    count_columns = per_buyer.columns[3:]
    per_seller = per_buyer.groupBy("seller_id").agg(
        *named_columns(
            sales=total("sales"),
            **{column: f"sum({column})" for column in count_columns},
        )
    )
    scorecard = (
        mart.members(DIM_SELLER)
        .select("seller_id")
        .join(per_seller, "seller_id", "left")
    )
    return _with_late_percent(scorecard.fillna(0), "orders_with_dates")


def stage_durations(mart: Mart) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum days per stage and purchase month.

    Durations are whole days, so percentiles are computed from a histogram without sorting orders.
    """
    date_columns = sorted({column for bounds in STAGES.values() for column in bounds})
    duration_entries = [
        f"'{stage}', datediff({end}, {start})" for stage, (start, end) in STAGES.items()
    ]
    group_columns = named_columns(
        month=month_start("purchase_date"), days="IF(days < 0, NULL, days)"
    )
    histogram = (
        mart.purchased_in(CALENDAR_SPAN)
        .items_per_order(*date_columns)
        .selectExpr(
            "purchase_date",
            f"explode(map({', '.join(duration_entries)})) AS (stage, days)",
        )
        .filter("days IS NOT NULL")
        .groupBy(*group_columns, "stage")
        .agg(
            *named_columns(orders="count_if(days >= 0)", negative="count_if(days < 0)")
        )
    )
    return (
        histogram.selectExpr(
            "*",
            "sum(orders) OVER (PARTITION BY month, stage ORDER BY days) AS reached",
            "sum(orders) OVER (PARTITION BY month, stage) AS whole",
        )
        .groupBy("month", "stage")
        .agg(
            *named_columns(
                order_count="sum(orders)",
                negative_orders="sum(negative)",
                median_days="min(days) FILTER (WHERE 2 * reached >= whole)",
                p90_days="min(days) FILTER (WHERE 10 * reached >= 9 * whole)",
                max_days="max(days)",
            )
        )
    )


def open_orders(mart: Mart) -> DataFrame:
    """Compute the end-of-day backlog per calendar day: open orders, their value and overdue orders.

    To avoid exploding orders into one row per open day, each order emits a delta when it opens and
    when it closes. A running sum of the daily deltas gives the backlog.
    """
    orders = (
        mart.sold()
        .items_per_order("purchase_date", *OUTCOME_DATES, value=total("price"))
        .filter(
            "purchase_date IS NOT NULL AND (delivered_date > purchase_date) IS NOT FALSE"
        )
        .selectExpr(
            "*",
            """CASE WHEN estimated_delivery_date IS NOT NULL
               THEN least(greatest(purchase_date, estimated_delivery_date + 1), delivered_date)
               END AS overdue_from""",
        )
    )
    deltas = orders.selectExpr("""stack(3,
            purchase_date, 1, value, 0,
            overdue_from, 0, NULL, 1,
            delivered_date, -1, -value, -int(overdue_from IS NOT NULL)
        ) AS (day, opened, worth, overdue)""").filter(
        f"day <= DATE '{CALENDAR_SPAN.last}'"
    )
    date_spine = build_calendar(orders.sparkSession, CALENDAR_SPAN).selectExpr(
        "full_date AS day"
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(
            *named_columns(full_date=f"greatest(day, DATE '{CALENDAR_SPAN.first}')")
        )
        .agg(
            *named_columns(
                opened="sum(opened)", worth="sum(worth)", overdue="sum(overdue)"
            )
        )
        .fillna(0)
    )
    # An unpartitioned window is safe here because the input has only one row per calendar day.
    running_window = "OVER (ORDER BY full_date)"
    return daily_deltas.selectExpr(
        "full_date",
        f"sum(opened) {running_window} AS open_orders",
        f"CAST(sum(worth) {running_window} AS {AMOUNT_TYPE}) AS open_value",
        f"sum(overdue) {running_window} AS overdue_orders",
    )


def review_scores(staging: Staging) -> DataFrame:
    """Compute the mean review score of orders delivered on time, up to a week late, or later."""
    scores = (
        staging.current(REVIEWS, ["order_id", "review_score"])
        .select("order_id", *named_columns(score=read_integer("review_score")))
        .filter("score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(*named_columns(reviews="count(*)", points="sum(score)"))
    )
    orders = get_current_orders(
        staging, ["delivered", "estimated_delivery"]
    ).selectExpr(
        "order_id", "datediff(delivered_date, estimated_delivery_date) AS delay"
    )
    lateness_bucket = """CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 7 THEN 'late_1_7'
        WHEN delay > 7 THEN 'late_8_plus' ELSE 'unknown' END"""
    return (
        scores.join(orders, "order_id")
        .groupBy(*named_columns(lateness=lateness_bucket))
        .agg(
            *named_columns(
                review_count="sum(reviews)",
                order_count="count(*)",
                mean_score="sum(points) / sum(reviews)",
            )
        )
    )
