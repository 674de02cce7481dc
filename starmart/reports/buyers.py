"""Buyer reports. Each buyer is tracked across customer ids by ``customer_unique_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, calendar_months_between
from starmart.functions.measures import SHARE_TYPE, percent, total
from starmart.functions.text import coalesce_or_unknown
from starmart.operators.frames import named_columns
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN


def cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month.

    Each buyer's collected set of months is bounded by the calendar, regardless of order count.
    """
    return (
        mart.sold()
        .purchased_in(CALENDAR_SPAN)
        .items_per_order("customer_unique_id", "purchase_date")
        .groupBy("customer_unique_id")
        .agg(*named_columns(months=F.collect_set(month_start("purchase_date"))))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            *named_columns(
                months_since=calendar_months_between("cohort_month", "month")
            )
        )
        .agg(*named_columns(active_persons="count(*)"))
        .selectExpr(
            "*", "max(active_persons) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .withColumn(
            "retention_percent", percent("active_persons", "cohort_size", SHARE_TYPE)
        )
    )


def sales_by_state(mart: Mart) -> DataFrame:
    """Compare sales by delivery state with sales by the buyer's latest state."""
    orders = mart.sold().items_per_order(
        "delivery_state", "customer_state", sales="sum(price)"
    )
    states = F.array(
        coalesce_or_unknown("delivery_state"), coalesce_or_unknown("customer_state")
    )
    return (
        orders.select("sales", F.posexplode(states).alias("is_latest", "state"))
        .groupBy("state")
        .agg(
            *named_columns(
                sales_as_ordered=total("IF(is_latest = 0, sales, NULL)"),
                sales_latest=total("IF(is_latest = 1, sales, NULL)"),
                shift=total("IF(is_latest = 1, sales, -sales)"),
            )
        )
    )
